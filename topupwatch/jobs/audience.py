"""Distinct paying accounts, estimated with sketches because distinct counts are not additive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    unix_date,
    xxhash64,
)

from topupwatch.functions.times import parse_day
from topupwatch.operators.kpis import with_province
from topupwatch.session import new_work_folder
from topupwatch.sources.tables import read_facts, read_provinces
from topupwatch.storage.tables import Table

# HyperLogLog with 2^14 buckets: at most 16 KB per sketch, and a standard error of 0.8%.
SKETCH_PRECISION = 14
SUMMARY_SCHEMA = "day string, province string, total long, sketch binary"


def account_summaries(facts_df: DataFrame, provinces_df: DataFrame) -> DataFrame:
    """Compute a row count and a HyperLogLog sketch of accounts per day and province."""
    # Hash the key first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("account_key"), SKETCH_PRECISION)
    return (
        with_province(facts_df.filter("account_key IS NOT NULL"), provinces_df)
        .groupBy("day", "province")
        .agg(count("*").alias("total"), sketch.alias("sketch"))
    )


def estimate_distinct_accounts(summaries_df: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct accounts using only the sketches."""
    date_window = Window.partitionBy("province").orderBy(unix_date(parse_day("day")))
    sketch_7d = hll_union_agg("sketch").over(
        date_window.rangeBetween(-6, Window.currentRow)
    )
    return summaries_df.select(
        "day",
        "province",
        "total",
        hll_sketch_estimate("sketch").alias("accounts"),
        hll_sketch_estimate(sketch_7d).alias("accounts_7d"),
    )


def approx_distinct_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store sketches per day and province; estimate daily and trailing 7-day distinct accounts."""
    output_dir = output_dir or new_work_folder(spark, "audience")
    summary_table = Table(spark, f"{output_dir}/account_summaries", SUMMARY_SCHEMA)
    summary_table.replace(
        account_summaries(read_facts(spark, data_dir), read_provinces(spark, data_dir))
    )
    return estimate_distinct_accounts(summary_table.read())
