"""Reports on failed orders: province rankings, failure codes, incidents and retry chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from topupwatch.functions.money import cast_decimals_to_double
from topupwatch.functions.times import HOUR, floor_timestamp, add_duration
from topupwatch.operators.components import connected_components
from topupwatch.operators.joins import lookup_join
from topupwatch.operators.kpis import facts_as_sums, roll_up_by_province
from topupwatch.operators.ordering import with_span_numbers
from topupwatch.session import materialize
from topupwatch.sources.tables import read_facts, read_provinces


def province_failure_ranking(
    spark: SparkSession, data_dir: str, top_n: int = 3
) -> DataFrame:
    """Return each day's top provinces by failed orders. Ties share a rank and are all kept."""
    sums = facts_as_sums(read_facts(spark, data_dir))
    rank = F.rank().over(Window.partitionBy("day").orderBy(desc("failures")))
    return (
        roll_up_by_province(sums, read_provinces(spark, data_dir), "day")
        .withColumn("failures", expr("total - success"))
        .filter("failures > 0")
        .select("day", "province", rank.alias("failure_rank"), "failures", "total")
        .filter(col("failure_rank") <= top_n)
        .withColumn("failure_rate", expr("failures / total"))
    )


def failure_code_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return affected order and province counts and uncollected fees per day and failure code."""
    failures_by_code = (
        read_facts(spark, data_dir)
        .filter("success = 0")
        .groupBy("day", "result_code")
        .agg(
            expr("count(*) AS failures"),
            expr("count(DISTINCT request_id) AS orders"),
            expr("count(DISTINCT province_code) AS province_codes"),
            expr("coalesce(sum(fee), 0) AS failed_fees"),
        )
    )
    share = col("failures") / F.sum("failures").over(Window.partitionBy("day"))
    return cast_decimals_to_double(failures_by_code).withColumn("share", share)


def province_incidents(
    spark: SparkSession, data_dir: str, min_orders: int = 5
) -> DataFrame:
    """Find runs of consecutive hours in which at least half of a province's orders failed.

    An hour with fewer than ``min_orders`` orders is too small a sample and ends an incident.
    """
    sums = facts_as_sums(read_facts(spark, data_dir)).withColumn(
        "start", floor_timestamp("started_at", HOUR)
    )
    incident_hours = (
        roll_up_by_province(sums, read_provinces(spark, data_dir), "start")
        .withColumn("failures", expr("total - success"))
        .filter(expr("2 * failures >= total") & (col("total") >= min_orders))
    )
    return (
        with_span_numbers(incident_hours, ["province"], "start", "start", HOUR)
        .groupBy("province", "span_no")
        .agg(
            F.min("start").alias("started_at"),
            add_duration(F.max("start"), HOUR).alias("ended_at"),
            F.sum("total").alias("total"),
            F.sum("failures").alias("failures"),
        )
        .drop("span_no")
    )


def retry_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group orders into retry chains of any depth, with each top-up's attempt count and outcome."""
    attempts = materialize(
        read_facts(spark, data_dir, retry_of="retryOf").select(
            "request_id", "retry_of", "success"
        ),
        "attempts",
    )
    retries = attempts.filter("retry_of != ''")
    edges = retries.selectExpr("request_id AS source", "retry_of AS target")
    components = connected_components(edges.distinct()).withColumnRenamed(
        "node", "request_id"
    )
    outcomes = lookup_join(
        attempts.drop("retry_of"), components, ["request_id"], "inner"
    )
    return (
        components.unionByName(outcomes, allowMissingColumns=True)
        .groupBy("root", "request_id")
        .agg(F.max("success").alias("success"))
        .groupBy(col("root").alias("first_id"))
        .agg(
            expr("max(request_id) AS last_id"),
            expr("count(*) AS attempts"),
            expr("count_if(success = 1) AS succeeded"),
            expr("count_if(success IS NULL) AS unseen"),
        )
    )
