"""Reports on traffic by account."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from topupwatch.sources.tables import read_facts

# A frequent-items sketch that tracks N items has an error of at most 3 / N. Tracking this many per
# account that could reach the minimum share keeps the error within a ninth of that share.
_TRACKED_PER_ACCOUNT = 27
_MAX_TRACKED = 1_000_000
# Sketches are merged in two stages, so that no task has to merge one from every input split.
_SPLITS_PER_MERGE = 256


def approx_heavy_accounts(
    spark: SparkSession, data_dir: str, least_share: float = 0.0045
) -> DataFrame:
    """Estimate the heavy hitters: accounts with at least ``least_share`` of all orders.

    Examples are resellers and runaway clients. A single pass builds sketches sized from the share;
    the account rows are never shuffled. A share too small for the largest sketch raises
    ``ValueError``.
    """
    if not _TRACKED_PER_ACCOUNT / _MAX_TRACKED <= least_share <= 1:
        raise ValueError(
            f"least_share must be from {_TRACKED_PER_ACCOUNT / _MAX_TRACKED} to 1"
        )
    sketch_size = round(_TRACKED_PER_ACCOUNT / least_share)
    max_accounts = math.ceil(2 / least_share)
    sketches = (
        read_facts(spark, data_dir)
        .filter("account_key IS NOT NULL")
        .selectExpr(
            "account_key",
            f"spark_partition_id() div {_SPLITS_PER_MERGE} AS merge_group",
        )
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(account_key, {sketch_size}) AS sketch"),
            count("*").alias("total"),
        )
    )
    # Group by a constant so an empty log yields no row, as it has no sketch to estimate from.
    merged = sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {sketch_size}) AS sketch"),
        expr("sum(total) AS all_total"),
    )
    return (
        merged.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {max_accounts}))", "all_total"
        )
        .toDF("account_key", "estimated_total", "all_total")
        .filter(col("estimated_total") >= least_share * col("all_total"))
    )
