"""Audits of the increments that were sent to the counter store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from topupwatch.functions.money import cast_decimals_to_double
from topupwatch.operators import counters
from topupwatch.operators.counters import COUNTER_KEY_COLUMNS
from topupwatch.sources.tables import read_table

# Predicates that select each counter family's increments for a day's successes.
SUCCESS_FIELDS = {
    "overview_success": "family = 'A' AND field_name = 'success'",
    "hourly_success": "family = 'B' AND startswith(field_name, 'success')",
    "province_success": "family = 'C'",
    "minute_success": "family = 'D' AND startswith(field_name, 'C:')",
}


def counter_key_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each key with a TTL was created, expired, and was recreated by a late write."""
    writes = read_table(spark, data_dir, "counter_writes")
    latest_write_time = writes.agg(F.max("written_at")).scalar()
    return (
        counters.with_lifetimes(
            counters.daily_ledger(writes.filter(~counters.is_plain_counter()))
        )
        .groupBy(
            "counter_key",
            "life_no",
            col("born_at").alias("first_written_at"),
            "expires_at",
        )
        .agg(
            F.sum("writes").alias("writes"),
            count_distinct("field_name").alias("fields"),
        )
        .withColumn("alive", col("expires_at") >= latest_write_time)
    )


def counter_hourly_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly snapshots of the daily overview counters, accounting for expiry and resets."""
    writes = read_table(spark, data_dir, "counter_writes")
    overview_writes = writes.filter(col("counter_key").startswith("A-"))
    return cast_decimals_to_double(
        counters.compute_hourly_readings(
            counters.sum_writes_by_read_hour(overview_writes)
        )
    )


def counter_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode counters into typed KPI rows, flagging unrecognized layouts as 'unknown'."""
    writes = read_table(spark, data_dir, "counter_writes")
    counter_values = (
        counters.deduplicate_writes(writes, *COUNTER_KEY_COLUMNS, "amount")
        .groupBy(*COUNTER_KEY_COLUMNS)
        .agg(F.sum("amount").alias("amount"))
    )
    decoded_cols = ["family", "day", "hour", "minute", "province", "measure"]
    return cast_decimals_to_double(
        counters.decode_counters(counter_values).select(
            *COUNTER_KEY_COLUMNS, *decoded_cols, "amount"
        )
    )


def counter_replay_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each counter's overcount from retried increments, and the correction to apply."""
    return cast_decimals_to_double(
        read_table(spark, data_dir, "counter_writes")
        .groupBy("write_id", *COUNTER_KEY_COLUMNS, "amount")
        .agg(count("*").alias("sent"))
        .groupBy(*COUNTER_KEY_COLUMNS)
        .agg(
            expr("sum(sent - 1) AS extra_writes"),
            expr("sum(sent * amount) AS amount_sent"),
            expr("sum(amount) AS amount_once"),
        )
        .filter("extra_writes > 0")
        .withColumn("correction", expr("amount_once - amount_sent"))
    )


def counter_torn_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find partially written batches whose four counter families disagree on a day's successes."""
    when_clauses = " ".join(
        f"WHEN {predicate} THEN '{name}'" for name, predicate in SUCCESS_FIELDS.items()
    )
    writes = (
        read_table(spark, data_dir, "counter_writes")
        .filter(col("counter_key").rlike(r"^[ABCD]-[0-9]{8}\z"))
        .selectExpr(
            "*", "left(counter_key, 1) AS family", "substr(counter_key, 3) AS day"
        )
        .withColumn("adds_to", expr(f"CASE {when_clauses} END"))
    )
    sum_exprs = (
        expr(f"sum(amount) FILTER (WHERE adds_to = '{n}') AS {n}")
        for n in SUCCESS_FIELDS
    )
    is_consistent = " AND ".join(
        f"{name} = overview_success" for name in SUCCESS_FIELDS
    )
    return cast_decimals_to_double(
        counters.deduplicate_writes(writes, "batch_id", "day", "adds_to", "amount")
        .groupBy("batch_id", "day")
        .agg(*sum_exprs)
        .filter(f"({is_consistent}) IS NOT TRUE")
    )
