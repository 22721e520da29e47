"""Audits of the log's consumers: backlog, lag, freshness, and replayed or skipped offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    inline,
    struct,
    timestamp_micros,
)

from topupwatch.functions.money import cast_decimals_to_double
from topupwatch.functions.times import (
    HOUR,
    floor_timestamp,
    duration_to_micros,
    micros_between,
    time_bucket_index,
    format_utc_day,
)
from topupwatch.operators import offsets
from topupwatch.operators.batches import batch_ranges, with_backlog_size
from topupwatch.operators.offsets import GROUP_PARTITION_KEY
from topupwatch.operators.ordering import with_sequence_ids, with_previous_row
from topupwatch.operators.ranges import BLOCK, split_ranges_into_blocks, range_join
from topupwatch.operators.records import PARTITION_KEY, POSITION_KEY
from topupwatch.session import materialize
from topupwatch.settings import MONITOR_GROUP, Subscription
from topupwatch.sources.tables import read_facts, read_table

OFFSET_RANGE_KEY = [*PARTITION_KEY, "from_offset", "until_offset"]


def rate_capped_batches(
    spark: SparkSession, data_dir: str, subscription: Subscription = Subscription()
) -> DataFrame:
    """Split a consumer's backlog into per-batch offset ranges that respect its rate cap."""
    log = read_table(spark, data_dir, "recharge_log").select(*POSITION_KEY)
    stored_offsets = read_table(spark, data_dir, "streaming_offset")
    backlog = offsets.unread_records(
        log.filter(offsets.is_subscribed(subscription)),
        offsets.get_group_offsets(stored_offsets, subscription.group),
    )
    return batch_ranges(backlog, subscription.records_per_batch)


def rate_cap_backlog(
    spark: SparkSession, data_dir: str, subscription: Subscription = Subscription()
) -> DataFrame:
    """Simulate the backlog and wait time that a rate cap causes, per partition and day.

    ``held_back`` counts the records deferred past the batch of their arrival interval. A cap of
    ``peak_arrivals`` per batch would defer none.
    """
    batch_size = subscription.records_per_batch
    batch_interval = subscription.batch_length
    if batch_size is None:
        raise ValueError("the subscription has no rate cap to try out")
    intervals = (
        read_table(spark, data_dir, "recharge_log")
        .filter(offsets.is_subscribed(subscription))
        .groupBy(
            *PARTITION_KEY,
            time_bucket_index("arrived_at", batch_interval).alias("slot"),
        )
        .agg(count("*").alias("records"))
    )
    interval_start = timestamp_micros(col("slot") * duration_to_micros(batch_interval))
    return (
        with_backlog_size(materialize(intervals, "intervals"), batch_size)
        .groupBy(*PARTITION_KEY, format_utc_day(interval_start).alias("arrival_day"))
        .agg(
            expr("sum(records) AS records"),
            expr("max(records) AS peak_arrivals"),
            expr("max(waiting) AS peak_waiting"),
            expr(
                f"sum(least(records, greatest(waiting - {batch_size}, 0))) AS held_back"
            ),
        )
        .withColumn(
            "longest_wait_s",
            expr(f"(peak_waiting - 1) div {batch_size}")
            * batch_interval.total_seconds(),
        )
    )


def day_replay_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges to replay to rebuild each day's counters, late orders included."""
    return (
        read_facts(spark, data_dir)
        .groupBy("day", *PARTITION_KEY)
        .agg(
            expr("min(record_offset) AS from_offset"),
            expr("max(record_offset) + 1 AS until_offset"),
            expr("count(*) AS total"),
        )
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer group's lag per partition, in records and in time."""
    log = read_table(spark, data_dir, "recharge_log").select(
        *POSITION_KEY, "arrived_at"
    )
    return offsets.with_consumer_lag(
        read_table(spark, data_dir, "streaming_offset"), log
    )


def offset_commit_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commits that replay or skip offsets by not starting where the previous commit ended."""
    commits = read_table(spark, data_dir, "offset_commits").distinct()
    ordered_commits = with_sequence_ids(
        commits, *GROUP_PARTITION_KEY, "committed_at", "commit_id"
    )
    return (
        with_previous_row(ordered_commits, GROUP_PARTITION_KEY, "place", "until_offset")
        .filter("from_offset != previous.until_offset")
        .selectExpr(
            "commit_id",
            *GROUP_PARTITION_KEY,
            "committed_at",
            "previous.until_offset AS expected_offset",
            "from_offset",
            "if(from_offset < previous.until_offset, 'replay', 'skip') AS break_kind",
            "abs(from_offset - previous.until_offset) AS offsets",
        )
    )


def commit_delay(
    spark: SparkSession, data_dir: str, group: str = MONITOR_GROUP
) -> DataFrame:
    """Return the latency from record arrival to first commit by ``group``, per topic and hour."""
    log = read_table(spark, data_dir, "recharge_log").select(
        *POSITION_KEY, "arrived_at"
    )
    commits = read_table(spark, data_dir, "offset_commits").filter(
        col("group_id") == group
    )
    segments = split_ranges_into_blocks(
        commits.select(*OFFSET_RANGE_KEY, "committed_at"), log, {"committed_at": F.min}
    )
    delay_micros = micros_between("arrived_at", F.min("committed_at"))
    return (
        range_join(log, segments, "left")
        .groupBy(*BLOCK, "record_offset", "arrived_at")
        .agg(delay_micros.alias("waited"))
        .withColumn("delay_ms", expr("(waited - pmod(waited, 1000)) div 1000"))
        .groupBy(
            "topic_name", floor_timestamp("arrived_at", HOUR).alias("arrival_hour")
        )
        .agg(
            expr("count(*) AS records"),
            expr("count_if(delay_ms IS NULL) AS uncommitted"),
            expr("avg(delay_ms) AS mean_delay_ms"),
            expr("max(delay_ms) AS max_delay_ms"),
        )
    )


def replay_kpi_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each group's at-least-once daily KPIs with the log: missed and duplicate orders."""
    commits = read_table(spark, data_dir, "offset_commits")
    facts = read_facts(spark, data_dir).select(*POSITION_KEY, "day", "money")
    facts = materialize(facts, "facts")
    ranges = commits.select("commit_id", "group_id", *OFFSET_RANGE_KEY).distinct()
    segments = split_ranges_into_blocks(
        ranges.selectExpr("group_id", *OFFSET_RANGE_KEY, "1L AS deliveries"),
        facts,
        {"deliveries": F.sum},
    )
    delivered_totals = (
        range_join(facts, materialize(segments, "pieces"))
        .groupBy(*BLOCK, "record_offset", "day", "money", "group_id")
        .agg(F.sum("deliveries").alias("deliveries"))
        .groupBy("group_id", "day")
        .agg(
            expr("count(*) AS reached"),
            expr("sum(deliveries) AS counted_total"),
            expr("sum(deliveries * money) AS counted_money"),
            expr("count_if(deliveries > 1) AS repeated"),
        )
    )
    # Every group is expected to have every day's totals. The collected list has one entry per day.
    daily_totals = facts.groupBy("day").agg(
        count("*").alias("total"), F.sum("money").alias("money")
    )
    expected_totals = (
        commits.select("group_id")
        .distinct()
        .withColumn(
            "days",
            daily_totals.agg(collect_list(struct(*daily_totals.columns))).scalar(),
        )
        .select("group_id", inline("days"))
    )
    return cast_decimals_to_double(
        expected_totals.join(delivered_totals, ["group_id", "day"], "left").selectExpr(
            "group_id",
            "day",
            "total",
            "money",
            "coalesce(counted_total, 0) AS counted_total",
            "coalesce(counted_money, 0) AS counted_money",
            "total - coalesce(reached, 0) AS missed",
            "coalesce(repeated, 0) AS repeated",
        )
    )
