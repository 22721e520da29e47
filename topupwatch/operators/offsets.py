"""Consumer progress: each group's offset in each partition, and its unread records and lag."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    max_by,
    shiftright,
    when,
)

from topupwatch.operators.joins import broadcast_if_small, lookup_join
from topupwatch.operators.ordering import integer_block, with_running_aggregates
from topupwatch.operators.records import PARTITION_KEY
from topupwatch.session import materialize
from topupwatch.settings import Subscription

GROUP_PARTITION_KEY = ["group_id", *PARTITION_KEY]
# Kafka's sentinel value for the earliest available offset.
EARLIEST_OFFSET = -2
# Lag is aggregated in blocks of 128 offsets.
_CUT_BITS = 7


def is_subscribed(subscription: Subscription) -> Column:
    """Return whether the consumer subscribes to the row's topic."""
    topics = subscription.topic_names
    return col("topic_name").isin(topics) if topics else lit(True)


def get_group_offsets(offsets: DataFrame, group: str) -> DataFrame:
    """Return a consumer group's ``next_offset`` for each partition that has one."""
    return offsets.filter(col("group_id") == group).select(
        *PARTITION_KEY, "next_offset"
    )


def unread_records(log: DataFrame, start_offsets: DataFrame) -> DataFrame:
    """Return each partition's records from its ``next_offset`` on, or all of them if it has none.

    ``log`` may be a streaming DataFrame, which can't be scanned for hot keys in advance.
    """
    if log.isStreaming:
        joined = log.join(broadcast_if_small(start_offsets), PARTITION_KEY, "left")
    else:
        joined = lookup_join(log, start_offsets, PARTITION_KEY)
    return joined.filter("next_offset IS NULL OR record_offset >= next_offset").drop(
        "next_offset"
    )


def get_offsets_for_time(log: DataFrame, timestamp: datetime) -> DataFrame:
    """Return each partition's lowest offset that arrived at or after ``timestamp``.

    The result is named ``next_offset`` and falls back to the partition's end offset.
    """
    first_offset = F.min(
        when(col("arrived_at") >= lit(timestamp), col("record_offset"))
    )
    next_offset = coalesce(first_offset, F.max("record_offset") + 1)
    return log.groupBy(*PARTITION_KEY).agg(next_offset.alias("next_offset"))


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return the latest committed offset per group and partition, even if it moved backwards."""
    # Pack the time and id into one exact decimal: unlike a struct, it aggregates without a sort.
    sort_key = expr(
        f"cast(unix_micros(committed_at) AS decimal(18, 0)) * {2**64} + commit_id"
    )
    latest_offset = max_by("until_offset", sort_key)
    return commits.groupBy(*GROUP_PARTITION_KEY).agg(latest_offset.alias("next_offset"))


def get_resume_positions(
    log: DataFrame, offsets: DataFrame, subscription: Subscription
) -> DataFrame:
    """Return a consumer's resume offset per partition, and whether the log can serve it."""
    stored_offsets = get_group_offsets(offsets, subscription.group)
    is_unread = "next_offset IS NULL OR record_offset >= next_offset"
    offset_bounds = (
        lookup_join(log, stored_offsets, PARTITION_KEY)
        .filter(is_subscribed(subscription) | col("next_offset").isNotNull())
        .groupBy(*PARTITION_KEY)
        .agg(
            F.min("record_offset").alias("lowest"),
            F.max("record_offset").alias("highest"),
            expr(f"min(record_offset) FILTER (WHERE {is_unread}) AS first_offset"),
        )
    )
    return offset_bounds.join(stored_offsets, PARTITION_KEY, "full").selectExpr(
        *PARTITION_KEY,
        f"coalesce(next_offset, {EARLIEST_OFFSET}) AS start_offset",
        "first_offset",
        """CASE WHEN next_offset IS NULL THEN 'earliest'
                WHEN lowest IS NULL THEN 'no_partition'
                WHEN next_offset < lowest THEN 'before_log'
                WHEN next_offset - 1 > highest THEN 'past_log'
                ELSE 'resume' END AS state""",
    )


def build_starting_offsets_json(positions: DataFrame) -> str:
    """Build the ``{topic: {partition: start_offset}}`` JSON that the Kafka source expects.

    It has one entry per partition, regardless of the number of records.
    """
    starting_offsets: dict[str, dict[int, int]] = {}
    for topic, partition, offset in positions.select(
        *PARTITION_KEY, "start_offset"
    ).collect():
        starting_offsets.setdefault(topic, {})[partition] = offset
    return json.dumps(starting_offsets, sort_keys=True)


def with_consumer_lag(offsets: DataFrame, log: DataFrame) -> DataFrame:
    """Add ``end_offset``, ``unread_records`` and ``oldest_unread_at`` to each stored offset.

    Joining records with groups would fan out the log by the number of groups. Instead, the stored
    offsets are unioned with the records and each partition is aggregated once, in descending offset
    order. Blocks that contain no stored offset are pre-aggregated before the shuffle.
    """
    boundary_blocks = offsets.select(
        *PARTITION_KEY, shiftright("next_offset", _CUT_BITS).alias("block")
    )
    records = log.withColumn("block", shiftright("record_offset", _CUT_BITS))
    segments = (
        lookup_join(
            records,
            boundary_blocks.distinct().withColumn("is_cut", lit(True)),
            [*PARTITION_KEY, "block"],
        )
        .groupBy(
            *PARTITION_KEY, "block", expr("if(is_cut, record_offset, NULL) AS single")
        )
        .agg(
            F.max("record_offset").alias("place"),
            count("*").alias("records"),
            F.min("arrived_at").alias("oldest"),
        )
        .drop("block", "single")
    )
    segments = materialize(segments, "stretches")
    end_offsets = segments.groupBy(*PARTITION_KEY).agg(
        expr("max(place) + 1 AS end_offset")
    )
    offset_markers = offsets.withColumn("place", col("next_offset"))
    running_lag = with_running_aggregates(
        segments.unionByName(offset_markers, allowMissingColumns=True),
        PARTITION_KEY,
        -integer_block("place"),
        [desc("place"), asc_nulls_first("group_id")],
        unread_records=(F.sum, coalesce("records", lit(0))),
        oldest_unread_at=(F.min, "oldest"),
    )
    return (
        running_lag.filter("group_id IS NOT NULL")
        .join(end_offsets, PARTITION_KEY, "left")
        .select(
            *GROUP_PARTITION_KEY,
            "next_offset",
            "end_offset",
            "unread_records",
            "oldest_unread_at",
        )
    )
