"""Split a backlog into batches with a maximum number of records per partition.

Offsets have gaps, so a record's batch depends on its rank in the partition, not its offset.
Ranking records directly would require a full shuffle and sort. Instead, each range of 64 offsets
is aggregated into a presence bitmap, and ranks are derived from cumulative bit counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, expr

from topupwatch.operators.ordering import integer_block, with_running_aggregates
from topupwatch.operators.records import PARTITION_KEY

_BITMAP_KEY = [*PARTITION_KEY, "stretch"]
_BITMAP_POSITION_EXPRS = [
    "shiftright(record_offset, 6) AS stretch",
    "int(record_offset & 63) AS bit",
]


def batch_ranges(backlog: DataFrame, records_per_batch: int | None) -> DataFrame:
    """Return the offset range and record count per partition and batch."""
    return (
        _build_offset_bitmaps(backlog)
        .withColumn("bit", expr("explode(sequence(0, 63))"))
        .filter("getbit(present, bit) = 1")
        .groupBy(*PARTITION_KEY, _batch_number(records_per_batch))
        .agg(
            expr("min(stretch * 64 + bit) AS from_offset"),
            expr("max(stretch * 64 + bit) + 1 AS until_offset"),
            expr("count(*) AS records"),
        )
    )


def with_batch_numbers(
    records: DataFrame, backlog: DataFrame, records_per_batch: int | None
) -> DataFrame:
    """Add ``batch_no`` to ``records``, which may be any subset of ``backlog``."""
    joined = records.selectExpr("*", *_BITMAP_POSITION_EXPRS).join(
        _build_offset_bitmaps(backlog), _BITMAP_KEY
    )
    return joined.select(*records.columns, _batch_number(records_per_batch))


def with_backlog_size(intervals: DataFrame, records_per_batch: int) -> DataFrame:
    """Add ``waiting``, the backlog size at the end of each batch interval, including its arrivals.

    ``intervals`` must be materialized and hold the ``records`` count per partition and numbered
    ``slot``. The backlog equals cumulative arrivals minus capacity, measured from its running
    minimum, so two running aggregates replace a sequential queue simulation.
    """
    window_args = (PARTITION_KEY, integer_block("slot"), ["slot"])
    cumulative = with_running_aggregates(
        intervals, *window_args, arrived=(F.sum, "records")
    )
    surplus = col("arrived") - col("slot") * records_per_batch
    with_running_min = with_running_aggregates(
        cumulative, *window_args, lowest=(F.min, surplus - col("records"))
    )
    return with_running_min.select(
        *intervals.columns, (surplus - col("lowest")).alias("waiting")
    )


def _build_offset_bitmaps(backlog: DataFrame) -> DataFrame:
    """Return each 64-offset range's ``present`` bitmap and the count of records ``before`` it."""
    bitmaps = (
        backlog.selectExpr(*PARTITION_KEY, *_BITMAP_POSITION_EXPRS)
        .groupBy(*_BITMAP_KEY)
        .agg(expr("bit_or(shiftleft(1L, bit)) AS present"))
    )
    record_count = bit_count("present")
    block = integer_block("stretch")
    cumulative = with_running_aggregates(
        bitmaps, PARTITION_KEY, block, ["stretch"], through=(F.sum, record_count)
    )
    return cumulative.select(
        *_BITMAP_KEY, "present", (col("through") - record_count).alias("before")
    )


def _batch_number(records_per_batch: int | None) -> Column:
    rank_expr = "before + bit_count(shiftleft(present, 63 - bit)) - 1"
    batch_expr = f"({rank_expr}) div {records_per_batch}" if records_per_batch else "0L"
    return expr(batch_expr).alias("batch_no")
