"""Range join of log records to the offset ranges that cover them, implemented as an equi-join.

Ranges are split into segments at fixed offset block boundaries, so a record is compared only with
the few segments in its own block and a hot partition is distributed across all tasks. Identical
segments are merged: any number of ranges that span a whole block produce a single segment for it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    least,
    sequence,
    shiftleft,
    shiftright,
)

from topupwatch.operators.ordering import Aggregate
from topupwatch.operators.records import PARTITION_KEY

# The finest blocks hold 128 offsets; each coarser block holds 256 blocks of the level below.
_FINEST_BITS = 7
_LEVEL_BITS = 8
BLOCK = [*PARTITION_KEY, "block"]
# A task buffers its records for the join and the pairs for the aggregation: about 500 bytes each.
_ROWS_PER_TASK = 1_000_000


def split_ranges_into_blocks(
    ranges: DataFrame, positions: DataFrame, aggregations: Mapping[str, Aggregate]
) -> DataFrame:
    """Split ``[from_offset, until_offset)`` ranges into segments that each lie within one block.

    ``aggregations`` defines how values of identical segments are merged; all other columns are
    grouping keys. Long ranges are split from coarse to fine and trimmed between levels to the
    records in ``positions``, so a range across a huge offset gap costs no more than the records it
    covers.
    """
    key_cols = [
        c
        for c in ranges.columns
        if c not in (*aggregations, "from_offset", "until_offset")
    ]
    segments = ranges.filter("from_offset < until_offset").selectExpr(
        *key_cols, *aggregations, "from_offset AS low", "until_offset - 1 AS high"
    )
    blocks_spanned = shiftright("high", _FINEST_BITS) - shiftright("low", _FINEST_BITS)
    max_blocks_spanned = segments.agg(F.max(blocks_spanned)).first()[0] or 1
    coarser_levels = (max_blocks_spanned.bit_length() - 1) // _LEVEL_BITS

    for level in range(coarser_levels, -1, -1):
        block_bits = _FINEST_BITS + level * _LEVEL_BITS
        block_start = shiftleft("block", block_bits)
        blocks = sequence(shiftright("low", block_bits), shiftright("high", block_bits))
        segments = (
            segments.withColumn("block", explode(blocks))
            .groupBy(
                *key_cols,
                "block",
                greatest("low", block_start).alias("low"),
                least("high", block_start + ((1 << block_bits) - 1)).alias("high"),
            )
            .agg(
                *(
                    aggregate(name).alias(name)
                    for name, aggregate in aggregations.items()
                )
            )
        )
        if level:
            segments = _trim_to_records(segments, positions, block_bits)
    return segments


def range_join(
    records: DataFrame, segments: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each record to the range segments that cover its offset.

    The result is partitioned by ``BLOCK``, with a partition count based on its estimated size.
    Spark would size partitions by shuffle bytes, which don't reflect the fan-out of a few segments.
    Both sides are read twice, so they should be materialized or cheap to compute.
    """
    num_partitions = _estimate_join_partitions(records, segments)
    records = records.withColumn("block", shiftright("record_offset", _FINEST_BITS))
    records = records.repartition(num_partitions, *BLOCK)
    segments = segments.repartition(num_partitions, *BLOCK)
    segments = segments.withColumnsRenamed({name: f"_{name}" for name in BLOCK}).hint(
        "merge"
    )
    conditions = [col(name) == col(f"_{name}") for name in BLOCK]
    conditions.append(expr("record_offset BETWEEN low AND high"))
    return records.join(segments, conditions, how).drop(
        *(f"_{name}" for name in BLOCK), "low", "high"
    )


def _estimate_join_partitions(records: DataFrame, segments: DataFrame) -> int:
    """Estimate the partitions needed for all records plus one pair per offset of each segment.

    Return at least one partition per core.
    """
    estimated_pairs = segments.selectExpr("sum(high - low + 1)").first()[0] or 0
    parallelism = records.sparkSession.sparkContext.defaultParallelism
    return max((records.count() + estimated_pairs) // _ROWS_PER_TASK + 1, parallelism)


def _trim_to_records(
    segments: DataFrame, positions: DataFrame, block_bits: int
) -> DataFrame:
    """Clamp segments to the first and last record of their block, and drop empty segments."""
    block = shiftright("record_offset", block_bits).alias("block")
    offset_bounds = positions.groupBy(*PARTITION_KEY, block).agg(
        F.min("record_offset").alias("first"), F.max("record_offset").alias("last")
    )
    return (
        segments.join(offset_bounds, BLOCK)
        .withColumns({"low": greatest("low", "first"), "high": least("high", "last")})
        .filter("low <= high")
        .drop("first", "last")
    )
