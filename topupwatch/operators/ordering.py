"""Window calculations that scale to groups of any size.

A plain window sorts each group in a single task. Here a group is split into *blocks*, contiguous
ranges of its sort order that are sorted in parallel. Only one summary row per block goes through a
window over the whole group; it is then prepended to its block as a carry-in row that holds the
result of all preceding blocks.

``block`` must be non-decreasing along ``order_by``, and no block may be oversized.
``integer_block`` guarantees this for unique integers, and ``with_sequence_ids`` maps any sort order
to such integers. The input is read twice, so it should be materialized, cached or cheap to compute.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
)

from topupwatch.functions.times import duration_to_micros, micros_between
from topupwatch.session import materialize

Aggregate = Callable[[str], Column]

# Blocks of 16,384 consecutive integers, for unique sort keys such as offsets.
_BLOCK_BITS = 14


def integer_block(sort_key: Column | str) -> Column:
    """Return the block index of an integer sort key."""
    return shiftright(sort_key, _BLOCK_BITS)


def with_sequence_ids(df: DataFrame, *order_by: str) -> DataFrame:
    """Materialize ``df`` with ``place``, a unique sequence id that increases along ``order_by``.

    Range partitioning balances the sort, even for a burst of one key at one time. Spark picks the
    range boundaries from a random sample, so the ids are materialized rather than recomputed.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        sorted_df.withColumn("place", monotonically_increasing_id()), "places"
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[Column | str],
    **measures: tuple[Aggregate, Column | str],
) -> DataFrame:
    """Add running aggregates from the start of each group through the current row.

    Each measure is ``name=(aggregate, value)``, with ``F.sum``, ``F.min`` or ``F.max``.
    """
    value_cols = {
        n: col(v) if isinstance(v, str) else v for n, (_, v) in measures.items()
    }
    agg_exprs = {name: aggregate(name) for name, (aggregate, _) in measures.items()}
    blocked_df = df.withColumns({"_block": block, **value_cols})

    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_in_df = (
        blocked_df.groupBy(*keys, "_block")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .withColumns(
            {name: expr.over(preceding_window) for name, expr in agg_exprs.items()}
        )
        .dropna(how="all", subset=list(agg_exprs))
    )
    running_window = _block_window(keys, order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_exprs = {
        name: expr.over(running_window) for name, expr in agg_exprs.items()
    }
    return _evaluate_blocks(blocked_df, carry_in_df, running_exprs)


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order_col: str, *columns: str
) -> DataFrame:
    """Add ``previous``, a struct of ``order_col`` and ``columns`` from the group's preceding row.

    ``order_col`` must be an integer column.
    """
    blocked_df = df.withColumn("_block", integer_block(order_col))
    # Aggregate each column separately, since taking the max of a struct would require a sort.
    last_row = struct(
        *(max_by(name, order_col).alias(name) for name in (order_col, *columns))
    )
    carry_in_df = (
        blocked_df.groupBy(*keys, "_block")
        .agg(last_row.alias("_last"))
        .withColumn(
            "_before", lag("_last").over(Window.partitionBy(*keys).orderBy("_block"))
        )
        .filter("_before IS NOT NULL")
        .select(*keys, "_block", "_before.*")
    )
    previous_row = lag(struct(order_col, *columns)).over(
        _block_window(keys, [order_col])
    )
    return _evaluate_blocks(blocked_df, carry_in_df, {"previous": previous_row})


def with_span_numbers(
    periods: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: timedelta,
) -> DataFrame:
    """Sessionize ``periods``: ``span_no`` starts at 1 and increments at each gap over ``max_gap``.

    ``periods`` are events pre-aggregated into time buckets no longer than ``max_gap``, so that no
    bucket hides a gap. This bounds a group's size by the length of history, even for a hot key.
    """
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    max_previous_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_span = micros_between(max_previous_end, start_col) <= duration_to_micros(
        max_gap
    )
    flagged_periods = periods.withColumn("span_no", when(is_same_span, 0).otherwise(1))
    return flagged_periods.withColumn("span_no", F.sum("span_no").over(window))


def _block_window(keys: Sequence[str], order_by: Sequence[Column | str]) -> WindowSpec:
    return Window.partitionBy(*keys, "_block").orderBy(
        desc_nulls_last("_carried"), *order_by
    )


def _evaluate_blocks(
    blocked_df: DataFrame, carry_in_df: DataFrame, columns: dict[str, Column]
) -> DataFrame:
    carry_in_df = carry_in_df.withColumn("_carried", lit(True))
    combined_df = blocked_df.unionByName(carry_in_df, allowMissingColumns=True)
    return (
        combined_df.withColumns(columns)
        .filter("_carried IS NULL")
        .drop("_carried", "_block")
    )
