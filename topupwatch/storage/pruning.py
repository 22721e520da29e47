"""Data-skipping predicates that let a batch look up stored rows without a full table scan."""

from __future__ import annotations

import heapq
from collections.abc import Iterable
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

# Batches with more distinct time slots than this do not benefit from data skipping.
_MOST_SLOTS = 10_000
_MAX_RANGES = 16


def build_slot_filter(
    df: DataFrame,
    slot: str,
    start: str | None = None,
    end: str | None = None,
    reach: int = 0,
) -> Column:
    """Build a predicate matching all stored rows within ``reach`` of any time slot in ``df``.

    Slots are integers. A stored row covers the slot in its ``slot`` column, or the inclusive range
    between its ``start`` and ``end`` columns. The predicate uses a few ranges that can be checked
    against Parquet statistics, so one very old order does not force a scan of all later data.
    False positives are possible, so follow the filter with a join for exact matching.
    """
    slot_rows = df.select(slot).distinct().limit(_MOST_SLOTS + 1).collect()
    if len(slot_rows) > _MOST_SLOTS:
        return lit(True)
    overlap_conditions = (
        f"{end or slot} >= {low - reach} AND {start or slot} <= {high + reach}"
        for low, high in covering_ranges((row[0] for row in slot_rows), _MAX_RANGES)
    )
    return expr(" OR ".join(overlap_conditions) or "false")


def covering_ranges(values: Iterable[int], max_ranges: int) -> list[tuple[int, int]]:
    """Cover ``values`` with at most ``max_ranges`` inclusive ranges, split at the largest gaps."""
    values = sorted(values)
    gaps = {i: values[i] - values[i - 1] for i in range(1, len(values))}
    splits = sorted(
        i for i in heapq.nlargest(max_ranges - 1, gaps, key=gaps.get) if gaps[i] > 1
    )
    boundaries = [0, *splits, len(values)] if values else []
    return [(values[start], values[end - 1]) for start, end in pairwise(boundaries)]
