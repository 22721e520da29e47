"""Exact order statistics of processing times.

Both operators take a *histogram*: one row per group and distinct ``cost_ms``, with its frequency
in ``values``. No task needs to hold an entire group.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc, col, collect_list, desc, expr, lit, udf

from topupwatch.operators.joins import lookup_join
from topupwatch.operators.ordering import integer_block
from topupwatch.session import materialize

# Maximum distinct values that one clipping pass inspects in each tail of a group. Up to this
# number, Spark applies the window group limit in each task before the shuffle.
TAIL_VALUES = 1000

_CLIP_STATE_SCHEMA = (
    "low long, high long, done boolean, kept long, mean_ms double, deviation_ms double"
)


def duration_histogram(successes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build and materialize a histogram of processing times per group."""
    counts = successes.groupBy(*keys, "cost_ms").agg(F.count("*").alias("values"))
    return materialize(counts, "durations")


def exact_percentiles(
    histogram: DataFrame, keys: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute ``values``, ``min_ms``, nearest-rank ``p<percentile>_ms`` and ``max_ms`` per group.

    Cumulative counts per block of durations locate the block containing each target rank, so only
    the values in those blocks are sorted.
    """
    with_blocks = histogram.withColumn("block", integer_block("cost_ms"))
    group_window = Window.partitionBy(*keys)
    ranks = {
        "min_ms": "1",
        **{
            f"p{percentile}_ms": f"({percentile} * size + 99) div 100"
            for percentile in percentiles
        },
        "max_ms": "size",
    }
    target_blocks = (
        with_blocks.groupBy(*keys, "block")
        .agg(F.sum("values").alias("inside"))
        .withColumn("through", F.sum("inside").over(group_window.orderBy("block")))
        .withColumn("size", F.sum("inside").over(group_window))
        .withColumn("below", expr("through - inside"))
        .filter(
            " OR ".join(
                f"{rank} BETWEEN below + 1 AND through" for rank in ranks.values()
            )
        )
    )
    block_window = Window.partitionBy(*keys, "block").orderBy("cost_ms")
    percentile_cols = (
        expr(f"min(cost_ms) FILTER (WHERE reached >= {rank}) AS {name}")
        for name, rank in ranks.items()
    )
    return (
        with_blocks.join(target_blocks, [*keys, "block"])
        .withColumn("reached", col("below") + F.sum("values").over(block_window))
        .groupBy(*keys)
        .agg(F.max("size").alias("values"), *percentile_cols)
    )


def clip_outliers(histogram: DataFrame, key: str, num_stddevs: int = 3) -> DataFrame:
    """Sigma-clip each group: drop values beyond ``num_stddevs`` from the mean until convergence.

    Returns ``kept``, ``dropped``, ``mean_ms`` and ``deviation_ms`` per group. Retained values always
    form an interval. Each pass reduces an unconverged group to its moments and two tails, enough
    for many clipping iterations; another pass is needed only if a bound moves past a collected tail.
    """
    passes = []
    remaining = histogram.withColumn("size", lit(None).cast("long"))
    while True:
        passes.append(
            materialize(_run_clipping_pass(remaining, key, num_stddevs), "limits")
        )
        bounds = passes[-1].filter("NOT done").select(key, "size", "low", "high")
        if bounds.isEmpty():
            break
        remaining = lookup_join(histogram, bounds, [key], "inner").filter(
            "cost_ms BETWEEN low AND high"
        )
    converged = reduce(DataFrame.union, passes).filter("done")
    return converged.selectExpr(
        key, "kept", "size - kept AS dropped", "mean_ms", "deviation_ms"
    )


def _run_clipping_pass(histogram: DataFrame, key: str, num_stddevs: int) -> DataFrame:
    def collect_tail(order: Column, name: str) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(key).orderBy(order))
        tail_rows = histogram.withColumn("place", row_number).filter(
            col("place") <= TAIL_VALUES
        )
        return tail_rows.groupBy(key).agg(
            collect_list(array("cost_ms", "values")).alias(name)
        )

    weighted_cost = "cast(cost_ms AS decimal(38,0)) * values"
    moments = histogram.groupBy(key).agg(
        expr("coalesce(max(size), sum(values)) AS size"),
        expr("sum(values) AS count"),
        expr(f"sum({weighted_cost}) AS total"),
        expr(f"sum({weighted_cost} * cost_ms) AS squares"),
    )
    clip_state = _make_tail_clipper(num_stddevs)(
        "count", "total", "squares", "lowest", "highest"
    )
    return (
        moments.join(collect_tail(asc("cost_ms"), "lowest"), key)
        .join(collect_tail(desc("cost_ms"), "highest"), key)
        .select(key, "size", clip_state.alias("state"))
        .select(key, "size", "state.*")
    )


def _make_tail_clipper(num_stddevs: int) -> Callable[..., Column]:
    """Build a UDF that sigma-clips a group summary. Integer arithmetic keeps boundary ties exact."""

    @udf(returnType=_CLIP_STATE_SCHEMA, useArrow=True)
    def clip(count, total, sum_squares, lower_tail, upper_tail):
        total, sum_squares = int(total), int(sum_squares)
        tail_counts = dict(lower_tail + upper_tail)
        interior_min = max(lower_tail)[0] + 1
        interior_max = min(upper_tail)[0] - 1
        while True:
            scaled_variance = count * sum_squares - total * total
            scaled_margin = math.isqrt(num_stddevs * num_stddevs * scaled_variance)
            low = max(min(tail_counts), -((scaled_margin - total) // count))
            high = min(max(tail_counts), (total + scaled_margin) // count)
            outliers = [value for value in tail_counts if not low <= value <= high]
            if not outliers:
                return (
                    low,
                    high,
                    True,
                    count,
                    total / count,
                    math.sqrt(scaled_variance) / count,
                )
            if interior_min <= interior_max and (
                low >= interior_min or high <= interior_max
            ):
                return low, high, False, None, None, None
            for value in outliers:
                frequency = tail_counts.pop(value)
                count -= frequency
                total -= frequency * value
                sum_squares -= frequency * value * value

    return clip
