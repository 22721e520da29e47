"""Compare operators for large, skewed groups with reference implementations on small inputs."""

import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate, batched, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from tests.support.compare import collect_sorted_rows
from tests.support.tables import to_arrow_table, at
from topupwatch.operators import components, durations, joins
from topupwatch.operators.batches import (
    batch_ranges,
    with_batch_numbers,
    with_backlog_size,
)
from topupwatch.operators.ordering import (
    integer_block,
    with_sequence_ids,
    with_previous_row,
    with_running_aggregates,
)
from topupwatch.operators.ranges import split_ranges_into_blocks, range_join
from topupwatch.session import materialize


def create_materialized_df(spark, rows, schema):
    return materialize(spark.createDataFrame(rows, schema), "input")


@pytest.fixture
def nothing_fits_a_broadcast(monkeypatch):
    for module in (joins, components):
        monkeypatch.setattr(module, "fits_broadcast", lambda df: False)
    monkeypatch.setattr(joins, "HOT_KEYS", 2)
    monkeypatch.setattr(joins, "LEAST_HOT_ROWS", 2)


@pytest.fixture(scope="module")
def series():
    """Return rows whose groups span many blocks, including a hot key and a null key."""
    rng = random.Random(1)
    positions = rng.sample(range(-60_000, 60_000), 600)
    return [
        (rng.choice(["hot", "hot", "a", None]), p, rng.randint(-9, 9))
        for p in positions
    ]


def group_by_key(rows):
    sorted_rows = sorted(rows, key=lambda row: (str(row[0]), row[1]))
    return [list(group) for _, group in groupby(sorted_rows, key=lambda row: row[0])]


def test_running_aggregates_accumulate_across_blocks(spark, series):
    df = create_materialized_df(spark, series, "key string, place long, value long")
    aggregations = {"total": (F.sum, "value"), "least": (F.min, "value")}
    result_df = with_running_aggregates(
        df, ["key"], integer_block("place"), ["place"], **aggregations
    )
    expected = []
    for group in group_by_key(series):
        _, positions, values = zip(*group)
        expected += zip(positions, accumulate(values), accumulate(values, min))
    assert collect_sorted_rows(result_df.select("place", "total", "least")) == sorted(
        expected
    )


def test_previous_row_is_found_across_blocks(spark, series):
    df = create_materialized_df(spark, series, "key string, place long, value long")
    result_df = with_previous_row(df, ["key"], "place", "value")
    expected = [
        (row[1], *previous_row[1:])
        for group in group_by_key(series)
        for row, previous_row in zip(group, [(None, None, None), *group])
    ]
    assert collect_sorted_rows(
        result_df.select("place", "previous.place", "previous.value")
    ) == sorted(expected)


def test_hot_key_with_tied_timestamps_is_split_into_ordered_blocks(spark):
    num_rows = 100_000
    skewed_df = spark.range(num_rows).selectExpr(
        "'hot' AS key", "0 AS time", f"id * 7919 % {num_rows} AS id"
    )
    sequenced_df = with_sequence_ids(skewed_df, "key", "time", "id")
    block_counts = collect_sorted_rows(
        sequenced_df.groupBy(integer_block("place")).count()
    )
    assert max(count for _, count in block_counts) < num_rows / 5
    grouped_by_delta = with_previous_row(sequenced_df, ["key"], "place", "id").groupBy(
        expr("id - previous.id")
    )
    assert collect_sorted_rows(grouped_by_delta.count()) == [
        (1, num_rows - 1),
        (None, 1),
    ]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_join_without_broadcast_matches_standard_join(
    spark, nothing_fits_a_broadcast, how
):
    keys = ["hot"] * 50 + [None] * 30 + ["unknown"] * 20 + ["a", "b", "b", "c"]
    df = create_materialized_df(
        spark, [(key, n) for n, key in enumerate(keys)], "key string, number long"
    )
    lookup_df = create_materialized_df(
        spark, [("hot", 1), ("b", 2), ("z", 3), (None, 4)], "key string, value long"
    )
    assert collect_sorted_rows(
        joins.lookup_join(df, lookup_df, ["key"], how)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


def test_broadcast_threshold_uses_bytes_not_row_count(spark):
    assert joins.fits_broadcast(spark.range(1000))
    assert not joins.fits_broadcast(
        spark.range(20).selectExpr("repeat('x', 1000000) AS text")
    )


def test_range_join_matches_offsets_to_containing_ranges(spark):
    rng = random.Random(2)
    offsets = sorted(
        {base + rng.randrange(400) for base in (0, 2**40) for _ in range(150)}
    )
    ranges = [sorted(rng.sample(offsets, 2)) for _ in range(40)]
    ranges += [(5, 5), (300, 100), (0, 2**62), (0, 2**62)]
    log_df = spark.createDataFrame(
        to_arrow_table("recharge_log", [("t", 0, o, at()) for o in offsets])
    )
    ranges_df = create_materialized_df(
        spark,
        [("t", 0, low, high, 1) for low, high in ranges],
        "topic_name string, partition_id long, from_offset long, until_offset long, times long",
    )
    joined_df = range_join(
        log_df, split_ranges_into_blocks(ranges_df, log_df, {"times": F.sum})
    )
    assert collect_sorted_rows(joined_df.groupBy("record_offset").sum("times")) == [
        (offset, sum(low <= offset < high for low, high in ranges))
        for offset in offsets
    ]


def test_range_join_bounds_partition_size_under_high_fanout(spark):
    num_offsets, num_groups = 200_000, 100
    partition_exprs = "'t' AS topic_name", "0L AS partition_id"
    log_df = materialize(
        spark.range(num_offsets).selectExpr(*partition_exprs, "id AS record_offset"),
        "input",
    )
    ranges_df = create_materialized_df(
        spark,
        [(group_id, "t", 0, 0, num_offsets, 1) for group_id in range(num_groups)],
        "group_id long, topic_name string, partition_id long, "
        "from_offset long, until_offset long, times long",
    )
    joined_df = range_join(
        log_df, split_ranges_into_blocks(ranges_df, log_df, {"times": F.sum})
    )
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(
            joined_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == num_offsets * num_groups
    assert max(partition_sizes) < 1_500_000


@pytest.mark.parametrize("size", [1, 7, None])
def test_batches_group_consecutive_records_across_offset_gaps(spark, size):
    rng = random.Random(3)
    offsets = {
        base + rng.randrange(200) for base in (-100, 2**20, 2**40) for _ in range(150)
    }
    offsets = sorted({*offsets, *range(640, 768)})
    log_df = spark.createDataFrame(
        to_arrow_table("recharge_log", [("t", 0, o, at()) for o in offsets])
    )
    expected_batches = list(enumerate(batched(offsets, size or len(offsets))))
    assert collect_sorted_rows(batch_ranges(log_df, size)) == [
        ("t", 0, batch_no, batch[0], batch[-1] + 1, len(batch))
        for batch_no, batch in expected_batches
    ]
    numbered_df = with_batch_numbers(
        log_df.filter("record_offset % 3 = 0"), log_df, size
    )
    assert collect_sorted_rows(numbered_df.select("record_offset", "batch_no")) == [
        (offset, batch_no)
        for batch_no, batch in expected_batches
        for offset in batch
        if offset % 3 == 0
    ]


def test_backlog_size_matches_queue_simulation(spark):
    rng = random.Random(11)
    slots = [
        base + rng.randrange(-40, 40) for base in (0, 2**14, 2**15) for _ in range(50)
    ]
    arrivals = {slot: rng.choice([1, 2, 3, 25]) for slot in sorted(slots)}
    rows = [("t", 0, slot, count) for slot, count in arrivals.items()]
    intervals_df = create_materialized_df(
        spark, rows, "topic_name string, partition_id long, slot long, records long"
    )
    backlog, expected = 0, []
    for slot in range(min(arrivals), max(arrivals) + 1):
        backlog = max(0, backlog - 3) + arrivals.get(slot, 0)
        if slot in arrivals:
            expected.append((slot, backlog))
    assert (
        collect_sorted_rows(
            with_backlog_size(intervals_df, 3).select("slot", "waiting")
        )
        == expected
    )


def flood_fill_components(edges):
    groups = []
    for edge in (set(edge) for edge in edges if edge[0] != edge[1]):
        overlapping_groups = [group for group in groups if group & edge]
        groups = [group for group in groups if not group & edge] + [
            edge.union(*overlapping_groups)
        ]
    return sorted((node, min(group)) for group in groups for node in group)


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    rng = random.Random(4)
    shuffled_nodes = rng.sample(range(1000, 1040), 40)
    edges = [(n, n + 1) for n in range(300)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(2999, n) for n in range(2000, 2200)] + [
        (4000, 4001),
        (4001, 4000),
        (5000, 5000),
    ]
    result_df = components.connected_components(
        create_materialized_df(spark, edges, "source long, target long")
    )
    assert collect_sorted_rows(result_df) == flood_fill_components(edges)


def test_connected_components_without_broadcast(spark, nothing_fits_a_broadcast):
    edges = [(1, 2), (2, 3), (3, 4), (4, 9), (9, 0), (20, 21)]
    result_df = components.connected_components(
        create_materialized_df(spark, edges, "source long, target long")
    )
    assert collect_sorted_rows(result_df) == flood_fill_components(edges)


def create_histogram_df(spark, groups):
    rows = [
        (key, *entry)
        for key, values in groups.items()
        for entry in Counter(values).items()
    ]
    return create_materialized_df(spark, rows, "key string, cost_ms long, values long")


def test_exact_percentiles_use_nearest_rank(spark):
    rng = random.Random(5)
    groups = {
        "one": [7],
        "equal": [3] * 200,
        "hundred": list(range(100)),
        "wide": [rng.randrange(-(10**6), 10**6) for _ in range(777)],
    }
    result_df = durations.exact_percentiles(
        create_histogram_df(spark, groups), ["key"], [50, 95, 99]
    )
    expected = []
    for key, values in groups.items():
        ranks = [1, *(-(-p * len(values) // 100) for p in (50, 95, 99)), len(values)]
        expected.append(
            (key, len(values), *(sorted(values)[rank - 1] for rank in ranks))
        )
    assert collect_sorted_rows(result_df) == sorted(expected)


def reference_sigma_clip(values):
    remaining = values
    while True:
        mean = Fraction(sum(remaining), len(remaining))
        variance = sum((value - mean) ** 2 for value in remaining) / len(remaining)
        inliers = [value for value in remaining if (value - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(remaining):
            mean_and_stddev = (
                pytest.approx(float(mean)),
                pytest.approx(float(variance) ** 0.5),
            )
            return len(remaining), len(values) - len(remaining), *mean_and_stddev
        remaining = inliers


@pytest.mark.parametrize("tail_values", [1000, 6])
def test_clip_outliers_matches_iterative_sigma_clipping(
    spark, monkeypatch, tail_values
):
    monkeypatch.setattr(durations, "TAIL_VALUES", tail_values)
    rng = random.Random(6)
    groups = {
        "single": [-5],
        "exactly_three_deviations": [0] * 9 + [10],
        "just_beyond": [0] * 10 + [10],
        "one_at_a_time": [0] * 50 + [1] * 50 + [10**power for power in range(1, 13)],
        "both_sides": [round(rng.gauss(0, 50)) for _ in range(300)]
        + [-900, -800, 700, 5000],
    }
    result_df = durations.clip_outliers(create_histogram_df(spark, groups), "key")
    assert collect_sorted_rows(result_df) == [
        (key, *reference_sigma_clip(groups[key])) for key in sorted(groups)
    ]
