"""Table writes are atomic, and replaying a change is idempotent."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support.compare import collect_sorted_rows
from topupwatch.storage import pruning, tables
from topupwatch.storage.files import Location
from topupwatch.storage.pruning import covering_ranges, build_slot_filter
from topupwatch.storage.tables import ChangeId, KeyedTable, MergeTable, Table

SCHEMA = "key string, value long"


@pytest.fixture
def frame(spark):
    def make_df(*rows):
        values = ", ".join(f"('{key}', {value}L)" for key, value in rows)
        return spark.sql(f"SELECT * FROM VALUES {values} AS (key, value)").coalesce(1)

    return make_df


@pytest.fixture
def table(spark, output_dir):
    return Table(spark, output_dir, SCHEMA)


def test_unwritten_table_is_empty(table):
    assert table.read().dtypes == [("key", "string"), ("value", "bigint")]
    assert table.read().isEmpty()


def test_append_is_idempotent_across_restarts(spark, table, frame):
    table.append(frame(("a", 1)), ChangeId("job", 0))
    reopened = Table(spark, table.path, SCHEMA)
    reopened.append(frame(("a", 1)), ChangeId("job", 0))
    reopened.append(frame(("b", 2)), ChangeId("other job", 0))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2)]


def test_readers_have_snapshot_isolation(table, frame):
    table.append(frame(("old", 1)))
    snapshot_df = table.read()
    table.replace(frame(("new", 2)))
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        [("old", 1)],
        [("new", 2)],
    )
    assert len(table.unused_folders()) == 1


def test_partial_write_failure_leaves_table_unchanged(spark, table, frame):
    table.append(frame(("old", 1)))
    failing_df = spark.range(8, numPartitions=8).selectExpr(
        "'new' AS key", "8 div (7 - id) AS value"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert collect_sorted_rows(table.read()) == [("old", 1)]


def test_failed_check_aborts_replace(table, frame):
    def fail_check(staged_df):
        raise ValueError(collect_sorted_rows(staged_df))

    with pytest.raises(ValueError, match="new"):
        table.replace(frame(("new", 2)), check=fail_check)
    assert table.version() == 0


def test_conflicting_commit_is_rejected(spark, table, frame):
    def write_concurrently(staged_df):
        Table(spark, table.path, SCHEMA).append(frame(("first", 1)))

    with pytest.raises(FileExistsError):
        table.replace(frame(("second", 2)), check=write_concurrently)
    assert collect_sorted_rows(table.read()) == [("first", 1)]


def test_replace_partitions_preserves_other_partition_files(spark, output_dir, frame):
    table = Table(spark, output_dir, SCHEMA, partition_by="key")
    table.replace(frame(("007", 1), ("b", 2)))
    untouched_files = {path for path in table.read().inputFiles() if "key=007" in path}
    table.replace_partitions(frame(("b", 3), ("c", 4)))
    assert collect_sorted_rows(table.read()) == [("007", 1), ("b", 3), ("c", 4)]
    assert untouched_files and untouched_files < set(table.read().inputFiles())


def test_compaction_preserves_sums_and_limits_file_count(
    spark, output_dir, frame, monkeypatch
):
    monkeypatch.setattr(tables, "PARTS_PER_TIER", 2)
    table = MergeTable(spark, output_dir, SCHEMA, {"value": F.sum})
    for batch_id in range(5):
        table.append(
            frame(("all", 1), (f"k{batch_id % 2}", batch_id)), ChangeId("job", batch_id)
        )
    assert collect_sorted_rows(table.read()) == [("all", 5), ("k0", 6), ("k1", 4)]
    assert len(table.read().inputFiles()) == 2


def test_upsert_updates_deletes_and_reinserts_keys(
    spark, output_dir, frame, monkeypatch
):
    monkeypatch.setattr(tables, "PARTS_PER_TIER", 2)
    table = KeyedTable(spark, output_dir, SCHEMA, ["key"])
    table.upsert(frame(("a", 1), ("b", 1), ("c", 1)), delete=frame(("a", 0)))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 1), ("c", 1)]
    table.upsert(frame(("a", 2)), delete=frame(("a", 0), ("b", 0), ("c", 0)))
    table.upsert(frame(("c", 3)))
    assert collect_sorted_rows(table.read()) == [("a", 2), ("c", 3)]


def test_change_ids_can_be_negative(table, frame):
    for batch_id in (-5, -5, -9, -2):
        table.append(frame(("a", batch_id)), ChangeId("job", batch_id))
    assert collect_sorted_rows(table.read()) == [("a", -5), ("a", -2)]


def test_control_file_is_never_overwritten(spark, output_dir):
    file = Location(spark, f"{output_dir}/note")
    file.create_text("第一")
    with pytest.raises(FileExistsError):
        file.create_text("second")
    assert file.read_text() == "第一"


@pytest.mark.parametrize(
    ("numbers", "most", "ranges"),
    [
        ([], 3, []),
        ([3, 1, 2], 3, [(1, 3)]),
        ([1, 2, 5, 90, 91], 2, [(1, 5), (90, 91)]),
        ([1, 2, 5, 90, 91], 9, [(1, 2), (5, 5), (90, 91)]),
    ],
)
def test_covering_ranges_exclude_widest_gaps(numbers, most, ranges):
    assert covering_ranges(numbers, most) == ranges


def test_slot_filter_prunes_rows_unless_batch_exceeds_slot_limit(spark, monkeypatch):
    batch_df = spark.sql("SELECT explode(array(-50, 10)) AS slot")
    intervals_df = spark.range(-60, 60).selectExpr("id AS first", "id + 2 AS last")
    filtered_df = intervals_df.filter(
        build_slot_filter(batch_df, "slot", "first", "last", reach=1)
    )
    assert [row[0] for row in collect_sorted_rows(filtered_df)] == [
        *range(-53, -48),
        *range(7, 12),
    ]
    monkeypatch.setattr(pruning, "_MOST_SLOTS", 1)
    assert (
        intervals_df.filter(
            build_slot_filter(batch_df, "slot", "first", "last")
        ).count()
        == 120
    )
