"""Test the output tables and idempotency of the batch jobs."""

import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import explode, expr, lit, raise_error

from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import query_rows, assert_matches_sql, collect_sorted_rows
from tests.support.tables import MISSING, append_table_file, at, make_log_line, records
from topupwatch.catalog import discover_queries
from topupwatch.functions.money import cast_decimals_to_double
from topupwatch.jobs import backfill, counter_store, word_table
from topupwatch.jobs.batch_ledger import BatchLedger
from topupwatch.jobs.orders import OrderTable
from topupwatch.jobs.progress import offset_resume_positions, offset_upsert
from topupwatch.jobs.recovery import quarantine_recovery
from topupwatch.jobs.restatement import DailyProvinceTable
from topupwatch.operators import counters
from topupwatch.operators.kpis import facts_as_sums
from topupwatch.settings import Subscription
from topupwatch.sources.tables import SCHEMAS, read_facts, read_table
from topupwatch.storage.schemas import FACT_SCHEMA, QUARANTINE_SCHEMA
from topupwatch.storage.tables import ChangeId, Table

KPI_TABLES = {
    "detail": "recharge_backfill",
    "daily": "kpi_daily_overview",
    "hourly": "kpi_hourly",
    "province": "kpi_province_success",
    "minute": "kpi_minute",
    "quarantine": "quarantine_stream",
}


def test_backfill_is_not_published_when_reconciliation_fails(
    spark, data_with, output_dir, monkeypatch
):
    original_bad_records = backfill.bad_records
    monkeypatch.setattr(
        backfill, "bad_records", lambda df: original_bad_records(df).limit(0)
    )
    data_dir = data_with(recharge_log=records(make_log_line(), "broken"))
    with pytest.raises(backfill.RecordReconciliationError):
        backfill.recharge_backfill(spark, data_dir, output_dir)
    assert Table(spark, f"{output_dir}/detail", backfill.DETAIL_SCHEMA).version() == 0
    assert Table(spark, f"{output_dir}/quarantine", QUARANTINE_SCHEMA).version() == 0


def test_quarantine_recovery_does_not_duplicate_records(spark, data_with, output_dir):
    log = records(
        make_log_line(suffix="a", provinceCode=MISSING),
        make_log_line(suffix="a", provinceCode="300", serviceName="payNotifyReq"),
        make_log_line(suffix="b", provinceCode=MISSING),
        make_log_line(suffix="b", provinceCode="300", serviceName="payNotifyReq"),
        make_log_line(suffix="b", provinceCode="400", serviceName=MISSING),
    )
    data_dir = data_with(recharge_log=log)
    facts_table = Table(spark, f"{output_dir}/facts", FACT_SCHEMA)
    quarantine_table = Table(spark, f"{output_dir}/quarantine", QUARANTINE_SCHEMA)
    for _ in range(2):
        assert quarantine_recovery(spark, data_dir, output_dir).count() == 2
    assert collect_sorted_rows(
        facts_table.read().select("record_offset", "province_code")
    ) == [(0, "300")]
    assert collect_sorted_rows(quarantine_table.read().select("record_offset")) == [
        (2,),
        (4,),
    ]

    new_records = records(
        make_log_line(suffix="c", provinceCode=MISSING),
        make_log_line(suffix="c", provinceCode="500", serviceName="payNotifyReq"),
        make_log_line(suffix="a", provinceCode="600", serviceName="payNotifyReq"),
        first_offset=5,
    )
    append_table_file(data_dir, "recharge_log", new_records)
    result_df = quarantine_recovery(spark, data_dir, output_dir)
    assert_matches_sql(result_df, "quarantine_recovery", data_dir)
    assert collect_sorted_rows(
        facts_table.read().select("record_offset", "province_code")
    ) == [(5, "500")]
    assert collect_sorted_rows(quarantine_table.read().select("record_offset")) == [
        (0,),
        (2,),
        (4,),
    ]


def test_restatement_is_idempotent_and_rewrites_only_affected_partitions(
    spark, data_with, output_dir
):
    log = records(
        make_log_line(at()),
        make_log_line(at(days=1)),
        make_log_line(at(days=1)),
        make_log_line(at(days=2)),
    )
    sums_df = facts_as_sums(read_facts(spark, data_with(recharge_log=log)))
    daily_table = DailyProvinceTable(spark, output_dir)
    daily_table.merge(
        sums_df.filter("record_offset < 2"), ChangeId("log", 0), late=False
    )
    first_day_files = {
        path for path in daily_table.read().inputFiles() if "20240224" in path
    }
    for _ in range(2):
        daily_table.merge(
            sums_df.filter("record_offset >= 2"), ChangeId("log", 1), late=True
        )
    assert collect_sorted_rows(
        daily_table.read().select("day", "total", "added_total", "change_kind")
    ) == [
        ("20240224", 1, 0, "unchanged"),
        ("20240225", 2, 1, "updated"),
        ("20240226", 1, 1, "inserted"),
    ]
    assert first_day_files and first_day_files < set(daily_table.read().inputFiles())


def test_order_upsert_handles_out_of_order_and_duplicate_batches(
    spark, awkward_dir, output_dir
):
    facts_df = read_facts(spark, awkward_dir)
    orders_table = OrderTable(spark, output_dir)
    is_recent = expr("arrived_at >= timestamp'2024-02-25 01:00:00Z'")
    for name, predicate in [("b", is_recent), ("a", ~is_recent), ("b", is_recent)]:
        orders_table.load(facts_df.filter(predicate), ChangeId(name))
    assert_matches_sql(
        cast_decimals_to_double(orders_table.read()), "order_state_upsert", awkward_dir
    )


def test_ledger_overwrites_existing_batch(spark, data_with, output_dir):
    facts_df = read_facts(
        spark,
        data_with(recharge_log=records(make_log_line(at()), make_log_line(at(days=1)))),
    )
    ledger = BatchLedger(spark, output_dir)
    ledger.store(facts_df.withColumn("batch_no", explode(lit([0, 1]))))
    ledger.store(facts_df.filter("day = '20240225'").withColumn("batch_no", lit(0)))
    assert collect_sorted_rows(
        ledger.read().select("batch_no", "day", "total_after")
    ) == [
        (0, "20240225", 1),
        (1, "20240224", 1),
        (1, "20240225", 2),
    ]


def test_counter_merge_is_idempotent(spark, awkward_dir, output_dir):
    counter_store.counter_store_merge(spark, awkward_dir, output_dir)
    rerun_df = counter_store.counter_store_merge(spark, awkward_dir, output_dir)
    assert_matches_sql(rerun_df, "counter_store_merge", awkward_dir)


@pytest.fixture
def run_as_table_grows(spark, data_with, output_dir):
    """Return a helper that runs a job on a filtered edge-case table, then on the full table."""

    def run(name, table, in_first_batch):
        tables = generate_edge_case_tables()
        data_dir = data_with(
            **{**tables, table: list(filter(in_first_batch, tables[table]))}
        )
        discover_queries()[name](spark, data_dir, output_dir)
        append_table_file(
            data_dir, table, [row for row in tables[table] if not in_first_batch(row)]
        )
        return discover_queries()[name](spark, data_dir, output_dir)

    return run


@pytest.mark.parametrize(
    ("name", "table", "come_first"),
    [
        ("order_state_upsert", "recharge_log", lambda record: record.record_offset % 2),
        (
            "counter_store_merge",
            "counter_writes",
            lambda write: write[2] < at(hours=150),
        ),
        (
            "late_day_restatement",
            "recharge_log",
            lambda record: record.record_offset % 2,
        ),
        (
            "late_day_restatement",
            "recharge_log",
            lambda record: record.arrived_at > at(days=5),
        ),
        (
            "quarantine_recovery",
            "recharge_log",
            lambda record: record.record_offset % 2,
        ),
        ("wordcount_apply_changes", "wordcount_changes", lambda change: change[1] % 2),
    ],
    ids=[
        "orders",
        "counters",
        "equal times",
        "earlier times",
        "orphans",
        "lower change ids",
    ],
)
def test_rerun_processes_only_new_rows(
    run_as_table_grows, awkward_dir, name, table, come_first
):
    assert_matches_sql(run_as_table_grows(name, table, come_first), name, awkward_dir)


@pytest.mark.parametrize(
    "name", ["late_day_restatement", "quarantine_recovery", "wordcount_apply_changes"]
)
def test_rerun_without_new_input_creates_no_table_versions(
    spark, awkward_dir, output_dir, name
):
    discover_queries()[name](spark, awkward_dir, output_dir)
    versions = set(Path(output_dir).glob("*/versions/*"))
    assert_matches_sql(
        discover_queries()[name](spark, awkward_dir, output_dir), name, awkward_dir
    )
    assert set(Path(output_dir).glob("*/versions/*")) == versions


def test_late_transactions_are_applied_in_change_order(spark, data_with, output_dir):
    initial_changes = [(5, 1, "delete", "a", None), (6, 2, "insert", "b", "2")]
    data_dir = data_with(wordcount=[("b", 1)], wordcount_changes=initial_changes)
    word_table.wordcount_apply_changes(spark, data_dir, output_dir)
    late_changes = [
        (1, 3, "insert", "a", "1"),
        (2, 4, "delete", "b", None),
        (3, 5, "insert", "c", "3"),
    ]
    append_table_file(data_dir, "wordcount_changes", late_changes)
    result_df = word_table.wordcount_apply_changes(spark, data_dir, output_dir)
    assert collect_sorted_rows(result_df) == [("b", 2), ("c", 3)]

    append_table_file(data_dir, "wordcount_changes", [(7, 2, "insert", "d", "4")])
    with pytest.raises(word_table.SplitTransactionError, match="transaction 2"):
        word_table.wordcount_apply_changes(spark, data_dir, output_dir)


def test_rerun_applies_only_new_transactions(spark, data_with, output_dir):
    data_dir = data_with(
        wordcount_changes=[(2, 1, "insert", "a", "1"), (3, 2, "insert", "b", "x")]
    )
    word_table.wordcount_apply_changes(spark, data_dir, output_dir)
    new_changes = [
        (1, 3, "insert", "c", "3"),
        (4, 3, "insert", "d", "4"),
        (5, 4, "drop", "a", None),
    ]
    append_table_file(data_dir, "wordcount_changes", new_changes)
    result_df = word_table.wordcount_apply_changes(spark, data_dir, output_dir)
    rejects_table = Table(spark, f"{output_dir}/rejects", SCHEMAS["wordcount_changes"])
    assert collect_sorted_rows(result_df) == [("a", 1), ("c", 3), ("d", 4)]
    assert collect_sorted_rows(rejects_table.read().select("change_id")) == [(3,), (5,)]


def test_interrupted_merge_recovers_without_data_loss(
    spark, awkward_dir, output_dir, monkeypatch
):
    original_merge = counters.merge_into_store
    with monkeypatch.context() as patch:
        failing_columns = {"amount": raise_error("interrupted")}
        patch.setattr(
            counters,
            "merge_into_store",
            lambda *args: original_merge(*args).withColumns(failing_columns),
        )
        with pytest.raises(PySparkException, match="interrupted"):
            counter_store.counter_store_merge(spark, awkward_dir, output_dir)
    assert not counter_store.CounterStore(spark, output_dir).applied.read().isEmpty()
    merged_df = counter_store.counter_store_merge(spark, awkward_dir, output_dir)
    assert_matches_sql(merged_df, "counter_store_merge", awkward_dir)


def test_failed_compaction_preserves_existing_ledger(
    spark, awkward_dir, output_dir, monkeypatch
):
    writes_df = read_table(spark, awkward_dir, "counter_writes")
    ledger = Table(spark, output_dir, counters.LEDGER_SCHEMA, partition_by="write_day")
    counter_store.compact_ledger(writes_df, ledger)
    original_daily_ledger = counters.daily_ledger
    monkeypatch.setattr(
        counters, "daily_ledger", lambda df: original_daily_ledger(df.limit(50))
    )
    with pytest.raises(counter_store.LedgerMismatchError):
        counter_store.compact_ledger(writes_df, ledger)
    assert_matches_sql(
        cast_decimals_to_double(ledger.read()), "counter_ledger_compaction", awkward_dir
    )


def test_offset_upsert_is_idempotent(spark, awkward_dir, output_dir):
    first_run_rows = collect_sorted_rows(
        offset_upsert(spark, awkward_dir, output_dir).drop("change_kind")
    )
    assert (
        collect_sorted_rows(
            offset_upsert(spark, awkward_dir, output_dir).drop("change_kind")
        )
        == first_run_rows
    )


def test_start_offsets_are_written_as_json(spark, data_with, output_dir):
    data_dir = data_with(
        recharge_log=records(make_log_line(), make_log_line())
        + records(make_log_line(), partition=1),
        streaming_offset=[("topup_app", 0, 1, "audit"), ("topup_app", 1, 9, "monitor")],
    )
    offset_resume_positions(
        spark, data_dir, output_dir, Subscription("x, topup_app", "audit")
    )
    start_offsets = json.loads(Path(output_dir, "start_offsets-1.json").read_text())
    assert start_offsets == {"topup_app": {"0": 1, "1": -2}}


def test_invalid_transactions_are_rejected_atomically_and_only_once(
    spark, data_with, output_dir
):
    changes = [
        (1, 7, "insert", "kept", "+5"),
        (2, 8, "delete", "old", None),
        (3, 9, "delete", "kept", None),
        (4, 8, "insert", "new", "1.5"),
        (5, 7, "insert", None, None),
    ]
    data_dir = data_with(wordcount=[("old", 1), ("kept", 1)], wordcount_changes=changes)
    word_table.wordcount_apply_changes(spark, data_dir, output_dir)
    result_df = word_table.wordcount_apply_changes(spark, data_dir, output_dir)
    rejects_table = Table(spark, f"{output_dir}/rejects", SCHEMAS["wordcount_changes"])
    assert collect_sorted_rows(result_df) == [("kept", 5), ("old", 1), (None, None)]
    assert collect_sorted_rows(rejects_table.read()) == query_rows(
        data_dir, "FROM wordcount_changes WHERE txn_id = 8"
    )


def test_invalid_count_aborts_entire_append(spark, output_dir):
    table = Table(spark, output_dir, SCHEMAS["wordcount"])
    with pytest.raises(ValueError):
        word_table.append_words(table, [("good", "1"), ("bad", "ten")])
    assert table.read().isEmpty()
