"""Test that streaming results do not depend on batch boundaries or order, restarts or crashes."""

import random
from collections import Counter
from functools import partial

import pytest

from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import query_rows, assert_matches_sql, collect_sorted_rows
from tests.support.parallel import get_selected_cases, started
from tests.support.tables import (
    append_table_file,
    at,
    make_log_line,
    records,
    write_tables,
)
from topupwatch.catalog import discover_queries
from topupwatch.operators.records import POSITION_KEY
from topupwatch.session import setting
from topupwatch.settings import CATCH_UP
from topupwatch.sources.replay import stored_log
from topupwatch.sources.tables import read_table
from topupwatch.storage.tables import Table
from topupwatch.streaming.intake import (
    LogArchive,
    QuarantineSplitter,
    log_archive_stream,
)
from topupwatch.streaming.sessions import stream_account_sessions
from topupwatch.streaming.silence import stream_province_silence
from topupwatch.streaming.windows import OnTimeMinutes

STREAMING_QUERIES = [
    "counter_accumulate_stream",
    "counter_publish_stream",
    "daily_success_stream",
    "late_day_restatement",
    "quarantine_recovery",
    "quarantine_stream",
    "recharge_monitor_stream",
    "stream_account_sessions",
    "stream_dedup_notifications",
    "stream_failure_streaks",
    "stream_minute_on_time",
    "stream_province_silence",
    "stream_request_timeouts",
    "stream_sliding_success",
]


class SimulatedCrash(Exception):
    pass


def split_into_three_batches(rows, timestamp_index):
    """Split rows into three batches: most early rows first, then about half the later rows each.

    The remaining early rows go in the last batch to simulate late-arriving data.
    """
    rng = random.Random(3)
    batches = [], [], []
    for row in rows:
        is_early = row[timestamp_index] < at(days=4)
        batches[rng.choices(range(3), [9, 0, 1] if is_early else [0, 1, 1])[0]].append(
            row
        )
    return batches


def run_through_crashes(spark, name, folder, crashing):
    """Restart the query for each batch, injecting a crash after every table write in the second."""
    query = discover_queries()[name]
    output_dir = str(folder / "output")
    tables = generate_edge_case_tables()
    table_name, timestamp_index = (
        ("counter_writes", 2) if "accumulate" in name else ("recharge_log", 3)
    )
    first_batch, second_batch, third_batch = split_into_three_batches(
        tables[table_name], timestamp_index
    )
    data_dir = write_tables(folder / "data", **{**tables, table_name: first_batch})
    query(spark, data_dir, output_dir)

    append_table_file(data_dir, table_name, second_batch)
    crashing.add(output_dir)
    crash_count = 0
    while output_dir in crashing:
        try:
            query(spark, data_dir, output_dir)
            crashing.remove(output_dir)
        except SimulatedCrash:
            crash_count += 1

    append_table_file(data_dir, table_name, third_batch)
    return query(spark, data_dir, output_dir).toArrow(), crash_count


@pytest.fixture(scope="module")
def crash_runs(request, spark, tmp_path_factory):
    crashing, original_publish = set(), Table._publish

    def publish_then_crash(table, *version):
        original_publish(table, *version)
        if table.path.rpartition("/")[0] in crashing:
            raise SimulatedCrash(table.path)

    cases = get_selected_cases(
        request, test_result_survives_disorder_restarts_and_crashes
    )
    tasks = {
        name: partial(
            run_through_crashes, spark, name, tmp_path_factory.mktemp(name), crashing
        )
        for name in (case["name"] for case in cases)
    }
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_publish", publish_then_crash)
        with started(tasks) as futures:
            yield futures


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_result_survives_disorder_restarts_and_crashes(crash_runs, awkward_dir, name):
    result, crash_count = crash_runs[name].result()
    assert crash_count > 0
    assert_matches_sql(result, name, awkward_dir)


def test_archive_matches_source_log_after_batch_replay(spark, tmp_path, output_dir):
    first_batch, second_batch, third_batch = split_into_three_batches(
        generate_edge_case_tables()["recharge_log"], 3
    )
    data_dir = write_tables(tmp_path / "data", recharge_log=first_batch)
    log_archive_stream(spark, data_dir, output_dir)
    # Delete the checkpoint commit marker so that Spark replays the batch.
    for marker in (tmp_path / "output/checkpoints/main/commits").glob("*0*"):
        marker.unlink()
    append_table_file(data_dir, "recharge_log", second_batch + third_batch)

    manifest_df = log_archive_stream(spark, data_dir, output_dir)

    log_df = read_table(spark, data_dir, "recharge_log")
    archived_df = (
        LogArchive(spark, output_dir).source.read(spark).select(*log_df.columns)
    )
    assert collect_sorted_rows(archived_df) == collect_sorted_rows(log_df)
    assert_matches_sql(manifest_df, "log_archive_stream", data_dir)
    assert (tmp_path / "output/lines/arrival_day=20240224/topic=topup_app").is_dir()


def get_stage_execution_memory(spark, query):
    """Return each stage's peak execution (sort and aggregation) memory in bytes for a finished stream."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId))
    stage_ids = (stage_id for job in jobs for stage_id in job.stageIds)
    return [
        context.statusStore().lastStageAttempt(stage_id).peakExecutionMemory()
        for stage_id in stage_ids
    ]


def test_archive_uses_no_execution_memory(spark, data_with, output_dir):
    data_dir = data_with(
        recharge_log=records(*((at(days=n % 30), make_log_line()) for n in range(300)))
    )
    original_conf = spark.conf.getAll

    archive = LogArchive(spark, output_dir, CATCH_UP).run(stored_log(spark, data_dir))

    assert get_stage_execution_memory(spark, archive.query) == [0]
    assert spark.conf.getAll == original_conf
    assert_matches_sql(archive.manifest(), "log_archive_stream", data_dir)


def test_archive_handles_more_partitions_than_open_file_limit(
    spark, data_with, output_dir
):
    days = [*range(LogArchive.OPEN_FILES + 10)] * 2
    data_dir = data_with(
        recharge_log=records(*((at(days=day), make_log_line()) for day in days))
    )

    archive = LogArchive(spark, output_dir, CATCH_UP).run(stored_log(spark, data_dir))

    log_df = read_table(spark, data_dir, "recharge_log")
    assert collect_sorted_rows(
        archive.source.read(spark).select(*log_df.columns)
    ) == collect_sorted_rows(log_df)


def test_archive_respects_session_config(spark, data_with, tmp_path, output_dir):
    data_dir = data_with(recharge_log=records(*[make_log_line()] * 6))
    with setting(spark, "spark.sql.files.maxRecordsPerFile", "2"):
        log_archive_stream(spark, data_dir, output_dir)
    assert len(list(tmp_path.glob("output/lines/*/*/*.json.gz"))) == 3


def test_quarantine_splitter_writes_facts_table(spark, awkward_dir, output_dir):
    job = QuarantineSplitter(spark, output_dir, CATCH_UP).run(
        stored_log(spark, awkward_dir)
    )
    columns = ", ".join(job.facts.schema.names)
    assert collect_sorted_rows(job.facts.read()) == query_rows(
        awkward_dir, f"SELECT {columns} FROM facts"
    )


def test_late_facts_are_routed_to_side_table(spark, data_with, output_dir):
    on_time = at(minutes=11, microseconds=-1)
    late = at(minutes=11)
    data_dir = data_with(
        recharge_log=records(
            (on_time, make_log_line()), (late, make_log_line(chargefee="3"))
        )
    )
    job = OnTimeMinutes(spark, output_dir, CATCH_UP).run(stored_log(spark, data_dir))
    assert collect_sorted_rows(job.late_facts.read().select(*POSITION_KEY)) == [
        ("topup_app", 0, 1)
    ]
    assert collect_sorted_rows(job.minutes.read()) == [
        ("20240224", "00", "00", 1, 10, 1, 3)
    ]


def test_late_order_merges_two_stored_sessions(spark, data_with, output_dir):
    data_dir = data_with(
        recharge_log=records(
            make_log_line(at()),
            make_log_line(at(minutes=60)),
            make_log_line(at(hours=9)),
        )
    )
    assert stream_account_sessions(spark, data_dir, output_dir).count() == 3

    append_table_file(
        data_dir, "recharge_log", records(make_log_line(at(minutes=30)), first_offset=3)
    )

    assert collect_sorted_rows(
        stream_account_sessions(spark, data_dir, output_dir)
    ) == [
        ("acct", at(), at(minutes=60), 3, 3, 30.0),
        ("acct", at(hours=9), at(hours=9), 1, 1, 10.0),
    ]


def test_silence_interval_stays_open_until_traffic_resumes(
    spark, data_with, output_dir
):
    log_records = records(
        (at(), make_log_line()), (at(hours=3), make_log_line(serviceName="other"))
    )
    data_dir = data_with(recharge_log=log_records, province_codes=[("100", "North")])
    assert collect_sorted_rows(
        stream_province_silence(spark, data_dir, output_dir)
    ) == [("100", at(), None)]

    append_table_file(
        data_dir,
        "recharge_log",
        records((at(hours=4), make_log_line(at(hours=4))), first_offset=2),
    )

    closed_intervals_df = stream_province_silence(spark, data_dir, output_dir)
    assert collect_sorted_rows(closed_intervals_df) == [("100", at(), at(hours=4))]


def test_input_has_duplicate_payloads_across_batches():
    batches = split_into_three_batches(generate_edge_case_tables()["recharge_log"], 3)
    batches_per_payload = Counter(
        payload for rows in batches for payload in {row.payload for row in rows}
    )
    assert sum(count > 1 for count in batches_per_payload.values()) > 20
