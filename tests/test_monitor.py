"""Monitor tests for crash recovery, redeployment, malformed records, shutdown and live mode."""

import threading
import time
from contextlib import suppress
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr

from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.stores import (
    create_embedded_database,
    read_recorded_values,
    create_recording_store,
)
from tests.support.tables import append_table_file, at, make_log_line, records
from topupwatch.cli import OFFSET_COLUMNS
from topupwatch.operators.offsets import GROUP_PARTITION_KEY
from topupwatch.settings import CATCH_UP, Subscription
from topupwatch.sources.jdbc import JdbcTable
from topupwatch.sources.provinces import configured_provinces
from topupwatch.sources.replay import stored_log
from topupwatch.sources.tables import SCHEMAS, read_table
from topupwatch.storage.tables import Table
from topupwatch.streaming.counters import DailySuccessCounter
from topupwatch.streaming.drills import (
    CrashingMonitor,
    InjectedCrash,
    DrillFailedError,
    log_archive_replay,
    recharge_monitor_restart,
)
from topupwatch.streaming.feed import CounterFeed
from topupwatch.streaming.live import LiveMonitor, recharge_monitor_live
from topupwatch.streaming.monitor import RechargeMonitor, UnsafeStartError
from topupwatch.streaming.strict import MalformedBatchError, StrictMonitor


@pytest.fixture
def monitor(spark, output_dir):
    """Return a monitor factory. Each call simulates a new process on the same output directory."""

    def create_monitor(monitor_cls=RechargeMonitor, subscription=CATCH_UP, **kwargs):
        return monitor_cls(
            spark, output_dir, configured_provinces(spark), subscription, **kwargs
        )

    return create_monitor


def get_counter_amounts(job):
    return {
        f"{key} {field}": amount
        for key, field, amount, _ in collect_sorted_rows(job.counters())
    }


def get_saved_offsets(job):
    return collect_sorted_rows(job.offsets().select("partition_id", "next_offset"))


def test_single_batch_updates_all_four_counter_families(spark, data_with, monitor):
    log_records = records(
        make_log_line(at(hours=7, minutes=5), chargefee="2.5"),
        make_log_line(at(hours=8), bussinessRst="0001", provinceCode="999"),
    )
    job = monitor().run(stored_log(spark, data_with(recharge_log=log_records)))
    assert get_counter_amounts(job) == {
        "A-20240224 total": 2,
        "A-20240224 success": 1,
        "A-20240224 money": 2.5,
        "A-20240224 cost": 1500,
        "B-20240224 total07": 1,
        "B-20240224 success07": 1,
        "B-20240224 total08": 1,
        "B-20240224 success08": 0,
        "C-20240224 北京": 1,
        "C-20240224 999": 0,
        "D-20240224 C:0705": 1,
        "D-20240224 M:0705": 2.5,
        "D-20240224 C:0800": 0,
        "D-20240224 M:0800": 0,
    }
    assert get_saved_offsets(job) == [(0, 2)]


def test_new_deployment_is_rejected_until_pending_batch_completes(
    spark, data_with, monitor
):
    data_dir = data_with(recharge_log=records(make_log_line(), "broken"))
    source = stored_log(spark, data_dir)
    crashing_job = monitor(CrashingMonitor, deployment="old")
    crashing_job.crash_in = 0
    with pytest.raises(InjectedCrash):
        crashing_job.run(source)
    assert (
        get_counter_amounts(crashing_job) == {}
        and get_saved_offsets(crashing_job) == []
    )
    with pytest.raises(UnsafeStartError, match="finish"):
        monitor(deployment="new").run(source)

    monitor(deployment="old").run(source)
    append_table_file(
        data_dir, "recharge_log", records(make_log_line(), first_offset=2)
    )
    new_job = monitor(deployment="new").run(source)

    assert get_counter_amounts(new_job)["A-20240224 total"] == 2
    assert new_job.quarantine.read().count() == 1
    with pytest.raises(UnsafeStartError, match="succeeded"):
        monitor(deployment="old").run(source)


@pytest.mark.parametrize("size", [1, 5])
def test_crash_drill_injects_crash_when_records_share_arrival_time(
    spark, data_with, size, caplog
):
    data_dir = data_with(recharge_log=records(*[make_log_line()] * size))
    with caplog.at_level("INFO", "topupwatch"):
        overview_df = recharge_monitor_restart(spark, data_dir)
    assert (
        "restarting after the crash" in caplog.text
        and overview_df.first().total == size
    )


def test_crash_drill_fails_if_no_crash_occurs(spark, data_with):
    with pytest.raises(DrillFailedError, match="never crashed"):
        recharge_monitor_restart(
            spark, data_with(recharge_log=records(make_log_line())), crash_in=-1
        )


def test_resumes_from_imported_offsets_without_double_counting(
    spark, data_with, monitor
):
    def create_offsets_df(offset):
        rows = [("topup_app", 0, offset, "monitor"), ("topup_app", 0, 7, "other")]
        return spark.createDataFrame(rows, SCHEMAS["streaming_offset"])

    source = stored_log(
        spark,
        data_with(
            recharge_log=records(
                make_log_line(), "broken", make_log_line(), "", make_log_line()
            )
        ),
    )
    for offset, expected_total, expected_quarantined in [
        (99, None, 0),
        (2, 2, 1),
        (2, 2, 1),
        (0, 3, 2),
    ]:
        job = monitor()
        job.import_offsets(create_offsets_df(offset))
        assert (
            get_counter_amounts(job.run(source)).get("A-20240224 total")
            == expected_total
        )
        assert job.quarantine.read().count() == expected_quarantined
    assert collect_sorted_rows(job.offsets()) == [
        ("monitor", "topup_app", 0, 5),
        ("other", "topup_app", 0, 7),
    ]
    assert job.epoch == 3


def test_offset_reset_is_rejected_while_batch_is_pending(spark, data_with, monitor):
    source = stored_log(spark, data_with(recharge_log=records(make_log_line())))
    crashing_job = monitor(CrashingMonitor)
    crashing_job.crash_in = 0
    with pytest.raises(InjectedCrash):
        crashing_job.run(source)
    with pytest.raises(UnsafeStartError, match="finished"):
        monitor().reset_offsets(source.read(spark), at())


def test_replay_counts_exactly_once_despite_crashes_and_out_of_order_records(
    spark, data_with, output_dir, monkeypatch
):
    days = [1, 7, 4, 4, 8, 8]
    payloads = [
        make_log_line(),
        make_log_line(),
        make_log_line(),
        "broken",
        make_log_line(),
        "broken too",
    ]
    data_dir = data_with(
        recharge_log=records(*((at(days=d), p) for d, p in zip(days, payloads)))
    )
    original_publish = Table._publish

    def publish_then_crash(table, *args):
        original_publish(table, *args)
        raise InjectedCrash(table.path)

    monkeypatch.setattr(Table, "_publish", publish_then_crash)
    for _ in range(20):
        with suppress(InjectedCrash):
            overview_df = log_archive_replay(spark, data_dir, output_dir)
            break
    assert collect_sorted_rows(overview_df.select("total", "archived", "streamed")) == [
        (4, 2, 2)
    ]
    rebuilt_job = RechargeMonitor(
        spark, f"{output_dir}/monitor", configured_provinces(spark)
    )
    assert collect_sorted_rows(
        rebuilt_job.quarantine.read().select("record_offset")
    ) == [(3,), (5,)]


def test_feed_emits_only_updated_fields_and_evicts_expired_keys(
    spark, data_with, monitor
):
    arrival_times = [at(seconds=1), at(hours=48, seconds=1), at(hours=96, seconds=1.5)]
    log_records = records(
        (at(), make_log_line(at(days=-1))),
        *((arrived_at, make_log_line()) for arrived_at in arrival_times),
    )
    job = monitor(CounterFeed).run(
        stored_log(spark, data_with(recharge_log=log_records))
    )
    totals_df = job.feed.read().filter(
        "counter_key = 'A-20240224' AND field_name = 'total'"
    )
    assert collect_sorted_rows(totals_df.drop("counter_key", "field_name")) == [
        (at(), 1, 1, arrival_times[1], True),
        (at(hours=48), 1, 2, at(hours=96, seconds=1), False),
        (at(hours=96), 1, 1, at(hours=144, seconds=1.5), True),
    ]
    assert job.feed.read().count() == 36
    assert (
        collect_sorted_rows(job.values.read()) == collect_sorted_rows(job.counters())
        and job.counters().count() == 9
    )


def test_strict_monitor_defers_open_interval(spark, data_with, monitor):
    data_dir = data_with(recharge_log=records((at(seconds=1), make_log_line())))
    source = stored_log(spark, data_dir)
    assert get_counter_amounts(monitor(StrictMonitor).run(source)) == {}
    append_table_file(
        data_dir,
        "recharge_log",
        records((at(seconds=2), make_log_line()), first_offset=1),
    )
    monitor(StrictMonitor).run(source)
    append_table_file(
        data_dir, "recharge_log", records((at(seconds=3), "broken"), first_offset=2)
    )
    with pytest.raises(MalformedBatchError):
        monitor(StrictMonitor).run(source)
    assert get_counter_amounts(monitor())[
        "A-20240224 total"
    ] == 1 and get_saved_offsets(monitor()) == [(0, 1)]


def test_strict_monitor_does_not_skip_malformed_batch_on_restart(
    spark, data_with, monitor
):
    log_records = records(
        (at(seconds=1), make_log_line()),
        (at(seconds=2), make_log_line()),
        (at(seconds=3), make_log_line(chargefee="x")),
        (at(seconds=3), None),
        (at(seconds=4), "broken later"),
    )
    source = stored_log(spark, data_with(recharge_log=log_records))
    for _ in range(2):
        job = monitor(StrictMonitor)
        with pytest.raises(MalformedBatchError, match="BAD_FEE"):
            job.run(source)
    assert get_counter_amounts(job)["A-20240224 total"] == 1
    assert get_saved_offsets(job) == [(0, 1)]
    rejected_df = job.rejected.read().select("record_offset", "reason")
    assert collect_sorted_rows(rejected_df) == [(2, "BAD_FEE"), (3, "EMPTY")]


def test_stop_waits_for_in_flight_batch(spark, data_with, monitor):
    batch_started = threading.Event()

    class SlowMonitor(RechargeMonitor):
        def store_counters(self, detail, change):
            batch_started.set()
            time.sleep(1)
            super().store_counters(detail, change)

    data_dir = data_with(recharge_log=records(make_log_line()))
    append_table_file(data_dir, "recharge_log", records(make_log_line(), partition=1))
    append_table_file(
        data_dir, "recharge_log", records(*[make_log_line()] * 7, partition=2)
    )
    throttled_source = replace(stored_log(spark, data_dir), files_per_batch=1)
    job = monitor(SlowMonitor, replace(CATCH_UP, batch_interval=0.1)).start(
        throttled_source
    )
    assert batch_started.wait(120)
    job.stop()
    assert job.ledger.changes() == job.progress.changes() == {job.identity(): 0}

    assert (
        get_counter_amounts(monitor().run(stored_log(spark, data_dir)))[
            "A-20240224 total"
        ]
        == 9
    )


def test_live_monitor_publishes_counters_then_offsets(
    spark, data_with, monitor, tmp_path
):
    url = create_embedded_database(
        spark,
        'CREATE TABLE streaming_offset ("topicName" VARCHAR(64), "partitionId" INT, '
        '"offset" BIGINT, "groupId" VARCHAR(64))',
        "INSERT INTO streaming_offset VALUES ('topup_app', 0, 1, 'monitor'), ('x', 0, 9, 'other')",
    )
    offset_table = JdbcTable(spark, url, "streaming_offset", columns=OFFSET_COLUMNS)
    stores = {
        "counter_store": create_recording_store(tmp_path / "store"),
        "offset_database": offset_table,
    }
    data_dir = data_with(
        recharge_log=records(make_log_line(), make_log_line(chargefee="0.25"))
    )
    start_time = time.time()

    monitor(LiveMonitor, **stores).run(stored_log(spark, data_dir))
    append_table_file(
        data_dir, "recharge_log", records(make_log_line(chargefee="100"), partition=1)
    )
    monitor(LiveMonitor, **stores).run(stored_log(spark, data_dir))

    values = read_recorded_values(tmp_path / "store")
    assert (values["A-20240224 total"], values["A-20240224 money"]) == ("2", "100.25")
    assert values["A-20240224 cost"] == "3000"
    for family in "ABCD":
        assert (
            start_time
            < values[f"{family}-20240224 deadline"] / 1000 - 48 * 3600
            < time.time()
        )
    assert collect_sorted_rows(offset_table.read()) == [
        ("topup_app", 0, 2, "monitor"),
        ("topup_app", 1, 1, "monitor"),
        ("x", 0, 9, "other"),
    ]

    rewound_offsets_df = spark.createDataFrame(
        [("topup_app", 0, 0, "monitor")], SCHEMAS["streaming_offset"]
    )
    offset_table.upsert(rewound_offsets_df, GROUP_PARTITION_KEY)
    monitor(LiveMonitor, **stores).run(stored_log(spark, data_dir))
    assert read_recorded_values(tmp_path / "store")["A-20240224 total"] == "3"
    assert collect_sorted_rows(offset_table.read())[0] == ("topup_app", 0, 2, "monitor")


def test_live_batch_reads_and_publishes_only_affected_counters(
    spark, data_with, monitor, capsys
):
    published_counts = []
    store = SimpleNamespace(
        publish=lambda fields_df: (
            fields_df.explain(),
            published_counts.append(fields_df.count()),
        )
    )
    data_dir = data_with(
        recharge_log=records(*(make_log_line(at(minutes=n)) for n in range(100)))
    )
    job = monitor(
        LiveMonitor, replace(CATCH_UP, batch_interval=0.1), counter_store=store
    )
    job.start(stored_log(spark, data_dir)).query.processAllAvailable()
    job.stop()
    append_table_file(
        data_dir, "recharge_log", records(make_log_line(), first_offset=100)
    )
    job.run(stored_log(spark, data_dir))
    assert published_counts == [209, 209, 9]
    assert "PushedFilters: [In(counter_key" in capsys.readouterr().out


def test_expired_counters_are_evicted_from_live_ledger(spark, data_with, monitor):
    class BackdatedMonitor(LiveMonitor):
        def prepare(self, stream_df):
            backdated_time = expr("written_at - INTERVAL 72 HOURS")
            return super().prepare(stream_df).withColumn("written_at", backdated_time)

    data_dir = data_with(
        recharge_log=records(make_log_line(), make_log_line(at(days=1)))
    )
    assert (
        monitor(BackdatedMonitor).run(stored_log(spark, data_dir)).ledger.read().count()
        == 18
    )
    append_table_file(
        data_dir, "recharge_log", records(make_log_line(), first_offset=2)
    )
    job = monitor(LiveMonitor).run(stored_log(spark, data_dir))
    assert (
        job.ledger.read().count() == 9
        and get_counter_amounts(job)["A-20240224 total"] == 1
    )


def test_live_monitor_resumes_from_initial_counters(
    spark, data_with, monitor, tmp_path
):
    future_expiry = datetime.now(UTC).replace(tzinfo=None) + timedelta(hours=1)
    initial_counters = [
        ("A-20240224", "total", Decimal(40), future_expiry),
        ("A-20240224", "success", Decimal(30), None),
        ("B-20240224", "total00", Decimal(20), at()),
        ("C-20240224", "北京", Decimal(10), None),
        ("S-20240224", "", Decimal(5), None),
    ]
    data_dir = data_with(
        recharge_log=records(make_log_line()), counter_store=initial_counters
    )
    settings = {
        "opening_counters": read_table(spark, data_dir, "counter_store"),
        "counter_store": create_recording_store(tmp_path / "store"),
    }
    monitor(LiveMonitor, **settings).run(stored_log(spark, data_dir))
    restarted_job = monitor(LiveMonitor, **settings).run(stored_log(spark, data_dir))

    values = get_counter_amounts(restarted_job)
    assert [values.get(f"{key} {field}") for key, field, *_ in initial_counters] == [
        41,
        31,
        1,
        11,
        None,
    ]
    assert read_recorded_values(tmp_path / "store")["A-20240224 total"] == "41"


def test_wall_clock_ttl_retains_counters_for_historical_orders(spark, awkward_dir):
    new_group_subscription = Subscription(group="newcomer", rate_cap=None)
    counters_df = recharge_monitor_live(
        spark, awkward_dir, subscription=new_group_subscription
    )
    assert_matches_sql(counters_df, "kpi_serving_view", awkward_dir)


def test_daily_success_counts_are_published_without_ttl(
    spark, data_with, output_dir, tmp_path
):
    log_records = records(
        make_log_line(),
        make_log_line(chargefee="x"),
        make_log_line(at(days=1), bussinessRst="1"),
        "broken",
    )
    job = DailySuccessCounter(
        spark, output_dir, CATCH_UP, create_recording_store(tmp_path / "store")
    )
    job.run(stored_log(spark, data_with(recharge_log=log_records)))
    assert read_recorded_values(tmp_path / "store") == {
        "S-20240224": "2",
        "S-20240225": "0",
    }
    assert collect_sorted_rows(job.quarantine.read().select("payload")) == [("broken",)]
