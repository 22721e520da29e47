"""CLI tests that run on the shared test SparkSession."""

import os
import signal
from pathlib import Path

import pytest

from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.stores import create_embedded_database
from tests.support.tables import at, make_log_line, records
from topupwatch import cli
from topupwatch.catalog import discover_queries
from topupwatch.settings import CATCH_UP
from topupwatch.sources.provinces import configured_provinces
from topupwatch.sources.replay import stored_log
from topupwatch.sources.streams import KafkaSource
from topupwatch.storage.tables import Table
from topupwatch.streaming.counters import DailySuccessCounter
from topupwatch.streaming.live import LiveMonitor


@pytest.fixture(autouse=True)
def own_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_list_describes_every_query(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_queries().keys()


def test_docs_mention_every_query():
    for doc_path in ("README.md", "docs/queries.md"):
        text = (Path(__file__).parent.parent / doc_path).read_text("utf-8")
        assert [name for name in discover_queries() if f"`{name}`" not in text] == []


def test_run_saves_result(spark, awkward_dir, output_dir):
    cli.main(["run", "kpi_hourly", "--data", awkward_dir, "--save", output_dir])
    assert_matches_sql(spark.read.parquet(output_dir), "kpi_hourly", awkward_dir)


def test_run_forwards_typed_parameters(spark, data_with, output_dir):
    data_dir = data_with(
        recharge_log=records(
            (at(hours=1), make_log_line()), (at(hours=2), make_log_line())
        )
    )
    path_args = ["--data", data_dir, "--save", output_dir]
    cli.main(
        [
            "run",
            "late_day_restatement",
            *path_args,
            "--set",
            "published_until=2024-02-24T02:00",
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(output_dir).select("total", "added_total")
    ) == [(2, 1)]


@pytest.mark.parametrize(("rate_cap", "sizes"), [("1", [(1,), (2,)]), ("0", [(3,)])])
def test_run_forwards_consumer_options(spark, data_with, output_dir, rate_cap, sizes):
    path_args = [
        "--data",
        data_with(recharge_log=records(*[make_log_line()] * 3)),
        "--save",
        output_dir,
    ]
    cli.main(["run", "rate_capped_batches", *path_args, "--rate-cap", rate_cap])
    assert (
        collect_sorted_rows(spark.read.parquet(output_dir).select("records")) == sizes
    )


def test_maintain_words_updates_jdbc_table(spark):
    url = create_embedded_database(
        spark, 'CREATE TABLE wordcount (words VARCHAR(64), "count" INT)'
    )
    cli.main(["maintain-words", "--url", url])
    assert collect_sorted_rows(spark.read.jdbc(url, "wordcount")) == [("php", 10)]


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("run kpi_hourly --data x --output-dir y", "no use for: output_dir"),
        ("run kpi_hourly --data x --group y --set top=1", "no use for: group, top"),
        ("serve archive --folder x --inbox y --deployment z", "no use for: deployment"),
    ],
)
def test_rejects_unsupported_options(arguments, complaint):
    with pytest.raises(SystemExit, match=complaint):
        cli.main(arguments.split())


def test_kafka_options_allow_equals_signs_and_commas(monkeypatch, output_dir):
    sources = []
    monkeypatch.setattr(
        cli, "serve_until_signalled", lambda job, source: sources.append(source)
    )
    # These are dummy credentials.
    options = {
        "kafka.sasl.jaas.config": 'Module required user="a" password="b=,c";',
        "x": "1",
    }
    kafka_args = (f"--kafka-option={name}={value}" for name, value in options.items())
    cli.main(
        ["serve", "monitor", f"--folder={output_dir}", "--brokers=b:9092", *kafka_args]
    )
    assert sources == [KafkaSource("b:9092", {}, options)]


def test_resets_offsets_to_timestamp(spark, data_with, output_dir):
    data_dir = data_with(
        recharge_log=records(*((at(hours=hour), make_log_line()) for hour in range(3)))
    )
    cli.main(
        [
            "reset-offsets",
            "--folder",
            output_dir,
            "--data",
            data_dir,
            "--to",
            "2024-02-24T01",
        ]
    )
    monitor = LiveMonitor(spark, output_dir, configured_provinces(spark))
    assert collect_sorted_rows(monitor.offsets()) == [("monitor", "topup_app", 0, 1)]


def test_serve_reads_options_from_file(spark, data_with, output_dir, tmp_path):
    inbox = Path(
        data_with(recharge_log=records(make_log_line())), "recharge_log.parquet"
    )
    options_file = tmp_path / "monitor.options"
    options_file.write_text(
        f"--folder={output_dir}\n--inbox={inbox}\n--group=audit\n--once\n"
    )
    cli.main(["serve", "monitor", f"@{options_file}"])
    monitor = LiveMonitor(spark, output_dir, configured_provinces(spark))
    assert collect_sorted_rows(monitor.offsets()) == [("audit", "topup_app", 0, 1)]
    assert monitor.counters().filter("field_name = '北京'").count() == 1


def test_serve_replays_archive(spark, data_with, output_dir, tmp_path):
    inbox = Path(
        data_with(recharge_log=records(make_log_line(), "broken", make_log_line())),
        "recharge_log.parquet",
    )
    archive_dir = tmp_path / "archive"
    cli.main(
        ["serve", "archive", f"--folder={archive_dir}", f"--inbox={inbox}", "--once"]
    )
    replay_args = [f"--folder={output_dir}", f"--archive={archive_dir}", "--once"]
    cli.main(["serve", "daily-success", *replay_args, "--key-prefix=ok:"])
    assert collect_sorted_rows(
        DailySuccessCounter(spark, output_dir).counters.read()
    ) == [("ok:20240224", 2)]


def test_unused_lists_only_replaced_data_dirs(spark, output_dir, capsys):
    table = Table(spark, f"{output_dir}/numbers", "id long")
    table.append(spark.range(1))
    (replaced_dir,) = Path(table.path, "data").iterdir()
    table.replace(spark.range(2))
    Path(output_dir, "not_a_table/data/precious").mkdir(parents=True)
    cli.main(["unused", "--folder", output_dir])
    assert capsys.readouterr().out.split() == [str(replaced_dir)]


def test_sigterm_stops_service_after_current_batch(spark, data_with, output_dir):
    class InterruptedCounter(DailySuccessCounter):
        def store(self, batch, change):
            os.kill(os.getpid(), signal.SIGTERM)
            super().store(batch, change)

    job = InterruptedCounter(spark, output_dir, CATCH_UP)
    cli.serve_until_signalled(
        job, stored_log(spark, data_with(recharge_log=records(make_log_line())))
    )
    assert not job.query.isActive
    assert collect_sorted_rows(job.counters.read()) == [("S-20240224", 1)]
