"""Tests for settings, file and Kafka sources, province lookups and JDBC tables."""

import json
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError

from tests.support.compare import collect_sorted_rows
from tests.support.stores import create_embedded_database
from tests.support.tables import append_table_file, at, make_log_line, records
from topupwatch.jobs.word_table import maintain_words
from topupwatch.session import scratch_tables, get_shared_folder
from topupwatch.settings import CATCH_UP, Subscription
from topupwatch.sources import jdbc
from topupwatch.sources.jdbc import JdbcTable
from topupwatch.sources.provinces import configured_provinces, provinces_from_csv
from topupwatch.sources.replay import Inbox, stored_log
from topupwatch.sources.streams import KafkaSource
from topupwatch.streaming.job import StreamJob


class BatchSizeRecorder(StreamJob):
    """Streaming job that records the row count of each micro-batch."""

    sizes = ()

    def prepare(self, stream_df):
        return stream_df

    def store(self, batch_df, change):
        self.sizes += (batch_df.count(),)


def test_subscription_defaults_to_200_records_per_partition_per_batch():
    assert Subscription().records_per_batch == 200
    assert Subscription(rate_cap=None).records_per_batch is None
    assert Subscription(" a, b ,").topic_names == ["a", "b"]


@pytest.mark.parametrize(
    "settings", [{"batch_interval": 0}, {"rate_cap": 0}, {"topics": " , "}]
)
def test_subscription_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        Subscription(**settings)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///work/"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///work"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark, "trial") as store:
        assert store(spark.range(5)).count() == 5
        (scratch_dir,) = Path(get_shared_folder(spark)).glob("trial-*")
    assert not scratch_dir.exists()


def test_file_source_rejects_rate_cap_but_supports_files_per_batch(
    spark, tmp_path, output_dir
):
    for file_index in range(5):
        append_table_file(
            tmp_path,
            "recharge_log",
            records(*[make_log_line()] * 100, first_offset=100 * file_index),
        )
    source = replace(stored_log(spark, tmp_path), files_per_batch=2)
    with pytest.raises(ValueError, match="100 records per second"):
        BatchSizeRecorder(spark, output_dir).run(source)
    assert BatchSizeRecorder(spark, output_dir, CATCH_UP).run(source).sizes == (
        200,
        200,
        100,
    )


@pytest.mark.parametrize("files", [1, 7])
def test_inbox_splits_by_position_regardless_of_files_and_timestamps(
    spark, tmp_path, output_dir, files
):
    for partition_id in range(files):
        append_table_file(
            tmp_path,
            "recharge_log",
            records(*[make_log_line()] * 6, partition=partition_id),
        )
    inbox = Inbox.by_position(stored_log(spark, tmp_path).read(spark), parts=3)
    job = BatchSizeRecorder(spark, output_dir, CATCH_UP)
    for batch_no in range(3):
        job.run(inbox.deliver(batch_no))
    assert job.sizes == (2 * files,) * 3


def create_offsets_df(spark, values):
    return spark.sql(
        f"SELECT * FROM VALUES {values} AS (topic_name, partition_id, next_offset)"
    )


def test_kafka_partition_counts_are_optional_without_stored_offsets(spark):
    uncapped_subscription = Subscription("app,web", rate_cap=None)
    for offsets_df in (
        None,
        create_offsets_df(spark, "('retired', 0, 7), ('app', 0, NULL)"),
    ):
        options = KafkaSource("broker:9092").reader_options(
            uncapped_subscription, offsets_df
        )
        assert (options["subscribe"], options["startingOffsets"]) == (
            "app,web",
            "earliest",
        )


def test_kafka_rejects_stored_offset_for_unknown_partition(spark):
    offsets_df = create_offsets_df(spark, "('app', 9, 7)")
    with pytest.raises(ValueError, match="partition 9 of app"):
        KafkaSource("broker:9092", {"app": 2}).reader_options(
            Subscription("app"), offsets_df
        )


def test_kafka_starts_from_stored_offsets_and_falls_back_to_earliest(spark):
    offsets_df = create_offsets_df(spark, "('app', 1, 5000000000), ('retired', 0, 7)")
    source = KafkaSource("broker:9092", {"app": 2, "web": 1, "shop": 4})
    options = source.reader_options(Subscription("app,web"), offsets_df)
    assert json.loads(options.pop("startingOffsets")) == {
        "app": {"0": -2, "1": 5_000_000_000},
        "web": {"0": -2},
    }
    assert options == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "app,web",
        "groupIdPrefix": "monitor",
        "maxOffsetsPerTrigger": "600",
    }


def test_kafka_messages_are_converted_to_log_records(spark):
    messages_df = spark.sql(
        "SELECT binary('acct') AS key, binary('北') AS value, 'app' AS topic, 3 AS partition, "
        "9L AS offset, timestamp'2024-02-24 00:00:00Z' AS timestamp"
    )
    assert collect_sorted_rows(KafkaSource.as_log(messages_df)) == [
        ("app", 3, 9, at(), "acct", "北")
    ]


def test_province_names_load_from_defaults_or_csv(spark, tmp_path):
    assert configured_provinces(spark).select("province_code").distinct().count() == 31
    csv_path = tmp_path / "provinces.csv"
    csv_path.write_text('064,"South, Lower"\n64,北\n', encoding="utf-8")
    assert collect_sorted_rows(provinces_from_csv(spark, str(csv_path))) == [
        ("064", "South, Lower"),
        ("64", "北"),
    ]
    csv_path.write_text("1,a\n1,b\n")
    with pytest.raises(ValueError, match="more than once"):
        provinces_from_csv(spark, str(csv_path))


@pytest.fixture
def words(spark):
    url = create_embedded_database(
        spark,
        'CREATE TABLE wordcount (words VARCHAR(64), "count" INT CHECK ("count" >= 0))',
        "INSERT INTO wordcount VALUES ('hadoop', 1), ('spark', 50), (NULL, 99), ('none', NULL)",
    )
    return JdbcTable(
        spark, url, "wordcount", columns={"words": "WORDS", "word_count": "count"}
    )


@pytest.fixture(params=["directly", "staged"])
def either_way(request, monkeypatch):
    if request.param == "staged":
        monkeypatch.setattr(jdbc, "DIRECT_ROWS", 1)


def create_word_counts_df(spark, values):
    return spark.sql(
        f"SELECT * FROM VALUES {values} AS (words, word_count)"
    ).repartition(2)


def test_jdbc_read_supports_partitioning_and_filter_pushdown(words, capsys):
    df = words.read(split_by="word_count", splits=3)
    assert collect_sorted_rows(df) == [
        ("hadoop", 1),
        ("none", None),
        ("spark", 50),
        (None, 99),
    ]
    assert df.rdd.getNumPartitions() == 3
    words.read().filter("word_count = 50").explain()
    assert "*EqualTo(count,50)" in capsys.readouterr().out


def test_jdbc_appends_rows_and_deletes_by_column_value(spark, words, either_way):
    words.append(create_word_counts_df(spark, "('hadoop', '10'), ('php', '10')"))
    assert words.delete_equal("words", "hadoop") == 2
    assert collect_sorted_rows(words.read()) == [
        ("none", None),
        ("php", 10),
        ("spark", 50),
        (None, 99),
    ]


def test_maintain_words_supports_jdbc_table(words):
    maintain_words(words)
    assert collect_sorted_rows(words.read()) == [
        ("none", None),
        ("php", 10),
        ("spark", 50),
        (None, 99),
    ]


def test_jdbc_upsert_replaces_rows_with_matching_keys(spark, words, either_way):
    words.upsert(create_word_counts_df(spark, "('spark', NULL), ('new', 2)"), ["words"])
    assert collect_sorted_rows(words.read().filter("words IN ('spark', 'new')")) == [
        ("new", 2),
        ("spark", None),
    ]
    assert words.read().count() == 5


def test_jdbc_upsert_rolls_back_on_constraint_violation(spark, words, either_way):
    original_rows = collect_sorted_rows(words.read())
    with pytest.raises(Py4JJavaError):
        words.upsert(
            create_word_counts_df(spark, "('spark', 1), ('bad', -1)"), ["words"]
        )
    assert collect_sorted_rows(words.read()) == original_rows
