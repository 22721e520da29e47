"""Ingestion streams that preserve records as received: fact/quarantine routing and raw archiving."""

from __future__ import annotations

from typing import override

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import DataStreamWriter

from topupwatch.functions.times import format_utc_day
from topupwatch.operators.records import PARTITION_KEY, bad_records, validate_records
from topupwatch.session import cached, new_work_folder, clone_session_with_conf
from topupwatch.settings import CATCH_UP, Subscription
from topupwatch.sources.replay import stored_log, table_file_source
from topupwatch.sources.streams import FileSource, Source
from topupwatch.sources.tables import SCHEMAS
from topupwatch.storage.schemas import FACT_SCHEMA, QUARANTINE_SCHEMA
from topupwatch.storage.tables import ChangeId, Table
from topupwatch.streaming.job import Stream, StreamJob

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


class QuarantineSplitter(StreamJob):
    """Writes facts to one table and quarantines invalid records, unmodified and with a reason.

    ``codes`` stores each order's province code from any log record, for notification recovery.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        subscription: Subscription = Subscription(),
    ) -> None:
        super().__init__(spark, folder, subscription)
        self.quarantine = Table(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)
        self.facts = Table(spark, f"{folder}/facts", FACT_SCHEMA)
        self.codes = Table(
            spark, f"{folder}/codes", "request_id string, province_code string"
        )

    @override
    def prepare(self, stream: DataFrame) -> DataFrame:
        # Non-fact records are also cached for their province codes, with fact-only columns nulled.
        fact_cols = (
            name
            for name in self.facts.schema.names
            if name not in self.codes.schema.names
        )
        fact_exprs = (
            f"if(status = 'OK', {name}, NULL) AS {name}" for name in fact_cols
        )
        return validate_records(stream).selectExpr(
            *self.codes.schema.names, *fact_exprs, "bad"
        )

    @override
    def store(self, batch: DataFrame, change_id: ChangeId) -> None:
        with cached(batch):
            self.quarantine.append(bad_records(batch), change_id)
            self.facts.append(batch.filter("day IS NOT NULL"), change_id)
            self.codes.append(batch.dropna(subset=self.codes.schema.names), change_id)


class LogArchive(Stream):
    """A lossless JSON Lines archive of the log, partitioned by arrival day and topic.

    Spark's file sink logs the files of each committed batch and readers see only those, so a
    retried batch creates no duplicates. Use ``source`` to replay the archive into any other job.

    Each task keeps one writer open per output partition, avoiding Spark's default of buffering and
    sorting all rows by partition. A task sorts its remaining rows only once it reaches
    ``OPEN_FILES`` partitions. Open Parquet writers are expensive, so this setting is isolated in a
    dedicated session.
    """

    # The default format would truncate timestamps to milliseconds.
    JSON_OPTIONS = {
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timeZone": "UTC",
    }
    COMPRESSION = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
    OPEN_FILES = 100

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        subscription: Subscription = Subscription(),
    ) -> None:
        super().__init__(spark, folder, subscription)
        schema = f"{SCHEMAS['recharge_log']}, arrival_day string, topic string"
        self.source = FileSource(f"{folder}/lines", schema, "json", self.JSON_OPTIONS)

    @override
    def writer(self, source: Source) -> DataStreamWriter:
        # Partition paths can't represent every string, so each record also retains topic_name.
        partition_cols = {
            "arrival_day": format_utc_day("arrived_at"),
            "topic": col("topic_name"),
        }
        spark = clone_session_with_conf(
            self.spark, _OPEN_FILES_SETTING, str(self.OPEN_FILES)
        )
        return (
            source.stream(spark, self.subscription, None)
            .withColumns(partition_cols)
            .writeStream.format("json")
            .partitionBy(*partition_cols)
            .options(path=self.source.path, **self.JSON_OPTIONS, **self.COMPRESSION)
        )

    def manifest(self) -> DataFrame:
        """Read the archive and return counts, offsets and bytes per arrival day and partition."""
        return (
            self.source.read(self.spark)
            .groupBy("arrival_day", *PARTITION_KEY)
            .agg(
                expr("count(*) AS records"),
                expr("min(record_offset) AS first_offset"),
                expr("max(record_offset) AS last_offset"),
                expr("count_if(payload IS NULL) AS null_payloads"),
                expr("coalesce(sum(octet_length(payload)), 0) AS payload_bytes"),
            )
        )


def quarantine_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the stored log into fact and quarantine tables, and return the quarantined records."""
    job = QuarantineSplitter(
        spark, output_dir or new_work_folder(spark, "quarantine"), CATCH_UP
    )
    return job.run(stored_log(spark, data_dir)).quarantine.read()


def log_archive_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the stored log into a JSON Lines archive, and return the archive's manifest."""
    archive = LogArchive(
        spark, output_dir or new_work_folder(spark, "archive"), CATCH_UP
    )
    return archive.run(table_file_source(spark, data_dir, "recharge_log")).manifest()
