"""Streaming jobs that maintain non-expiring counters."""

from __future__ import annotations

from typing import override

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, when

from topupwatch.functions.money import cast_decimals_to_double
from topupwatch.functions.times import MINUTE, time_bucket_index
from topupwatch.operators.counters import COUNTER_KEY_COLUMNS, PLAIN_PREFIX
from topupwatch.operators.kpis import has_result_and_day
from topupwatch.operators.records import bad_records, validate_records
from topupwatch.session import cached, new_work_folder
from topupwatch.settings import CATCH_UP, Subscription
from topupwatch.sources.replay import stored_log, table_file_source
from topupwatch.storage.key_value import KeyValueStore
from topupwatch.storage.pruning import build_slot_filter
from topupwatch.storage.schemas import COUNTER_SCHEMA, QUARANTINE_SCHEMA
from topupwatch.storage.tables import ChangeId, MergeTable, Table
from topupwatch.streaming.job import StreamJob


class DailySuccessCounter(StreamJob):
    """A minimal monitor that counts successes per day using only each record's result and day.

    If ``counter_store`` is provided, each batch also publishes the counters it updated.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        subscription: Subscription = Subscription(),
        counter_store: KeyValueStore | None = None,
        key_prefix: str = PLAIN_PREFIX,
    ) -> None:
        super().__init__(spark, folder, subscription)
        self.counter_store = counter_store
        self.key_prefix = key_prefix
        self.quarantine = Table(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)
        self.counters = MergeTable(
            spark,
            f"{folder}/counters",
            "counter_key string, amount long",
            {"amount": F.sum},
        )

    @override
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        is_countable = has_result_and_day()
        return validate_records(stream_df).select(
            when(is_countable, concat(lit(self.key_prefix), "day")).alias(
                "counter_key"
            ),
            when(~is_countable, col("bad")).alias("bad"),
            "success",
        )

    @override
    def store(self, batch_df: DataFrame, change_id: ChangeId) -> None:
        agg_df = batch_df.groupBy("counter_key", "bad").agg(
            F.sum("success").alias("amount")
        )
        with cached(agg_df):
            increments_df = agg_df.filter("counter_key IS NOT NULL")
            self.quarantine.append(bad_records(agg_df), change_id)
            self.counters.append(increments_df, change_id)
            if self.counter_store:
                updated_df = self.counters.read().join(
                    increments_df, "counter_key", "left_semi"
                )
                self.counter_store.publish_plain(updated_df)


class CounterAccumulator(StreamJob):
    """Applies counter increments exactly once, given at-least-once delivery.

    Retries can arrive arbitrarily late, so all applied write IDs are retained. A retry duplicates
    the entire row, including its timestamp, so each batch is deduplicated only against IDs from the
    same minutes. Unlike streaming ``dropDuplicates``, this collapses duplicates before the shuffle.
    """

    WRITE = ["minute", "write_id"]

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        subscription: Subscription = Subscription(),
    ) -> None:
        super().__init__(spark, folder, subscription)
        self.applied = Table(
            spark, f"{folder}/applied", "minute long, write_id long", sort_by="minute"
        )
        self.counters = MergeTable(
            spark,
            f"{folder}/counters",
            f"{COUNTER_SCHEMA}, writes long, last_written_at timestamp",
            {"amount": F.sum, "writes": F.sum, "last_written_at": F.max},
        )

    @override
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        minute = time_bucket_index("written_at", MINUTE).alias("minute")
        return stream_df.select(
            minute, "write_id", "written_at", *COUNTER_KEY_COLUMNS, "amount"
        )

    @override
    def store(self, batch_df: DataFrame, change_id: ChangeId) -> None:
        with cached(batch_df.distinct()) as writes_df:
            applied_df = self.applied.read(
                lambda df: df.filter(build_slot_filter(writes_df, "minute"))
            )
            new_df = writes_df.join(applied_df, self.WRITE, "left_anti")
            # Commit counters first: until the IDs are committed, a retry sees the same new writes.
            increments_df = new_df.selectExpr(
                "*", "1 AS writes", "written_at AS last_written_at"
            )
            self.counters.upsert(increments_df, change_id)
            self.applied.append(new_df, change_id)


def daily_success_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    subscription: Subscription = CATCH_UP,
) -> DataFrame:
    """Stream the stored log from the beginning and return the daily success counters.

    Broker reads are limited to 100 records per second per partition. File sources are read without
    a rate limit and reject subscriptions that set one.
    """
    folder = output_dir or new_work_folder(spark, "daily-success")
    job = DailySuccessCounter(spark, folder, subscription)
    return job.run(stored_log(spark, data_dir)).counters.read()


def counter_accumulate_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the stored increments into keyed counters, applying each exactly once."""
    job = CounterAccumulator(
        spark, output_dir or new_work_folder(spark, "accumulator"), CATCH_UP
    )
    job.run(table_file_source(spark, data_dir, "counter_writes"))
    return cast_decimals_to_double(job.counters.read())
