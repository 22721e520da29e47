"""Streaming sessionization of recharge attempts per paying account."""

from __future__ import annotations

from datetime import timedelta
from typing import override

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from topupwatch.functions.money import AMOUNT_TYPE, cast_decimals_to_double
from topupwatch.functions.times import time_bucket_index
from topupwatch.operators.ordering import with_span_numbers
from topupwatch.operators.records import extract_facts
from topupwatch.session import cached, new_work_folder
from topupwatch.settings import CATCH_UP, Subscription
from topupwatch.sources.replay import stored_log
from topupwatch.storage.pruning import build_slot_filter
from topupwatch.storage.tables import ChangeId, KeyedTable
from topupwatch.streaming.job import StreamJob

_SESSION_AGGREGATES = [
    "min(first_start) AS first_start",
    "max(last_start) AS last_start",
    "sum(total) AS total",
    "sum(success) AS success",
    "sum(money) AS money",
]


class AccountSessions(StreamJob):
    """Groups each account's orders into sessions that end after inactivity longer than ``gap``.

    A late order may extend or merge sessions. Each batch is pre-aggregated per account and time
    bucket of length ``gap``, which limits the row count even for hot keys such as resellers. It is
    then merged with the account's stored sessions that overlap the same or an adjacent bucket. No
    two sessions of an account share a bucket, so the bucket range serves as the session key.
    """

    gap = timedelta(minutes=30)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        subscription: Subscription = Subscription(),
    ) -> None:
        super().__init__(spark, folder, subscription)
        self.table = KeyedTable(
            spark,
            f"{folder}/sessions",
            "account_key string, first_slot long, last_slot long, first_start timestamp, "
            f"last_start timestamp, total long, success long, money {AMOUNT_TYPE}",
            ["account_key", "first_slot", "last_slot"],
            sort_by="last_slot",
        )

    @override
    def prepare(self, stream: DataFrame) -> DataFrame:
        return extract_facts(stream.filter("account_key IS NOT NULL")).select(
            "account_key",
            time_bucket_index("started_at", self.gap).alias("slot"),
            col("started_at").alias("first_start"),
            col("started_at").alias("last_start"),
            lit(1).alias("total"),
            "success",
            "money",
        )

    @override
    def store(self, batch: DataFrame, change_id: ChangeId) -> None:
        with cached(
            batch.groupBy("account_key", "slot").agg(*map(expr, _SESSION_AGGREGATES))
        ) as buckets:

            def filter_merge_candidates(df: DataFrame) -> DataFrame:
                candidates = df.filter(
                    build_slot_filter(
                        buckets, "slot", "first_slot", "last_slot", reach=1
                    )
                )
                return candidates.join(
                    buckets.select("account_key").distinct(), "account_key", "left_semi"
                )

            existing = self.table.read(filter_merge_candidates)
            partial_sessions = buckets.unionByName(existing, allowMissingColumns=True)
            merged = (
                with_span_numbers(
                    partial_sessions,
                    ["account_key"],
                    "first_start",
                    "last_start",
                    self.gap,
                )
                .groupBy("account_key", "span_no")
                .agg(*map(expr, _SESSION_AGGREGATES))
                .withColumn("first_slot", time_bucket_index("first_start", self.gap))
                .withColumn("last_slot", time_bucket_index("last_start", self.gap))
            )
            self.table.upsert(merged, change_id, delete=existing)

    def sessions(self) -> DataFrame:
        """Return all sessions so far, including those that may still be open."""
        return self.table.read().drop("first_slot", "last_slot")


def stream_account_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the stored log into a table of per-account sessions."""
    job = AccountSessions(
        spark, output_dir or new_work_folder(spark, "sessions"), CATCH_UP
    )
    return cast_decimals_to_double(job.run(stored_log(spark, data_dir)).sessions())
