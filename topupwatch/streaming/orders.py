"""Streams that track orders across batches to detect duplicate and missing notifications.

Stored orders are sorted by the hour prefix of their ID. Each batch filters on its own hours, so
Parquet statistics let it skip the rest of the history.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from typing import override

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, least, when

from topupwatch.functions.money import AMOUNT_TYPE, cast_decimals_to_double
from topupwatch.functions.times import (
    floor_timestamp,
    duration_to_micros,
    micros_between,
)
from topupwatch.operators import records
from topupwatch.operators.records import (
    NOTIFICATION_SERVICE,
    POSITION_KEY,
    REQUEST_SERVICE,
)
from topupwatch.session import cached, new_work_folder
from topupwatch.settings import CATCH_UP, Subscription
from topupwatch.sources.replay import stored_log
from topupwatch.storage.pruning import build_slot_filter
from topupwatch.storage.schemas import POSITION_SCHEMA
from topupwatch.storage.tables import ChangeId, KeyedTable, MergeTable, RowFilter
from topupwatch.streaming.job import StreamJob

# A request ID can be any string. IDs without a ten-digit prefix all map to hour 0.
_ID_HOUR_SQL = "coalesce(try_cast(regexp_extract(request_id, '^[0-9]{10}', 0) AS long), 0) AS id_hour"


def _build_batch_key_filter(batch: DataFrame, keys: Sequence[str]) -> RowFilter:
    """Build a filter that selects stored rows whose ``keys`` occur in the cached ``batch``."""

    def filter_by_keys(df: DataFrame) -> DataFrame:
        batch_keys = batch.select(*keys).distinct()
        return df.filter(build_slot_filter(batch, "id_hour")).join(
            batch_keys, list(keys), "left_semi"
        )

    return filter_by_keys


class NotificationDeduplicator(StreamJob):
    """Computes hourly KPIs over deduplicated notifications, keeping the earliest arrival of each."""

    NOTIFICATION = ["id_hour", "request_id", "receive_time", "result_code", "success"]

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        subscription: Subscription = Subscription(),
    ) -> None:
        super().__init__(spark, folder, subscription)
        self.notifications = MergeTable(
            spark,
            f"{folder}/notifications",
            "id_hour long, request_id string, receive_time string, result_code string, "
            f"success long, kept struct<arrived_at timestamp, {POSITION_SCHEMA}, "
            f"money {AMOUNT_TYPE}>",
            {"kept": F.min},
            sort_by="id_hour",
        )
        self.hours = MergeTable(
            spark,
            f"{folder}/hours",
            f"day string, hour string, total long, success long, money {AMOUNT_TYPE}, dropped long",
            dict.fromkeys(("total", "success", "money", "dropped"), F.sum),
        )

    @override
    def prepare(self, stream: DataFrame) -> DataFrame:
        struct_fields = f"arrived_at, {', '.join(POSITION_KEY)}, cast(money AS {AMOUNT_TYPE}) AS money"
        return records.extract_facts(stream).selectExpr(
            _ID_HOUR_SQL, *self.NOTIFICATION[1:], f"struct({struct_fields}) AS copy"
        )

    @override
    def store(self, batch: DataFrame, change_id: ChangeId) -> None:
        keys = self.NOTIFICATION
        deduped = batch.groupBy(*keys).agg(
            F.min("copy").alias("copy"), count("*").alias("copies")
        )
        with cached(deduped), cached(
            self.notifications.read(_build_batch_key_filter(deduped, keys))
        ) as existing:
            joined = deduped.join(existing, keys, "left")
            is_earliest = "kept IS NULL OR copy < kept"
            deltas = joined.selectExpr(
                "substr(request_id, 1, 8) AS day",
                "substr(request_id, 9, 2) AS hour",
                "if(kept IS NULL, 1, 0) AS total",
                "if(kept IS NULL, success, 0) AS success",
                f"if({is_earliest}, copy.money - coalesce(kept.money, 0), 0) AS money",
                "if(kept IS NULL, copies - 1, copies) AS dropped",
            )
            # Write the hourly KPIs first: until the notifications are written, a retry of this
            # batch computes its deltas against the same state.
            self.hours.upsert(deltas, change_id)
            updates = joined.filter(is_earliest).selectExpr(*keys, "copy AS kept")
            self.notifications.append(updates, change_id)


class RequestTimeouts(StreamJob):
    """Alerts on requests with no valid notification within the ``patience`` timeout on either side.

    An order's events are aggregated into time buckets of that length. The match window is longer
    than a bucket, so if it contains any notification, it contains the first or last of a bucket.
    """

    patience = timedelta(minutes=30)
    ORDER = ["id_hour", "request_id"]

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        subscription: Subscription = Subscription(),
    ) -> None:
        super().__init__(spark, folder, subscription)
        self.clock = MergeTable(
            spark, f"{folder}/clock", "arrived_at timestamp", {"arrived_at": F.max}
        )
        self.sightings = MergeTable(
            spark,
            f"{folder}/sightings",
            "id_hour long, request_id string, slot timestamp, "
            "requested_at timestamp, first_answer timestamp, last_answer timestamp",
            {"requested_at": F.min, "first_answer": F.min, "last_answer": F.max},
            sort_by="id_hour",
        )
        self.unanswered = KeyedTable(
            spark,
            f"{folder}/unanswered",
            "id_hour long, request_id string, requested_at timestamp",
            self.ORDER,
            sort_by="id_hour",
        )

    @override
    def prepare(self, stream: DataFrame) -> DataFrame:
        is_request = records.is_service(REQUEST_SERVICE)
        is_response = expr("status = 'OK'")
        log = records.nullify_other_payloads(
            stream, REQUEST_SERVICE, NOTIFICATION_SERVICE
        )
        # Other records are grouped under a null ID; they only advance the latest arrival time.
        events = records.validate_records(log).select(
            when(is_request | is_response, col("request_id")).alias("request_id"),
            when(is_request, col("arrived_at")).alias("requested_at"),
            when(is_response, col("arrived_at")).alias("answered_at"),
            floor_timestamp("arrived_at", self.patience).alias("slot"),
            "arrived_at",
        )
        return events.selectExpr("*", _ID_HOUR_SQL)

    @override
    def store(self, batch: DataFrame, change_id: ChangeId) -> None:
        buckets = batch.groupBy(*self.sightings.keys).agg(
            expr("min(requested_at) AS requested_at"),
            expr("min(answered_at) AS first_answer"),
            expr("max(answered_at) AS last_answer"),
            expr("max(arrived_at) AS arrived_at"),
        )
        with cached(buckets):
            events = buckets.filter("request_id IS NOT NULL").drop("arrived_at")
            key_filter = _build_batch_key_filter(events, self.ORDER)
            unmatched = self._without_answer(
                self.sightings.read(key_filter).unionByName(events)
            )
            self.unanswered.upsert(
                unmatched, change_id, delete=self.unanswered.read(key_filter)
            )
            self.sightings.append(events, change_id)
            self.clock.upsert(buckets, change_id)

    def alerts(self) -> DataFrame:
        """Return unmatched requests: 'timed_out' if the log is past the timeout, else 'pending'."""
        elapsed = micros_between("requested_at", self.clock.read().scalar())
        state = when(
            elapsed > duration_to_micros(self.patience), "timed_out"
        ).otherwise("pending")
        return self.unanswered.read().select(
            "request_id", "requested_at", state.alias("state")
        )

    def _without_answer(self, events: DataFrame) -> DataFrame:
        response_cols = ("first_answer", "last_answer")
        min_gap = least(
            *(F.abs(micros_between("requested_at", name)) for name in response_cols)
        )
        first_request = F.min("requested_at").over(Window.partitionBy(*self.ORDER))
        return (
            events.withColumn("requested_at", first_request)
            .filter("requested_at IS NOT NULL")
            .groupBy(*self.ORDER, "requested_at")
            .agg(
                count_if(min_gap <= duration_to_micros(self.patience)).alias("answers")
            )
            .filter("answers = 0")
            .drop("answers")
        )


def stream_dedup_notifications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the stored log into deduplicated hourly KPIs, counting duplicates separately."""
    job = NotificationDeduplicator(
        spark, output_dir or new_work_folder(spark, "dedup"), CATCH_UP
    )
    return cast_decimals_to_double(job.run(stored_log(spark, data_dir)).hours.read())


def stream_request_timeouts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the stored log and return the requests with no notification within the timeout."""
    job = RequestTimeouts(
        spark, output_dir or new_work_folder(spark, "timeouts"), CATCH_UP
    )
    return job.run(stored_log(spark, data_dir)).alerts()
