"""The monitor as a long-running service, with wall-clock key expiry."""

from __future__ import annotations

import logging
from typing import Self, override

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, unix_micros

from topupwatch.functions.money import cast_decimals_to_double
from topupwatch.functions.times import duration_to_micros, add_duration
from topupwatch.operators.counters import (
    COUNTER_KEY_COLUMNS,
    RETENTION,
    build_initial_ledger,
    with_lifetimes,
)
from topupwatch.operators.kpis import is_counter_key_for_days
from topupwatch.operators.offsets import GROUP_PARTITION_KEY, get_group_offsets
from topupwatch.session import new_work_folder
from topupwatch.settings import MONITOR, MONITOR_CATCH_UP, Subscription
from topupwatch.sources.jdbc import JdbcTable
from topupwatch.sources.replay import stored_log
from topupwatch.sources.streams import Source
from topupwatch.sources.tables import read_provinces, read_table
from topupwatch.storage.key_value import KeyValueStore
from topupwatch.storage.tables import ChangeId
from topupwatch.streaming.monitor import RechargeMonitor

logger = logging.getLogger(__name__)


class LiveMonitor(RechargeMonitor):
    """Expires keys 48 hours after the batch that last wrote them, regardless of arrival time.

    The monitor's tables remain the source of truth. Each batch also publishes its updated fields to
    ``counter_store`` and then commits its offsets to ``offset_database``, if these are configured.
    On startup, all live fields are published and offset corrections in the database are applied.
    Expired keys are evicted from the ledger, so the cost of a batch does not grow with history.

    Publishing overwrites values. To cut over from another application mid-day, pass its counters
    as ``opening_counters``; they seed the ledger once, before the first batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        provinces: DataFrame,
        subscription: Subscription = MONITOR,
        deployment: str = "main",
        counter_store: KeyValueStore | None = None,
        offset_database: JdbcTable | None = None,
        opening_counters: DataFrame | None = None,
    ) -> None:
        super().__init__(spark, folder, provinces, subscription, deployment)
        self.counter_store = counter_store
        self.offset_database = offset_database
        self.opening_counters = opening_counters
        # No key in the ledger expires before this Unix timestamp, in microseconds.
        self._next_expiry = 0

    @override
    def start(self, source: Source, available_now: bool = False) -> Self:
        if self.opening_counters is not None and not self.has_begun():
            self.ledger.append(
                build_initial_ledger(self.opening_counters, self.now()),
                ChangeId("import"),
            )
        if self.counter_store and self.ledger.version():
            self.counter_store.publish(self.counters())
        if self.offset_database and self.unfinished_writers():
            logger.warning(
                "a batch is unfinished, so the offsets in the database are not read"
            )
        elif self.offset_database:
            super().set_offsets(
                get_group_offsets(self.offset_database.read(), self.subscription.group)
            )
        return super().start(source, available_now)

    @override
    def set_offsets(self, offsets: DataFrame) -> None:
        super().set_offsets(offsets)
        if self.offset_database:
            group_offsets = self.offsets().filter(
                col("group_id") == self.subscription.group
            )
            self.offset_database.upsert(group_offsets, GROUP_PARTITION_KEY)

    @override
    def prepare(self, stream: DataFrame) -> DataFrame:
        # In a stream, current_timestamp() is the checkpointed batch time, so it is stable on retry.
        return super().prepare(stream).withColumn("written_at", current_timestamp())

    @override
    def store_counters(self, detail: DataFrame, change_id: ChangeId) -> None:
        write_time_by_day = dict(
            detail.select("day", unix_micros("last_written_at")).distinct().collect()
        )
        if not write_time_by_day:
            return
        batch_time = max(write_time_by_day.values())
        if batch_time > self._next_expiry:
            self._drop_expired(batch_time)
        super().store_counters(detail, change_id)
        if self.counter_store:
            self.counter_store.publish(
                self.written_since(batch_time, list(write_time_by_day))
            )

    def written_since(self, since_micros: int, days: list[str]) -> DataFrame:
        """Return the counter fields for ``days`` that were written at or after ``since_micros``."""
        rows = self.ledger.read(
            lambda df: df.filter(is_counter_key_for_days(days)).repartition(
                *COUNTER_KEY_COLUMNS
            )
        )
        expires_at = add_duration(F.max("last_written_at"), RETENTION).alias(
            "expires_at"
        )
        fields = rows.groupBy(*COUNTER_KEY_COLUMNS).agg(
            F.sum("amount").alias("amount"), expires_at
        )
        return fields.filter(
            unix_micros("expires_at") >= since_micros + duration_to_micros(RETENTION)
        )

    @override
    def save_progress(self, partition_progress: DataFrame, change_id: ChangeId) -> None:
        if self.offset_database:
            offsets = partition_progress.select(*GROUP_PARTITION_KEY, "next_offset")
            self.offset_database.upsert(offsets, GROUP_PARTITION_KEY)
        super().save_progress(partition_progress, change_id)

    @override
    def now(self) -> Column:
        return current_timestamp()

    def _drop_expired(self, cutoff_micros: int) -> None:
        """Evict key lifetimes that ended before ``cutoff_micros``, so ledger rows can be summed."""
        next_expiry = cutoff_micros + duration_to_micros(RETENTION)
        if self.ledger.version():
            lifetimes = with_lifetimes(self.ledger.read()).withColumn(
                "end", unix_micros("expires_at")
            )
            n_expired, next_expiry = lifetimes.selectExpr(
                f"count_if(end < {cutoff_micros})",
                f"least(min(end) FILTER (WHERE end >= {cutoff_micros}), {next_expiry})",
            ).first()
            if n_expired:
                self.ledger.replace(lifetimes.filter(f"end >= {cutoff_micros}"))
        self._next_expiry = next_expiry


def recharge_monitor_live(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    subscription: Subscription = MONITOR_CATCH_UP,
) -> DataFrame:
    """Process the stored log with a processing-time trigger, and stop gracefully once caught up.

    Returns the counters that the dashboard would show at that moment.
    """
    folder = output_dir or new_work_folder(spark, "live-monitor")
    monitor = LiveMonitor(spark, folder, read_provinces(spark, data_dir), subscription)
    monitor.import_offsets(read_table(spark, data_dir, "streaming_offset"))
    monitor.start(stored_log(spark, data_dir))
    try:
        monitor.query.processAllAvailable()
    finally:
        monitor.stop()
    return cast_decimals_to_double(monitor.counters().drop("expires_at"))
