"""Fail-fast recharge monitor for feeds where a malformed record must halt processing."""

from __future__ import annotations

import logging
from functools import cached_property
from typing import override

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, unix_micros

from topupwatch.functions.times import floor_timestamp
from topupwatch.operators.records import PARTITION_KEY, POSITION_KEY, bad_records
from topupwatch.session import cached, new_work_folder
from topupwatch.settings import CATCH_UP
from topupwatch.sources.tables import read_log, read_provinces, read_table
from topupwatch.storage.schemas import QUARANTINE_SCHEMA
from topupwatch.storage.tables import ChangeId, Table
from topupwatch.streaming.monitor import RechargeMonitor

logger = logging.getLogger(__name__)


class MalformedBatchError(RuntimeError):
    """Raised when a batch contains bad records. See the monitor's ``rejected`` table for them."""


class StrictMonitor(RechargeMonitor):
    """Writes arrival-time batch intervals and fails at the first one containing a bad record.

    Micro-batches may span multiple intervals or end mid-interval, but must be in arrival order.
    The latest interval is buffered until a record from a later interval confirms it is complete.
    """

    @cached_property
    def rejected(self) -> Table:
        """Quarantine table for the failed interval's bad records, with position and reason."""
        return Table(self.spark, f"{self.folder}/rejected", QUARANTINE_SCHEMA)

    @override
    def store(self, batch: DataFrame, change_id: ChangeId) -> None:
        buffer_table = Table(
            self.spark, f"{self.checkpoint}/open_interval", batch.schema
        )
        if buffer_table.holds(change_id):
            return
        with cached(batch.unionByName(buffer_table.read())) as pending_df:
            is_open = (
                self._interval() == pending_df.agg(F.max(self._interval())).scalar()
            )
            self.store_intervals(
                pending_df.filter(~is_open | col("bad").isNotNull()), change_id
            )
            buffer_table.replace(pending_df.filter(is_open), change_id)

    def store_intervals(self, batch: DataFrame, change_id: ChangeId) -> None:
        """Write complete intervals of prepared records, raising at the first with a bad record."""
        with cached(
            bad_records(batch).withColumn("start", unix_micros(self._interval()))
        ) as bad_df:
            first_bad_record = (
                bad_df.select("start", *POSITION_KEY, "reason")
                .orderBy("start", *POSITION_KEY)
                .first()
            )
            if first_bad_record is not None:
                self.rejected.append(
                    bad_df.filter(col("start") == first_bad_record.start), change_id
                )
        if first_bad_record is None:
            super().store(batch, change_id)
            return
        interval_start, *position, reason = first_bad_record
        super().store(
            batch.filter(f"arrived_at < timestamp_micros({interval_start}L)"), change_id
        )
        raise MalformedBatchError(
            f"{reason} at {tuple(position)}; see {self.rejected.path} for all"
        )

    def halted_at(self) -> Column:
        """Return the start of the interval that last halted the monitor, or null if none has."""
        return self.rejected.read().agg(F.max(self._interval())).scalar()

    def _interval(self) -> Column:
        return floor_timestamp("arrived_at", self.subscription.batch_length)


def recharge_monitor_strict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the fail-fast monitor over the stored log and return per-partition progress."""
    folder = output_dir or new_work_folder(spark, "strict-monitor")
    monitor = StrictMonitor(spark, folder, read_provinces(spark, data_dir), CATCH_UP)
    try:
        monitor.store_intervals(
            monitor.prepare(read_log(spark, data_dir)), ChangeId("stored-log")
        )
    except MalformedBatchError as exc:
        logger.warning("monitor halted: %s", exc)
    partition_counts_df = (
        read_table(spark, data_dir, "recharge_log").groupBy(*PARTITION_KEY).count()
    )
    return partition_counts_df.join(
        monitor.progress.read(), PARTITION_KEY, "left"
    ).select(
        *PARTITION_KEY,
        monitor.halted_at().alias("halted_at"),
        "next_offset",
        expr("coalesce(total, 0) AS total"),
        expr("coalesce(success, 0) AS success"),
        expr("count - coalesce(records, 0) AS pending"),
    )
