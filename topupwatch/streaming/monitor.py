"""Recharge monitor: aggregates the raw log into the dashboard's four expiring counter families."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta
from typing import override

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, struct

from topupwatch.functions.money import AMOUNT_TYPE, cast_decimals_to_double
from topupwatch.functions.times import DAY, floor_timestamp, format_utc_day
from topupwatch.operators import counters, kpis
from topupwatch.operators.joins import broadcast_if_small
from topupwatch.operators.kpis import DETAIL_GRAIN, MEASURES
from topupwatch.operators.offsets import (
    GROUP_PARTITION_KEY,
    get_group_offsets,
    get_offsets_for_time,
)
from topupwatch.operators.records import (
    PARTITION_KEY,
    POSITION_KEY,
    bad_records,
    validate_records,
)
from topupwatch.session import cached, new_work_folder
from topupwatch.settings import MONITOR, MONITOR_CATCH_UP, Subscription
from topupwatch.sources.replay import stored_log
from topupwatch.sources.tables import SCHEMAS, read_provinces, read_table
from topupwatch.storage.schemas import QUARANTINE_SCHEMA
from topupwatch.storage.tables import ChangeId, MergeTable, Table
from topupwatch.streaming.job import StreamJob

logger = logging.getLogger(__name__)

PROGRESS_SCHEMA = (
    "group_id string, topic_name string, partition_id long, epoch long, deployment string, "
    "first_offset long, next_offset long, last_arrived_at timestamp, "
    f"records long, reread long, total long, success long, money {AMOUNT_TYPE}"
)
PROGRESS_MERGE = {
    "first_offset": F.min,
    "next_offset": F.max,
    "last_arrived_at": F.max,
    **dict.fromkeys(("records", "reread", "total", "success", "money"), F.sum),
}
# Sentinel deployment names for progress rows whose offsets were set externally.
_IMPORTED, _SET = "(imported)", "(set)"


class UnsafeStartError(RuntimeError):
    """Raised when starting this deployment would double-count records."""


class RechargeMonitor(StreamJob):
    """Validates the log, maintains the KPI counters and commits the consumer group's progress.

    Tables under ``folder``, in the order each batch writes them:

    * ``quarantine``: invalid records with their rejection reason;
    * ``ledger``: counter increments; one write covers all four families;
    * ``progress``: the next offset in each partition, and what each deployment consumed from it.

    A restart resumes from the checkpoint. A new ``deployment`` has none, and resumes from the
    committed offsets instead. So does any deployment after an offset correction, which starts a
    new *epoch*. Records consumed in an earlier epoch may then be reread, but are counted only once.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        provinces: DataFrame,
        subscription: Subscription = MONITOR,
        deployment: str = "main",
    ) -> None:
        super().__init__(spark, folder, subscription, deployment)
        self.provinces = provinces
        self.quarantine = Table(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)
        self.ledger = MergeTable(
            spark,
            f"{folder}/ledger",
            counters.LEDGER_SCHEMA,
            counters.LEDGER_MERGE,
            "counter_key",
        )
        self.progress = MergeTable(
            spark, f"{folder}/progress", PROGRESS_SCHEMA, PROGRESS_MERGE
        )

    @property
    def epoch(self) -> int:
        """The number of times the offsets have been set externally."""
        return self.progress.changes().get("offsets", 0)

    @property
    @override
    def checkpoint(self) -> str:
        return (
            f"{super().checkpoint}@{self.epoch}" if self.epoch else super().checkpoint
        )

    @property
    def write_period(self) -> timedelta:
        """The longest write-time interval that one aggregated row of a batch may cover."""
        return DAY

    def has_begun(self) -> bool:
        """Return whether any batch has been written, even partially."""
        return self.quarantine.version() > 0

    def offsets(self) -> DataFrame:
        """Return the committed ``next_offset`` per consumer group and partition."""
        return _get_latest_offsets(self.progress.read())

    def import_offsets(self, external_offsets: DataFrame) -> None:
        """Import an external offset table: in full the first time, then incrementally."""
        if self.progress.version():
            imported = self.progress.read().filter(col("deployment") == _IMPORTED)
            external_offsets = _diff_offsets(
                external_offsets, _get_latest_offsets(imported)
            )
            if external_offsets.isEmpty():
                return
        if self.unfinished_writers():
            logger.warning(
                "a batch is unfinished, so changed offsets wait for the next start"
            )
        else:
            self._begin_epoch(external_offsets, _IMPORTED)

    def set_offsets(self, offsets: DataFrame) -> None:
        """Set the stopped monitor to resume from each ``next_offset``, or the earliest if null.

        The group's offsets move atomically, forward or backward. Other groups are unaffected.
        """
        if self.unfinished_writers():
            raise UnsafeStartError(
                "the last batch must be finished before offsets are changed"
            )
        target_offsets = offsets.withColumn("group_id", lit(self.subscription.group))
        changed_offsets = _diff_offsets(target_offsets, self.offsets())
        with cached(changed_offsets):
            if not changed_offsets.isEmpty():
                self._begin_epoch(changed_offsets, _SET)

    def reset_offsets(self, log: DataFrame, timestamp: datetime) -> None:
        """Reset the group's offset in each partition of ``log`` to arrival time ``timestamp``."""
        self.set_offsets(get_offsets_for_time(log, timestamp))

    def unfinished_writers(self) -> set[str]:
        """Return the IDs of writers that wrote part of a batch without committing its progress."""
        uncommitted = (
            self.quarantine.changes().items() - self.progress.changes().items()
        )
        return {writer_id for writer_id, _ in uncommitted}

    @override
    def start_offsets(self) -> DataFrame | None:
        """Return the group's offsets as of this deployment's first start in the current epoch."""
        writer_id = self.identity()
        commits = self.progress.changes()
        if writer_id in list(commits)[:-1]:
            raise UnsafeStartError(
                f"deployment {self.deployment!r} has been succeeded by another"
            )
        if self.unfinished_writers() - {writer_id}:
            raise UnsafeStartError(
                "the previous deployment must first finish its last batch"
            )
        if not commits.keys() - {writer_id}:
            return None
        snapshot = Table(
            self.spark, f"{self.checkpoint}/start_offsets", SCHEMAS["streaming_offset"]
        )
        snapshot.replace(
            self.offsets(), ChangeId("start", len(commits.keys() - {writer_id}))
        )
        return get_group_offsets(snapshot.read(), self.subscription.group)

    @override
    def prepare(self, stream: DataFrame) -> DataFrame:
        skip_exprs = {
            "status": "if(reread, 'SKIP', status)",
            "bad": "if(reread, NULL, bad)",
        }
        validated = validate_records(self._mark_reread(stream))
        validated = validated.withColumns(
            {name: F.expr(expr) for name, expr in skip_exprs.items()}
        )
        timestamp_exprs = ["arrived_at", "arrived_at AS written_at"]
        return kpis.rated_records_as_sums(validated).selectExpr(
            *POSITION_KEY, *timestamp_exprs, "reread", "bad", *DETAIL_GRAIN, *MEASURES
        )

    @override
    def store(self, batch: DataFrame, change_id: ChangeId) -> None:
        with cached(_summarise_batch(batch, self.write_period)) as summary:
            self.quarantine.append(bad_records(summary), change_id)
            self.store_counters(summary.filter("day IS NOT NULL"), change_id)
            consumer_cols = {
                "group_id": lit(self.subscription.group),
                "epoch": lit(self.epoch),
                "deployment": lit(self.deployment),
            }
            self.save_progress(
                summary.filter("topic_name IS NOT NULL").withColumns(consumer_cols),
                change_id,
            )

    def store_counters(self, detail: DataFrame, change_id: ChangeId) -> None:
        """Add a batch's aggregates per minute and province to all four counter families."""
        with_write_day = detail.withColumn(
            "write_day", format_utc_day("first_written_at")
        )
        time_cols = ["write_day", "first_written_at", "last_written_at"]
        increments = kpis.counter_increments(
            with_write_day, self.provinces, "total AS writes", *time_cols
        )
        self.ledger.upsert(increments, change_id)

    def save_progress(self, partition_progress: DataFrame, change_id: ChangeId) -> None:
        """Commit a batch's progress. This runs last, so offsets never get ahead of the counters."""
        self.progress.append(partition_progress, change_id)

    def now(self) -> Column:
        """Return the reference time for expiry: the latest arrival time of any consumed record."""
        return self.progress.read().agg(F.max("last_arrived_at")).scalar()

    def counters(self) -> DataFrame:
        """Return the fields of all unexpired keys, with their amounts and expiry times."""
        return counters.get_live_counters(self.ledger.read(), self.now())

    def _begin_epoch(self, offsets: DataFrame, origin: str) -> None:
        null_cols = set(self.progress.schema.names) - {
            *GROUP_PARTITION_KEY,
            "next_offset",
        }
        epoch_cols = {"epoch": lit(self.epoch + 1), "deployment": lit(origin)}
        rows = offsets.withColumns(dict.fromkeys(null_cols, lit(None)) | epoch_cols)
        self.progress.append(rows, ChangeId("offsets", self.epoch + 1))

    def _mark_reread(self, stream: DataFrame) -> DataFrame:
        """Add a ``reread`` flag for records in an offset range consumed by an earlier epoch.

        Each range is bounded by both its last offset and its last arrival time, so the check is
        exact for input that was truncated by either.
        """
        if not (self.epoch and self.quarantine.changes().keys() - {self.identity()}):
            return stream.withColumn("reread", lit(False))
        prior_progress = self.progress.read().filter(
            f"coalesce(epoch, 0) < {self.epoch} AND records > 0"
        )
        offset_range = struct("first_offset", "next_offset", "last_arrived_at")
        consumed_ranges = prior_progress.groupBy(*PARTITION_KEY).agg(
            collect_list(offset_range).alias("taken")
        )
        return stream.join(
            broadcast_if_small(consumed_ranges), PARTITION_KEY, "left"
        ).selectExpr(
            "* EXCEPT (taken)",
            """exists(taken, s -> record_offset >= s.first_offset AND record_offset < s.next_offset
                                  AND arrived_at <= s.last_arrived_at) IS TRUE AS reread""",
        )


def _get_latest_offsets(progress: DataFrame) -> DataFrame:
    """Return the latest offset per consumer group and partition.

    Offsets only increase within an epoch, but a later epoch overrides an earlier one.
    """
    latest = F.max(struct("epoch", "next_offset")).next_offset
    return progress.groupBy(*GROUP_PARTITION_KEY).agg(latest.alias("next_offset"))


def _diff_offsets(offsets: DataFrame, existing_offsets: DataFrame) -> DataFrame:
    return offsets.select(*existing_offsets.columns).subtract(existing_offsets)


def _summarise_batch(batch: DataFrame, period: timedelta) -> DataFrame:
    """Aggregate everything the monitor stores for a batch in a single pass.

    Returns a row per partition, per invalid record, and per minute, province and write ``period``.
    """
    content_keys = ["bad", *DETAIL_GRAIN, "period"]
    return (
        batch.withColumn("period", floor_timestamp("written_at", period))
        .groupingSets([PARTITION_KEY, content_keys], *PARTITION_KEY, *content_keys)
        .agg(
            F.expr("count_if(NOT reread) AS records"),
            F.expr("count_if(reread) AS reread"),
            F.expr("min(record_offset) AS first_offset"),
            F.expr("max(record_offset) + 1 AS next_offset"),
            F.expr("max(arrived_at) AS last_arrived_at"),
            F.expr("min(written_at) AS first_written_at"),
            F.expr("max(written_at) AS last_written_at"),
            *(F.expr(f"sum({name}) AS {name}") for name in MEASURES),
        )
    )


def recharge_monitor_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    subscription: Subscription = MONITOR_CATCH_UP,
) -> DataFrame:
    """Run the monitor over the stored log from the group's committed offsets; return live counters.

    Broker reads are rate-limited to 100 records per second per partition. File sources are
    unthrottled and reject a rate limit. Rerunning with the same ``output_dir`` is a restart: it
    reads newly added files and applies offset corrections from ``streaming_offset``.
    """
    folder = output_dir or new_work_folder(spark, "monitor")
    monitor = RechargeMonitor(
        spark, folder, read_provinces(spark, data_dir), subscription
    )
    monitor.import_offsets(read_table(spark, data_dir, "streaming_offset"))
    return cast_decimals_to_double(monitor.run(stored_log(spark, data_dir)).counters())
