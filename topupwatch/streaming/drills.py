"""Failure and recovery drills that run the monitor against a stored log.

Covers crash recovery, deployment handover, offset rewind, partition discovery and archive replay.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import override

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from topupwatch.functions.money import cast_decimals_to_double
from topupwatch.operators.joins import broadcast_if_small, lookup_join
from topupwatch.operators.kpis import overview_from_counters
from topupwatch.operators.offsets import get_group_offsets
from topupwatch.operators.records import PARTITION_KEY, POSITION_KEY
from topupwatch.session import materialize, new_work_folder
from topupwatch.settings import CATCH_UP, Subscription
from topupwatch.sources.replay import Inbox, stored_log
from topupwatch.sources.streams import Source
from topupwatch.sources.tables import read_log, read_provinces, read_table
from topupwatch.storage.tables import ChangeId
from topupwatch.streaming.intake import LogArchive
from topupwatch.streaming.monitor import RechargeMonitor
from topupwatch.streaming.rebuild import rebuild_from_archive

logger = logging.getLogger(__name__)

DRILL_BATCHES = 3
HANDOVER_AT = datetime(2024, 2, 29, tzinfo=UTC)
RETAINED_FROM = datetime(2024, 2, 27, tzinfo=UTC)
ARCHIVED_UNTIL = datetime(2024, 3, 1, tzinfo=UTC)
NAMED_TOPICS = Subscription("topup_app,topup_web,topup_shop", rate_cap=None)


class InjectedCrash(RuntimeError):
    """Raised to simulate a crash during a drill."""


class DrillFailedError(RuntimeError):
    """Raised when the monitor writes duplicates or the injected failure is never triggered."""


class CrashingMonitor(RechargeMonitor):
    """A monitor that fails in batch ``crash_in``, between committing aggregates and progress."""

    crash_in = 1

    @override
    def save_progress(self, partitions_df: DataFrame, change_id: ChangeId) -> None:
        if change_id.number == self.crash_in:
            raise InjectedCrash(
                f"batch {change_id.number} is stored, but its progress is not"
            )
        super().save_progress(partitions_df, change_id)


@dataclass(frozen=True)
class FilteredSource:
    """A source that applies the ``narrow`` filter to another source's stream."""

    source: Source
    narrow: Callable[[DataFrame], DataFrame]

    def stream(
        self,
        spark: SparkSession,
        subscription: Subscription,
        start_offsets: DataFrame | None,
    ) -> DataFrame:
        return self.narrow(self.source.stream(spark, subscription, start_offsets))


def recharge_monitor_restart(
    spark: SparkSession, data_dir: str, crash_in: int = 1
) -> DataFrame:
    """Crash the monitor mid-batch, restart it, and return the stored daily overview.

    A copy of the log is delivered in batches split by offset range. The crash is injected in batch
    ``crash_in``, or in the last batch if ``crash_in`` is beyond it.
    """
    folder = new_work_folder(spark, "crash-drill")
    provinces_df = read_provinces(spark, data_dir)
    inbox = Inbox.by_position(read_log(spark, data_dir), DRILL_BATCHES)
    batch_ids = sorted(inbox.waiting)
    monitor = CrashingMonitor(spark, folder, provinces_df, CATCH_UP)
    monitor.crash_in = min(crash_in, len(batch_ids) - 1)
    for batch_id in batch_ids:
        try:
            monitor.run(inbox.deliver(batch_id))
        except InjectedCrash as exc:
            logger.info("restarting after the crash: %s", exc)
            monitor = RechargeMonitor(spark, folder, provinces_df, CATCH_UP).run(
                inbox.source
            )
    if batch_ids and isinstance(monitor, CrashingMonitor):
        raise DrillFailedError(f"the monitor never crashed in batch {monitor.crash_in}")
    _check_exactly_once(
        RechargeMonitor(spark, folder, provinces_df, CATCH_UP), inbox.source
    )
    return cast_decimals_to_double(overview_from_counters(monitor.ledger.read()))


def recharge_monitor_handover(
    spark: SparkSession, data_dir: str, handover_at: datetime = HANDOVER_AT
) -> DataFrame:
    """Resume in a new deployment from committed offsets alone; return each one's progress."""
    folder = new_work_folder(spark, "handover")
    provinces_df = read_provinces(spark, data_dir)
    source = stored_log(spark, data_dir)
    end_offsets_df = broadcast_if_small(
        _last_offsets_before(source.read(spark), handover_at)
    )
    pre_handover = FilteredSource(
        source,
        lambda df: df.join(end_offsets_df, PARTITION_KEY).filter(
            "record_offset <= last_offset"
        ),
    )
    RechargeMonitor(spark, folder, provinces_df, CATCH_UP, deployment="1").run(
        pre_handover
    )
    new_monitor = RechargeMonitor(
        spark, folder, provinces_df, CATCH_UP, deployment="2"
    ).run(source)
    columns = ["first_offset", "next_offset", "records", "total", "money"]
    return cast_decimals_to_double(
        new_monitor.progress.read().selectExpr(
            "int(deployment) AS run_no", *PARTITION_KEY, *columns
        )
    )


def recharge_monitor_rewind(
    spark: SparkSession, data_dir: str, rewind_to: datetime = HANDOVER_AT
) -> DataFrame:
    """Run from the stored offsets, reset them to ``rewind_to``, and restart.

    Returns one row per partition. ``reread`` counts records read by both runs, and ``recovered``
    counts those read only by the second. The aggregates include each record once.
    """
    folder = new_work_folder(spark, "rewind")
    provinces_df = read_provinces(spark, data_dir)
    source = stored_log(spark, data_dir)
    offsets_df = read_table(spark, data_dir, "streaming_offset")
    monitor = RechargeMonitor(spark, folder, provinces_df, CATCH_UP)

    def snapshot_offsets(column: str) -> DataFrame:
        return get_group_offsets(monitor.offsets(), CATCH_UP.group).toDF(
            *PARTITION_KEY, column
        )

    monitor.import_offsets(offsets_df)
    snapshots = [snapshot_offsets("start_offset")]
    first_epoch = monitor.epoch
    monitor.run(source).reset_offsets(source.read(spark), rewind_to)
    snapshots.append(snapshot_offsets("rewound_offset"))
    _check_exactly_once(monitor.run(source), source)
    snapshots.append(snapshot_offsets("next_offset"))

    report_df = source.read(spark).select(*PARTITION_KEY).distinct()
    for snapshot_df in snapshots:
        report_df = report_df.join(snapshot_df, PARTITION_KEY, "left")
    recovered = expr(f"if(epoch > {first_epoch}, records, 0)")
    progress_df = (
        monitor.progress.read().withColumn("recovered", recovered).drop("next_offset")
    )
    metric_columns = ("reread", "recovered", "total", "money")
    sum_aggs = (expr(f"coalesce(sum({name}), 0) AS {name}") for name in metric_columns)
    return cast_decimals_to_double(
        report_df.join(progress_df, PARTITION_KEY, "left")
        .groupBy(*report_df.columns)
        .agg(*sum_aggs)
    )


def recharge_monitor_subscribe(
    spark: SparkSession,
    data_dir: str,
    subscription: Subscription = NAMED_TOPICS,
    added_at: datetime = HANDOVER_AT,
) -> DataFrame:
    """Subscribe by topic name only, then restart after adding each topic's last partition.

    The first run reads the other partitions up to their offsets at ``added_at``. Returns each
    partition's consumption progress and the run that first read it.
    """
    folder = new_work_folder(spark, "subscribe")
    provinces_df = read_provinces(spark, data_dir)
    log_df = read_log(spark, data_dir)
    new_partitions_df = log_df.groupBy("topic_name").agg(
        F.max("partition_id").alias("partition_id")
    )
    end_offsets_df = materialize(
        _last_offsets_before(log_df, added_at).join(
            new_partitions_df, PARTITION_KEY, "anti"
        ),
        "ends",
    )
    inbox = Inbox(
        lookup_join(log_df, end_offsets_df, PARTITION_KEY),
        expr("if(record_offset <= last_offset, 1, 2)"),
    )

    monitor = RechargeMonitor(spark, folder, provinces_df, subscription)
    first_run_df = (
        monitor.run(inbox.deliver(1))
        .progress.read()
        .selectExpr(*PARTITION_KEY, "1 AS first_run")
    )
    progress_df = (
        monitor.run(inbox.deliver(2))
        .progress.read()
        .join(first_run_df, PARTITION_KEY, "left")
    )
    columns = ["first_offset", "next_offset", "records", "total", "money"]
    return cast_decimals_to_double(
        progress_df.selectExpr(
            *PARTITION_KEY, "coalesce(first_run, 2) AS first_run", *columns
        )
    )


def log_archive_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    archived_until: datetime = ARCHIVED_UNTIL,
    retained_from: datetime = RETAINED_FROM,
) -> DataFrame:
    """Rebuild the daily overview from an archive and topics whose oldest records have expired.

    The stored log simulates both: it is archived up to ``archived_until`` and streamed from the
    earlier ``retained_from``.
    """
    folder = output_dir or new_work_folder(spark, "replay")
    source = stored_log(spark, data_dir)
    to_archive = FilteredSource(
        source, lambda df: df.filter(df.arrived_at < lit(archived_until))
    )
    retained = FilteredSource(
        source, lambda df: df.filter(df.arrived_at >= lit(retained_from))
    )
    archive = LogArchive(spark, f"{folder}/archive", CATCH_UP).run(to_archive).source
    provinces_df = read_provinces(spark, data_dir)
    return cast_decimals_to_double(
        rebuild_from_archive(f"{folder}/monitor", provinces_df, archive, retained)
    )


def _last_offsets_before(log_df: DataFrame, cutoff: datetime) -> DataFrame:
    by_partition = log_df.filter(col("arrived_at") < lit(cutoff)).groupBy(
        *PARTITION_KEY
    )
    return materialize(
        by_partition.agg(F.max("record_offset").alias("last_offset")), "ends"
    )


def _check_exactly_once(monitor: RechargeMonitor, consumed_source: Source) -> None:
    """Verify that a restart with no new input is a no-op and no record was quarantined twice."""
    tables = (monitor.quarantine, monitor.ledger, monitor.progress)
    versions = [table.version() for table in tables]
    monitor.run(consumed_source)
    if [table.version() for table in tables] != versions:
        raise DrillFailedError("a start without new input changed a table")
    if (
        duplicate := monitor.quarantine.read()
        .groupBy(*POSITION_KEY)
        .count()
        .filter("count > 1")
        .first()
    ):
        raise DrillFailedError(
            f"a record was quarantined more than once: {duplicate.asDict()}"
        )
