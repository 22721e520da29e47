"""Rebuild the monitor after broker retention has deleted the older part of the log."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from topupwatch.operators.kpis import overview_from_counters
from topupwatch.operators.records import PARTITION_KEY
from topupwatch.settings import CATCH_UP, Subscription
from topupwatch.sources.streams import Source
from topupwatch.storage.tables import Table
from topupwatch.streaming.monitor import RechargeMonitor


def rebuild_from_archive(
    folder: str,
    provinces: DataFrame,
    archive: Source,
    topics: Source,
    subscription: Subscription = CATCH_UP,
) -> DataFrame:
    """Backfill a new monitor from ``archive``, then from all records retained in ``topics``.

    A record in both sources is counted once, as archived. The rebuild can be interrupted and rerun,
    and the service can resume from ``folder`` afterwards. Returns the daily overview, with each
    day's ``archived`` and ``streamed`` order counts.
    """
    spark = provinces.sparkSession
    archived_counts = Table(spark, f"{folder}/archived", "day string, archived long")
    unthrottled = replace(subscription, rate_cap=None)
    backfill = RechargeMonitor(
        spark, folder, provinces, unthrottled, deployment="archive"
    )
    if not archived_counts.version():
        if not backfill.epoch:
            offsets = backfill.run(archive).offsets()
            backfill.set_offsets(
                offsets.selectExpr(*PARTITION_KEY, "bigint(NULL) AS next_offset")
            )
        overview = overview_from_counters(backfill.ledger.read())
        archived_counts.replace(overview.selectExpr("day", "total AS archived"))

    monitor = RechargeMonitor(spark, folder, provinces, subscription).run(topics)
    overview = overview_from_counters(monitor.ledger.read()).join(
        archived_counts.read(), "day", "left"
    )
    return overview.fillna({"archived": 0}).selectExpr(
        "*", "total - archived AS streamed"
    )
