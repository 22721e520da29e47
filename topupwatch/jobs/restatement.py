"""Merge late-arriving notifications into a published table of daily aggregates."""

from __future__ import annotations

from datetime import UTC, datetime
from typing import override

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from topupwatch.functions.money import AMOUNT_TYPE, cast_decimals_to_double
from topupwatch.operators.kpis import facts_as_sums
from topupwatch.operators.records import extract_facts
from topupwatch.session import cached, new_work_folder
from topupwatch.settings import CATCH_UP, Subscription
from topupwatch.sources.replay import stored_log
from topupwatch.storage.tables import ChangeId, Table
from topupwatch.streaming.job import StreamJob

GRAIN_COLUMNS = ["day", "province_code"]
SUM_COLUMNS = ["total", "success", "money"]
PUBLISHED_UNTIL = datetime(2024, 3, 3, tzinfo=UTC)


class DailyProvinceTable:
    """Totals per day and province code. A merge overwrites only the affected day partitions."""

    SCHEMA = (
        f"day string, province_code string, total long, success long, money {AMOUNT_TYPE}, "
        "added_total long"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = Table(spark, path, self.SCHEMA, partition_by="day")

    def merge(self, sums: DataFrame, change_id: ChangeId, late: bool) -> None:
        """Add ``sums`` to the published totals, recording them as a restatement if ``late``.

        Idempotent per ``change_id``. ``sums`` is evaluated twice, so it should be cached or cheap
        to recompute.
        """
        if self.table.holds(change_id):
            return
        affected_days = [row.day for row in sums.select("day").distinct().collect()]
        restated = (
            self.table.read()
            .filter(col("day").isin(affected_days))
            .unionByName(
                sums.selectExpr(
                    *GRAIN_COLUMNS,
                    *SUM_COLUMNS,
                    f"if({late}, total, 0L) AS added_total",
                )
            )
            .groupBy(*GRAIN_COLUMNS)
            .agg(*(F.sum(name).alias(name) for name in (*SUM_COLUMNS, "added_total")))
        )
        self.table.replace_partitions(restated, change_id)

    def read(self) -> DataFrame:
        """Return the totals, with each row's count of late orders and its ``change_kind``."""
        return self.table.read().selectExpr(
            "*",
            """CASE added_total WHEN 0 THEN 'unchanged' WHEN total THEN 'inserted'
                                ELSE 'updated' END AS change_kind""",
        )


class Restatement(StreamJob):
    """Incrementally merges the log into the daily table, tracking progress in the checkpoint.

    Facts that arrived before ``published_until`` count toward the published totals, regardless of
    processing time. All other facts are applied as restatements.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        subscription: Subscription = Subscription(),
        published_until: datetime = PUBLISHED_UNTIL,
    ) -> None:
        super().__init__(spark, folder, subscription)
        self.published_until = published_until
        self.daily = DailyProvinceTable(spark, f"{folder}/daily_province")

    @override
    def prepare(self, stream: DataFrame) -> DataFrame:
        is_late = col("arrived_at") >= lit(self.published_until)
        return facts_as_sums(extract_facts(stream)).select(
            *GRAIN_COLUMNS, *SUM_COLUMNS, is_late.alias("late")
        )

    @override
    def store(self, batch: DataFrame, change: ChangeId) -> None:
        sums = batch.groupBy(*GRAIN_COLUMNS, "late").agg(
            *(F.sum(name).alias(name) for name in SUM_COLUMNS)
        )
        with cached(sums):
            for step, is_late in (("published", False), ("restated", True)):
                step_change_id = ChangeId(f"{change.writer}/{step}", change.number)
                self.daily.merge(
                    sums.filter(col("late") == is_late), step_change_id, is_late
                )


def late_day_restatement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    published_until: datetime = PUBLISHED_UNTIL,
) -> DataFrame:
    """Publish data that arrived before ``published_until``, then merge late data and flag changes.

    Rerunning with the same ``output_dir`` merges newly added files, regardless of their timestamps.
    """
    folder = output_dir or new_work_folder(spark, "restatement")
    job = Restatement(spark, folder, CATCH_UP, published_until)
    return cast_decimals_to_double(job.run(stored_log(spark, data_dir)).daily.read())
