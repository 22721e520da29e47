"""Inactivity alerts for provinces that stop sending data, which counters alone cannot detect."""

from __future__ import annotations

from datetime import timedelta
from typing import override

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lead, when

from topupwatch.functions.times import (
    floor_timestamp,
    duration_to_micros,
    micros_between,
)
from topupwatch.operators.records import (
    NOTIFICATION_SERVICE,
    nullify_other_payloads,
    validate_records,
)
from topupwatch.session import new_work_folder
from topupwatch.settings import CATCH_UP, Subscription
from topupwatch.sources.replay import stored_log
from topupwatch.sources.tables import read_provinces
from topupwatch.storage.tables import ChangeId, MergeTable, Table
from topupwatch.streaming.job import StreamJob


class ProvinceInactivityAlerts(StreamJob):
    """Opens an alert when a province's inactivity exceeds ``tolerance`` and closes it on recovery.

    Only fresh notifications count as activity; a flushed backlog does not. ``activity`` stores
    their first and last arrival time per province and ``tolerance``-sized time bucket. All other
    records are aggregated under a null province code, since they still advance stream time.
    """

    tolerance = timedelta(hours=2)
    freshness = timedelta(minutes=10)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        provinces: DataFrame,
        subscription: Subscription = Subscription(),
    ) -> None:
        super().__init__(spark, folder, subscription)
        self.provinces = provinces
        self.activity = MergeTable(
            spark,
            f"{folder}/activity",
            "province_code string, slot timestamp, first_at timestamp, last_at timestamp",
            {"first_at": F.min, "last_at": F.max},
        )
        self.alerts = Table(
            spark,
            f"{folder}/alerts",
            "province_code string, silent_from timestamp, silent_until timestamp",
        )

    @override
    def prepare(self, stream: DataFrame) -> DataFrame:
        validated_df = validate_records(
            nullify_other_payloads(stream, NOTIFICATION_SERVICE)
        )
        is_fresh = micros_between("started_at", "arrived_at").between(
            0, duration_to_micros(self.freshness)
        )
        is_active = expr("status = 'OK'") & is_fresh
        return validated_df.select(
            when(is_active, col("province_code")).alias("province_code"),
            floor_timestamp("arrived_at", self.tolerance).alias("slot"),
            col("arrived_at").alias("first_at"),
            col("arrived_at").alias("last_at"),
        )

    @override
    def store(self, batch: DataFrame, change_id: ChangeId) -> None:
        self.activity.upsert(batch, change_id)
        activity_df = self.activity.read()
        latest_arrival = activity_df.agg(F.max("last_at")).scalar()
        next_active_at = lead("first_at").over(
            Window.partitionBy("province_code").orderBy("slot")
        )
        gaps_df = activity_df.join(self.provinces, "province_code", "left_semi").select(
            "province_code",
            col("last_at").alias("silent_from"),
            next_active_at.alias("silent_until"),
        )
        gap_micros = micros_between(
            "silent_from", coalesce("silent_until", latest_arrival)
        )
        self.alerts.replace(
            gaps_df.filter(gap_micros > duration_to_micros(self.tolerance)), change_id
        )


def stream_province_silence(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the stored log and return each known province's open and closed inactivity alerts."""
    folder = output_dir or new_work_folder(spark, "silence")
    job = ProvinceInactivityAlerts(
        spark, folder, read_provinces(spark, data_dir), CATCH_UP
    )
    return job.run(stored_log(spark, data_dir)).alerts.read()
