"""Streaming per-minute and sliding-window metrics, aggregated per batch and upserted."""

from __future__ import annotations

from datetime import timedelta
from typing import override

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from topupwatch.functions.money import AMOUNT_TYPE, cast_decimals_to_double
from topupwatch.functions.times import MINUTE, floor_timestamp, add_duration
from topupwatch.operators.kpis import facts_as_sums, with_province
from topupwatch.operators.records import extract_facts
from topupwatch.session import cached, new_work_folder
from topupwatch.settings import CATCH_UP, Subscription
from topupwatch.sources.replay import stored_log
from topupwatch.sources.tables import read_provinces
from topupwatch.storage.schemas import FACT_SCHEMA
from topupwatch.storage.tables import ChangeId, MergeTable, Table
from topupwatch.streaming.job import StreamJob


class OnTimeMinutes(StreamJob):
    """Computes each minute's metrics as of ``grace`` after it ends; late facts go to a side table."""

    grace = timedelta(minutes=10)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        subscription: Subscription = Subscription(),
    ) -> None:
        super().__init__(spark, folder, subscription)
        self.late_facts = Table(spark, f"{folder}/late_facts", FACT_SCHEMA)
        self.minutes = MergeTable(
            spark,
            f"{folder}/minutes",
            f"day string, hour string, minute string, success long, money {AMOUNT_TYPE}, "
            f"late_total long, late_money {AMOUNT_TYPE}",
            dict.fromkeys(("success", "money", "late_total", "late_money"), F.sum),
        )

    @override
    def prepare(self, stream: DataFrame) -> DataFrame:
        late_cutoff = add_duration(
            floor_timestamp("started_at", MINUTE), MINUTE + self.grace
        )
        fact = struct(*self.late_facts.schema.names)
        late_fact = when(col("arrived_at") >= late_cutoff, fact).alias("late")
        return extract_facts(stream).select(
            *self.minutes.keys, "success", "money", late_fact
        )

    @override
    def store(self, batch: DataFrame, change_id: ChangeId) -> None:
        # On-time facts are aggregated per minute; each late fact keeps its own row.
        aggregated_df = batch.groupBy(*self.minutes.keys, "late").agg(
            F.sum("success").alias("success"), F.sum("money").alias("money")
        )
        with cached(aggregated_df):
            self.late_facts.append(
                aggregated_df.filter("late IS NOT NULL").select("late.*"), change_id
            )
            metrics_df = aggregated_df.selectExpr(
                *self.minutes.keys,
                "if(late IS NULL, success, 0) AS success",
                "if(late IS NULL, money, 0) AS money",
                "if(late IS NULL, 0, 1) AS late_total",
                "if(late IS NULL, 0, money) AS late_money",
            )
            self.minutes.upsert(metrics_df, change_id)


class SlidingSuccessRate(StreamJob):
    """Computes each province's success rate over sliding windows of order start time."""

    length = timedelta(minutes=15)
    slide = timedelta(minutes=5)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        provinces: DataFrame,
        subscription: Subscription = Subscription(),
    ) -> None:
        super().__init__(spark, folder, subscription)
        self.provinces = provinces
        self.windows = MergeTable(
            spark,
            f"{folder}/windows",
            "window_start timestamp, province string, total long, success long",
            {"total": F.sum, "success": F.sum},
        )

    @override
    def prepare(self, stream: DataFrame) -> DataFrame:
        slide_start = floor_timestamp("started_at", self.slide).alias("step")
        return facts_as_sums(extract_facts(stream)).select(
            slide_start, "province_code", "total", "success"
        )

    @override
    def store(self, batch: DataFrame, change_id: ChangeId) -> None:
        # Pre-aggregate per slide interval to avoid replicating facts across overlapping windows.
        slide_totals_df = batch.groupBy("step", "province_code").agg(
            F.sum("total").alias("total"), F.sum("success").alias("success")
        )
        window = F.window(
            "step", *(f"{t.seconds} seconds" for t in (self.length, self.slide))
        )
        updates_df = with_province(slide_totals_df, self.provinces).withColumn(
            "window_start", window["start"]
        )
        self.windows.upsert(updates_df, change_id)

    def success_rates(self) -> DataFrame:
        """Return the stored windows with their order success rates."""
        return self.windows.read().withColumn("success_rate", expr("success / total"))


def stream_minute_on_time(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the stored log and return per-minute metrics, with late data counted separately."""
    job = OnTimeMinutes(
        spark, output_dir or new_work_folder(spark, "on-time"), CATCH_UP
    )
    return cast_decimals_to_double(job.run(stored_log(spark, data_dir)).minutes.read())


def stream_sliding_success(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the stored log and return province success rates (15-minute window, 5-minute slide)."""
    folder = output_dir or new_work_folder(spark, "sliding")
    job = SlidingSuccessRate(spark, folder, read_provinces(spark, data_dir), CATCH_UP)
    return job.run(stored_log(spark, data_dir)).success_rates()
