"""Streaming job that continuously updates baselines and alerts on per-minute anomalies."""

from __future__ import annotations

from typing import override

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from topupwatch.models import minute_anomalies as model
from topupwatch.operators.records import (
    NOTIFICATION_SERVICE,
    nullify_other_payloads,
    validate_records,
)
from topupwatch.session import cached, new_work_folder
from topupwatch.settings import CATCH_UP, Subscription
from topupwatch.sources.replay import stored_log
from topupwatch.storage.tables import ChangeId, MergeTable, Table
from topupwatch.streaming.job import StreamJob


class MinuteAnomalies(StreamJob):
    """Recomputes baselines and per-minute anomaly scores for the days affected by each batch.

    Scoring covers 1,440 rows per day regardless of traffic. Late-arriving orders can retract alerts.
    """

    threshold = 4.0

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        subscription: Subscription = Subscription(batch_interval=60),
    ) -> None:
        super().__init__(spark, folder, subscription)
        self.minutes = MergeTable(
            spark,
            f"{folder}/minutes",
            model.MINUTE_SCHEMA,
            model.MINUTE_MERGE,
            sort_by="day_no",
        )
        self.norms = Table(
            spark,
            f"{folder}/norms",
            "day_no long, hour_start timestamp, history_days long, usual_volume double, "
            "usual_rate double, usual_log_ms double, usual_log_variance double",
            partition_by="day_no",
        )
        self.alerts = Table(
            spark,
            f"{folder}/alerts",
            "day_no long, minute_start timestamp, measure string, "
            "observed double, expected double, score double",
            partition_by="day_no",
        )
        self.days = MergeTable(
            spark, f"{folder}/days", model.DAY_SCHEMA, model.DAY_MERGE
        )

    @override
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        log_df = nullify_other_payloads(stream_df, NOTIFICATION_SERVICE)
        return model.minute_contributions(validate_records(log_df))

    @override
    def store(self, batch_df: DataFrame, change_id: ChangeId) -> None:
        if self.days.holds(change_id):
            return
        day_aggs = [
            aggregate(name).alias(name) for name, aggregate in model.DAY_MERGE.items()
        ]
        sum_aggs = (F.sum(name).alias(name) for name in model.SUM_COLUMNS)
        with cached(
            batch_df.groupBy("day_no", "minute_start").agg(*sum_aggs, *day_aggs)
        ) as agg_df:
            self.minutes.append(agg_df.filter("day_no IS NOT NULL"), change_id)
            batch_days = agg_df.groupBy("day_no").agg(*day_aggs).collect()
            if batch_days:
                self._rescore(self.days.read().collect(), batch_days, change_id)
            # Commit this last so that a retried batch computes the same affected days.
            self.days.upsert(agg_df, change_id)

    def _rescore(
        self, stored_days: list[Row], batch_days: list[Row], change_id: ChangeId
    ) -> None:
        coverage = model.Coverage.of(stored_days + batch_days)
        previous_coverage = model.Coverage.of(stored_days) if stored_days else None
        days = coverage.affected_days(
            previous_coverage, (row.day_no for row in batch_days)
        )
        if not days:
            return
        day_filter = col("day_no").isin(*coverage.with_history(days))
        minutes_df = self.minutes.read(lambda df: df.filter(day_filter))
        self.norms.replace_partitions(
            model.compute_baselines(minutes_df, coverage, days), change_id, days
        )
        baselines_df = self.norms.read().filter(col("day_no").isin(*days))
        anomalies_df = model.find_anomalies(
            minutes_df, baselines_df, coverage, self.threshold
        )
        self.alerts.replace_partitions(anomalies_df, change_id, days)


def minute_anomaly_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the stored log; return minutes with anomalous volume, success rate or latency."""
    job = MinuteAnomalies(
        spark, output_dir or new_work_folder(spark, "anomalies"), CATCH_UP
    )
    return job.run(stored_log(spark, data_dir)).alerts.read().drop("day_no")
