"""Change feed for the dashboard's counters, at batch-interval granularity."""

from __future__ import annotations

from datetime import timedelta
from typing import override

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, greatest, unix_micros

from topupwatch.functions.money import AMOUNT_TYPE, cast_decimals_to_double
from topupwatch.functions.times import (
    DAY,
    floor_timestamp,
    add_duration,
    format_utc_day,
)
from topupwatch.operators import kpis
from topupwatch.operators.counters import (
    COUNTER_KEY_COLUMNS,
    RETENTION,
    get_live_counters,
    with_lifetimes,
)
from topupwatch.session import new_work_folder
from topupwatch.settings import CATCH_UP, Subscription
from topupwatch.sources.replay import stored_log
from topupwatch.sources.tables import read_provinces
from topupwatch.storage.schemas import COUNTER_SCHEMA
from topupwatch.storage.tables import ChangeId, KeyedTable, Table
from topupwatch.streaming.monitor import RechargeMonitor

FEED_KEY = ["batch_start", *COUNTER_KEY_COLUMNS]
FEED_SCHEMA = (
    f"batch_start timestamp, counter_key string, field_name string, added {AMOUNT_TYPE}, "
    f"amount {AMOUNT_TYPE}, expires_at timestamp, fresh boolean"
)


class CounterFeed(RechargeMonitor):
    """A monitor that also maintains the unexpired counter ``values`` and their change ``feed``.

    The feed has one row per batch interval (by arrival time) and updated field. Each row holds the
    increment (``added``), the new ``amount`` and expiry, and whether the key was newly created
    (``fresh``), in which case readers must drop its older fields. Out-of-order records update the
    rows from their own interval onward; earlier rows are never read.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        provinces: DataFrame,
        subscription: Subscription = Subscription(),
    ) -> None:
        if DAY % subscription.batch_length:
            raise ValueError("the batch interval must divide a day")
        super().__init__(spark, folder, provinces, subscription)
        self.feed = KeyedTable(
            spark, f"{folder}/feed", FEED_SCHEMA, FEED_KEY, "batch_start"
        )
        self.values = Table(
            spark, f"{folder}/values", f"{COUNTER_SCHEMA}, expires_at timestamp"
        )
        self._touched = kpis.is_counter_key_for_days([])

    @property
    @override
    def write_period(self) -> timedelta:
        return self.subscription.batch_length

    @override
    def store_counters(self, detail_df: DataFrame, change_id: ChangeId) -> None:
        super().store_counters(detail_df, change_id)
        detail_df = detail_df.withColumn(
            "batch_start", floor_timestamp("last_written_at", self.write_period)
        )
        start_by_day = dict(
            detail_df.groupBy("day").agg(F.min(unix_micros("batch_start"))).collect()
        )
        self._touched = kpis.is_counter_key_for_days(start_by_day)
        if not start_by_day:
            return
        is_affected = self._touched & expr(
            f"batch_start >= timestamp_micros({min(start_by_day.values())}L)"
        )
        published_df = self.feed.read(lambda df: df.filter(is_affected))
        new_df = kpis.counter_increments(
            detail_df, self.provinces, "batch_start", "last_written_at"
        )
        new_df = new_df.select(
            *FEED_KEY, "amount", add_duration("last_written_at", RETENTION)
        )
        increments_df = published_df.select(*FEED_KEY, "added", "expires_at").union(
            new_df
        )
        self.feed.upsert(self._with_values(increments_df), change_id)

    @override
    def save_progress(self, partitions_df: DataFrame, change_id: ChangeId) -> None:
        now = greatest(self.now(), partitions_df.agg(F.max("last_arrived_at")).scalar())
        unchanged_df = self.values.read().filter(
            ~self._touched & (col("expires_at") >= now)
        )
        updated_df = get_live_counters(
            self.ledger.read(lambda df: df.filter(self._touched)), now
        )
        self.values.replace(unchanged_df.unionByName(updated_df), change_id)
        super().save_progress(partitions_df, change_id)

    def _with_values(self, increments_df: DataFrame) -> DataFrame:
        """Build feed rows from all increments to the affected keys from a given interval onward.

        A field's value after an interval is its ledger total at the end of the write day minus that
        day's later increments. This limits each window to at most one day of intervals.
        """
        lifetime_window = Window.partitionBy(*COUNTER_KEY_COLUMNS, "life_no").orderBy(
            "write_day"
        )
        daily_df = with_lifetimes(
            self.ledger.read(lambda df: df.filter(self._touched))
        ).select(
            *COUNTER_KEY_COLUMNS,
            "write_day",
            "born_at",
            F.sum("amount").over(lifetime_window).alias("closing"),
        )
        intervals_df = increments_df.groupBy(*FEED_KEY).agg(
            F.sum("added").alias("added"), F.max("expires_at").alias("expires_at")
        )
        day_window_desc = Window.partitionBy(*COUNTER_KEY_COLUMNS, "write_day").orderBy(
            desc("batch_start")
        )
        later_increments = F.sum("added").over(day_window_desc) - col("added")
        key_window = Window.partitionBy("batch_start", "counter_key")
        return (
            intervals_df.withColumn("write_day", format_utc_day("batch_start"))
            .join(daily_df, [*COUNTER_KEY_COLUMNS, "write_day"])
            .select(
                *FEED_KEY,
                "added",
                (col("closing") - later_increments).alias("amount"),
                F.max("expires_at").over(key_window).alias("expires_at"),
                (col("born_at") >= col("batch_start")).alias("fresh"),
            )
        )


def counter_publish_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the stored log and return the counter changes for each two-second batch interval."""
    folder = output_dir or new_work_folder(spark, "counter-feed")
    job = CounterFeed(spark, folder, read_provinces(spark, data_dir), CATCH_UP)
    return cast_decimals_to_double(job.run(stored_log(spark, data_dir)).feed.read())
