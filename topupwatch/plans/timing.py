"""Metrics for order latency, concurrency and late-arriving notifications."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    percentile_approx,
    pmod,
    sha2,
    unhex,
    when,
)

from topupwatch.functions.money import cast_decimals_to_double
from topupwatch.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_timestamp,
    duration_to_micros,
    micros_between,
    time_bucket_index,
    pad_two_digits,
    format_utc_day,
)
from topupwatch.operators.counters import RETENTION
from topupwatch.operators.durations import (
    clip_outliers,
    duration_histogram,
    exact_percentiles,
)
from topupwatch.operators.kpis import sum_facts, with_province
from topupwatch.operators.ordering import with_running_aggregates, with_span_numbers
from topupwatch.session import materialize
from topupwatch.sources.tables import read_facts, read_provinces

SERVICE_LEVELS = (50, 95, 99)
# The relative rank error of an approximate percentile is about 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000
LATENESS_BUCKETS = {
    "within_2s": timedelta(seconds=2),
    "within_1m": MINUTE,
    "within_1h": HOUR,
    "within_48h": RETENTION,
}


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact duration percentiles of successful orders per day and province."""
    keys = ["day", "province"]
    successful_df = with_province(
        _read_successful_facts(spark, data_dir), read_provinces(spark, data_dir)
    )
    percentiles_df = exact_percentiles(
        duration_histogram(successful_df, keys), keys, SERVICE_LEVELS
    )
    return percentiles_df.withColumnRenamed("values", "success")


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly and daily duration percentiles in a single pass using mergeable sketches."""
    quantiles = [percent / 100 for percent in SERVICE_LEVELS]
    return (
        _read_successful_facts(spark, data_dir)
        .groupingSets([["day", "hour"], ["day"]], "day", "hour")
        .agg(
            count("*").alias("success"),
            percentile_approx("cost_ms", quantiles, PERCENTILE_ACCURACY).alias(
                "levels"
            ),
        )
        .selectExpr(
            "day",
            "coalesce(hour, 'all') AS hour",
            "success",
            *(
                f"levels[{index}] AS p{percent}_ms"
                for index, percent in enumerate(SERVICE_LEVELS)
            ),
        )
    )


def slow_order_limits(
    spark: SparkSession, data_dir: str, num_stddevs: int = 3
) -> DataFrame:
    """Compute each province's slow-order alert threshold from durations with outliers clipped."""
    histogram_df = duration_histogram(
        _read_successful_facts(spark, data_dir), ["province_code"]
    )
    baseline_df = clip_outliers(histogram_df, "province_code", num_stddevs)
    threshold = col("mean_ms") + num_stddevs * col("deviation_ms")
    return baseline_df.withColumn("limit_ms", threshold).drop("deviation_ms")


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each day's notifications by the delay between event time and arrival in the topic."""
    bucket = _lateness_bucket(micros_between("notified_at", "arrived_at"))
    totals_df = sum_facts(read_facts(spark, data_dir), "day", bucket)
    share = col("total") / F.sum("total").over(Window.partitionBy("day"))
    return cast_decimals_to_double(
        totals_df.select("day", "band", "total", "money", share.alias("share"))
    )


def resent_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how duplicates inflate daily KPIs, bucketed by the delay from first to last copy.

    The buckets show how long deduplication state must be retained.
    """
    payload_stats_df = (
        read_facts(spark, data_dir)
        .groupBy("day", unhex(sha2("payload", 256)))
        .agg(
            expr("count(*) - 1 AS copies"),
            expr("sum(money) - min(money) AS extra_money"),
            expr(
                "min(xxhash64(topic_name)) != max(xxhash64(topic_name)) AS across_topics"
            ),
            _lateness_bucket(micros_between(F.min("arrived_at"), F.max("arrived_at"))),
        )
    )
    return cast_decimals_to_double(
        payload_stats_df.filter("copies > 0")
        .groupBy("day", "band")
        .agg(
            expr("count(*) AS lines"),
            expr("count_if(across_topics) AS across_topics"),
            expr("sum(copies) AS extra_total"),
            expr("sum(extra_money) AS extra_money"),
        )
    )


def expiry_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose counters expired and were recreated by a late order, with the totals lost.

    From ``restarted_at`` on, the dashboard shows only late arrivals, so the day needs a backfill.
    """
    arrivals_df = (
        read_facts(spark, data_dir)
        .groupBy("day", floor_timestamp("arrived_at", DAY))
        .agg(
            expr("min(arrived_at) AS first"),
            expr("max(arrived_at) AS last"),
            expr("count(*) AS total"),
            expr("sum(money) AS money"),
        )
    )
    return cast_decimals_to_double(
        with_span_numbers(arrivals_df, ["day"], "first", "last", RETENTION)
        .withColumn("lives", F.max("span_no").over(Window.partitionBy("day")))
        .filter("lives > 1")
        .groupBy("day", expr("lives - 1 AS restarts"))
        .agg(
            expr("min(first) FILTER (WHERE span_no = lives) AS restarted_at"),
            expr("sum(total) AS total"),
            expr("sum(money) AS money"),
            expr("sum(total) FILTER (WHERE span_no < lives) AS lost_total"),
            expr("sum(money) FILTER (WHERE span_no < lives) AS lost_money"),
        )
    )


def orders_in_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent orders per hour, for capacity planning.

    Starts and ends become +1 and -1 deltas, summed per millisecond. Per-minute peaks are computed
    in parallel, since orders still open from earlier minutes only add a constant to each peak.
    """
    orders_df = (
        read_facts(spark, data_dir)
        .groupBy("request_id")
        .agg(F.min("started_at").alias("opened"), F.min("notified_at").alias("closed"))
        .filter("closed > opened")
    )
    deltas_df = (
        orders_df.selectExpr("stack(2, opened, 1, closed, -1) AS (instant, step)")
        .groupBy("instant")
        .agg(F.sum("step").alias("step"), expr("count_if(step > 0) AS starts"))
        .withColumn("minute", floor_timestamp("instant", MINUTE))
    )
    minute_window = Window.partitionBy("minute")
    minute_peaks_df = (
        deltas_df.withColumn(
            "load", F.sum("step").over(minute_window.orderBy("instant"))
        )
        .withColumn(
            "peak", F.max(expr("if(starts > 0, load, NULL)")).over(minute_window)
        )
        .groupBy("minute", "peak")
        .agg(
            expr("sum(starts) AS orders"),
            expr("sum(step) AS net"),
            expr("min(instant) FILTER (WHERE starts > 0 AND load = peak) AS peak_at"),
        )
    )
    minute_peaks_df = materialize(minute_peaks_df, "minutes")
    day = floor_timestamp("minute", DAY)
    hour = pad_two_digits(pmod(time_bucket_index("minute", HOUR), lit(24)))
    return (
        with_running_aggregates(
            minute_peaks_df, [], day, ["minute"], open_after=(F.sum, "net")
        )
        .withColumn("peak", expr("peak + open_after - net"))
        .filter("orders > 0")
        .groupBy(format_utc_day("minute").alias("day"), hour.alias("hour"))
        .agg(
            expr("sum(orders) AS orders"),
            expr("max(peak) AS peak_in_flight"),
            expr("min_by(peak_at, struct(-peak, peak_at)) AS peak_at"),
        )
    )


def _read_successful_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_facts(spark, data_dir).filter("success = 1")


def _lateness_bucket(delay_micros: Column) -> Column:
    bucket = when(delay_micros < 0, "early")
    for name, max_delay in LATENESS_BUCKETS.items():
        bucket = bucket.when(delay_micros <= duration_to_micros(max_delay), name)
    return bucket.otherwise("later").alias("band")
