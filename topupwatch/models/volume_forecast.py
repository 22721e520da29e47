"""Order volume forecast for each province's hourly chart."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, collect_list, count, explode, expr, lit, sqrt

from topupwatch.functions.times import pad_two_digits
from topupwatch.session import materialize
from topupwatch.sources.tables import read_facts, read_table

FIRST_FORECAST_DAY = date(2024, 3, 3)


def consecutive_days(start_date: date, num_days: int) -> list[str]:
    """Return ``num_days`` consecutive days from ``start_date``, formatted as yyyyMMdd."""
    return [
        f"{start_date + timedelta(days=offset):%Y%m%d}" for offset in range(num_days)
    ]


def usual_volume(
    hourly: DataFrame, province_codes: DataFrame, history: list[str]
) -> DataFrame:
    """Compute a ``forecast`` per province code and hour of day from totals on ``history`` days.

    Each hour's mean is adjusted halfway towards the average of its two neighbouring hours. The
    adjustment is capped at the mean's standard error, to smooth noise but preserve daily peaks.
    """
    hour_window = Window.partitionBy("province_code").orderBy("hour_no")
    full_day_window = hour_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    neighbour_mean = "(curve[pmod(hour_no - 1, 24)] + curve[pmod(hour_no + 1, 24)]) / 2"
    adjustment = f"greatest(-error, least(error, ({neighbour_mean} - mean) / 2))"
    return (
        _hourly_means(hourly, province_codes, history)
        .withColumn("curve", collect_list("mean").over(full_day_window))
        .selectExpr("province_code", "hour", f"mean + {adjustment} AS forecast")
    )


def hourly_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_FORECAST_DAY,
    history_days: int = 8,
    horizon_days: int = 2,
) -> DataFrame:
    """Return forecast and actual hourly orders for every known province from ``first_day`` on."""
    history = consecutive_days(first_day - timedelta(days=history_days), history_days)
    horizon = consecutive_days(first_day, horizon_days)
    hourly = (
        read_facts(spark, data_dir)
        .filter(col("day").isin(history + horizon))
        .groupBy("province_code", "day", "hour")
        .agg(count("*").alias("total"))
    )
    hourly = materialize(hourly, "hourly")
    province_codes = read_table(spark, data_dir, "province_codes").select(
        "province_code"
    )
    return (
        usual_volume(hourly, province_codes, history)
        .withColumn("day", explode(lit(horizon)))
        .join(hourly, ["province_code", "day", "hour"], "left")
        .selectExpr(
            "province_code", "day", "hour", "coalesce(total, 0) AS total", "forecast"
        )
    )


def _hourly_means(
    hourly: DataFrame, province_codes: DataFrame, history: list[str]
) -> DataFrame:
    """Compute the ``mean`` and its standard ``error`` for all 24 hours of every province code.

    Outliers are first capped at twice the hour's median plus three Poisson standard deviations.
    """
    counts = (
        hourly.filter(col("day").isin(history))
        .groupBy("province_code", "hour")
        .agg(collect_list("total").alias("seen"))
    )
    num_days = len(history)
    return (
        province_codes.withColumn("hour_no", expr("explode(sequence(0, 23))"))
        .withColumn("hour", pad_two_digits(col("hour_no")))
        .join(counts, ["province_code", "hour"], "left")
        .selectExpr(
            "*",
            f"coalesce(get(sort_array(seen, false), {(num_days - 1) // 2}), 0) AS median",
            "2 * median + 3 * sqrt(median + 1) AS ceiling",
        )
        .withColumn(
            "seen", expr("transform(coalesce(seen, array()), n -> least(n, ceiling))")
        )
        .withColumn("mean", expr("aggregate(seen, 0D, (sum, n) -> sum + n)") / num_days)
        .withColumn(
            "square", expr("aggregate(seen, 0D, (sum, n) -> sum + n * n)") / num_days
        )
        .withColumn("error", sqrt(expr("greatest(square - mean * mean, 0)") / num_days))
    )
