"""Dashboard KPIs, computed directly from the stored log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    expr,
    lead,
    row_number,
    sequence,
    when,
)

from topupwatch.functions.money import cast_decimals_to_double
from topupwatch.functions.times import format_day, parse_day, pad_two_digits
from topupwatch.operators import kpis
from topupwatch.operators.records import validate_notifications
from topupwatch.sources.tables import read_facts, read_log, read_provinces, read_table

MINUTES_PER_DAY = 1440
DRILL_DOWN_GRAINS = [
    [],
    ["day"],
    ["day", "hour"],
    ["province"],
    ["day", "province"],
    ["day", "hour", "province"],
]


def kpi_daily_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total orders, successful orders, revenue and processing time per day."""
    return cast_decimals_to_double(kpis.daily_overview(_read_sums(spark, data_dir)))


def kpi_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and successful orders per hour."""
    return kpis.hourly_orders(_read_sums(spark, data_dir))


def kpi_province_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful orders per day and province name."""
    return kpis.province_success(
        _read_sums(spark, data_dir), read_provinces(spark, data_dir)
    )


def kpi_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the successful order count and revenue per minute."""
    return cast_decimals_to_double(kpis.minute_revenue(_read_sums(spark, data_dir)))


def kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all measures by day, hour and province, with subtotals for drill-down.

    The grouping sets expand only the hourly aggregates, not the facts.
    """
    dimensions = DRILL_DOWN_GRAINS[-1]
    grain_labels_sql = ", ".join(
        f"if({dim} IS NULL, NULL, '{dim}')" for dim in dimensions
    )
    subtotals = (
        _hourly_by_province(spark, data_dir)
        .groupingSets(DRILL_DOWN_GRAINS, *dimensions)
        .agg(*(F.sum(name).alias(name) for name in kpis.MEASURES))
    )
    return cast_decimals_to_double(subtotals).selectExpr(
        f"coalesce(nullif(concat_ws('_', {grain_labels_sql}), ''), 'all') AS grain",
        "*",
        "success / total AS success_rate",
        "try_divide(cost_ms, success) AS mean_cost_ms",
    )


def minute_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all 1,440 minutes of each day, with running totals since midnight."""
    day_window = Window.partitionBy("day").orderBy("busy_minute")
    minute_range = sequence(
        when(row_number().over(day_window) == 1, 0).otherwise(col("busy_minute")),
        lead("busy_minute", default=MINUTES_PER_DAY).over(day_window) - 1,
    )
    # Fill gaps: each minute with orders generates the empty minutes after it, and the day's first
    # also generates those before it.
    minutes = (
        kpis.minute_revenue(_read_sums(spark, data_dir))
        .withColumn("busy_minute", expr("int(hour) * 60 + int(minute)"))
        .withColumns(
            {
                "covered": minute_range,
                "success_so_far": F.sum("success").over(day_window),
                "money_so_far": F.sum("money").over(day_window),
            }
        )
        .withColumn("shown", explode("covered"))
    )
    return cast_decimals_to_double(
        minutes.select(
            "day",
            pad_two_digits(expr("shown div 60")).alias("hour"),
            pad_two_digits(expr("shown % 60")).alias("minute"),
            expr("if(shown = busy_minute, success, 0) AS success"),
            expr("if(shown = busy_minute, money, 0) AS money"),
            expr("if(shown >= busy_minute, success_so_far, 0) AS success_so_far"),
            expr("if(shown >= busy_minute, money_so_far, 0) AS money_so_far"),
        )
    )


def hourly_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each province's hourly totals with the previous day's, including drops to zero."""
    comparison = (
        _hourly_by_province(spark, data_dir)
        .withColumn("days_back", expr("explode(array(0, 1))"))
        .groupBy(
            date_add(parse_day("day"), "days_back").alias("date"), "hour", "province"
        )
        .agg(
            expr("sum(if(days_back = 0, total, 0)) AS total"),
            expr("sum(if(days_back = 0, money, 0)) AS money"),
            expr("sum(if(days_back = 1, total, 0)) AS previous_total"),
            expr("sum(if(days_back = 1, money, 0)) AS previous_money"),
        )
    )
    return cast_decimals_to_double(
        comparison.withColumn(
            "busiest", F.max("total").over(Window.partitionBy("date"))
        )
        .filter("busiest > 0")
        .select(
            format_day(col("date")).alias("day"),
            *comparison.columns[1:],
            expr("try_divide(total - previous_total, previous_total) AS total_change"),
        )
    )


def province_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the province lookup table with traffic to show mapped, unmapped and unused codes."""
    traffic = (
        kpis.roll_up(_read_sums(spark, data_dir), "province_code", "day")
        .groupBy("province_code")
        .agg(
            F.sum("total").alias("total"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )
    provinces = read_table(spark, data_dir, "province_codes")
    return traffic.join(provinces, "province_code", "full").selectExpr(
        "province_code",
        "coalesce(province_name, province_code) AS province",
        "province_name IS NOT NULL AS known",
        "coalesce(total, 0) AS total",
        "first_day",
        "last_day",
    )


def legacy_daily_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue and processing time under the daily success counter's looser validation.

    Successes with an invalid fee or invalid timestamps are counted separately rather than rejected.
    """
    return cast_decimals_to_double(
        _read_legacy_notifications(spark, data_dir)
        .groupBy("day")
        .agg(
            expr("count(*) AS total"),
            expr("coalesce(sum(money), 0) AS money"),
            expr("coalesce(sum(cost_ms), 0) AS cost_ms"),
            expr("count_if(money IS NULL) AS without_fee"),
            expr("count_if(cost_ms IS NULL) AS without_time"),
        )
    )


def monitor_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the daily success counter with the full monitor, counting differences by reason."""
    status_by_column = {
        "current_success": "OK",
        "bad_request_id": "BAD_REQUEST_ID",
        "bad_receive_time": "BAD_RECEIVE_TIME",
        "bad_fee": "BAD_FEE",
        "no_province": "NO_PROVINCE",
    }
    status_sums = (
        expr(f"sum(if(status = '{status}', success, 0)) AS {name}")
        for name, status in status_by_column.items()
    )
    grouped_by_day = _read_legacy_notifications(spark, data_dir).groupBy("day")
    return grouped_by_day.agg(F.sum("success").alias("legacy_success"), *status_sums)


def _read_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.facts_as_sums(read_facts(spark, data_dir))


def _hourly_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    provinces = read_provinces(spark, data_dir)
    return kpis.roll_up_by_province(
        _read_sums(spark, data_dir), provinces, "day", "hour"
    )


def _read_legacy_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_notifications(read_log(spark, data_dir)).filter(
        kpis.has_result_and_day()
    )
