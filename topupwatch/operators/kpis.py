"""KPI aggregations. All measures are additive, so coarser grains roll up exactly from finer ones.

These functions take *sums*: rows with the four ``MEASURES``, at the requested grain or finer.
``facts_as_sums`` converts facts to this format.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from topupwatch.functions.money import AMOUNT_TYPE

MEASURES = ["total", "success", "money", "cost_ms"]
DETAIL_GRAIN = ["day", "hour", "minute", "province_code"]

# Counter layout read by the dashboard: (key family, field name expression, measure).
COUNTER_LAYOUT = [
    ("A", "'total'", "total"),
    ("A", "'success'", "success"),
    ("A", "'money'", "money"),
    ("A", "'cost'", "cost_ms"),
    ("B", "'total' || hour", "total"),
    ("B", "'success' || hour", "success"),
    ("C", "province", "success"),
    ("D", "'C:' || hour || minute", "success"),
    ("D", "'M:' || hour || minute", "money"),
]
FAMILIES = sorted({family for family, _, _ in COUNTER_LAYOUT})


def facts_as_sums(facts: DataFrame) -> DataFrame:
    """Convert facts to sums by setting ``total`` to 1 on each row."""
    return facts.withColumn("total", expr("1L"))


def rated_records_as_sums(rated: DataFrame) -> DataFrame:
    """Convert rated records to sums. Non-facts get null grain columns and zero measures."""
    defaults = {
        **dict.fromkeys(DETAIL_GRAIN, "NULL"),
        **dict.fromkeys(MEASURES[1:], "0"),
    }
    return rated.selectExpr(
        f"* EXCEPT ({', '.join(defaults)})",
        "if(status = 'OK', 1L, 0L) AS total",
        *(
            f"if(status = 'OK', {name}, {default}) AS {name}"
            for name, default in defaults.items()
        ),
    )


def roll_up(sums: DataFrame, *grain: Column | str) -> DataFrame:
    """Sum all measures per ``grain``."""
    return sums.groupBy(*grain).agg(
        *(expr(f"sum({name}) AS {name}") for name in MEASURES)
    )


def sum_facts(facts: DataFrame, *grain: Column | str) -> DataFrame:
    """Count facts and sum their measures per ``grain``."""
    return roll_up(facts_as_sums(facts), *grain)


def with_province(df: DataFrame, provinces: DataFrame) -> DataFrame:
    """Add the ``province`` name by exact code match, falling back to the code itself."""
    joined = df.join(provinces, "province_code", "left")
    return joined.withColumn(
        "province", coalesce("province_name", "province_code")
    ).drop("province_name")


def roll_up_by_province(
    sums: DataFrame, provinces: DataFrame, *grain: str
) -> DataFrame:
    """Sum measures per ``grain`` and province name, pre-aggregating by code before the lookup."""
    enriched = with_province(roll_up(sums, *grain, "province_code"), provinces)
    return roll_up(enriched, *grain, "province")


def daily_overview(sums: DataFrame) -> DataFrame:
    """Sum orders, successes, revenue and processing time per day."""
    return roll_up(sums, "day")


def hourly_orders(sums: DataFrame) -> DataFrame:
    """Sum orders and successes per hour."""
    return roll_up(sums, "day", "hour").drop("money", "cost_ms")


def province_success(sums: DataFrame, provinces: DataFrame) -> DataFrame:
    """Sum successes per day and province name; a province with only failures shows 0."""
    return roll_up_by_province(sums, provinces, "day").drop("total", "money", "cost_ms")


def minute_revenue(sums: DataFrame) -> DataFrame:
    """Sum successes and revenue per minute; a minute with only failures shows 0."""
    return roll_up(sums, "day", "hour", "minute").drop("total", "cost_ms")


def counter_increments(
    detail_sums: DataFrame, provinces: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Explode each row of sums at ``DETAIL_GRAIN`` into dashboard counter increments.

    Returns ``counter_key``, ``field_name``, ``amount`` and the ``passthrough_cols``. Zero increments
    are retained because they initialize their field.
    """
    increments = ", ".join(
        f"""struct('{family}-' || day AS counter_key, {field} AS field_name,
                   cast({measure} AS {AMOUNT_TYPE}) AS amount)"""
        for family, field, measure in COUNTER_LAYOUT
    )
    return with_province(detail_sums, provinces).selectExpr(
        f"inline(array({increments}))", *passthrough_cols
    )


def is_counter_key_for_days(days: Iterable[str]) -> Column:
    """Return a ``counter_key`` filter for ``days`` that supports predicate pushdown."""
    keys = ", ".join(f"'{family}-{day}'" for day in days for family in FAMILIES)
    return expr(f"counter_key IN ({keys})") if keys else lit(False)


def overview_from_counters(counters: DataFrame) -> DataFrame:
    """Reconstruct the daily overview from its counters."""

    def sum_field(name: str) -> Column:
        return expr(f"sum(amount) FILTER (WHERE field_name = '{name}')")

    return (
        counters.filter(col("counter_key").startswith("A-"))
        .groupBy(expr("substr(counter_key, 3) AS day"))
        .agg(
            sum_field("total").cast("long").alias("total"),
            sum_field("success").cast("long").alias("success"),
            sum_field("money").alias("money"),
            sum_field("cost").cast("long").alias("cost_ms"),
        )
    )


def has_result_and_day() -> Column:
    """Return the daily success counter's looser filter: notifications with a result code and day."""
    return expr("is_notification AND result_code IS NOT NULL AND length(day) <=> 8")
