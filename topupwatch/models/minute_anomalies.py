"""Per-minute anomaly detection against hourly baselines.

Traffic has daily seasonality, so an hour's baseline is the median of the same hour over the
previous week. It uses earlier days only and is robust to past incidents.

Scores are z-scores after a variance-stabilizing transform: square root for counts, arcsine for
rates and logarithm for durations. Sampling noise shrinks as traffic grows, so the variance also
includes a drift term; otherwise every minute of a high-volume feed would be flagged.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from datetime import timedelta
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile, unix_micros, when

from topupwatch.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_timestamp,
    duration_to_micros,
    time_bucket_index,
)

# ``day_no`` is in UTC days since the epoch; arrival times are in epoch microseconds.
MINUTE_SCHEMA = (
    "day_no long, minute_start timestamp, total long, success long, log_ms decimal(38,9), "
    "log_ms_squared decimal(38,9)"
)
SUM_COLUMNS = ["total", "success", "log_ms", "log_ms_squared"]
MINUTE_MERGE = dict.fromkeys(SUM_COLUMNS, F.sum)
DAY_SCHEMA = "day_no long, first_arrival long, last_arrival long"
DAY_MERGE = {"first_arrival": F.min, "last_arrival": F.max}

HISTORY_DAYS = 7
MIN_HISTORY_DAYS = 2
# To allow for late orders, a minute is scored only once the log is this far past its start.
SETTLING_TIME = timedelta(minutes=11)
# Expected day-to-day drift: volume as a fraction, rate in radians, duration on a log scale.
VOLUME_DRIFT = 0.25
RATE_DRIFT = 0.1
TIME_DRIFT = 0.15

_CHECKS = {
    "volume": (
        "total",
        "usual_volume",
        f"""2 * (sqrt(total + 0.375) - sqrt(usual_volume + 0.375))
            / sqrt(1 + pow({VOLUME_DRIFT}, 2) * usual_volume)""",
    ),
    "success_rate": (
        "try_divide(success, total)",
        "usual_rate",
        f"""2 * (asin(sqrt((success + 0.375) / (total + 0.75))) - asin(sqrt(usual_rate)))
            / sqrt(try_divide(1, total) + pow({RATE_DRIFT}, 2))""",
    ),
    "typical_ms": (
        "exp(try_divide(double(log_ms), success))",
        "exp(usual_log_ms)",
        f"""(try_divide(double(log_ms), success) - usual_log_ms)
            / sqrt(try_divide(usual_log_variance, success) + pow({TIME_DRIFT}, 2))""",
    ),
}


@dataclass(frozen=True)
class Coverage:
    """The log's arrival time range and the ``days`` to score within it.

    Days with orders are scored, as is the week after each, to detect missing traffic. An arrival
    with an incorrect year therefore adds only a few days.
    """

    first: int
    last: int
    days: frozenset[int]

    @classmethod
    def of(cls, day_rows: Collection[tuple[int | None, int, int]]) -> Self:
        """Build the coverage from a non-empty collection of ``DAY_SCHEMA`` rows."""
        days, first_arrivals, last_arrivals = zip(*day_rows)
        day_range = range(
            min(first_arrivals) // duration_to_micros(DAY),
            max(last_arrivals) // duration_to_micros(DAY) + 1,
        )
        active_days = (day for day in days if day is not None and day in day_range)
        scored_days = frozenset(
            day for day in _include_following_week(active_days) if day in day_range
        )
        return cls(min(first_arrivals), max(last_arrivals), scored_days)

    def affected_days(
        self, previous: Self | None, new_order_days: Iterable[int | None]
    ) -> set[int]:
        """Return the days whose baselines or alerts may have changed since ``previous``."""
        if previous is None:
            return set(self.days)
        changed = set(new_order_days) | (self.days - previous.days)
        if self.first < previous.first:
            changed.add(previous.first // duration_to_micros(DAY))
        affected = _include_following_week(changed & self.days)
        if self.last > previous.last:
            first_pending_day = (
                previous.last - duration_to_micros(SETTLING_TIME)
            ) // duration_to_micros(DAY)
            affected |= {day for day in self.days if day >= first_pending_day}
        return affected & self.days

    def with_history(self, days: Iterable[int]) -> set[int]:
        """Return the covered days among ``days`` and their baseline lookback windows."""
        return {
            day - lag for day in days for lag in range(HISTORY_DAYS + 1)
        } & self.days


def _include_following_week(days: Iterable[int]) -> set[int]:
    return {day + offset for day in days for offset in range(HISTORY_DAYS + 1)}


def minute_contributions(rated: DataFrame) -> DataFrame:
    """Return each rated record's contribution to its minute. Non-facts add only an arrival time."""
    is_fact = F.expr("status = 'OK'")
    log_ms = when(is_fact & F.expr("success = 1"), F.expr("ln(greatest(cost_ms, 1))"))
    return rated.select(
        when(is_fact, time_bucket_index("started_at", DAY)).alias("day_no"),
        when(is_fact, floor_timestamp("started_at", MINUTE)).alias("minute_start"),
        is_fact.cast("long").alias("total"),
        when(is_fact, col("success")).alias("success"),
        log_ms.cast("decimal(18,9)").alias("log_ms"),
        F.pow(log_ms, 2).cast("decimal(18,9)").alias("log_ms_squared"),
        unix_micros("arrived_at").alias("first_arrival"),
        unix_micros("arrived_at").alias("last_arrival"),
    )


def compute_baselines(
    minute_sums: DataFrame, coverage: Coverage, days: Collection[int]
) -> DataFrame:
    """Compute baselines for the hours of ``days`` that the log covers with sufficient history."""
    day_rows = [(day,) for day in sorted(coverage.with_history(days))]
    hour_grid = (
        minute_sums.sparkSession.createDataFrame(day_rows, "day_no long")
        .selectExpr("day_no", "explode(sequence(0, 23)) AS hour")
        .selectExpr(
            "*",
            f"timestamp_micros((day_no * 24 + hour) * {duration_to_micros(HOUR)}) AS hour_start",
        )
        .filter(unix_micros("hour_start").between(coverage.first, coverage.last))
    )
    hourly_sums = minute_sums.groupBy(
        floor_timestamp("minute_start", HOUR).alias("hour_start")
    ).agg(*(F.sum(name).cast("double").alias(name) for name in SUM_COLUMNS))
    metric_exprs = {
        "usual_volume": "coalesce(total, 0) / 60",
        "usual_rate": "(success + 1) / (total + 2)",
        "usual_log_ms": "try_divide(log_ms, success)",
        "usual_log_variance": "try_divide(log_ms_squared - try_divide(pow(log_ms, 2), success), "
        "success - 1)",
    }
    lookback_window = (
        Window.partitionBy("hour").orderBy("day_no").rangeBetween(-HISTORY_DAYS, -1)
    )
    baseline_cols = (
        percentile(F.expr(expr), 0.5).over(lookback_window).alias(name)
        for name, expr in metric_exprs.items()
    )
    return (
        hour_grid.join(hourly_sums, "hour_start", "left")
        .withColumn("history_days", count("*").over(lookback_window))
        .select("day_no", "hour_start", "history_days", *baseline_cols)
        .filter((col("history_days") >= MIN_HISTORY_DAYS) & col("day_no").isin(*days))
    )


def find_anomalies(
    minute_sums: DataFrame, baselines: DataFrame, coverage: Coverage, threshold: float
) -> DataFrame:
    """Flag measures with ``abs(score) >= threshold`` up to the watermark, including empty minutes."""
    watermark = coverage.last - duration_to_micros(SETTLING_TIME)
    checks = ", ".join(
        f"'{measure}', double({observed}), double({expected}), double({score})"
        for measure, (observed, expected, score) in _CHECKS.items()
    )
    minute_start = F.expr(
        f"timestamp_micros(unix_micros(hour_start) + minute * {duration_to_micros(MINUTE)}L)"
    )
    return (
        baselines.withColumn("minute", F.expr("explode(sequence(0, 59))"))
        .withColumn("minute_start", minute_start)
        .filter(unix_micros("minute_start") <= watermark)
        .join(minute_sums, ["day_no", "minute_start"], "left")
        .fillna({"total": 0, "success": 0})
        .selectExpr(
            "day_no",
            "minute_start",
            f"stack({len(_CHECKS)}, {checks}) AS (measure, observed, expected, score)",
        )
        .filter(F.abs("score") >= threshold)
    )
