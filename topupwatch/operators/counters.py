"""Keyed counters with a sliding TTL.

A key holds named fields. Each write increments one field and resets the whole key's TTL to 48
hours. A write to an expired key starts a new *lifetime* from zero.

Increments are stored in a *ledger*: one row per counter and write day, with the first and last
write timestamps. A gap within one day cannot exceed the TTL, so lifetimes and values can be derived
exactly from the ledger, regardless of insertion order.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lead,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from topupwatch.functions.money import AMOUNT_TYPE
from topupwatch.functions.times import (
    HOUR,
    ceil_timestamp,
    floor_timestamp,
    duration_to_micros,
    add_duration,
    format_utc_day,
)
from topupwatch.operators.joins import lookup_join
from topupwatch.operators.ordering import with_span_numbers

COUNTER_KEY_COLUMNS = ["counter_key", "field_name"]
RETENTION = timedelta(hours=48)
# Keys with this prefix are plain daily success counters, which never expire.
PLAIN_PREFIX = "S-"

LEDGER_SCHEMA = (
    f"write_day string, counter_key string, field_name string, amount {AMOUNT_TYPE}, "
    "writes long, first_written_at timestamp, last_written_at timestamp"
)
LEDGER_MERGE = {
    "amount": F.sum,
    "writes": F.sum,
    "first_written_at": F.min,
    "last_written_at": F.max,
}

# Each key's fields are hashed into this many shards to avoid join skew on very large keys.
_FIELD_SHARDS = 64
_PERIOD_KEY = ["counter_key", "write_day", "_shard"]


def is_plain_counter() -> Column:
    """Return a predicate matching plain (non-expiring) counter keys."""
    return col("counter_key").startswith(PLAIN_PREFIX)


def deduplicate_writes(writes: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate writes. Retries are exact duplicates, so only the ID and ``columns`` are shuffled."""
    return writes.select("write_id", *columns).distinct()


def sum_writes(deduplicated: DataFrame, period: Column) -> DataFrame:
    """Sum already deduplicated writes per ``period`` and counter."""
    return deduplicated.groupBy(period, *COUNTER_KEY_COLUMNS).agg(
        F.sum("amount").alias("amount"),
        count("*").alias("writes"),
        F.min("written_at").alias("first_written_at"),
        F.max("written_at").alias("last_written_at"),
    )


def deduplicate_and_sum_writes(writes: DataFrame, period: Column) -> DataFrame:
    """Deduplicate raw writes and sum them per ``period`` and counter."""
    return sum_writes(
        deduplicate_writes(writes, *COUNTER_KEY_COLUMNS, "amount", "written_at"), period
    )


def daily_ledger(writes: DataFrame) -> DataFrame:
    """Build the ledger from raw writes, which may contain duplicates."""
    return deduplicate_and_sum_writes(
        writes, format_utc_day("written_at").alias("write_day")
    )


def build_initial_ledger(store: DataFrame, now: Column) -> DataFrame:
    """Build a ledger that reproduces the values and expiry times of expiring counters in ``store``.

    A key with no expiry time is treated as written at ``now``.
    """
    store = store.filter(~is_plain_counter())
    written_at = coalesce(add_duration(F.max("expires_at"), -RETENTION), now)
    write_times = store.groupBy("counter_key").agg(written_at.alias("written_at"))
    return lookup_join(store, write_times, ["counter_key"], "inner").select(
        format_utc_day("written_at").alias("write_day"),
        *COUNTER_KEY_COLUMNS,
        "amount",
        lit(0).alias("writes"),
        col("written_at").alias("first_written_at"),
        col("written_at").alias("last_written_at"),
    )


def with_lifetimes(ledger: DataFrame) -> DataFrame:
    """Add each ledger row's lifetime as ``life_no``, ``born_at`` and ``expires_at``."""
    ledger = _with_shards(ledger)
    lifetime_window = Window.partitionBy("counter_key", "span_no")
    lifetimes = _sessionize_writes(ledger).select(
        *_PERIOD_KEY,
        col("span_no").cast("int").alias("life_no"),
        F.min("first").over(lifetime_window).alias("born_at"),
        add_duration(F.max("last").over(lifetime_window), RETENTION).alias(
            "expires_at"
        ),
    )
    return ledger.join(lifetimes, _PERIOD_KEY).drop("_shard")


def get_live_counters(ledger: DataFrame, now: Column) -> DataFrame:
    """Return unexpired counters as of ``now``, which must not precede the ledger's last write."""
    return (
        with_lifetimes(ledger)
        .filter(col("expires_at") >= now)
        .groupBy(*COUNTER_KEY_COLUMNS)
        .agg(F.sum("amount").alias("amount"), F.max("expires_at").alias("expires_at"))
    )


def merge_into_store(store: DataFrame, ledger: DataFrame) -> DataFrame:
    """Merge ``ledger`` into the counter ``store``, dropping keys expired as of the last write.

    Stored values carry over into a key's first lifetime if its first write is at or before the
    stored expiry time. That write overwrites the expiry time, even if the stored one is later.
    """
    stored = store.withColumn("write_day", lit("before"))
    combined = _with_shards(ledger.unionByName(stored, allowMissingColumns=True))

    key_window = Window.partitionBy("counter_key")
    lifetime = when(col("first").isNotNull(), col("span_no"))
    first_lifetime = F.min(lifetime).over(key_window)
    last_lifetime = F.max(lifetime).over(key_window)
    stored_expiry = F.max("stored_deadline").over(key_window)
    was_reset = (first_lifetime < last_lifetime) | (
        F.min("first").over(key_window) > stored_expiry
    )
    in_last_lifetime = coalesce(lifetime == last_lifetime, ~was_reset, lit(True))
    expiry = coalesce(
        add_duration(F.max("last").over(key_window), RETENTION), stored_expiry
    )
    periods = _sessionize_writes(
        combined, F.max("expires_at").alias("stored_deadline")
    ).select(
        *_PERIOD_KEY,
        (is_plain_counter() | in_last_lifetime).alias("counts"),
        when(~is_plain_counter(), expiry).alias("deadline"),
    )

    now = ledger.agg(F.max("last_written_at")).scalar()
    live_periods = periods.filter(
        col("counts") & coalesce(col("deadline") >= now, lit(True))
    )
    return (
        combined.join(live_periods, _PERIOD_KEY)
        .groupBy(*COUNTER_KEY_COLUMNS)
        .agg(F.sum("amount").alias("amount"), F.max("deadline").alias("expires_at"))
    )


def compute_hourly_readings(hourly: DataFrame) -> DataFrame:
    """Compute each counter's value at every hour boundary until it expires.

    ``hourly`` comes from ``sum_writes_by_read_hour``, so windows run over hours, not raw writes.
    """
    ledger = with_lifetimes(hourly.withColumn("write_day", format_utc_day("read_at")))
    lifetime_window = Window.partitionBy(*COUNTER_KEY_COLUMNS, "life_no").orderBy(
        "read_at"
    )
    valid_until = coalesce(
        add_duration(lead("read_at").over(lifetime_window), -HOUR),
        floor_timestamp("expires_at", HOUR),
    )
    running_totals = ledger.select(
        *COUNTER_KEY_COLUMNS,
        F.sum("amount").over(lifetime_window).alias("amount"),
        unix_micros("read_at").alias("since"),
        unix_micros(valid_until).alias("until"),
    )
    hours = explode(sequence("since", "until", lit(duration_to_micros(HOUR))))
    return running_totals.withColumn("read_at", hours).select(
        timestamp_micros("read_at").alias("read_at"), *COUNTER_KEY_COLUMNS, "amount"
    )


def sum_writes_by_read_hour(writes: DataFrame) -> DataFrame:
    """Deduplicate and sum writes by ``read_at``, the first hour boundary at which they are visible."""
    return deduplicate_and_sum_writes(
        writes, ceil_timestamp("written_at", HOUR).alias("read_at")
    )


def decode_counters(counters: DataFrame) -> DataFrame:
    """Add ``family``, ``day``, ``hour``, ``minute``, ``province`` and ``measure`` to counters.

    For an unrecognized key or field, ``measure`` is 'unknown' and the other added columns are null.
    """
    measure_expr = r"""
        CASE regexp_extract(counter_key, r'^([ABCDS])-[0-9]{8}\z', 1)
            WHEN 'A' THEN regexp_extract(field_name, r'^(total|success|money|cost)\z', 1)
            WHEN 'B' THEN regexp_extract(field_name, r'^(total|success)[0-9]{2}\z', 1)
            WHEN 'C' THEN 'success'
            WHEN 'D' THEN CASE regexp_extract(field_name, r'^([CM]):[0-9]{4}\z', 1)
                              WHEN 'C' THEN 'success' WHEN 'M' THEN 'money' END
            WHEN 'S' THEN if(field_name = '', 'success', NULL)
        END"""
    classified = counters.withColumn("measure", expr(measure_expr)).withColumn(
        "family", expr("if(measure != '', left(counter_key, 1), NULL)")
    )
    return classified.selectExpr(
        *counters.columns,
        "family",
        "if(family IS NULL, NULL, substr(counter_key, 3)) AS day",
        """CASE family WHEN 'B' THEN right(field_name, 2)
                       WHEN 'D' THEN substr(field_name, 3, 2) END AS hour""",
        "if(family = 'D', right(field_name, 2), NULL) AS minute",
        "if(family = 'C', field_name, NULL) AS province",
        "if(family IS NULL, 'unknown', measure) AS measure",
    )


def _with_shards(ledger: DataFrame) -> DataFrame:
    return ledger.withColumn("_shard", pmod(F.hash("field_name"), lit(_FIELD_SHARDS)))


def _sessionize_writes(ledger: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the ``first`` and ``last`` write per key, day and shard; ``span_no`` is the lifetime."""
    periods = ledger.groupBy(*_PERIOD_KEY).agg(
        F.min("first_written_at").alias("first"),
        F.max("last_written_at").alias("last"),
        *aggregates,
    )
    return with_span_numbers(periods, ["counter_key"], "first", "last", RETENTION)
