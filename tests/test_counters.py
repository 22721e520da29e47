"""Test expiring counters against an in-memory reference that applies writes sequentially."""

import random
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest

from tests.support.compare import collect_sorted_rows
from tests.support.tables import at
from topupwatch.jobs.counter_store import counter_store_merge
from topupwatch.plans.counters import counter_hourly_readings, counter_key_lifetimes

RETENTION = timedelta(hours=48)


def write(write_id, written_at, key="A-1", field="total", amount=1):
    return write_id, 0, written_at, key, field, Decimal(amount)


def compute_expected_store(initial_store, writes):
    fields, expiry_by_key = defaultdict(dict), {}
    for key, field, amount, expires_at in initial_store:
        fields[key][field] = amount
        if expires_at and not key.startswith("S-"):
            expiry_by_key[key] = max(expires_at, expiry_by_key.get(key, expires_at))
    for _, _, written_at, key, field, amount in sorted(
        set(writes), key=lambda row: row[2]
    ):
        if written_at > expiry_by_key.get(key, written_at):
            fields[key].clear()
        fields[key][field] = fields[key].get(field, 0) + amount
        if not key.startswith("S-"):
            expiry_by_key[key] = written_at + RETENTION
    now = max(row[2] for row in writes)
    unexpired_keys = (key for key in fields if expiry_by_key.get(key, now) >= now)
    return sorted(
        (k, f, float(a), expiry_by_key.get(k))
        for k in unexpired_keys
        for f, a in fields[k].items()
    )


def test_merge_matches_sequential_writes(spark, data_with):
    rng = random.Random(8)
    keys = [f"{family}-{i}" for family in "AS" for i in range(60)]
    timestamps = [
        at(hours=24 * day, microseconds=micros) for day in range(8) for micros in (0, 1)
    ]
    initial_store = [
        (key, field, Decimal(100), rng.choice([None, *timestamps]))
        for key in rng.sample(keys, 80)
        for field in ("a", "b")
    ]
    writes = [
        write(i, rng.choice(timestamps), rng.choice(keys), rng.choice("bc"), i % 5 - 1)
        for i in range(300)
    ]
    writes += writes[:40]
    result_df = counter_store_merge(
        spark, data_with(counter_store=initial_store, counter_writes=writes)
    )
    assert collect_sorted_rows(result_df) == compute_expected_store(
        initial_store, writes
    )


@pytest.mark.parametrize(
    ("pause", "writes_per_life"),
    [
        (RETENTION - timedelta(minutes=1), [2]),
        (RETENTION, [2]),
        (RETENTION + timedelta(microseconds=1), [1, 1]),
    ],
)
def test_key_expires_only_when_idle_over_48_hours(
    spark, data_with, pause, writes_per_life
):
    writes = [write(1, at(hours=5)), write(2, at(hours=5) + pause, field="money")]
    lifetimes_df = counter_key_lifetimes(spark, data_with(counter_writes=writes))
    assert [
        count
        for _, count in collect_sorted_rows(lifetimes_df.select("life_no", "writes"))
    ] == writes_per_life


def test_readings_are_forward_filled_until_key_expires(spark, data_with):
    writes = [write(1, at(hours=1)), write(2, at(hours=49, minutes=30), amount=10)]
    readings_df = counter_hourly_readings(spark, data_with(counter_writes=writes))
    assert collect_sorted_rows(readings_df.select("read_at", "amount")) == [
        (at(hours=hour), 1 if hour < 50 else 10) for hour in range(1, 98)
    ]
