"""Join strategies for skewed keys."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr, xxhash64

from topupwatch.session import estimate_size_bytes

# Tables up to this size are broadcast even when automatic broadcast joins are disabled.
TINY_BYTES = 256 << 10
# After excluding this many of the most frequent keys, no key holds over 1/1000 of the rows.
HOT_KEYS = 1000
# A key with fewer rows than this cannot overload a task, regardless of its share of the data.
LEAST_HOT_ROWS = 2000
# Key bitmap size in bits: at most about one million 64-bit words.
_BITMAP_BITS = 1 << 26
# Lower bound on the size of a broadcast row.
_MIN_ROW_BYTES = 16


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether the JSON-serialized size of ``table`` is within the broadcast threshold.

    If the size estimate far exceeds the threshold, try a row count first, which usually suffices.
    """
    setting = table.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.match(r"\s*(-?\d+)([kmgtp]?)", setting.lower()).groups()
    threshold = max(
        int(number) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0), TINY_BYTES
    )
    if (
        estimate_size_bytes(table) > 4 * threshold
        and table.count() * _MIN_ROW_BYTES > threshold
    ):
        return False
    size_bytes = table.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0]
    return (size_bytes or 0) <= threshold


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``table`` if it fits; otherwise return it as is for a shuffle join."""
    return broadcast(table) if fits_broadcast(table) else table


def prefilter_by_key_bitmap(df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Filter ``df``, without shuffling it, to rows whose ``key`` may be in ``table``.

    Broadcasts a fixed-size bitmap of hashed keys. There are no false negatives, but the false
    positive rate grows with the number of keys in the table.
    """
    bit_index = f"pmod(xxhash64({key}), {_BITMAP_BITS})"
    bitmap = table.groupBy(expr(f"{bit_index} DIV 64 AS _word")).agg(
        expr(f"bit_or(shiftleft(1L, int({bit_index} % 64))) AS _bits")
    )
    is_set = expr(
        f"{bit_index} DIV 64 = _word AND getbit(_bits, int({bit_index} % 64)) = 1"
    )
    return df.join(broadcast(bitmap), is_set, "semi")


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` with a lookup ``table`` that has at most one row per join key.

    Uses a broadcast join if the table fits, and ``skew_join`` otherwise. Both sides may be read
    several times and should be materialized, cached or cheap to recompute.
    """
    if fits_broadcast(table):
        return df.join(broadcast(table), list(keys), how)
    return skew_join(df, table, keys, how)


def skew_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    counted: str | None = None,
) -> DataFrame:
    """Join a skewed ``df`` with a large ``table`` that has at most one row per join key.

    The most frequent keys in ``df`` (at most ``HOT_KEYS``) use a broadcast join, and the rest
    shuffle evenly. If a column of the table already holds the row count per key, pass its name as
    ``counted`` to avoid an extra scan of ``df``.
    """
    keys = list(keys)
    key_hash = xxhash64(*(col(key).cast(table.schema[key].dataType) for key in keys))
    key_counts = (
        table.select(key_hash, counted) if counted else df.groupBy(key_hash).count()
    )
    hot_candidates = key_counts.toDF("digest", "count").filter(
        col("count") >= LEAST_HOT_ROWS
    )
    hot_hashes = [
        row[0] for row in hot_candidates.orderBy(desc("count")).take(HOT_KEYS)
    ]
    if not hot_hashes:
        return df.join(table, keys, how)
    is_hot = key_hash.isin(hot_hashes)
    hot_rows = df.filter(is_hot).join(broadcast(table.filter(is_hot)), keys, how)
    return hot_rows.unionByName(df.filter(~is_hot).join(table, keys, how))
