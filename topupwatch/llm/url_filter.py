"""Point-in-time filtering of crawl captures against blocklists and allowlists.

Domain ownership changes, so a current list can misclassify an old crawl. Dated list entries are
converted to validity intervals, and an as-of join finds those active at each capture's fetch time.
Only built-in Spark functions are used.

List entry schema:

``list_name``   the list the entry belongs to; each list has an independent history.
``pattern``     a domain, optionally followed by a path prefix; subdomains also match.
``action``      ``block`` or ``allow`` lists the pattern; any other, such as ``remove``, delists it.
``listed_on``   the effective date, starting at midnight UTC.
``expires_on``  the first date on which the entry no longer applies, or null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    date_from_unix_date,
    explode,
    flatten,
    lead,
    least,
    lit,
    lower,
    sequence,
    size,
    struct,
    transform,
    when,
)

from topupwatch.functions.times import DAY, time_bucket_index
from topupwatch.llm.expressions import let
from topupwatch.llm.urls import host_labels, path_segments
from topupwatch.operators.joins import lookup_join
from topupwatch.session import materialize

BLOCK, ALLOW = "block", "allow"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build the intervals ``valid_from <= day < valid_until`` for each list and pattern.

    An entry is valid until it expires or a later entry for the same list and pattern supersedes it;
    ``valid_until`` is null if neither happens. Entries with the same date are ranked ``block``,
    then ``allow``, then removal, with ties broken by latest expiry. Entries without a host or a
    date are ignored.
    """
    raw_pattern = col("pattern")
    valid_entries = entries.filter(
        col("listed_on").isNotNull() & (size(host_labels(raw_pattern)) > 0)
    )
    precedence = struct(
        array_position(lit([ALLOW, BLOCK]), lower("action")).alias("strength"),
        col("expires_on").isNull().alias("lasting"),
        "expires_on",
        lower("action").alias("action"),
    )
    # Deduplicate to one row per day so window partitions stay bounded, even for hot patterns.
    pattern = _build_pattern(
        host_labels(raw_pattern), path_segments(raw_pattern)
    ).alias("pattern")
    daily = valid_entries.groupBy("list_name", pattern, "listed_on").agg(
        F.max(precedence).alias("claim")
    )
    window = Window.partitionBy("list_name", "pattern").orderBy("listed_on")
    intervals = daily.select(
        "list_name",
        "pattern",
        "claim.action",
        col("listed_on").alias("valid_from"),
        least("claim.expires_on", lead("listed_on").over(window)).alias("valid_until"),
    )
    listed_intervals = intervals.filter(col("action").isin(BLOCK, ALLOW))
    return listed_intervals.filter("valid_until IS NULL OR valid_from < valid_until")


def filter_captures(
    captures: DataFrame,
    entries: DataFrame,
    url_col: str = "url",
    fetched_at_col: str = "fetched_at",
) -> DataFrame:
    """Add a ``blocked`` flag and the best-matching interval, ``listing``, to every capture.

    Intervals that match the URL at fetch time are ranked by most host labels, then most path
    segments, then ``block`` over ``allow``, then list name. Matching ignores case, scheme, port,
    query and fragment. A capture with no match, host or fetch time is not blocked and has a null
    ``listing``. Duplicate rows are kept and get the same result. Other columns are preserved, but
    existing ``blocked`` and ``listing`` columns are replaced.
    """
    timelines = materialize(
        _group_intervals_by_pattern(build_validity_intervals(entries)), "list-timelines"
    )
    join_key = struct(
        col(url_col).alias("url"),
        date_from_unix_date(time_bucket_index(fetched_at_col, DAY).cast("int")).alias(
            "day"
        ),
    ).alias("visit")
    matches = materialize(
        _match_intervals_as_of(captures.select(join_key).distinct(), timelines),
        "url-verdicts",
    )
    joined = lookup_join(
        captures.select(struct("*").alias("capture"), join_key), matches, ["visit"]
    )
    passthrough_cols = [
        name for name in captures.columns if name.lower() not in ("blocked", "listing")
    ]
    return joined.select(
        *(col("capture")[name].alias(name) for name in passthrough_cols),
        col("listing.action").eqNullSafe(BLOCK).alias("blocked"),
        "listing",
    )


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _group_intervals_by_pattern(intervals: DataFrame) -> DataFrame:
    """Collect intervals into one row per pattern to avoid join fan-out.

    Row size is bounded by the number of lists and days.
    """
    return intervals.groupBy("pattern").agg(
        collect_list(struct(*intervals.columns)).alias("intervals"),
        size(host_labels(col("pattern"))).alias("n_labels"),
        size(path_segments(col("pattern"))).alias("n_segments"),
    )


def _match_intervals_as_of(visits: DataFrame, timelines: DataFrame) -> DataFrame:
    """Return the highest-precedence active interval for each URL and day that has a match."""
    max_labels, max_segments = timelines.agg(
        F.max("n_labels"), F.max("n_segments")
    ).first()
    patterns = _candidate_patterns(col("visit.url"), max_labels or 1, max_segments or 0)
    candidates = visits.select("visit", explode(patterns).alias("pattern"))
    day = col("visit.day")
    active_intervals = F.filter(
        "intervals",
        lambda interval: (interval.valid_from <= day)
        & coalesce(day < interval.valid_until, lit(True)),
    )
    matches = lookup_join(candidates, timelines, ["pattern"], "inner").select(
        "visit", "n_labels", "n_segments", explode(active_intervals).alias("listing")
    )
    precedence = struct(
        -col("n_labels"), -col("n_segments"), col("listing.action") != BLOCK, "listing"
    )
    return matches.groupBy("visit").agg(F.min(precedence).listing.alias("listing"))


def _candidate_patterns(url: Column, max_labels: int, max_segments: int) -> Column:
    """Generate all patterns that match ``url``, up to the given host and path depths."""

    def expand_patterns(parts: Column) -> Column:
        labels, segments = parts.labels, parts.segments
        host_depths = sequence(lit(1), least(size(labels), lit(max_labels)))
        path_depths = sequence(lit(0), least(size(segments), lit(max_segments)))

        def build_domain_patterns(n_labels: Column) -> Column:
            domain = F.slice(labels, -n_labels, n_labels)
            return transform(
                path_depths, lambda n: _build_pattern(domain, F.slice(segments, 1, n))
            )

        return when(
            size(labels) > 0, flatten(transform(host_depths, build_domain_patterns))
        )

    parts = struct(
        host_labels(url).alias("labels"), path_segments(url).alias("segments")
    )
    return let(parts, expand_patterns)
