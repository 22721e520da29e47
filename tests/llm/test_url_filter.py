import random
from datetime import UTC, date, datetime, timedelta

from tests.llm.support import collect_by_id, get_executed_plan, add_conflicting_columns
from topupwatch.llm.url_filter import filter_captures, build_validity_intervals
from topupwatch.operators import joins
from topupwatch.session import setting

ENTRIES_SCHEMA = (
    "list_name string, pattern string, action string, listed_on date, expires_on date"
)
CAPTURES_SCHEMA = "id long, url string, fetched_at timestamp"


def day(day_offset):
    return None if day_offset is None else date(2024, 3, 1) + timedelta(days=day_offset)


def at(day_offset, microseconds=0):
    return datetime(2024, 3, 1, tzinfo=UTC) + timedelta(
        days=day_offset, microseconds=microseconds
    )


def create_entries_df(spark, *rows):
    return spark.createDataFrame(
        [(*row[:3], day(row[3]), day(row[4])) for row in rows], ENTRIES_SCHEMA
    )


def run_url_filter(spark, entries_df, captures):
    captures_df = spark.createDataFrame(
        [(i, *capture) for i, capture in enumerate(captures)], CAPTURES_SCHEMA
    )
    rows_by_id = collect_by_id(filter_captures(captures_df, entries_df), "id")
    return [rows_by_id[i] for i in range(len(captures))]


def test_validity_intervals_end_at_expiry_or_next_entry(spark):
    entries_df = create_entries_df(
        spark,
        ("spam", "HTTP://A.test./", "block", 0, None),
        ("spam", "a.test", "block", 0, 3),
        ("spam", "a.test", "remove", 5, None),
        ("spam", "a.test", "allow", 7, 20),
        ("spam", "a.test", "remove", 9, None),
        ("spam", "a.test", "BLOCK", 9, 12),
        ("other", "a.test/X/", "block", 1, None),
        ("spam", "expired.test", "block", 4, 4),
        ("spam", None, "block", 0, None),
        ("spam", "undated.test", "block", None, None),
        ("spam", "undecided.test", None, 0, None),
    )
    assert sorted(map(tuple, build_validity_intervals(entries_df).collect())) == [
        ("other", "a.test/x", "block", day(1), None),
        ("spam", "a.test", "allow", day(7), day(9)),
        ("spam", "a.test", "block", day(0), day(5)),
        ("spam", "a.test", "block", day(9), day(12)),
    ]


def test_applies_most_specific_entry_valid_at_fetch_time(spark):
    entries_df = create_entries_df(
        spark,
        ("spam", "a.test", "block", 0, 5),
        ("spam", "a.test/docs", "allow", 2, None),
        ("friends", "ok.a.test", "allow", 0, None),
        ("friends", "tie.test", "allow", 0, None),
        (None, "tie.test", "block", 0, None),
    )
    cases = {
        ("http://a.test/", at(0, -1)): False,
        ("http://a.test/", at(0)): True,
        ("http://a.test/", at(5, -1)): True,
        ("http://a.test/", at(5)): False,
        # This URL contains dummy credentials.
        ("HTTPS://me:pw@WWW.A.Test:8080?q=/docs", at(3)): True,
        ("a.test/docs/intro#top", at(1)): True,
        ("a.test/docs/intro#top", at(2)): False,
        ("a.test/docs2", at(2)): True,
        ("http://x.ok.a.test/", at(1)): False,
        ("http://nota.test/a.test", at(1)): False,
        ("http://tie.test", at(1)): True,
        ("http://" + "s." * 5000 + "a.test" + "/p" * 50_000, at(1)): True,
    }
    assert [
        row.blocked for row in run_url_filter(spark, entries_df, list(cases))
    ] == list(cases.values())


def test_skewed_host_results_match_list_history_replay(spark, monkeypatch):
    rng = random.Random(1)
    hosts = ["hot.test"] * 4 + [f"h{i}.test" for i in range(8)]
    history = {
        (rng.choice(hosts), rng.randrange(40)): (
            rng.choice(["block", "remove"]),
            rng.randint(1, 9),
        )
        for _ in range(120)
    }
    captures = [(rng.choice(hosts), rng.randrange(45)) for _ in range(600)]

    def is_blocked(host, fetch_day):
        listed_day = max(
            (d for h, d in history if h == host and d <= fetch_day), default=None
        )
        action, ttl_days = history.get((host, listed_day), (None, 0))
        return action == "block" and fetch_day < listed_day + ttl_days

    entries_df = create_entries_df(
        spark,
        *(("l", h, action, d, d + ttl) for (h, d), (action, ttl) in history.items()),
    )
    monkeypatch.setattr(joins, "TINY_BYTES", 0)
    monkeypatch.setattr(joins, "LEAST_HOT_ROWS", 100)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        result_rows = run_url_filter(
            spark,
            entries_df,
            [(f"{h}/{i}", at(d)) for i, (h, d) in enumerate(captures)],
        )
    assert [row.blocked for row in result_rows] == [
        is_blocked(*capture) for capture in captures
    ]


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    rows = [(1, "a.test", at(1))] * 2 + [
        (2, None, at(1)),
        (3, "", at(1)),
        (None, "a.test", None),
    ]
    captures_df = add_conflicting_columns(
        spark.createDataFrame(rows, CAPTURES_SCHEMA), "blocked", "visit", "pattern"
    )
    result_df = filter_captures(
        captures_df, create_entries_df(spark, ("spam", "a.test", "block", 0, None))
    )
    assert "Python" not in get_executed_plan(result_df)
    result_rows = result_df.collect()
    assert sorted(row.blocked for row in result_rows) == [
        False,
        False,
        False,
        True,
        True,
    ]
    assert {(row.visit, row.pattern, row["a.b c"]) for row in result_rows} == {
        ("mine",) * 3
    }


def test_handles_empty_tables(spark):
    assert [
        row.listing
        for row in run_url_filter(spark, create_entries_df(spark), [("a.test", at(0))])
    ] == [None]
    assert (
        run_url_filter(
            spark, create_entries_df(spark, ("spam", "a.test", "block", 0, None)), []
        )
        == []
    )
