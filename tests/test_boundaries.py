"""Boundary tests for each report's rules, using small inputs and hand-computed expected rows."""

from decimal import Decimal
from functools import partial

import pytest

from tests.support.compare import collect_sorted_rows
from tests.support.parallel import get_selected_cases, started
from tests.support.tables import (
    MISSING,
    at,
    make_log_line,
    records,
    format_timestamp,
    write_tables,
)
from topupwatch.catalog import discover_queries

DAY = "20240224"
NEXT_DAY = "20240225"
TOPIC = "topup_app"
CASES = {}


def register_case(name, expected, where="true", **tables):
    CASES[name] = expected, where, tables


def make_failure_line(*args, **fields):
    return make_log_line(*args, bussinessRst="1", **fields)


def make_order_line(suffix):
    return make_log_line(suffix=suffix, serviceName="sendRechargeReq")


def make_payment_line(suffix="", **fields):
    return make_log_line(suffix=suffix, serviceName="payNotifyReq", **fields)


def commit(commit_id, from_offset, until_offset, commit_time=at(), group="monitor"):
    return commit_id, group, TOPIC, 0, from_offset, until_offset, commit_time


def writes(*entries):
    """Build counter increments from ``(batch, key, field, amount)``, duplicating the first row."""
    rows = [
        (i, batch, at(), *rest, Decimal(amount))
        for i, (batch, *rest, amount) in enumerate(entries)
    ]
    return [rows[0], *rows]


def make_request_id(suffix):
    return format_timestamp(at()) + suffix


register_case(
    "consumer_lag",
    [
        ("at the end", TOPIC, 0, 130, 130, 0, None),
        ("at the last", TOPIC, 0, 129, 130, 1, at(seconds=3)),
        ("elsewhere", TOPIC, 1, 5, None, 0, None),
        ("in a hole", TOPIC, 0, 100, 130, 3, at(seconds=2)),
    ],
    recharge_log=records((at(), None))
    + records(
        (at(seconds=4), None),
        (at(seconds=2), ""),
        (at(seconds=3), ""),
        first_offset=127,
    ),
    streaming_offset=[
        (TOPIC, 0, 130, "at the end"),
        (TOPIC, 0, 129, "at the last"),
        (TOPIC, 1, 5, "elsewhere"),
        (TOPIC, 0, 100, "in a hole"),
    ],
)
register_case(
    "commit_delay",
    [(TOPIC, at(), 2, 0, 499.5, 1000), (TOPIC, at(hours=1), 1, 1, None, None)],
    recharge_log=records(
        (at(), ""), (at(seconds=1, microseconds=1), ""), (at(hours=1), "")
    ),
    offset_commits=[
        commit(1, 0, 2, at(seconds=1)),
        commit(2, 0, 1, at(seconds=9)),
        commit(3, 0, 3, group="Monitor"),
    ],
)
register_case(
    "replay_kpi_impact",
    [("idle", DAY, 3, 111, 0, 0, 3, 0), ("monitor", DAY, 3, 111, 3, 21, 1, 1)],
    recharge_log=records(*(make_log_line(chargefee=fee) for fee in (1, 10, 100))),
    offset_commits=[commit(1, 0, 2)] * 2
    + [commit(2, 1, 2), commit(3, 1, 1, group="idle")],
)
register_case(
    "offset_commit_breaks",
    [
        (1, "monitor", TOPIC, 0, at(seconds=1), 9, 8, "replay", 1),
        (4, "monitor", TOPIC, 0, at(), 5, 6, "skip", 1),
    ],
    offset_commits=[commit(4, 6, 9), commit(3, 5, 5), commit(2, 3, 5)]
    + [commit(1, 8, 9, at(seconds=1))],
)
register_case(
    "orders_in_flight",
    [(DAY, "23", 1, 1, at(days=1, seconds=-1)), (NEXT_DAY, "00", 2, 2, at(days=1))],
    recharge_log=records(
        make_log_line(at(days=1, seconds=-1), took_ms=2000),
        make_log_line(at(days=1, seconds=-1), took_ms=9000),
        make_log_line(at(days=1), took_ms=5000),
        make_log_line(at(days=1), "instant", took_ms=0),
        make_log_line(at(days=1, seconds=1), took_ms=5000),
    ),
)
register_case(
    "province_incidents",
    [("North", at(hours=23), at(hours=25), 11, 8)],
    recharge_log=records(
        *[make_failure_line(at(hours=22))] * 4,
        *[
            make_failure_line(at(hours=23)),
            make_log_line(at(hours=23), provinceCode="101"),
        ]
        * 3,
        *[make_failure_line(at(hours=24))] * 5,
        *[make_failure_line(at(hours=25))] * 2,
        *[make_log_line(at(hours=25))] * 3,
    ),
    province_codes=[("100", "North"), ("101", "North")],
)
register_case(
    "hourly_day_over_day",
    [
        ("20240229", "23", "100", 2, 20, 0, 0, None),
        ("20240301", "00", "100", 1, 0, 0, 0, None),
        ("20240301", "23", "100", 0, 0, 2, 20, -1),
    ],
    recharge_log=records(
        *[make_log_line(at(days=6, milliseconds=-1))] * 2, make_failure_line(at(days=6))
    ),
)
register_case(
    "minute_running_totals",
    [
        (DAY, "00", "00", 1, 10, 1, 10),
        (DAY, "23", "59", 1, -4, 2, 6),
        (NEXT_DAY, "00", "00", 0, 0, 0, 0),
        (NEXT_DAY, "23", "59", 0, 0, 0, 0),
    ],
    where="hour || minute IN ('0000', '2359')",
    recharge_log=records(
        make_log_line(),
        make_log_line(at(days=1, seconds=-1), chargefee=-4),
        make_failure_line(at(days=1)),
    ),
)
register_case(
    "kpi_rollup",
    [
        ("all", None, None, None, 2, 1, 10, 1500, 0.5, 1500),
        ("day", DAY, None, None, 2, 1, 10, 1500, 0.5, 1500),
        ("day_hour", DAY, "00", None, 1, 1, 10, 1500, 1, 1500),
        ("day_hour", DAY, "01", None, 1, 0, 0, 0, 0, None),
        ("day_hour_province", DAY, "00", "North", 1, 1, 10, 1500, 1, 1500),
        ("day_hour_province", DAY, "01", "North", 1, 0, 0, 0, 0, None),
        ("day_province", DAY, None, "North", 2, 1, 10, 1500, 0.5, 1500),
        ("province", None, None, "North", 2, 1, 10, 1500, 0.5, 1500),
    ],
    recharge_log=records(
        make_log_line(), make_failure_line(at(hours=1), provinceCode="101")
    ),
    province_codes=[("100", "North"), ("101", "North")],
)
register_case(
    "counter_decode",
    [
        ("A-2024022", "total", None, None, None, None, None, "unknown", 1),
        ("B-99999999", "total99", "B", "99999999", "99", None, None, "total", 2),
        ("C-20240224", "", "C", DAY, None, None, "", "success", 3),
        ("D-20240224", "M:2359", "D", DAY, "23", "59", None, "money", 4),
        ("D-20240224", "M:2359\n", None, None, None, None, None, "unknown", 5),
        ("S-20240224", "", "S", DAY, None, None, None, "success", 6),
    ],
    counter_writes=writes(
        (0, "A-2024022", "total", 1),
        (0, "B-99999999", "total99", 2),
        (0, "C-20240224", "", 3),
        (0, "D-20240224", "M:2359", 4),
        (0, "D-20240224", "M:2359\n", 5),
        (0, "S-20240224", "", 6),
    ),
)
register_case(
    "counter_torn_batches",
    [(1, DAY, 0, 0, 0, None), (3, DAY, 1, 1, 1, 2)],
    counter_writes=writes(
        *(
            (batch, f"{family}-{DAY}", field, int(batch > 1))
            for batch in (2, 1, 3)
            for family, field in (("A", "success"), ("B", "success07"), ("C", "North"))
        ),
        (1, f"D-{DAY}", "M:0700", 0),
        (2, f"D-{DAY}", "C:0700", 1),
        (3, f"D-{DAY}", "C:0700", 2),
    ),
)
register_case(
    "stream_dedup_notifications",
    [(DAY, "00", 3, 2, 11, 2)],
    recharge_log=records(
        (at(days=9), make_log_line(chargefee=500)),
        make_log_line(chargefee=1),
        make_failure_line(),
    )
    + records(make_log_line(chargefee=70), make_log_line(took_ms=1501), partition=1),
)
register_case(
    "stream_request_timeouts",
    [
        (make_request_id("late"), at(), "timed_out"),
        (make_request_id("recent"), at(minutes=30), "pending"),
    ],
    recharge_log=records(
        (at(), make_order_line("just")),
        (at(minutes=30), make_log_line(suffix="just")),
        (at(), make_failure_line(suffix="early")),
        (at(minutes=30), make_order_line("early")),
        (at(), make_order_line("late")),
        (at(minutes=20), make_order_line("late")),
        (at(minutes=30, microseconds=1), make_log_line(suffix="late")),
        (at(minutes=30), make_order_line("recent")),
        (at(minutes=60), None),
    ),
)
register_case(
    "stream_failure_streaks",
    [("acct", 1, 3, at(), at(), True), ("acct", 2, 3, at(days=1), at(days=9), False)],
    recharge_log=records((at(), make_failure_line()), (at(), make_failure_line()))
    + records(
        (at(), make_failure_line()),
        (at(), make_log_line()),
        make_failure_line(),
        make_failure_line(),
        make_log_line(),
        partition=1,
    )
    + records(*((at(days=day), make_failure_line()) for day in (9, 5, 1)), partition=2)
    + records(*[make_failure_line()] * 3, partition=3, account=None),
)
register_case(
    "expiry_losses",
    [(NEXT_DAY, 1, at(hours=48, microseconds=1), 2, 13, 1, 10)],
    recharge_log=records(
        (at(), make_log_line()),
        (at(hours=48), make_log_line()),
        (at(), make_log_line(at(days=1))),
        (at(hours=48, microseconds=1), make_log_line(at(days=1), chargefee=3)),
    ),
)
register_case(
    "rate_cap_backlog",
    [(TOPIC, 0, DAY, 400, 200, 200, 0, 0), (TOPIC, 1, DAY, 201, 201, 201, 1, 2)],
    recharge_log=records(*[(at(seconds=1), ""), (at(seconds=2), "")] * 200)
    + records(*[""] * 201, partition=1),
)
register_case(
    "day_replay_ranges",
    [(DAY, TOPIC, 0, 1, 4, 2), (NEXT_DAY, TOPIC, 0, 2, 3, 1)],
    recharge_log=records(
        "",
        make_log_line(),
        make_log_line(at(days=1)),
        make_failure_line(at(days=1, milliseconds=-1)),
        "",
    ),
)
register_case(
    "resent_notifications",
    [(DAY, "within_1m", 1, 0, 2, 20), (DAY, "within_2s", 1, 1, 1, 10)],
    recharge_log=[
        *records(
            (at(), make_log_line()),
            (at(), make_log_line()),
            (at(minutes=1), make_log_line()),
        ),
        *records(
            make_log_line(suffix="moved"), make_log_line(suffix="once"), partition=1
        ),
        records(make_log_line(suffix="moved"))[0]._replace(topic_name="topup_web"),
    ],
)

DIRTY_ORDERS = records(
    *(make_order_line("fine"), make_payment_line("fine"), make_log_line(suffix="fine")),
    *(make_payment_line("refund"), make_failure_line(suffix="refund")),
    *(make_payment_line("fee", chargefee="x"), make_log_line(suffix="fee")),
    *(
        make_payment_line("province"),
        make_log_line(suffix="province", provinceCode=MISSING),
    ),
    make_payment_line(requestId="abc"),
)
register_case(
    "payment_reconciliation",
    [
        (DAY, "matched", 1, 10, 10, 0),
        (DAY, "outcome_malformed", 1, 10, 0, 0),
        (DAY, "paid_but_failed", 1, 10, 0, 10),
        (DAY, "payment_fee_unusable", 1, 0, 10, 0),
        (None, "bad_request_id", 1, 10, 0, 0),
    ],
    recharge_log=DIRTY_ORDERS,
)
register_case(
    "order_funnel",
    [(DAY, None, 4, 1, 4, 3, 1, 2, 0.5), (None, None, 1, 0, 1, 0, 0, 0, 0)],
    recharge_log=DIRTY_ORDERS,
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    def run_case(name, data_dir):
        _, where, tables = CASES[name]
        return collect_sorted_rows(
            discover_queries()[name](spark, write_tables(data_dir, **tables)).filter(
                where
            )
        )

    names = (
        case["name"]
        for case in get_selected_cases(request, test_case_worked_out_by_hand)
    )
    tasks = {
        name: partial(run_case, name, tmp_path_factory.mktemp(name)) for name in names
    }
    with started(tasks) as futures:
        yield futures


@pytest.mark.parametrize("name", CASES)
def test_case_worked_out_by_hand(results, name):
    assert results[name].result() == CASES[name][0]
