"""Test parsing and validation of synthetic log lines, many of them deliberately malformed."""

import json
import re
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.support.compare import collect_sorted_rows
from tests.support.tables import MISSING, to_arrow_table, make_log_line, records
from topupwatch.operators.records import extract_facts, validate_records
from topupwatch.plans.log_quality import payload_field_profile


def make_line_with_raw_field(name, text):
    """Append a field to a valid log line, using `text` verbatim as its JSON value."""
    return f'{make_log_line()[:-1]}, "{name}": {text}}}'


STATUS_CASES = [
    (None, "EMPTY"),
    ("", "EMPTY"),
    (" \t\r\n", "EMPTY"),
    ("\N{NO-BREAK SPACE}", "BAD_JSON"),
    ("null", "BAD_JSON"),
    ("12", "BAD_JSON"),
    (f"[{make_log_line()}]", "BAD_JSON"),
    (make_log_line()[:-1], "BAD_JSON"),
    (make_log_line() + make_log_line(), "BAD_JSON"),
    (make_log_line() + " x", "BAD_JSON"),
    (make_log_line() + "]", "BAD_JSON"),
    (make_log_line() + "}", "BAD_JSON"),
    (make_log_line() + ",", "BAD_JSON"),
    (make_log_line() + ',{"__end_of_log_line__":""}]', "BAD_JSON"),
    (make_log_line().replace('"', "'"), "BAD_JSON"),
    (make_log_line()[:-1] + ",}", "BAD_JSON"),
    (make_line_with_raw_field("note", "NaN"), "BAD_JSON"),
    (make_line_with_raw_field("note", "01"), "BAD_JSON"),
    (make_line_with_raw_field("note", '"a\nb"'), "BAD_JSON"),
    (make_line_with_raw_field("note", r'"\q"'), "BAD_JSON"),
    ("{}", "NO_SERVICE"),
    (make_log_line(serviceName=None), "NO_SERVICE"),
    (make_log_line().replace("serviceName", "servicename"), "NO_SERVICE"),
    (
        make_log_line(serviceName=MISSING, inner={"serviceName": "reChargeNotifyReq"}),
        "NO_SERVICE",
    ),
    (make_log_line(serviceName=""), "SKIP"),
    (make_log_line(serviceName="reChargeNotifyReq "), "SKIP"),
    (make_line_with_raw_field("serviceName", '"other"'), "SKIP"),
    (make_log_line(bussinessRst=MISSING, requestId=MISSING), "NO_RESULT"),
    (make_line_with_raw_field("bussinessRst", "null"), "NO_RESULT"),
    (make_log_line(requestId="2024022400000000"), "BAD_REQUEST_ID"),
    (make_log_line(requestId="20230229000000000"), "BAD_REQUEST_ID"),
    (make_log_line(requestId="20240224240000000"), "BAD_REQUEST_ID"),
    (make_log_line(requestId="20240224000060000"), "BAD_REQUEST_ID"),
    (make_log_line(requestId="2024022400000000١"), "BAD_REQUEST_ID"),
    (make_log_line(receiveNotifyTime="202402240000000000"), "BAD_RECEIVE_TIME"),
    (make_log_line(receiveNotifyTime="20240224000000000\n"), "BAD_RECEIVE_TIME"),
    (make_log_line(receiveNotifyTime=MISSING, bussinessRst="0001"), "BAD_RECEIVE_TIME"),
    (make_log_line(chargefee=MISSING), "BAD_FEE"),
    (make_log_line(chargefee="", bussinessRst="0001"), "BAD_FEE"),
    (make_log_line(provinceCode=None), "NO_PROVINCE"),
    (make_log_line(chargefee=MISSING, bussinessRst="0000 "), "OK"),
    (make_log_line(provinceCode=""), "OK"),
    (make_log_line(serviceName="RECHARGENOTIFYREQ"), "OK"),
    (make_log_line().replace("reCharge", "re\\u0043harge"), "OK"),
    (make_log_line(requestId=20240229235959999, provinceCode=100), "OK"),
    (f"\n {make_log_line()}\r\n", "OK"),
    (make_log_line(note="}{" * 30_000, inner={"a": [{}]}), "OK"),
    (make_log_line(_corrupt="a field like any other"), "OK"),
]

TIMESTAMP_LIKE_PATTERN = "[0-9]{4}[01][0-9][0-3][0-9][0-2][0-9]([0-6][0-9]){2}[0-9]{3}"

FEE_CASES = [
    ('"12.5"', "12.5"),
    ("12.50", "12.5"),
    ("1e2", "100"),
    ('" +1E+2 "', "100"),
    ('".5"', "0.5"),
    ('"5."', "5"),
    ('"0.0000005"', "0.000001"),
    ("-0.0000005", "-0.000001"),
    ('"0.00000049999"', "0"),
    ("123456789012.1234565", "123456789012.123457"),
    ("999999999999.9999999", "1000000000000"),
    ('"1e-999999999"', "0"),
    ("1000000000000", None),
    ('"-1e12"', None),
    ("1e999", None),
    ('"NaN"', None),
    ('"Infinity"', None),
    ('"1,000"', None),
    ('"10d"', None),
    ('"0x10"', None),
    (r'"10\n"', None),
    ("true", None),
    ("[10]", None),
]


def as_log(spark, payloads):
    return spark.createDataFrame(to_arrow_table("recharge_log", records(*payloads)))


def rate_payloads(spark, payloads, *columns):
    validated_df = validate_records(as_log(spark, payloads)).select(
        "record_offset", *columns
    )
    return [row[1:] for row in collect_sorted_rows(validated_df)]


@pytest.fixture(scope="module")
def statuses(spark):
    payloads = [payload for payload, _ in STATUS_CASES]
    return dict(zip(payloads, rate_payloads(spark, payloads, "status")))


@pytest.fixture(scope="module")
def fees(spark):
    raw_fees = [text for text, _ in FEE_CASES]
    return dict(
        zip(
            raw_fees,
            rate_payloads(
                spark,
                [make_line_with_raw_field("chargefee", text) for text in raw_fees],
                "fee",
            ),
        )
    )


@pytest.mark.parametrize(
    ("payload", "status"), STATUS_CASES, ids=range(len(STATUS_CASES))
)
def test_assigns_validation_status(statuses, payload, status):
    assert statuses[payload] == (status,)


@pytest.mark.parametrize(("text", "fee"), FEE_CASES)
def test_parses_fee(fees, text, fee):
    assert fees[text] == (fee and Decimal(fee),)


def test_text_prefilter_keeps_all_valid_records(spark):
    facts_df = extract_facts(as_log(spark, [payload for payload, _ in STATUS_CASES]))
    expected = [
        (offset,) for offset, (_, status) in enumerate(STATUS_CASES) if status == "OK"
    ]
    assert collect_sorted_rows(facts_df.select("record_offset")) == expected


def test_measures_count_only_on_success_and_preserve_sign(spark):
    payloads = [
        make_log_line(datetime(2024, 2, 29, 23, 59, 59, 999_000), took_ms=2),
        make_log_line(took_ms=-40, chargefee=-3),
        make_log_line(bussinessRst=0),
    ]
    assert rate_payloads(
        spark, payloads, "day", "hour", "minute", "success", "money", "cost_ms"
    ) == [
        ("20240229", "23", "59", 1, 10, 2),
        ("20240224", "00", "00", 1, -3, -40),
        ("20240224", "00", "00", 0, 0, 0),
    ]


def test_field_profile_infers_type_from_last_value(spark, data_with):
    payload = r'{"a": 1, "a": "1", "b": "{", "c": {"d": " "}, "e\"": [], "f": "true", "g": null}'
    profile_df = payload_field_profile(spark, data_with(recharge_log=records(payload)))
    assert dict(collect_sorted_rows(profile_df.select("field_name", "json_type"))) == {
        "a": "string",
        "b": "string",
        "c": "object",
        'e"': "array",
        "f": "string",
        "g": "null",
    }


def plain_time(text):
    if not re.fullmatch("[0-9]{17}", text):
        return None
    *parts, millis = map(int, re.findall("(....)(..)(..)(..)(..)(..)(...)", text)[0])
    try:
        return datetime(*parts, millis * 1000)
    except ValueError:
        return None


def reference_parse_fee(text):
    if not re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text):
        return None
    amount = Decimal(text)
    return (
        amount.quantize(Decimal("1e-6"), ROUND_HALF_UP)
        if amount.copy_abs() < 10**12
        else None
    )


def is_strict_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(text, parse_constant=reject_constant), dict)
    except ValueError:
        return False


def few_runs(test):
    """Limit Hypothesis to a few examples, since each one is a full batch of log lines."""
    health_checks = list(HealthCheck)
    return settings(
        max_examples=6,
        deadline=None,
        database=None,
        derandomize=True,
        suppress_health_check=health_checks,
    )(test)


def batch_strategy(element_strategy):
    return st.lists(element_strategy, min_size=80, max_size=80)


def assert_timestamps_match_datetime(spark, raw_timestamps):
    payloads = [make_log_line(receiveNotifyTime=text) for text in raw_timestamps]
    epoch = datetime(1970, 1, 1)
    millisecond = timedelta(milliseconds=1)
    validated_df = validate_records(as_log(spark, payloads))
    assert collect_sorted_rows(
        validated_df.selectExpr("record_offset", "unix_millis(notified_at)")
    ) == [
        (offset, timestamp and (timestamp - epoch) // millisecond)
        for offset, timestamp in enumerate(map(plain_time, raw_timestamps))
    ]


@few_runs
@given(batch_strategy(st.from_regex(TIMESTAMP_LIKE_PATTERN, fullmatch=True)))
def test_timestamp_parsing_matches_python_datetime(spark, raw_timestamps):
    assert_timestamps_match_datetime(spark, raw_timestamps)


def test_leap_days_and_month_ends_match_python_datetime(spark):
    days = [f"{year:04d}0229" for year in range(10_000)]
    days += [
        f"{year}{month_day:04d}"
        for year in (1582, 2024, 9999)
        for month_day in range(1400)
    ]
    assert_timestamps_match_datetime(spark, [f"{day}235959999" for day in days])


@few_runs
@given(
    batch_strategy(
        st.from_regex(
            r" ?[+-]?[0-9]{0,14}(\.[0-9]{0,12})?([eE][+-]?[0-9]{1,2})? ?",
            fullmatch=True,
        )
    )
)
def test_fee_parsing_matches_python_decimal(spark, raw_fees):
    payloads = [make_log_line(chargefee=text) for text in raw_fees]
    assert rate_payloads(spark, payloads, "fee") == [
        (reference_parse_fee(text),) for text in raw_fees
    ]


@few_runs
@given(
    batch_strategy(
        st.tuples(
            st.integers(0, 40), st.integers(0, 2), st.text('{}[]",:\\ 1', max_size=2)
        )
    )
)
def test_object_detection_matches_json_parser_on_mutated_payloads(spark, edits):
    valid_payload = '{"serviceName":"x","a":[1,{"b":"}"}]} '
    payloads = [
        valid_payload[:position] + inserted + valid_payload[position + num_deleted :]
        for position, num_deleted, inserted in edits
    ]
    assert rate_payloads(spark, payloads, "is_object") == [
        (is_strict_json_object(text),) for text in payloads
    ]
