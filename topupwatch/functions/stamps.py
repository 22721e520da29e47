"""Parsing of UTC timestamps in the 17-digit format yyyyMMddHHmmssSSS.

Values are validated with a regex and converted arithmetically, because Spark's parser can't read
milliseconds that follow the seconds without a separator. Validating dates arithmetically as well
would make the generated code exceed the JVM's compilation size limit.
"""

from __future__ import annotations

_LEAP_YEAR_PATTERN = (
    r"(?:\d\d(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00)"
)
_COMMON_MONTH_DAY_PATTERN = r"(?:0[1-9]|1[0-2])(?:0[1-9]|1\d|2[0-8])"
_LATE_MONTH_DAY_PATTERN = r"(?:0[13-9]|1[0-2])(?:29|30)|(?:0[13578]|1[02])31"
_DATE_PATTERN = rf"(?!0000)(?:\d{{4}}(?:{_COMMON_MONTH_DAY_PATTERN}|{_LATE_MONTH_DAY_PATTERN})|{_LEAP_YEAR_PATTERN}0229)"
_TIME_PATTERN = r"(?:[01]\d|2[0-3])[0-5]\d[0-5]\d\d{3}"


def parse_timestamp_prefix_sql(string_col: str) -> str:
    """Build SQL to parse the timestamp prefix of ``string_col`` as a bigint; null if invalid."""
    return f"if({string_col} RLIKE r'^{_DATE_PATTERN}{_TIME_PATTERN}', bigint(left({string_col}, 17)), NULL)"


def parse_exact_timestamp_sql(string_col: str) -> str:
    """Build SQL to cast ``string_col`` to bigint; null unless all of it is a valid timestamp."""
    return rf"if({string_col} RLIKE r'^{_DATE_PATTERN}{_TIME_PATTERN}\z', bigint({string_col}), NULL)"


def numeric_to_timestamp_sql(numeric_col: str) -> str:
    """Build SQL to convert ``numeric_col``, a bigint from the parsers above, to a timestamp."""
    year = f"{numeric_col} div {10**13}"
    millis = f"{numeric_col} % 100000"
    month, day, hour, minute = (
        f"{numeric_col} div {10**exponent} % 100" for exponent in (11, 9, 7, 5)
    )
    epoch_days = f"unix_date(make_date(int({year}), int({month}), int({day})))"
    return f"timestamp_millis((({epoch_days} * 24L + {hour}) * 60 + {minute}) * 60000 + {millis})"
