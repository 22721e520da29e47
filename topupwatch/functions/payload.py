"""Strict parsing of a log line as a single JSON object.

These functions build SQL strings from a column name. Every query starts with them, and passing one
expression to Spark is much faster than making dozens of equivalent Column API calls.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterable

# Randomized per process so that it cannot collide with the contents of a log line.
_END_SENTINEL = f"end_{secrets.token_hex(8)}"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'columnNameOfCorruptRecord', '_corrupt')"
)


def parse_json_sql(json_col: str, field_names: Iterable[str]) -> str:
    """Build SQL to parse the given top-level fields into a struct of strings.

    Pass the result through ``null_if_corrupt_sql`` before use.
    """
    schema = ", ".join(f"`{name}` string" for name in (*field_names, "_corrupt"))
    return f"if({_is_single_json_value_sql(json_col)}, from_json({json_col}, '{schema}', {_STRICT_JSON_OPTIONS}), NULL)"


def null_if_corrupt_sql(parsed_col: str) -> str:
    """Build SQL that returns ``parsed_col``, or null for a partially parsed corrupt record."""
    return f"if({parsed_col}._corrupt IS NULL, {parsed_col}, NULL)"


def _is_single_json_value_sql(json_col: str) -> str:
    """Build SQL to check that a line has no trailing content, which ``from_json`` would ignore.

    The fast path accepts a line whose only closing brace is its last character. Any other line is
    wrapped in an array with a trailing sentinel, which must parse as the second element.
    """
    array_sql = f"""concat('[', {json_col}, ',{{"{_END_SENTINEL}":""}}]')"""
    return f"""(
        endswith({json_col}, '}}')
            AND octet_length(substring_index({json_col}, '}}', 1)) = octet_length({json_col}) - 1
        OR slice(from_json({array_sql}, 'array<struct<{_END_SENTINEL} string>>').{_END_SENTINEL}, 2, 2) = array('')
    )"""


def field_names_sql(json_col: str) -> str:
    """Build SQL to list an object's top-level field names in source order, including duplicates."""
    return f"map_keys(from_json({json_col}, 'map<string, string>'))"


def field_types_sql(json_col: str) -> str:
    """Build SQL to list the JSON type of each field, in the same order as ``field_names_sql``.

    Parsed as strings, ``"1"`` and ``1`` are indistinguishable. Inserting a space after every quote
    keeps the JSON valid and gives only string values a leading space.
    """
    return f"""transform(
        map_values(from_json(replace({json_col}, '"', '" '), 'map<string, string>')),
        value -> CASE WHEN startswith(value, ' ') THEN 'string'
                      WHEN value IS NULL THEN 'null'
                      WHEN startswith(value, '{{') THEN 'object'
                      WHEN startswith(value, '[') THEN 'array'
                      WHEN value IN ('true', 'false') THEN 'boolean'
                      ELSE 'number' END)"""
