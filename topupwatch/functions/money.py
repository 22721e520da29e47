"""Monetary amounts are summed as exact decimals, so totals are independent of row order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType

AMOUNT_TYPE = "decimal(38,6)"

_SIMPLE_NUMBER_PATTERN = r"^-?[0-9]{1,9}(\.[0-9]{1,6})?\z"
_DECIMAL_NUMBER_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_DOUBLE_STRING_PATTERN = r"^-?[0-9]+\.[0-9]+(E-?[0-9]+)?\z"


def parse_fee_sql(fee_col: str, json_col: str, field_name: str) -> str:
    """Build SQL to parse a fee, rounded half up to six decimals; null unless a number below 10^12.

    ``fee_col`` holds the field ``field_name`` extracted from ``json_col``. Nearly all fees take the
    fast path in the first branch. Otherwise, near-zero values are compared as doubles and set to
    zero, since rescaling ``1e-999999999`` exactly would stall the task. The JSON parser converts
    unquoted fractions to doubles, so values formatted like a double are re-parsed as decimals to
    preserve precision. The wide type allows for values just below the limit that round up to it.
    """
    wide_type = "decimal(38,26)"
    return f"""
        CASE WHEN {fee_col} RLIKE r'{_SIMPLE_NUMBER_PATTERN}' THEN cast({fee_col} AS decimal(19,6))
             WHEN {fee_col} IS NULL OR NOT {fee_col} RLIKE r'{_DECIMAL_NUMBER_PATTERN}' THEN NULL
             WHEN abs(double({fee_col})) < 1e-7 THEN 0
             WHEN abs(double({fee_col})) > 1e12 THEN NULL
             WHEN {fee_col} RLIKE r'{_DOUBLE_STRING_PATTERN}'
                  THEN cast(from_json({json_col}, '{field_name} {wide_type}').{field_name} AS decimal(19,6))
             ELSE cast(try_cast({fee_col} AS {wide_type}) AS decimal(19,6))
        END"""


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double. Apply as the last step of a report, after aggregation."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_cols})
