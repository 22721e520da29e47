"""Parse raw log records, assign each a validation status, and extract facts.

A *fact* is a well-formed recharge notification; every KPI aggregates facts. All transformations
here are row-wise, support both batch and streaming DataFrames, and preserve the input columns.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from topupwatch.functions.money import parse_fee_sql
from topupwatch.functions.payload import parse_json_sql, null_if_corrupt_sql
from topupwatch.functions.stamps import (
    parse_timestamp_prefix_sql,
    numeric_to_timestamp_sql,
    parse_exact_timestamp_sql,
)

PARTITION_KEY = ["topic_name", "partition_id"]
POSITION_KEY = [*PARTITION_KEY, "record_offset"]

# Values and field names of the business log, spelled as its producers write them.
NOTIFICATION_SERVICE = "reChargeNotifyReq"
REQUEST_SERVICE = "sendRechargeReq"
PAYMENT_SERVICE = "payNotifyReq"
SUCCESS_CODE = "0000"
PAYLOAD_FIELDS = {
    "service_name": "serviceName",
    "result_code": "bussinessRst",
    "fee_text": "chargefee",
    "request_id": "requestId",
    "receive_time": "receiveNotifyTime",
    "province_code": "provinceCode",
}

_STATUS_SQL = f"""
    CASE WHEN is_blank THEN 'EMPTY'
         WHEN NOT is_object THEN 'BAD_JSON'
         WHEN service_name IS NULL THEN 'NO_SERVICE'
         WHEN NOT is_notification THEN 'SKIP'
         WHEN result_code IS NULL THEN 'NO_RESULT'
         WHEN start_stamp IS NULL THEN 'BAD_REQUEST_ID'
         WHEN end_stamp IS NULL THEN 'BAD_RECEIVE_TIME'
         WHEN fee IS NULL AND (fee_text IS NOT NULL OR result_code = '{SUCCESS_CODE}')
              THEN 'BAD_FEE'
         WHEN province_code IS NULL THEN 'NO_PROVINCE'
         ELSE 'OK'
    END"""
_FEE_SQL = parse_fee_sql("fee_text", "payload", PAYLOAD_FIELDS["fee_text"])


def is_service(service: str) -> Column:
    """Return whether a parsed record belongs to ``service``, ignoring case."""
    return expr(_is_service_sql(service))


def may_be_service(*services: str) -> Column:
    """Build a substring prefilter that excludes most records of other services before parsing.

    A service name can only appear literally or with ``\\u`` escapes, so there are no false
    negatives.
    """
    predicates = [
        *(f"contains(payload, '{service}')" for service in services),
        *(f"contains(lower(payload), '{service.lower()}')" for service in services),
        r"contains(payload, r'\u')",
    ]
    return expr(" OR ".join(predicates))


def nullify_other_payloads(log: DataFrame, *services: str) -> DataFrame:
    """Keep every record, but null the payloads that can't match ``services`` to skip parsing."""
    return log.withColumn("payload", when(may_be_service(*services), col("payload")))


def parse_records(
    log: DataFrame, fields: Mapping[str, str] = PAYLOAD_FIELDS
) -> DataFrame:
    """Add ``is_object`` and the payload ``fields`` (column name to JSON name) as strings."""
    decoded = log.selectExpr(
        "*", f"{parse_json_sql('payload', fields.values())} AS decoded"
    )
    payload_sql = null_if_corrupt_sql("decoded")
    return _evaluate_once(decoded, "decoded").selectExpr(
        "* EXCEPT (decoded)",
        f"{payload_sql} IS NOT NULL AS is_object",
        *(
            f"{payload_sql}.`{json_name}` AS {name}"
            for name, json_name in fields.items()
        ),
    )


def numeric_fee() -> Column:
    """Return a parsed record's fee as a number, or null if it is missing or invalid."""
    return expr(_FEE_SQL)


def validate_records(log: DataFrame, **extra_fields: str) -> DataFrame:
    """Parse every record and add its ``status``: OK, SKIP, or the first validation error.

    Notifications also get their typed ``started_at``, ``notified_at`` and ``fee``, the ``day``,
    ``hour`` and ``minute`` of the order, and its measures ``success``, ``money`` and ``cost_ms``.
    Measures are 0 for a failed order. These columns are only guaranteed to be valid for status OK.

    ``bad`` is a malformed record's quarantine row, and null otherwise. Grouping by it aggregates
    valid records and retains each malformed one in a single pass, so the raw input needs no caching.
    """
    parsed = parse_records(log, {**PAYLOAD_FIELDS, **extra_fields})
    checked = parsed.selectExpr(
        "*",
        f"{_is_service_sql(NOTIFICATION_SERVICE)} AS is_notification",
        r"NOT is_object AND btrim(coalesce(payload, ''), ' \t\r\n') = '' AS is_blank",
        f"if(is_notification, {_FEE_SQL}, NULL) AS fee",
        f"if(is_notification, {parse_timestamp_prefix_sql('request_id')}, NULL) AS start_stamp",
        f"if(is_notification, {parse_exact_timestamp_sql('receive_time')}, NULL) AS end_stamp",
    )
    quarantine_cols = ", ".join(
        [*POSITION_KEY, "arrived_at", "status AS reason", "payload"]
    )
    is_success = f"result_code = '{SUCCESS_CODE}'"
    return _evaluate_once(checked, "fee", "start_stamp", "end_stamp").selectExpr(
        "* EXCEPT (is_blank, start_stamp, end_stamp)",
        f"{numeric_to_timestamp_sql('start_stamp')} AS started_at",
        f"{numeric_to_timestamp_sql('end_stamp')} AS notified_at",
        f"{_STATUS_SQL} AS status",
        f"if(status IN ('OK', 'SKIP'), NULL, struct({quarantine_cols})) AS bad",
        "substr(request_id, 1, 8) AS day",
        "substr(request_id, 9, 2) AS hour",
        "substr(request_id, 11, 2) AS minute",
        f"if({is_success}, 1L, 0L) AS success",
        f"if({is_success}, fee, 0) AS money",
        f"if({is_success}, unix_millis(notified_at) - unix_millis(started_at), 0) AS cost_ms",
    )


def validate_notifications(log: DataFrame, **extra_fields: str) -> DataFrame:
    """Return all recharge notifications, valid or malformed, with their validation status."""
    candidates = log.filter(may_be_service(NOTIFICATION_SERVICE))
    return validate_records(candidates, **extra_fields).filter("is_notification")


def extract_facts(log: DataFrame, **extra_fields: str) -> DataFrame:
    """Return the log's facts, including duplicates, with the columns of ``validate_records``."""
    return validate_notifications(log, **extra_fields).filter("status = 'OK'")


def bad_records(rated: DataFrame) -> DataFrame:
    """Extract the ``bad`` quarantine rows from validated records or aggregates grouped by it."""
    return rated.filter("bad IS NOT NULL").select("bad.*")


def _is_service_sql(service: str) -> str:
    return f"lower(service_name) <=> '{service.lower()}'"


def _evaluate_once(df: DataFrame, *columns: str) -> DataFrame:
    """Ensure expensive ``columns`` are evaluated only once, however many filters use them.

    Catalyst inlines a projected expression into every filter that uses it. It does not inline
    through a generator, so the columns are passed through one that yields a single row.
    """
    columns_sql = ", ".join(columns)
    return df.selectExpr(
        f"* EXCEPT ({columns_sql})", f"inline(array(struct({columns_sql})))"
    )
