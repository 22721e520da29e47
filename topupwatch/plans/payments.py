"""Order funnel and reconciliation, combining each order's request, payment and outcome events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

from topupwatch.functions.money import cast_decimals_to_double
from topupwatch.functions.stamps import parse_timestamp_prefix_sql
from topupwatch.operators import records
from topupwatch.operators.records import (
    NOTIFICATION_SERVICE,
    PAYMENT_SERVICE,
    REQUEST_SERVICE,
)
from topupwatch.sources.tables import read_log

# The first three findings are inconclusive: the order cannot be reconciled from the log.
_FINDING_SQL = """
    CASE WHEN day IS NULL THEN 'bad_request_id'
         WHEN is_paid AND paid IS NULL THEN 'payment_fee_unusable'
         WHEN credited IS NULL AND malformed THEN 'outcome_malformed'
         WHEN credited IS NULL AND notified THEN 'paid_but_failed'
         WHEN credited IS NULL THEN 'paid_without_outcome'
         WHEN paid IS NULL THEN 'credited_unpaid'
         WHEN paid != credited THEN 'amounts_differ'
         ELSE 'matched'
    END"""
_IS_INCONCLUSIVE_SQL = (
    "finding IN ('bad_request_id', 'payment_fee_unusable', 'outcome_malformed')"
)


def summarise_order_events(log_df: DataFrame) -> DataFrame:
    """Return one row per order that has a request, a successful payment or a notification.

    ``is_paid`` flags a successful payment, ``notified`` a valid notification, and ``malformed`` a
    quarantined notification. ``paid`` and ``credited`` are the valid fees from the successful
    payment and notification, or null. ``day`` is null unless the order ID starts with a valid
    timestamp. Conflicting events resolve to the maximum fee and the minimum channel code, so
    duplicates and event order do not affect the result.
    """
    events_df = records.nullify_other_payloads(
        log_df, REQUEST_SERVICE, PAYMENT_SERVICE, NOTIFICATION_SERVICE
    )
    is_paid = records.is_service(PAYMENT_SERVICE) & expr("success = 1")
    funnel_cols = {
        "requested": records.is_service(REQUEST_SERVICE),
        "is_paid": is_paid,
        "paid": when(is_paid, records.numeric_fee()),
        "notified": expr("status = 'OK'"),
        "malformed": expr("is_notification AND status != 'OK'"),
        "credited": expr("if(status = 'OK' AND success = 1, fee, NULL)"),
    }
    return (
        records.validate_records(events_df, channel_code="channelCode")
        .withColumns(funnel_cols)
        .filter("request_id IS NOT NULL AND (requested OR is_paid OR is_notification)")
        .groupBy("request_id")
        .agg(
            F.min("channel_code").alias("channel_code"),
            *(F.max(c).alias(c) for c in funnel_cols),
        )
        .selectExpr(
            "*",
            f"if({parse_timestamp_prefix_sql('request_id')} IS NULL, NULL, left(request_id, 8)) AS day",
        )
    )


def order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requested, paid, notified and credited orders per day and sales channel.

    ``unreadable`` counts orders with only malformed notifications. Orders whose ID has no valid
    timestamp prefix have a null day.
    """
    return (
        summarise_order_events(read_log(spark, data_dir))
        .groupBy("day", "channel_code")
        .agg(
            expr("count(*) AS orders"),
            expr("count_if(requested) AS requested"),
            expr("count_if(is_paid) AS paid"),
            expr("count_if(notified) AS notified"),
            expr("count_if(malformed AND NOT notified) AS unreadable"),
            expr("count(credited) AS credited"),
            expr("count(credited) / count(*) AS conversion"),
        )
    )


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile payments against credited top-ups, grouped by day and finding.

    ``owed`` is the amount paid minus the amount credited, so a positive value is due to customers.
    It is 0 for orders with an invalid ID, an invalid payment fee or a malformed outcome; each of
    these is reported as a separate finding for investigation.
    """
    return cast_decimals_to_double(
        summarise_order_events(read_log(spark, data_dir))
        .filter("is_paid OR credited IS NOT NULL")
        .groupBy("day", expr(_FINDING_SQL).alias("finding"))
        .agg(
            expr("count(*) AS orders"),
            expr("coalesce(sum(paid), 0) AS paid_money"),
            expr("coalesce(sum(credited), 0) AS credited_money"),
        )
        .withColumn(
            "owed", expr(f"if({_IS_INCONCLUSIVE_SQL}, 0, paid_money - credited_money)")
        )
    )
