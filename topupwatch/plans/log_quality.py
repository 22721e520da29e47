"""Data quality checks on the raw log: field profiles, malformed records and volume over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, count, count_if, explode, expr

from topupwatch.functions.money import cast_decimals_to_double
from topupwatch.functions.payload import field_names_sql, field_types_sql
from topupwatch.functions.times import DAY, floor_timestamp, format_utc_day
from topupwatch.operators import records
from topupwatch.operators.ordering import with_previous_row
from topupwatch.operators.records import (
    NOTIFICATION_SERVICE,
    PARTITION_KEY,
    PAYLOAD_FIELDS,
    POSITION_KEY,
)
from topupwatch.settings import Subscription
from topupwatch.sources.tables import read_facts, read_log, read_table

_SERVICE_NAME_FIELDS = {"service_name": PAYLOAD_FIELDS["service_name"]}


def log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's six business fields; all are null if the payload is not a JSON object."""
    parsed_df = records.parse_records(read_log(spark, data_dir))
    string_cols = [
        "service_name",
        "result_code",
        "request_id",
        "receive_time",
        "province_code",
    ]
    fee = records.numeric_fee().alias("fee")
    return cast_decimals_to_double(
        parsed_df.select(*POSITION_KEY, "is_object", *string_cols, fee)
    )


def log_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's status: valid notification, other service, or a rejection reason."""
    return records.validate_records(read_log(spark, data_dir)).select(
        *POSITION_KEY, "status"
    )


def recharge_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per valid notification, with the time buckets and measures used by KPIs."""
    dimension_cols = ["day", "hour", "minute", "province_code"]
    facts_df = read_facts(spark, data_dir)
    return cast_decimals_to_double(
        facts_df.select(
            *POSITION_KEY, "request_id", *dimension_cols, "success", "money", "cost_ms"
        )
    )


def log_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and bytes per arrival day, topic and status, as a completeness check."""
    day_topic_window = Window.partitionBy("arrival_day", "topic_name")
    return (
        records.validate_records(read_log(spark, data_dir))
        .groupBy(
            floor_timestamp("arrived_at", DAY).alias("arrival_day"),
            "topic_name",
            "status",
        )
        .agg(
            count("*").alias("records"),
            expr("coalesce(sum(octet_length(payload)), 0) AS payload_bytes"),
        )
        .withColumn("share", col("records") / F.sum("records").over(day_topic_window))
        .withColumn("arrival_day", format_utc_day("arrival_day"))
    )


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each service's fields, JSON types and first/last seen times to detect schema drift.

    Records are pre-aggregated by payload schema, so only the few distinct schemas are exploded.
    """
    objects_df = records.parse_records(
        read_log(spark, data_dir), _SERVICE_NAME_FIELDS
    ).filter("is_object")
    schemas_df = objects_df.selectExpr(
        "coalesce(lower(service_name), '') AS service",
        f"{field_names_sql('payload')} AS names",
        f"{field_types_sql('payload')} AS types",
        "arrived_at",
    )
    schema_counts_df = schemas_df.groupBy("service", "names", "types").agg(
        count("*").alias("records"),
        F.min("arrived_at").alias("first_seen"),
        F.max("arrived_at").alias("last_seen"),
    )
    last_type_sql = (
        "element_at(types, -int(array_position(reverse(names), field_name)))"
    )
    return (
        schema_counts_df.withColumn("field_name", explode(array_distinct("names")))
        .groupBy("service", "field_name", expr(last_type_sql).alias("json_type"))
        .agg(
            F.sum("records").alias("records"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def batch_notification_counts(
    spark: SparkSession, data_dir: str, subscription: Subscription = Subscription()
) -> DataFrame:
    """Count records, notifications and the busiest partition's records per batch interval."""
    log_df = records.nullify_other_payloads(
        read_log(spark, data_dir), NOTIFICATION_SERVICE
    )
    parsed_df = records.parse_records(log_df, _SERVICE_NAME_FIELDS)
    batch_start = floor_timestamp("arrived_at", subscription.batch_length).alias(
        "batch_start"
    )
    return (
        parsed_df.groupBy(batch_start, *PARTITION_KEY)
        .agg(
            count("*").alias("load"),
            count_if(records.is_service(NOTIFICATION_SERVICE)).alias("notifications"),
        )
        .groupBy("batch_start")
        .agg(
            F.sum("load").alias("records"),
            F.sum("notifications").alias("notifications"),
            F.max("load").alias("peak_partition_records"),
        )
    )


def log_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each partition's offsets, which may indicate upstream data loss."""
    log_df = read_table(spark, data_dir, "recharge_log").select(
        *POSITION_KEY, "arrived_at"
    )
    return (
        with_previous_row(log_df, PARTITION_KEY, "record_offset", "arrived_at")
        .filter("record_offset - 1 > previous.record_offset")
        .selectExpr(
            *PARTITION_KEY,
            "previous.record_offset + 1 AS from_offset",
            "record_offset AS until_offset",
            "record_offset - previous.record_offset - 1 AS missing",
            "previous.arrived_at AS arrived_before",
            "arrived_at AS arrived_after",
        )
    )
