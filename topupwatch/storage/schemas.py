"""Table schemas shared by multiple jobs."""

from topupwatch.functions.money import AMOUNT_TYPE

POSITION_SCHEMA = "topic_name string, partition_id long, record_offset long"
MEASURES_SCHEMA = f"total long, success long, money {AMOUNT_TYPE}, cost_ms long"
QUARANTINE_SCHEMA = (
    f"{POSITION_SCHEMA}, arrived_at timestamp, reason string, payload string"
)
FACT_SCHEMA = (
    f"{POSITION_SCHEMA}, arrived_at timestamp, request_id string, day string, hour string, "
    f"minute string, province_code string, success long, money {AMOUNT_TYPE}, cost_ms long"
)
COUNTER_SCHEMA = f"counter_key string, field_name string, amount {AMOUNT_TYPE}"
