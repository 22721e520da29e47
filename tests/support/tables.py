"""Helpers for building input tables from synthetic test rows."""

import json
from datetime import datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq

from topupwatch.sources.tables import SCHEMAS

START_TIME = datetime(2024, 2, 24)
MISSING = object()

_ARROW_TYPES = {
    "string": pa.string(),
    "long": pa.int64(),
    "int": pa.int32(),
    "timestamp": pa.timestamp("us"),
    "decimal(18,6)": pa.decimal128(18, 6),
}


class LogRecord(NamedTuple):
    topic_name: str
    partition_id: int
    record_offset: int
    arrived_at: datetime
    account_key: str | None
    payload: str | None


def at(**timedelta_kwargs):
    return START_TIME + timedelta(**timedelta_kwargs)


def format_timestamp(timestamp):
    return f"{timestamp:%Y%m%d%H%M%S}{timestamp.microsecond // 1000:03d}"


def make_log_line(started=START_TIME, suffix="", took_ms=1500, **fields):
    """Build a JSON log line that defaults to a successful recharge notification.

    Values in ``fields`` override the defaults, and fields set to ``MISSING`` are omitted.
    """
    defaults = {
        "serviceName": "reChargeNotifyReq",
        "bussinessRst": "0000",
        "chargefee": "10",
        "requestId": format_timestamp(started) + suffix,
        "receiveNotifyTime": format_timestamp(
            started + timedelta(milliseconds=took_ms)
        ),
        "provinceCode": "100",
    }
    payload = {
        name: value
        for name, value in {**defaults, **fields}.items()
        if value is not MISSING
    }
    return json.dumps(payload, ensure_ascii=False)


def records(*entries, first_offset=0, partition=0, account="acct"):
    """Build log records for one partition from payloads or ``(arrived_at, payload)`` pairs."""
    timestamped_entries = (
        entry if isinstance(entry, tuple) else (at(seconds=5), entry)
        for entry in entries
    )
    return [
        LogRecord("topup_app", partition, offset, arrived_at, account, payload)
        for offset, (arrived_at, payload) in enumerate(
            timestamped_entries, first_offset
        )
    ]


def to_arrow_table(table_name, rows):
    columns = (column.split(" ") for column in SCHEMAS[table_name].split(", "))
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def append_table_file(data_dir, table_name, rows):
    """Append one Parquet file to the table directory, simulating an upstream producer."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(
        to_arrow_table(table_name, rows), table_dir / f"part-{part_number:03d}.parquet"
    )


def write_tables(data_dir, **tables):
    for table_name in SCHEMAS:
        append_table_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)
