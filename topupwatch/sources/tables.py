"""Input table readers. Each table is a ``<name>.parquet`` file or folder in the data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from topupwatch.operators.records import extract_facts
from topupwatch.storage.files import Location

# Stored timestamps are timezone-naive UTC, which is how Spark reads them into a timestamp column.
SCHEMAS = {
    "recharge_log": "topic_name string, partition_id long, record_offset long, "
    "arrived_at timestamp, account_key string, payload string",
    "province_codes": "province_code string, province_name string",
    "streaming_offset": "topic_name string, partition_id long, next_offset long, group_id string",
    "offset_commits": "commit_id long, group_id string, topic_name string, partition_id long, "
    "from_offset long, until_offset long, committed_at timestamp",
    "counter_writes": "write_id long, batch_id long, written_at timestamp, counter_key string, "
    "field_name string, amount decimal(18,6)",
    "counter_store": "counter_key string, field_name string, amount decimal(18,6), "
    "expires_at timestamp",
    "wordcount": "words string, word_count int",
    "wordcount_changes": "change_id long, txn_id long, change_kind string, words string, "
    "count_text string",
}

MEGABYTE = 1 << 20
_BROADCAST_FILE_BYTES = MEGABYTE


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``recharge_log`` table."""
    return read_table(spark, data_dir, "recharge_log")


def read_facts(spark: SparkSession, data_dir: str, **extra_fields: str) -> DataFrame:
    """Read the stored log and extract its fact rows."""
    return extract_facts(read_log(spark, data_dir), **extra_fields)


def read_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the province lookup table, with a broadcast hint if its files are small."""
    provinces_df = read_table(spark, data_dir, "province_codes")
    size_bytes = Location(spark, table_path(data_dir, "province_codes")).size()
    return (
        broadcast(provinces_df) if size_bytes <= _BROADCAST_FILE_BYTES else provinces_df
    )
