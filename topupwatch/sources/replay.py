"""Replay stored tables as input to incremental and streaming jobs."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, format_string

from topupwatch.operators.joins import lookup_join
from topupwatch.operators.records import PARTITION_KEY, POSITION_KEY
from topupwatch.session import materialize, new_work_folder
from topupwatch.sources.streams import FileSource
from topupwatch.sources.tables import MEGABYTE, SCHEMAS, table_path
from topupwatch.storage.files import Location

_LOG_COLUMNS = [*POSITION_KEY, "arrived_at", "account_key", "payload"]
# Input bytes per core in each micro-batch, which limits how much data a batch has to cache.
_BATCH_BYTES_PER_CORE = 256 * MEGABYTE
# Keep files small so that a batch can be read in parallel on all cores.
_RECORDS_PER_FILE = 100_000


class Period(NamedTuple):
    """The half-open interval ``[start, end)``, in microseconds since the epoch."""

    start: int
    end: int

    def holds(self, time_col: str) -> Column:
        """Return a predicate for ``time_col`` being in the period, suitable for pushdown."""
        return expr(
            f"{time_col} >= timestamp_micros({self.start}L) AND {time_col} < timestamp_micros({self.end}L)"
        )


def split_into_equal_periods(df: DataFrame, time_col: str, count: int) -> list[Period]:
    """Split the time range of ``df`` into at most ``count`` consecutive periods of equal length."""
    min_ts, max_ts = df.selectExpr(
        f"unix_micros(min({time_col}))", f"unix_micros(max({time_col}))"
    ).first()
    if min_ts is None:
        return []
    boundaries = {
        min_ts + (max_ts + 1 - min_ts) * index // count for index in range(count + 1)
    }
    return [Period(*pair) for pair in pairwise(sorted(boundaries))]


def table_file_source(spark: SparkSession, data_dir: str, table: str) -> FileSource:
    """Return a source that streams a table's files in place, with batches sized to the cluster."""
    max_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return FileSource(
        table_path(data_dir, table), SCHEMAS[table], bytes_per_batch=max_bytes
    )


def stored_log(spark: SparkSession, data_dir: str) -> FileSource:
    """Return a streaming source for the stored log."""
    return table_file_source(spark, data_dir, "recharge_log")


class Inbox:
    """A landing folder that receives a copy of a log in numbered chunks, one at a time."""

    def __init__(self, log_df: DataFrame, chunk_id: Column) -> None:
        spark = log_df.sparkSession
        folder = new_work_folder(spark, "deliveries")
        chunked_df = log_df.select(
            *_LOG_COLUMNS, format_string("%06d", chunk_id).alias("delivery")
        )
        writer = chunked_df.write.option("maxRecordsPerFile", _RECORDS_PER_FILE)
        writer.parquet(f"{folder}/waiting", partitionBy="delivery")
        self.waiting = {
            int(name.partition("=")[2]): Location(spark, f"{folder}/waiting/{name}")
            for name in Location(spark, f"{folder}/waiting").subfolders()
        }
        self._folder = Location(spark, f"{folder}/inbox")
        self._folder.make_folder()
        self.source = FileSource(
            self._folder.path, options={"recursiveFileLookup": "true"}
        )

    @classmethod
    def by_position(cls, log_df: DataFrame, parts: int) -> Self:
        """Create an inbox that splits each partition's offset range into ``parts`` equal chunks."""
        offset_ranges_df = log_df.groupBy(*PARTITION_KEY).agg(
            expr("min(record_offset) AS lowest"),
            expr(
                f"(max(record_offset) - min(record_offset)) DIV {parts} + 1 AS stretch"
            ),
        )
        joined_df = lookup_join(
            log_df, materialize(offset_ranges_df, "extents"), PARTITION_KEY
        )
        return cls(joined_df, expr("(record_offset - lowest) DIV stretch"))

    def deliver(self, chunk_id: int) -> FileSource:
        """Move a chunk into the inbox, if it has any records, and return the inbox's source."""
        if chunk_id in self.waiting:
            self.waiting.pop(chunk_id).move_into(self._folder)
        return self.source
