"""Maintenance jobs for the counter store and its ledger of increments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from topupwatch.functions.money import cast_decimals_to_double
from topupwatch.functions.times import HOUR, time_bucket_index, format_utc_day
from topupwatch.operators import counters
from topupwatch.operators.counters import COUNTER_KEY_COLUMNS
from topupwatch.session import materialize, new_work_folder
from topupwatch.sources.tables import SCHEMAS, read_table
from topupwatch.storage.pruning import build_slot_filter
from topupwatch.storage.schemas import COUNTER_SCHEMA
from topupwatch.storage.tables import ChangeId, Table

STORE_SCHEMA = f"{COUNTER_SCHEMA}, expires_at timestamp"
APPLIED_SCHEMA = f"{SCHEMAS['counter_writes']}, hour long, merge_name string"


class LedgerMismatchError(RuntimeError):
    """Raised when a compacted ledger's totals don't match the increments it replaces."""


class CounterStore:
    """Counters with their expiry times, plus a log of the increments applied to them.

    Each merge first logs its increments under a unique merge name. They count as applied only once
    the counters table commits a change with that name, so an interrupted merge never loses or
    double-counts an increment.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.counters = Table(spark, f"{folder}/counter_store", STORE_SCHEMA)
        self.applied = Table(spark, f"{folder}/applied", APPLIED_SCHEMA, sort_by="hour")

    def unapplied(self, writes: DataFrame) -> DataFrame:
        """Deduplicate ``writes`` and return those that have not been applied yet.

        A retry duplicates the entire row, including its timestamp, so only stored rows from the
        same hours are read. Comparing full rows lets the deduplication and join share one shuffle.
        """
        writes = writes.withColumn("hour", time_bucket_index("written_at", HOUR))
        is_committed = col("merge_name").isin(list(self.counters.changes()))
        applied = self.applied.read(
            lambda df: df.filter(build_slot_filter(writes, "hour") & is_committed)
        )
        return writes.distinct().join(applied, writes.columns, "anti")

    def merge(self, writes: DataFrame) -> None:
        """Atomically apply new ``writes``, refresh expiry times and delete expired keys."""
        merge_name = f"merge-{self.applied.version()}"
        self.applied.append(
            self.unapplied(writes).withColumn("merge_name", lit(merge_name))
        )
        new_writes = self.applied.read().filter(col("merge_name") == merge_name)
        ledger = counters.sum_writes(
            new_writes, format_utc_day("written_at").alias("write_day")
        )
        merged = counters.merge_into_store(
            self.counters.read(), materialize(ledger, "increments")
        )
        self.counters.replace(merged, ChangeId(merge_name))


def compact_ledger(writes: DataFrame, ledger: Table) -> None:
    """Overwrite ``ledger`` with the daily sums of ``writes``, after reconciling the totals."""

    def validate_totals(compacted: DataFrame) -> None:
        source_writes = counters.deduplicate_writes(
            writes, *COUNTER_KEY_COLUMNS, "amount"
        )
        mismatches = (
            source_writes.selectExpr(
                *COUNTER_KEY_COLUMNS, "-amount AS amount", "-1L AS writes"
            )
            .unionByName(compacted.select(*COUNTER_KEY_COLUMNS, "amount", "writes"))
            .groupBy(*COUNTER_KEY_COLUMNS)
            .agg(F.sum("amount").alias("amount"), F.sum("writes").alias("writes"))
            .filter("amount != 0 OR writes != 0")
        )
        if mismatch := mismatches.first():
            raise LedgerMismatchError(
                f"compaction would change a counter: {mismatch.asDict()}"
            )

    ledger.replace(counters.daily_ledger(writes), check=validate_totals)


def counter_store_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the counter store, merge the pending increments into it, and return it."""
    store = CounterStore(spark, output_dir or new_work_folder(spark, "counter-store"))
    store.counters.replace(
        read_table(spark, data_dir, "counter_store"), ChangeId("load")
    )
    store.merge(read_table(spark, data_dir, "counter_writes"))
    return cast_decimals_to_double(store.counters.read())


def counter_ledger_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the increments to one row per counter and day, preserving values and expiry times."""
    output_dir = output_dir or new_work_folder(spark, "ledger")
    ledger = Table(
        spark, f"{output_dir}/ledger", counters.LEDGER_SCHEMA, partition_by="write_day"
    )
    compact_ledger(read_table(spark, data_dir, "counter_writes"), ledger)
    return cast_decimals_to_double(ledger.read())
