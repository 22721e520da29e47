"""A ledger of the daily KPI increments from each rate-limited batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, struct

from topupwatch.functions.money import cast_decimals_to_double
from topupwatch.operators.batches import with_batch_numbers
from topupwatch.operators.kpis import MEASURES, sum_facts
from topupwatch.operators.ordering import integer_block, with_running_aggregates
from topupwatch.session import new_work_folder
from topupwatch.settings import Subscription
from topupwatch.sources.tables import read_facts, read_table
from topupwatch.storage.schemas import MEASURES_SCHEMA
from topupwatch.storage.tables import KeyedTable


class BatchLedger:
    """A table with one row per batch number, holding that batch's daily aggregates."""

    SCHEMA = f"batch_no long, days array<struct<day string, {MEASURES_SCHEMA}>>"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, path, self.SCHEMA, ["batch_no"])

    def store(self, facts_df: DataFrame) -> None:
        """Aggregate facts by batch and day, and upsert the results on ``batch_no``."""
        aggregated_df = sum_facts(facts_df, "batch_no", "day")
        daily_measures = collect_list(struct("day", *MEASURES)).alias("days")
        self.table.upsert(aggregated_df.groupBy("batch_no").agg(daily_measures))

    def read(self) -> DataFrame:
        """Return increments per batch and day, with each day's running ``total`` and ``money``."""
        return with_running_aggregates(
            self.table.read().selectExpr("batch_no", "inline(days)"),
            ["day"],
            integer_block("batch_no"),
            ["batch_no"],
            total_after=(F.sum, "total"),
            money_after=(F.sum, "money"),
        )


def kpi_batch_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    subscription: Subscription = Subscription(),
) -> DataFrame:
    """Treat the whole log as a backlog and record each batch's daily KPI increments."""
    output_dir = output_dir or new_work_folder(spark, "batch-ledger")
    backlog_df = read_table(spark, data_dir, "recharge_log")
    facts_df = read_facts(spark, data_dir)
    ledger = BatchLedger(spark, f"{output_dir}/batch_ledger")
    ledger.store(
        with_batch_numbers(facts_df, backlog_df, subscription.records_per_batch)
    )
    return cast_decimals_to_double(ledger.read())
