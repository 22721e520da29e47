"""Backfill of the KPI tables from the stored log."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from topupwatch.functions.money import cast_decimals_to_double
from topupwatch.operators import kpis
from topupwatch.operators.counters import COUNTER_KEY_COLUMNS
from topupwatch.operators.records import bad_records, validate_records
from topupwatch.session import cached, new_work_folder
from topupwatch.sources.tables import read_facts, read_log, read_provinces
from topupwatch.storage.schemas import (
    COUNTER_SCHEMA,
    MEASURES_SCHEMA,
    QUARANTINE_SCHEMA,
)
from topupwatch.storage.tables import Table

DETAIL_SCHEMA = (
    f"day string, hour string, minute string, province_code string, {MEASURES_SCHEMA}"
)


class RecordReconciliationError(RuntimeError):
    """The fact, skipped and quarantined record counts don't sum to the log's record count."""


def rebuild_kpi_tables(
    log_df: DataFrame, provinces: DataFrame, output_dir: str
) -> dict[str, Table]:
    """Overwrite the quarantine, detail and four KPI tables, and return them by name.

    The log is parsed once. Nothing is published unless the record counts of the staged quarantine
    and detail reconcile with the log. The KPI tables are then rolled up from the detail table in
    parallel.
    """
    spark = log_df.sparkSession
    quarantine_table = Table(spark, f"{output_dir}/quarantine", QUARANTINE_SCHEMA)
    detail_table = Table(
        spark, f"{output_dir}/detail", DETAIL_SCHEMA, partition_by="day"
    )
    aggregated_df = (
        kpis.rated_records_as_sums(validate_records(log_df))
        .groupBy("status", "bad", *kpis.DETAIL_GRAIN)
        .agg(
            count("*").alias("records"),
            *(F.sum(name).alias(name) for name in kpis.MEASURES),
        )
    )

    def reconcile_counts(
        staged_quarantine_df: DataFrame, staged_detail_df: DataFrame
    ) -> None:
        signed_counts_df = (
            log_df.selectExpr("1L AS records")
            .union(staged_detail_df.selectExpr("-total"))
            .union(aggregated_df.filter("status = 'SKIP'").selectExpr("-records"))
            .union(staged_quarantine_df.selectExpr("-1L"))
        )
        if difference := signed_counts_df.agg(F.sum("records")).first()[0]:
            raise RecordReconciliationError(f"the log differs by {difference} records")

    def replace_detail(staged_quarantine_df: DataFrame) -> None:
        check = partial(reconcile_counts, staged_quarantine_df)
        detail_table.replace(aggregated_df.filter("status = 'OK'"), check=check)

    def replace_rollup(name: str, df: DataFrame) -> Table:
        table = Table(spark, f"{output_dir}/{name}", df.schema)
        table.replace(df)
        return table

    with cached(aggregated_df):
        quarantine_table.replace(bad_records(aggregated_df), check=replace_detail)

    detail_df = detail_table.read()
    rollups = {
        "daily": kpis.daily_overview(detail_df),
        "hourly": kpis.hourly_orders(detail_df),
        "province": kpis.province_success(detail_df, provinces),
        "minute": kpis.minute_revenue(detail_df),
    }
    with ThreadPoolExecutor(len(rollups)) as pool:
        rollup_tables = dict(
            zip(rollups, pool.map(replace_rollup, rollups, rollups.values()))
        )
    return {"quarantine": quarantine_table, "detail": detail_table, **rollup_tables}


def recharge_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild all KPI tables under ``output_dir``; return the sums per minute and province."""
    output_dir = output_dir or new_work_folder(spark, "backfill")
    log_df = read_log(spark, data_dir)
    provinces = read_provinces(spark, data_dir)
    return cast_decimals_to_double(
        rebuild_kpi_tables(log_df, provinces, output_dir)["detail"].read()
    )


def kpi_serving_view(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the full KPI history in the dashboard's key/field/value format."""
    output_dir = output_dir or new_work_folder(spark, "serving")
    detail_df = kpis.sum_facts(read_facts(spark, data_dir), *kpis.DETAIL_GRAIN)
    increments_df = kpis.counter_increments(detail_df, read_provinces(spark, data_dir))
    serving_table = Table(spark, f"{output_dir}/serving", COUNTER_SCHEMA)
    serving_table.replace(
        increments_df.groupBy(*COUNTER_KEY_COLUMNS).agg(F.sum("amount").alias("amount"))
    )
    return cast_decimals_to_double(serving_table.read())
