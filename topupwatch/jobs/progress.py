"""Maintenance jobs for stored consumer offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topupwatch.operators import offsets
from topupwatch.operators.offsets import GROUP_PARTITION_KEY
from topupwatch.operators.records import POSITION_KEY
from topupwatch.session import new_work_folder
from topupwatch.settings import MONITOR, Subscription
from topupwatch.sources.tables import SCHEMAS, read_table
from topupwatch.storage.files import Location
from topupwatch.storage.tables import ChangeId, Table

PROGRESS_SCHEMA = f"{SCHEMAS['streaming_offset']}, change_kind string"


def upsert_commits(progress: Table, commits: DataFrame) -> None:
    """Atomically upsert the latest committed offsets, recording each row's ``change_kind``."""
    latest_commits = offsets.get_latest_commits(commits).withColumnRenamed(
        "next_offset", "committed"
    )
    progress.replace(
        progress.read()
        .join(latest_commits, GROUP_PARTITION_KEY, "full")
        .selectExpr(
            *GROUP_PARTITION_KEY,
            "coalesce(committed, next_offset) AS next_offset",
            """CASE WHEN committed IS NULL THEN 'kept' WHEN next_offset IS NULL THEN 'inserted'
                    ELSE 'replaced' END AS change_kind""",
        )
    )


def offset_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the journal of completed offset ranges into the progress table and return the table."""
    output_dir = output_dir or new_work_folder(spark, "progress")
    progress = Table(spark, f"{output_dir}/progress", PROGRESS_SCHEMA)
    stored_offsets = read_table(spark, data_dir, "streaming_offset")
    progress.replace(
        stored_offsets.selectExpr("*", "'kept' AS change_kind"), ChangeId("load")
    )
    upsert_commits(progress, read_table(spark, data_dir, "offset_commits"))
    return progress.read().select(*GROUP_PARTITION_KEY, "next_offset", "change_kind")


def offset_resume_positions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    subscription: Subscription = MONITOR,
) -> DataFrame:
    """Return the consumer group's resume offset per partition, flagging out-of-range offsets.

    Each run also writes ``start_offsets-<run>.json`` for use as Kafka's ``startingOffsets``.
    """
    output_dir = output_dir or new_work_folder(spark, "resume")
    log = read_table(spark, data_dir, "recharge_log").select(*POSITION_KEY)
    stored_offsets = read_table(spark, data_dir, "streaming_offset")
    resume_positions = offsets.get_resume_positions(log, stored_offsets, subscription)
    positions_table = Table(spark, f"{output_dir}/positions", resume_positions.schema)
    positions_table.replace(resume_positions)
    json_path = Location(
        spark, f"{output_dir}/start_offsets-{positions_table.version()}.json"
    )
    json_path.create_text(offsets.build_starting_offsets_json(positions_table.read()))
    return positions_table.read()
