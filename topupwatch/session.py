"""Spark session helpers and scratch storage shared by all executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from topupwatch.storage.files import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Lets Spark coalesce the partitions of a small cached result, reducing task and file counts.
_CACHE_REPARTITION_SETTING = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Writes a DataFrame to storage and reads it back, so it is computed only once.
Materializer = Callable[[DataFrame], DataFrame]


def build_session(
    app_name: str = "topupwatch",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Build a session in the UTC time zone. Without ``master``, spark-submit picks the cluster."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Minimum split size for file scans. Rows are costly to parse, so small splits pay off.
        "spark.sql.files.openCostInBytes": "512k",
    }
    builder = SparkSession.builder.appName(app_name).config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``; a temporary one on a single machine only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="topupwatch-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to Parquet once and read them back, so the result survives executor loss."""
    spark = rows.sparkSession
    path = new_work_folder(spark, purpose)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose tables are scoped to the ``with`` block.

    Each step's shuffle files are cleaned up as soon as its table is written. The scratch folder is
    deleted on exit, so the tables must not be read after the block ends.
    """
    folder = new_work_folder(spark, purpose)
    table_ids = count()

    def materialize_scratch(rows: DataFrame) -> DataFrame:
        path = f"{folder}/{next(table_ids)}"
        with setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
            rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    with Location(spark, folder).as_temporary_folder():
        yield materialize_scratch


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``. Reliable for scans; triggers no job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def clone_session_with_conf(spark: SparkSession, name: str, value: str) -> SparkSession:
    """Clone the session with one config override, for streams that outlive a ``with`` block."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    session.conf.set(name, value)
    return session


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` and unpersist on exit. Lost cache blocks are recomputed from lineage."""
    with setting(rows.sparkSession, _CACHE_REPARTITION_SETTING, "true"):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
