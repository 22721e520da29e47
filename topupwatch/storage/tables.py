"""Parquet tables with atomic, idempotent commits.

Spark writes each change to a new directory. A small version file then lists the directories that
make up the table, so readers always see a consistent snapshot. The version file also records the
committed change IDs, which makes a retried change a no-op.

Tables support one writer at a time. Files are never overwritten or deleted; ``unused_folders``
lists the directories that a retention policy may remove.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.types import StructType

from topupwatch.storage.files import Location

# Number of same-tier parts that are compacted into one part of the next tier. After n changes, a
# table has O(log n) parts and each row has been rewritten O(log n) times.
PARTS_PER_TIER = 10

# Filters stored rows on read. Not called if the table has never been written.
RowFilter = Callable[[DataFrame], DataFrame]


class ChangeId(NamedTuple):
    """Idempotency key for a change. Each writer commits in increasing ``number`` order."""

    writer: str
    number: int = 0


class _Part(NamedTuple):
    folders: list[str]
    tier: int = 0


@dataclass(frozen=True)
class _Version:
    number: int = 0
    parts: list[_Part] = field(default_factory=list)
    changes: dict[str, int] = field(default_factory=dict)


def _list_folders(parts: Sequence[_Part]) -> list[str]:
    return [folder for part in parts for folder in part.folders]


class Table:
    """A versioned table that supports append, full overwrite and partition overwrite.

    ``partition_by`` is the partition column. ``sort_by`` is the column that files are sorted by,
    so that filters on it can skip most files using Parquet statistics.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition_by: str | None = None,
        sort_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = partition_by
        self.sort_by = sort_by
        self._seen = _Version()

    def version(self) -> int:
        """Return the current version, which equals the number of commits."""
        return self._current().number

    def changes(self) -> dict[str, int]:
        """Return each writer's last committed change number, oldest writer first."""
        return dict(self._current().changes)

    def holds(self, change_id: ChangeId | None) -> bool:
        """Return whether ``change_id`` has already been committed."""
        last_committed = self.changes().get(change_id.writer) if change_id else None
        return last_committed is not None and last_committed >= change_id.number

    def read(self, row_filter: RowFilter | None = None) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later commits."""
        parts = self._current().parts
        df = (
            row_filter(self._scan(parts)) if row_filter and parts else self._scan(parts)
        )
        return self._combine(df) if len(parts) > 1 else df

    def append(self, df: DataFrame, change_id: ChangeId | None = None) -> None:
        """Append ``df`` atomically."""
        if self.holds(change_id):
            return
        base = self._current()
        parts = [*base.parts, self._write(df)]
        while (
            len(parts) >= PARTS_PER_TIER
            and parts[-PARTS_PER_TIER].tier == parts[-1].tier
        ):
            compacted_df = self._combine(self._scan(parts[-PARTS_PER_TIER:])).hint(
                "rebalance"
            )
            parts[-PARTS_PER_TIER:] = [
                self._write(compacted_df, tier=parts[-1].tier + 1)
            ]
        self._publish(base, parts, change_id)

    def replace(
        self,
        df: DataFrame,
        change_id: ChangeId | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite the table. ``check`` validates the written data and may raise to abort."""
        if self.holds(change_id):
            return
        base = self._current()
        part = self._write(df)
        if check:
            check(self._scan([part]))
        self._publish(base, [part], change_id)

    def replace_partitions(
        self,
        df: DataFrame,
        change_id: ChangeId | None = None,
        to_clear: Iterable[int] = (),
    ) -> None:
        """Overwrite the partitions present in ``df``, leaving other partitions' files untouched.

        Partitions whose values are in ``to_clear`` are replaced even if absent from ``df``.
        """
        if not self.partition_by:
            raise ValueError(f"{self.path} is not partitioned")
        if self.holds(change_id):
            return
        base = self._current()
        new_folders = self._write(df).folders
        replaced = {posixpath.basename(folder) for folder in new_folders}
        replaced |= {f"{self.partition_by}={value}" for value in to_clear}
        retained = [
            f
            for f in _list_folders(base.parts)
            if posixpath.basename(f) not in replaced
        ]
        self._publish(base, [_Part(retained + new_folders)], change_id)

    def delete_equal(self, column: str, value: str | int) -> None:
        """Delete rows where ``column`` equals ``value``. As in SQL, nulls do not match."""
        self.replace(self.read().filter(~col(column).eqNullSafe(value)))

    def unused_folders(self) -> list[str]:
        """List directories orphaned by old versions or failed writes. Do not call mid-write."""
        data_dir = Location(self.spark, self._data_path)
        referenced = {
            folder.split("/")[0] for folder in _list_folders(self._current().parts)
        }
        names = data_dir.subfolders() if data_dir.exists() else []
        return [f"{data_dir.path}/{name}" for name in names if name not in referenced]

    @property
    def _data_path(self) -> str:
        return f"{self.path}/data"

    def _combine(self, df: DataFrame) -> DataFrame:
        """Merge rows from multiple parts. A no-op unless overridden."""
        return df

    def _scan(self, parts: Sequence[_Part]) -> DataFrame:
        paths = [f"{self._data_path}/{folder}" for folder in _list_folders(parts)]
        if not paths:
            null_exprs = (f"NULL AS `{name}`" for name in self.schema.names)
            return self._conform(self.spark.range(0).selectExpr(*null_exprs).limit(0))
        reader = self.spark.read.schema(self.schema).option("basePath", self._data_path)
        return reader.parquet(*paths).selectExpr(
            *(f"`{name}`" for name in self.schema.names)
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *(
                f"cast(`{c.name}` AS {c.dataType.simpleString()}) AS `{c.name}`"
                for c in self.schema
            )
        )

    def _write(self, df: DataFrame, tier: int = 0) -> _Part:
        name = f"part={uuid.uuid4().hex}"
        path = f"{self._data_path}/{name}"
        df = self._conform(df)
        if self.partition_by:
            # Rebalance to write one file per small partition and split large ones across tasks.
            df = df.hint("rebalance", self.partition_by)
        if self.sort_by:
            df = df.sortWithinPartitions(
                *filter(None, (self.partition_by, self.sort_by))
            )
        df.write.parquet(path, partitionBy=self.partition_by)
        if not self.partition_by:
            return _Part([name], tier)
        return _Part(
            [f"{name}/{sub}" for sub in Location(self.spark, path).subfolders()], tier
        )

    def _version_file(self, number: int) -> Location:
        return Location(self.spark, f"{self.path}/versions/{number:012d}.json")

    def _current(self) -> _Version:
        """Find the latest version in O(log n) probes, relying on contiguous version numbers."""
        number, step = self._seen.number, 1
        while step:
            if self._version_file(number + step).exists():
                number, step = number + step, step * 2
            else:
                step //= 2
        if number != self._seen.number:
            meta = json.loads(self._version_file(number).read_text())
            self._seen = _Version(
                number, [_Part(*p) for p in meta["parts"]], meta["changes"]
            )
        return self._seen

    def _publish(
        self, base: _Version, parts: list[_Part], change: ChangeId | None
    ) -> None:
        changes = (
            {**base.changes, change.writer: change.number} if change else base.changes
        )
        version = _Version(base.number + 1, parts, changes)
        self._version_file(version.number).create_text(json.dumps(asdict(version)))
        self._seen = version


class MergeTable(Table):
    """A merge-on-read table with one row per key, where upserts aggregate into the existing row.

    ``merge`` maps each non-key column to an aggregate such as ``F.sum`` or ``F.max``. Because these
    are associative, an upsert writes only the incoming rows, regardless of table size. Rows with
    the same key are merged on read, and permanently during compaction. A ``row_filter`` passed to
    ``read`` runs before the merge, so it must reference only key columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        merge: Mapping[str, Callable[[str], Column]],
        sort_by: str | None = None,
    ) -> None:
        super().__init__(spark, path, schema, sort_by=sort_by)
        self.merge = merge
        self.keys = [name for name in self.schema.names if name not in merge]

    def upsert(self, df: DataFrame, change_id: ChangeId | None = None) -> None:
        """Upsert ``df``, allowing duplicate keys. For unique keys, ``append`` avoids a shuffle."""
        self.append(self._combine(df), change_id)

    def _combine(self, df: DataFrame) -> DataFrame:
        agg_exprs = (
            aggregate(name).alias(name) for name, aggregate in self.merge.items()
        )
        return df.groupBy(*self.keys).agg(*agg_exprs).select(*self.schema.names)


class KeyedTable:
    """A table with one row per key that supports last-write-wins upserts and deletes by key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        sort_by: str | None = None,
    ) -> None:
        storage_schema = StructType.fromDDL(f"{schema}, _revision long")
        aggregates = {
            name: self._latest for name in storage_schema.names if name not in keys
        }
        self.keys = list(keys)
        self.revisions = MergeTable(spark, path, storage_schema, aggregates, sort_by)

    def holds(self, change_id: ChangeId | None) -> bool:
        """Return whether ``change_id`` has already been committed."""
        return self.revisions.holds(change_id)

    def upsert(
        self,
        df: DataFrame,
        change_id: ChangeId | None = None,
        delete: DataFrame | None = None,
    ) -> None:
        """Delete the keys in ``delete``, then upsert ``df`` (one row per key), in one commit."""
        # Even revisions are tombstones. Upserts use the next odd revision to supersede them.
        tombstone_revision = 2 * self.revisions.version()
        df = df.withColumn("_revision", lit(tombstone_revision + 1))
        if delete is not None and self.revisions.version():
            tombstones_df = delete.select(
                *self.keys, lit(tombstone_revision).alias("_revision")
            )
            df = df.unionByName(tombstones_df, allowMissingColumns=True)
        self.revisions.append(df, change_id)

    def read(self, row_filter: RowFilter | None = None) -> DataFrame:
        """Return the current rows. ``row_filter`` filters on key columns before the merge."""
        return (
            self.revisions.read(row_filter)
            .filter("_revision & 1 = 1")
            .drop("_revision")
        )

    @staticmethod
    def _latest(column: str) -> Column:
        return max_by(column, "_revision")
