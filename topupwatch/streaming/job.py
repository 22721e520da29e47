"""Base classes for streaming jobs: checkpointing, exactly-once writes and graceful shutdown.

No job uses a watermark. Orders arrive days late and must still be counted, and a single incorrect
far-future timestamp would advance the watermark past all other records. Job state is therefore
kept in tables rather than in a state store that could never evict anything.
"""

from __future__ import annotations

import logging
import threading
import time
import uuid
from abc import ABC, abstractmethod
from typing import Self, override

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from topupwatch.settings import Subscription
from topupwatch.sources.streams import Source
from topupwatch.storage.files import Location
from topupwatch.storage.tables import ChangeId

logger = logging.getLogger(__name__)


class _StopRequested(Exception):
    """Aborts a batch that starts after a stop request. The batch is retried on restart."""


class Stream(ABC):
    """A streaming query that stores its output and checkpoint under ``folder``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        subscription: Subscription = Subscription(),
        deployment: str = "main",
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.subscription = subscription
        self.deployment = deployment
        self.query: StreamingQuery | None = None

    @property
    def checkpoint(self) -> str:
        """The checkpoint location, where Spark records the input of each batch."""
        return f"{self.folder}/checkpoints/{self.deployment}"

    @abstractmethod
    def writer(self, source: Source) -> DataStreamWriter:
        """Build the stream writer from ``source`` to the job's sink."""

    def start(self, source: Source, available_now: bool = False) -> Self:
        """Start from the checkpoint. With ``available_now``, stop once the source is drained."""
        interval = f"{int(self.subscription.batch_interval * 1000)} milliseconds"
        trigger = (
            {"availableNow": True} if available_now else {"processingTime": interval}
        )
        writer = self.writer(source).option("checkpointLocation", self.checkpoint)
        self.query = writer.trigger(**trigger).start()
        return self

    def wait(self, seconds: float | None = None) -> bool:
        """Wait for termination or timeout, and return whether the query has terminated."""
        self.query.awaitTermination(seconds)
        return not self.query.isActive

    def stop(self) -> None:
        """Stop the query. A restart resumes after the last committed batch."""
        self.query.stop()
        self.wait()

    def run(self, source: Source) -> Self:
        """Process all currently available data, then stop."""
        self.start(source, available_now=True).wait()
        return self


class StreamJob(Stream):
    """A stream that writes every batch exactly once to each of its tables.

    Spark retries an interrupted batch with the same batch ID and records. Every table write carries
    that ID, so writes that were already applied are skipped. Batch IDs restart with each new
    checkpoint, so they are qualified by a writer ID stored in the checkpoint.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        subscription: Subscription = Subscription(),
        deployment: str = "main",
    ) -> None:
        super().__init__(spark, folder, subscription, deployment)
        self._storing = threading.Lock()
        self._stop_asked = False
        self._failure: Exception | None = None

    def start_offsets(self) -> DataFrame | None:
        """Return the starting offset per partition, or None (the default) for the earliest."""
        return None

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the row-level transformation whose output is passed to ``store``."""

    @abstractmethod
    def store(self, batch: DataFrame, change_id: ChangeId) -> None:
        """Apply one batch to the job's tables, passing ``change_id`` to every write."""

    def identity(self) -> str:
        """Get or create the writer ID that identifies this checkpoint's batches in the tables."""
        marker = Location(self.spark, f"{self.checkpoint}/identity")
        if not marker.exists():
            marker.create_text(f"{self.deployment}-{uuid.uuid4().hex}")
        return marker.read_text()

    @override
    def writer(self, source: Source) -> DataStreamWriter:
        self._stop_asked, self._failure = False, None
        writer_id = self.identity()
        stream = self.prepare(
            source.stream(self.spark, self.subscription, self.start_offsets())
        )
        return stream.writeStream.foreachBatch(
            lambda batch, batch_id: self._store_guarded(
                batch, ChangeId(writer_id, batch_id)
            )
        )

    @override
    def wait(self, seconds: float | None = None) -> bool:
        """Wait and return whether the query has terminated, re-raising batch errors unwrapped."""
        try:
            return super().wait(seconds)
        except StreamingQueryException:
            if self._failure is None:
                raise
            if isinstance(self._failure, _StopRequested):
                return True
            raise self._failure from None

    @override
    def stop(self) -> None:
        """Stop gracefully, after the in-flight batch has been fully written."""
        self._stop_asked = True
        # New batches are rejected from here on, so acquiring the lock waits for the final one.
        self._storing.acquire()
        self._storing.release()
        super().stop()

    def _store_guarded(self, batch: DataFrame, change_id: ChangeId) -> None:
        start_time = time.monotonic()
        with self._storing:
            try:
                if self._stop_asked:
                    raise _StopRequested
                self.store(batch, change_id)
            except Exception as exc:
                self._failure = exc
                raise
        elapsed = time.monotonic() - start_time
        logger.info(
            "%s stored batch %d in %.2f s",
            type(self).__name__,
            change_id.number,
            elapsed,
        )
