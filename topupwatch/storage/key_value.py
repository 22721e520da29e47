"""Redis sink for the dashboard's counters."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import Any, Self

from pyspark.sql import DataFrame, Row

from topupwatch.functions.money import AMOUNT_TYPE

_COUNTERS_PER_TRANSACTION = 1000
# Format whole amounts without a fractional part so that readers can parse them as integers.
_AMOUNT_TEXT_SQL = (
    rf"regexp_replace(string(cast(amount AS {AMOUNT_TYPE})), r'\.?0*$', '')"
)


@dataclass(frozen=True)
class KeyValueStore:
    """Redis counter sink. Each executor task calls ``connect`` once to create a client.

    Values are set rather than incremented, so task and batch retries are idempotent.
    """

    connect: Callable[[], Any]

    @classmethod
    def from_url(cls, url: str) -> Self:
        """Create a store from a URL like ``redis://host:6379/1``.

        Requires the ``redis`` package on the driver and all executors.
        """
        try:
            import redis
        except ImportError as exc:
            raise RuntimeError("publishing counters needs the 'redis' package") from exc
        return cls(partial(redis.Redis.from_url, url))

    def publish(self, counters_df: DataFrame) -> None:
        """Set each hash field to its ``amount`` and its key's expiry to ``expires_at``.

        Both are set in the same transaction, so no key is left without an expiry.
        """

        def set_fields(pipeline: Any, chunk: tuple[Row, ...]) -> None:
            for key, field, amount, _ in chunk:
                pipeline.hset(key, field, amount)
            for key, expires_at_ms in {row[0]: row[3] for row in chunk}.items():
                pipeline.pexpireat(key, expires_at_ms)

        columns = [
            "counter_key",
            "field_name",
            _AMOUNT_TEXT_SQL,
            "unix_millis(expires_at)",
        ]
        self._send(counters_df.selectExpr(*columns), set_fields)

    def publish_plain(self, counters_df: DataFrame) -> None:
        """Write each counter's ``amount`` to a string key with no expiry."""
        self._send(
            counters_df.selectExpr("counter_key", _AMOUNT_TEXT_SQL),
            lambda pipeline, chunk: pipeline.mset(dict(chunk)),
        )

    def _send(
        self, df: DataFrame, queue_commands: Callable[[Any, tuple[Row, ...]], None]
    ) -> None:
        connect = self.connect
        chunk_size = _COUNTERS_PER_TRANSACTION

        def write_partition(partition: Iterator[Row]) -> None:
            with closing(connect()) as client:
                for chunk in batched(partition, chunk_size):
                    pipeline = client.pipeline(transaction=True)
                    queue_commands(pipeline, chunk)
                    pipeline.execute()

        df.foreachPartition(write_partition)
