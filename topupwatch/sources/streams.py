"""File and Kafka streaming sources. Both produce the log schema, so every job runs on either."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from topupwatch.operators.offsets import EARLIEST_OFFSET, is_subscribed, unread_records
from topupwatch.operators.records import PARTITION_KEY
from topupwatch.settings import Subscription
from topupwatch.sources.tables import SCHEMAS
from topupwatch.storage.files import Location

logger = logging.getLogger(__name__)

_ANY_FILE_AGE = "36500d"


class Source(Protocol):
    """The input source of a streaming job."""

    def stream(
        self,
        spark: SparkSession,
        subscription: Subscription,
        start_offsets: DataFrame | None,
    ) -> DataFrame:
        """Stream subscribed records from each partition's ``next_offset``, or earliest if unset."""


@dataclass(frozen=True)
class FileSource:
    """A source that reads existing and newly added files in ``path``.

    A batch reads whole files, up to ``files_per_batch`` or else ``bytes_per_batch``, but at least
    one. A file may hold any number of a partition's records, so rate limits are rejected.
    """

    path: str
    schema: str = SCHEMAS["recharge_log"]
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    files_per_batch: int | None = None
    bytes_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current files as a batch DataFrame."""
        return spark.read.load(self.path, self.format, self.schema, **self.options)

    def stream(
        self,
        spark: SparkSession,
        subscription: Subscription,
        start_offsets: DataFrame | None,
    ) -> DataFrame:
        if subscription.rate_cap is not None:
            raise ValueError(
                f"files are read whole, so a cap of {subscription.rate_cap} records per second and "
                "partition can't be kept; lift the cap, and limit the files per batch instead"
            )
        # By default Spark ignores files more than a week older than the newest it has seen.
        options = {"maxFileAge": _ANY_FILE_AGE, **self.options}
        reader = (
            spark.readStream.format(self.format).schema(self.schema).options(**options)
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        elif self.bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", self.bytes_per_batch)
        # Spark can stream a single file only if its path is a glob pattern.
        is_file = Location(spark, self.path).is_file()
        df = reader.load(f"{self.path[:-1]}[{self.path[-1]}]" if is_file else self.path)
        df = df.filter(is_subscribed(subscription))
        return df if start_offsets is None else unread_records(df, start_offsets)


@dataclass(frozen=True)
class KafkaSource:
    """A source that reads Kafka topics. Requires the ``spark-sql-kafka`` package.

    Partitions added later are read from the earliest offset. To resume from stored offsets, Spark
    requires one for every existing partition; partition counts are fetched from the brokers unless
    ``partitions`` provides them per topic.
    """

    brokers: str
    partitions: Mapping[str, int] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def stream(
        self,
        spark: SparkSession,
        subscription: Subscription,
        start_offsets: DataFrame | None,
    ) -> DataFrame:
        source = self
        if not self.partitions and (start_offsets is not None or subscription.rate_cap):
            source = replace(
                self, partitions=self._ask_brokers(spark, self._topics(subscription))
            )
        options = source.reader_options(subscription, start_offsets)
        return self.as_log(spark.readStream.format("kafka").options(**options).load())

    def reader_options(
        self, subscription: Subscription, start_offsets: DataFrame | None
    ) -> dict[str, str]:
        """Build the Kafka connector options. Start offsets are ignored once a checkpoint exists."""
        topics = self._topics(subscription)
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": ",".join(topics),
            "groupIdPrefix": subscription.group,
            "startingOffsets": self._starting_offsets(topics, start_offsets),
        }
        if subscription.rate_cap is not None:
            num_partitions = max(
                1, sum(self.partitions.get(topic, 0) for topic in topics)
            )
            options["maxOffsetsPerTrigger"] = str(
                subscription.records_per_batch * num_partitions
            )
            logger.warning(
                "the rate cap is kept as a total of %s records per batch; "
                "a partition with a longer backlog gets more than its share",
                options["maxOffsetsPerTrigger"],
            )
        return {**options, **self.options}

    def _topics(self, subscription: Subscription) -> list[str]:
        if topics := subscription.topic_names or list(self.partitions):
            return topics
        raise ValueError("name the topics to read from the brokers")

    def _starting_offsets(
        self, topics: list[str], start_offsets: DataFrame | None
    ) -> str:
        stored_offsets = []
        if start_offsets is not None:
            subscribed_df = start_offsets.filter(col("topic_name").isin(topics))
            stored_offsets = (
                subscribed_df.select(*PARTITION_KEY, "next_offset").dropna().collect()
            )
        if not stored_offsets:
            return "earliest"
        if missing_topics := set(topics) - self.partitions.keys():
            raise ValueError(
                f"resuming needs the number of partitions of {sorted(missing_topics)}"
            )
        offsets = {
            name: dict.fromkeys(range(self.partitions[name]), EARLIEST_OFFSET)
            for name in topics
        }
        for topic, partition, offset in stored_offsets:
            if partition not in offsets[topic]:
                raise ValueError(
                    f"an offset is stored for partition {partition} of {topic}, "
                    f"which has only {self.partitions[topic]} partitions"
                )
            offsets[topic][partition] = offset
        return json.dumps(offsets)

    def _ask_brokers(self, spark: SparkSession, topics: list[str]) -> dict[str, int]:
        """Fetch each topic's partition count using the AdminClient bundled with the connector."""
        properties = spark._jvm.java.util.Properties()
        for name, value in {
            "kafka.bootstrap.servers": self.brokers,
            **self.options,
        }.items():
            if name.startswith("kafka."):
                properties.setProperty(name.removeprefix("kafka."), value)
        admin_client_cls = getattr(
            spark._jvm, "org.apache.kafka.clients.admin.AdminClient"
        )
        with closing(admin_client_cls.create(properties)) as client:
            descriptions = client.describeTopics(topics).allTopicNames().get()
            return {topic: descriptions[topic].partitions().size() for topic in topics}

    @staticmethod
    def as_log(messages_df: DataFrame) -> DataFrame:
        """Rename and cast the Kafka connector's columns to match the log schema."""
        return messages_df.selectExpr(
            "topic AS topic_name",
            "bigint(partition) AS partition_id",
            "offset AS record_offset",
            "timestamp AS arrived_at",
            "string(key) AS account_key",
            "string(value) AS payload",
        )
