"""Kafka source and sink. Requires Spark's ``spark-sql-kafka-0-10`` package."""

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rowlore import shop

CONNECTOR = "kafka"

_MESSAGE_SELECT_EXPRS = (
    "topic",
    "partition AS partition_id",
    "offset AS msg_offset",
    "timestamp AS msg_ts",
    "CAST(key AS string) AS msg_key",
    "value AS msg_value",
)

# Offsets keyed by topic, then partition.
Offsets = Mapping[str, Mapping[int, int]]


class Subscription(NamedTuple):
    """Topics and start position to read. Sources return only these ``topics`` and may skip earlier messages.

    Attributes:
        topics: Topics to subscribe to. Defaults to all.
        since: Each partition starts at the first message sent at or after this timestamp.
        offsets: Recorded starting offsets per topic and partition. May be incomplete.
    """

    topics: Sequence[str] | None = None
    since: datetime | None = None
    offsets: Offsets | None = None


@dataclass(frozen=True)
class KafkaSource:
    """Reads and writes the Kafka topics under ``topic_prefix``. ``options`` are passed through to the connector.

    ``partitions`` is needed because the connector requires a starting offset for every partition of a topic.
    """

    servers: str
    topic_prefix: str = shop.TOPIC_PREFIX
    partitions: int = shop.TOPIC_PARTITIONS
    messages_per_task: int = 2_000_000
    messages_per_batch: int = 2_000_000_000
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(
        self, spark: SparkSession, subscription: Subscription = Subscription()
    ) -> DataFrame:
        """Read the currently available messages as a batch."""
        return (
            spark.read.format(CONNECTOR)
            .options(**self._read_options(subscription))
            .load()
            .selectExpr(*_MESSAGE_SELECT_EXPRS)
        )

    def stream(
        self, spark: SparkSession, subscription: Subscription = Subscription()
    ) -> DataFrame:
        """Stream messages from the subscription's start position, or resume from the query's checkpoint."""
        reader = spark.readStream.format(CONNECTOR).option(
            "maxOffsetsPerTrigger", self.messages_per_batch
        )
        return (
            reader.options(**self._read_options(subscription))
            .load()
            .selectExpr(*_MESSAGE_SELECT_EXPRS)
        )

    def send(self, messages: DataFrame) -> None:
        """Write captured messages to Kafka with at-least-once delivery, preserving per-partition order.

        Writes to a partition must be sequential, so messages are sent in chunks by offset range.
        Each task sends one partition's messages from one chunk.
        """
        min_offset, max_offset = messages.selectExpr(
            "min(msg_offset)", "max(msg_offset)"
        ).first()
        if min_offset is None:
            return
        for start in range(min_offset, max_offset + 1, self.messages_per_task):
            chunk_df = messages.filter(
                messages.msg_offset.between(start, start + self.messages_per_task - 1)
            )
            sorted_df = chunk_df.repartition(
                "topic", "partition_id"
            ).sortWithinPartitions("msg_offset")
            records = sorted_df.selectExpr(
                "topic",
                "partition_id AS partition",
                "msg_key AS key",
                "msg_value AS value",
            )
            records.write.format(CONNECTOR).mode("append").options(
                **self._connection()
            ).save()

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def _read_options(self, subscription: Subscription) -> dict[str, str]:
        if subscription.topics:
            topic_options = {"subscribe": ",".join(subscription.topics)}
        else:
            topic_options = {"subscribePattern": rf"{re.escape(self.topic_prefix)}\..*"}
        # Split large Kafka partitions across multiple tasks.
        split_options = {"maxRecordsPerPartition": str(self.messages_per_task)}
        return (
            topic_options
            | self._start(subscription)
            | split_options
            | self._connection()
        )

    def _start(self, subscription: Subscription) -> dict[str, str]:
        """Return start position options: the recorded offsets if complete, else the timestamp, else earliest."""
        offsets = {
            topic: dict((subscription.offsets or {}).get(topic, {}))
            for topic in subscription.topics or ()
        }
        if offsets and all(
            topic_offsets.keys() >= set(range(self.partitions))
            for topic_offsets in offsets.values()
        ):
            return {"startingOffsets": json.dumps(offsets)}
        if subscription.since:
            timestamp_ms = round(subscription.since.timestamp() * 1000)
            return {
                "startingTimestamp": str(timestamp_ms),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        return {"startingOffsets": "earliest"}
