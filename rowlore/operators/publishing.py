"""Encode flattened change events as keyed, framed Avro messages and assign their topic partitions and offsets."""

from collections.abc import Sequence
from copy import deepcopy
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, get, lit, struct

from rowlore import shop
from rowlore.functions import avro, frames
from rowlore.functions.batches import group_row_indices, scatter_to_array
from rowlore.functions.columns import hash_bucket, lookup
from rowlore.functions.text import render_template
from rowlore.operators.changes import filter_by_tables
from rowlore.operators.decoding import DELETED_FIELD, PARTITION_KEY
from rowlore.operators.ranking import last_per_key, number_rows
from rowlore.operators.skew import measured_join
from rowlore.session import ship_package
from rowlore.shop import ShopTable
from rowlore.sources.files import Folder
from rowlore.sources.output import WRITE_COLUMN, OutputTable, Step

# Format of the message key.
_KEY_TEMPLATE = "Struct{{id={id}}}"

_ROW_KEY = ["topic", "msg_key"]


class Route(NamedTuple):
    """The target topic for a table's changes and its writer schema, if one is registered."""

    table: ShopTable
    topic: str
    schema_id: int | None = None
    schema_json: str | None = None


def find_routes(
    registry: DataFrame,
    tables: Sequence[ShopTable],
    topic_prefix: str = shop.TOPIC_PREFIX,
) -> list[Route]:
    """Return each table's topic and latest registered schema. Collects at most one row per table."""
    tables_by_subject = {
        f"{table.topic(topic_prefix)}-value": table for table in tables
    }
    versions = registry.filter(col("subject").isin(list(tables_by_subject)))
    latest_versions = last_per_key(
        versions, ["subject"], "version_no", "schema_id"
    ).collect()
    schemas = {row.subject: (row.schema_id, row.schema_json) for row in latest_versions}
    return [
        Route(table, table.topic(topic_prefix), *schemas.get(subject, ()))
        for subject, table in tables_by_subject.items()
    ]


def find_unroutable_changes(changes: DataFrame, routes: Sequence[Route]) -> DataFrame:
    """Return the distinct changes that can't be published because their topic has no schema."""
    unroutable = filter_by_tables(
        changes, [route.table for route in routes if route.schema_json is None]
    )
    return unroutable.select(
        "lsn", "source_table", "id", lit("no_schema").alias("reason")
    ).distinct()


def encode(changes: DataFrame, routes: Sequence[Route]) -> DataFrame:
    """Encode each routable change, replacing its row image with ``id, topic, msg_key, schema_id, msg_value``."""
    ship_package(changes.sparkSession)
    routes_by_source = {
        route.table.source: route for route in routes if route.schema_json
    }

    def serialize_values(row_images: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_struct_array(row_images)
        chunks = []
        for (source,), indices in group_row_indices(batch, ["source_table"]):
            table, _, schema_id, schema_json = routes_by_source[source]
            fields = {
                column: batch[table.image_field(column)].take(indices)
                for column in table.columns
            }
            fields[DELETED_FIELD] = pc.if_else(
                batch["deleted"].take(indices), "true", "false"
            )
            chunks.append(
                (indices, avro.encode(fields, schema_json, frames.header(schema_id)))
            )
        return scatter_to_array(chunks, len(batch), pa.binary())

    row_image = struct(
        *(column for column in changes.columns if column not in ("lsn", "op"))
    )
    topics = {source: route.topic for source, route in routes_by_source.items()}
    schema_ids = {source: route.schema_id for source, route in routes_by_source.items()}
    return filter_by_tables(
        changes, [route.table for route in routes_by_source.values()]
    ).select(
        "lsn",
        "source_table",
        "id",
        "deleted",
        lookup("source_table", topics).cast("string").alias("topic"),
        render_template(_KEY_TEMPLATE).alias("msg_key"),
        lookup("source_table", schema_ids).cast("bigint").alias("schema_id"),
        arrow_udf(serialize_values, "binary")(row_image).alias("msg_value"),
    )


class TopicStore:
    """File-backed topic storage. A key always maps to the same partition, whose offsets are contiguous.

    The latest write records its start offsets, so publishing never has to count older writes.
    Those are compacted as they accumulate. Every message carries its ``publication`` number, which
    consumers use as a checkpoint that stays valid across compactions.
    """

    def __init__(self, folder: Folder, partitions: int = shop.TOPIC_PARTITIONS):
        self.table = OutputTable(folder, ["topic"])
        self._partitions = partitions
        if any(
            len(offsets) != partitions
            for offsets in self._progress()["starts"].values()
        ):
            raise ValueError(
                f"The topics in {folder} weren't begun with {partitions} partitions."
            )

    @property
    def publication(self) -> int:
        """The latest publication number, or 0 if nothing has been published."""
        return self._progress()["publication"]

    def read(self, after: int = 0) -> DataFrame:
        """Read the messages with a publication number greater than ``after``. Reads all messages by default."""
        recent_writes = [
            name
            for name, metadata in self.table.writes.items()
            if metadata["publication"] > after
        ]
        return (
            self.table.read_writes(recent_writes)
            .filter(col("publication") > after)
            .drop("publication", WRITE_COLUMN)
        )

    def has_begun(self, topic: str) -> bool:
        return topic in self._progress()["starts"]

    def publish_snapshot(self, messages: DataFrame, topics: Sequence[str]) -> None:
        """Initialize topics with their snapshot rows."""
        self._append(
            messages, "id", topics, has_changes=self._progress()["has_changes"]
        )

    def publish_changes(
        self, messages: DataFrame, topics: Sequence[str], step: Step
    ) -> None:
        """Publish new changes in LSN order."""
        if not self.table.has_done(step):
            self._append(messages, "lsn", topics, has_changes=True, step=step)

    def new_and_overtaken(self, messages: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split distinct changes into new and superseded ones, dropping those already published.

        A change is superseded if it reached the log after a later change to the same row was published.
        Consumers apply messages in offset order, so publishing it now would revert the row to a stale state.
        """
        if not self._progress()["has_changes"]:
            return messages, messages.limit(0)
        (min_lsn,) = messages.agg(F.min("lsn")).first()
        published = (
            self.table.read().filter(col("lsn") >= min_lsn).select(*_ROW_KEY, "lsn")
        )
        latest_lsns = published.groupBy(_ROW_KEY).agg(
            F.max("lsn").alias("published_lsn")
        )
        joined = measured_join(
            messages, latest_lsns, _ROW_KEY, "left", spread_by=["lsn"]
        )
        superseded = joined.filter("lsn < published_lsn").join(
            published, [*_ROW_KEY, "lsn"], "left_anti"
        )
        return joined.filter("published_lsn IS NULL OR lsn > published_lsn"), superseded

    def _progress(self) -> dict:
        return next(
            reversed(self.table.writes.values()),
            {"publication": 0, "starts": {}, "has_changes": False},
        )

    def _end_offsets(self) -> dict[str, list[int]]:
        end_offsets = deepcopy(self._progress()["starts"])
        if end_offsets:
            # Collects only one row per captured table and partition.
            for topic, partition, count in (
                self.table.read_last_write().groupBy(PARTITION_KEY).count().collect()
            ):
                end_offsets[topic][partition] += count
        return end_offsets

    def _append(
        self,
        messages: DataFrame,
        order_by: str,
        topics: Sequence[str],
        has_changes: bool,
        step: Step | None = None,
    ) -> None:
        start_offsets = {
            topic: [0] * self._partitions for topic in topics
        } | self._end_offsets()
        base_offset = get(
            lookup("topic", start_offsets).cast("array<bigint>"), "partition_id"
        )
        partitioned = messages.withColumn(
            "partition_id", hash_bucket(self._partitions, "msg_key").cast("int")
        )
        partitioned = number_rows(partitioned, PARTITION_KEY, [order_by], "place")
        columns = [
            "topic",
            "msg_key",
            "lsn",
            "deleted",
            "schema_id",
            "msg_value",
            "partition_id",
        ]
        metadata = {
            "publication": self.publication + 1,
            "starts": start_offsets,
            "has_changes": has_changes,
        }
        output_df = partitioned.select(
            *columns,
            (base_offset + col("place") - 1).alias("msg_offset"),
            lit(metadata["publication"]).alias("publication"),
        )
        writes = {
            name: _without_progress(write_metadata)
            for name, write_metadata in self.table.writes.items()
        }
        # The latest write has no compaction level, so it is never compacted and stays last.
        self.table.commit(
            writes | {self.table.stage(output_df): metadata | {"level": None}},
            output_df.schema,
            step,
        )
        self.table.tidy(self._fold)

    def _fold(self, write_names: list[str], level: int) -> None:
        writes = self.table.writes
        metadata = {
            "publication": max(writes[name]["publication"] for name in write_names),
            "level": level,
        }
        compacted_write = self.table.stage(
            self.table.read_writes(write_names).drop(WRITE_COLUMN)
        )
        self.table.commit(
            {compacted_write: metadata}
            | {
                name: write_metadata
                for name, write_metadata in writes.items()
                if name not in write_names
            }
        )


def _without_progress(metadata: dict) -> dict:
    return {"publication": metadata["publication"], "level": metadata["level"] or 0}
