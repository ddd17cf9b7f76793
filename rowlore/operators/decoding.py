"""Decode raw topic messages into typed rows, using each message's writer schema."""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    expr,
    from_json,
    isnotnull,
    isnull,
    length,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, StructField, StructType

from rowlore import settings, shop
from rowlore.functions import avro, frames
from rowlore.functions.batches import try_cast_array, groups
from rowlore.functions.columns import any_of, lookup
from rowlore.operators.ranking import top_k
from rowlore.operators.sizing import (
    collect_if_within_limit,
    repartition_by_size,
    measure_bytes,
)
from rowlore.operators.skew import salted_join
from rowlore.session import ship_package
from rowlore.shop import ShopTable
from rowlore.sources.files import materialized

PARTITION_KEY = ["topic", "partition_id"]
MESSAGE_KEY = [*PARTITION_KEY, "msg_offset"]
MESSAGE_ORDER = ["msg_offset", "partition_id"]
DELETED_FIELD = "__deleted"

_SCAN_GROWTH_FACTOR = 16


def repartition_messages(
    messages: DataFrame, size_bytes: int | None = None
) -> DataFrame:
    """Repartition messages into even, size-bounded partitions. Round-robin also spreads out duplicates.

    The input is measured first, unless ``size_bytes`` gives the ``measure_bytes`` result for it or its source.
    """
    size_bytes = measure_bytes(messages) if size_bytes is None else size_bytes
    max_bytes = settings.DECODE_BYTES.of(messages.sparkSession)
    return repartition_by_size(
        messages, size_bytes, least_bytes=256 * 2**10, most_bytes=max_bytes
    )


def prepare_for_decoding(
    messages: DataFrame, size_bytes: int | None = None
) -> DataFrame:
    """Select the columns needed for decoding and repartition by size."""
    return repartition_messages(messages.select(*MESSAGE_KEY, "msg_value"), size_bytes)


def decode(
    messages: DataFrame,
    registry: DataFrame,
    tables: Sequence[ShopTable] = shop.TABLES,
    fields: Iterable[str] | None = None,
    topic_prefix: str = shop.TOPIC_PREFIX,
) -> DataFrame:
    """Decode all topics and schema versions in one pass, preserving every input row and column.

    An accepted message gets ``source_table, schema_id``, a null ``reason``, a ``deleted`` flag
    and its row image, restricted to ``fields`` if given. A rejected message gets the first
    ``reason`` that applies: unknown_topic, no_value, short_frame, bad_magic, unknown_schema,
    bad_body, or missing_field if its schema lacks a field used by the table's sentence template. A
    value that cannot be cast to its column's type is reported as bad_body.
    """
    ship_package(messages.sparkSession)
    framed = _with_frame_metadata(messages, tables, topic_prefix)
    image = StructType.fromDDL(
        ", ".join(
            f"{name} {dtype}" for name, dtype in shop.image_fields(tables).items()
        )
    )
    selected_fields = image if fields is None else [image[name] for name in fields]
    output_schema = StructType(
        [*framed.schema, StructField("deleted", BooleanType()), *selected_fields]
    )
    arrow_output_schema = to_arrow_schema(output_schema)
    arrow_image_schema = to_arrow_schema(image)
    by_source = {table.source: table for table in tables}
    resolved, schemas_bc = _with_schemas(framed, registry)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (source, schema_id), group in groups(
                batch, ["source_table", "schema_id"]
            ):
                columns = dict(zip(group.column_names, group.columns))
                if schema_id is not None:
                    schema_json = (
                        schemas_bc.value[schema_id]
                        if schemas_bc
                        else group["schema_json"][0].as_py()
                    )
                    columns |= _decode_bodies(
                        group["msg_value"],
                        schema_json,
                        by_source[source],
                        arrow_image_schema,
                    )
                yield _build_record_batch(columns, arrow_output_schema, len(group))

    # Sort so that nearly every batch has a single schema and can be decoded in one call.
    return resolved.sortWithinPartitions("schema_id").mapInArrow(
        decode_partition, output_schema
    )


def _with_frame_metadata(
    messages: DataFrame, tables: Sequence[ShopTable], topic_prefix: str
) -> DataFrame:
    """Add the source table, the schema id and any rejection reason that can be determined without a schema."""
    source_table = lookup(
        "topic", {table.topic(topic_prefix): table.source for table in tables}
    )
    rejection_reason = (
        when(isnull("source_table"), "unknown_topic")
        .when(isnull("msg_value"), "no_value")
        .when(~frames.has_header(), "short_frame")
        .when(~frames.has_magic_byte(), "bad_magic")
    )
    with_metadata = messages.withColumns(
        {"source_table": source_table, "schema_id": frames.schema_id()}
    )
    return with_metadata.withColumn("reason", rejection_reason)


def _with_schemas(
    framed: DataFrame, registry: DataFrame
) -> tuple[DataFrame, Broadcast | None]:
    """Reject unknown schema ids and set ``schema_id`` to null for every rejected message.

    Also returns the schemas as a broadcast dictionary. If there are too many to broadcast, returns None
    in its place and joins ``schema_json`` onto each message.
    """
    spark = framed.sparkSession
    registry = registry.select("schema_id", "schema_json")
    if (
        collected := collect_if_within_limit(
            registry, settings.BROADCAST_SCHEMAS.of(spark)
        )
    ) is None:
        framed = salted_join(
            framed, registry, ["schema_id"], "left", spread_by=MESSAGE_KEY
        )
        schemas_bc = None
        is_known = isnotnull("schema_json")
    else:
        by_id = dict(zip(*collected.to_pydict().values()))
        schemas_bc = spark.sparkContext.broadcast(by_id)
        is_known = col("schema_id").isin(list(by_id))
    validated = framed.withColumn(
        "reason", coalesce("reason", when(~is_known, "unknown_schema"))
    )
    return (
        validated.withColumn("schema_id", expr("IF(reason IS NULL, schema_id, NULL)")),
        schemas_bc,
    )


def _decode_bodies(
    values: pa.Array, schema_json: str, table: ShopTable, schema: pa.Schema
) -> dict[str, pa.Array]:
    try:
        fields, valid = avro.decode(
            values, schema_json, {*table.columns, DELETED_FIELD}, frames.HEADER_BYTES
        )
    except avro.UnsupportedSchema:
        return {"reason": pa.repeat("bad_body", len(values))}
    if not fields.keys() >= set(table.printed):
        return {"reason": pc.if_else(valid, "missing_field", "bad_body")}
    flags = fields.pop(DELETED_FIELD, pa.nulls(len(values))).cast(pa.string())
    image = {}
    for name, column in fields.items():
        image[table.image_field(name)], cast_ok = try_cast_array(
            column, schema.field(table.image_field(name)).type
        )
        valid &= cast_ok
    return image | {
        "reason": pc.if_else(valid, None, "bad_body"),
        "deleted": pc.equal(flags, "true").fill_null(False),
    }


def _build_record_batch(
    columns: dict[str, pa.Array], schema: pa.Schema, num_rows: int
) -> pa.RecordBatch:
    """Build a record batch with the given schema, filling missing columns with nulls."""

    def build_column(field: pa.Field) -> pa.Array:
        return (
            columns[field.name].cast(field.type)
            if field.name in columns
            else pa.nulls(num_rows, field.type)
        )

    return pa.record_batch([build_column(field) for field in schema], schema=schema)


def accepted(decoded: DataFrame) -> DataFrame:
    return decoded.where(isnull("reason")).drop("reason")


def rejected(decoded: DataFrame) -> DataFrame:
    """Return the distinct rejected messages with their rejection reason and raw value."""
    return (
        decoded.where(isnotnull("reason"))
        .select(*MESSAGE_KEY, "reason", "msg_value")
        .distinct()
    )


def take_first_accepted(
    messages: DataFrame, registry: DataFrame, tables: Sequence[ShopTable] = shop.TABLES
) -> DataFrame:
    """Return each topic's first ``load_limit`` accepted messages, with the row ``id`` and a 1-based ``record_no``.

    Each topic is decoded from its earliest offset in growing offset ranges. The scan continues only
    while offset gaps and rejected messages leave the topic below its limit.
    """
    limits = {table.topic(): table.load_limit for table in tables}
    messages = messages.where(col("topic").isin(list(limits))).select(
        *MESSAGE_KEY, "msg_value"
    )
    bounds = (
        messages.groupBy("topic")
        .agg(F.min("msg_offset"), F.max("msg_offset"))
        .collect()
    )
    starts, max_offsets = {topic: first for topic, first, _ in bounds}, {
        topic: last for topic, _, last in bounds
    }
    chunks, counts = [], Counter()
    while starts or not chunks:
        scale = _SCAN_GROWTH_FACTOR ** len(chunks)
        ends = {
            topic: min(start + scale * limits[topic], max_offsets[topic])
            for topic, start in starts.items()
        }
        offset_between = col("msg_offset").between
        predicates = (
            (col("topic") == topic) & offset_between(starts[topic], end)
            for topic, end in ends.items()
        )
        in_range = messages.where(any_of(predicates)).distinct()
        chunks.append(
            materialized(
                accepted(decode(in_range, registry, tables, ["id"])).select(
                    *MESSAGE_KEY, "id"
                )
            )
        )
        counts.update(dict(chunks[-1].groupBy("topic").count().collect()))
        starts = {
            t: end + 1
            for t, end in ends.items()
            if counts[t] < limits[t] and end < max_offsets[t]
        }
    candidates = reduce(DataFrame.union, chunks)
    max_limit = max(limits.values())
    ranked = top_k(
        candidates,
        ["topic"],
        MESSAGE_ORDER,
        max_limit,
        rank="record_no",
        spread_by="msg_offset",
    )
    return ranked.where(col("record_no") <= lookup("topic", limits))


def split_frames(messages: DataFrame) -> DataFrame:
    """Deduplicate messages and split each value into its magic byte, schema id and body."""
    return (
        messages.select(*MESSAGE_KEY, "msg_value")
        .distinct()
        .select(
            *MESSAGE_KEY,
            length("msg_value").alias("value_bytes"),
            frames.first_byte().alias("magic"),
            frames.schema_id().alias("schema_id"),
            frames.body().alias("body"),
        )
    )


def summarize_schema_usage(messages: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the message count and time range per topic and schema id, joined with registry metadata."""
    usage = (
        messages.where(frames.has_header() & frames.has_magic_byte())
        .select(*MESSAGE_KEY, "msg_ts", frames.schema_id().alias("schema_id"))
        .distinct()
        .groupBy("topic", "schema_id")
        .agg(
            count("*").alias("messages"),
            F.min("msg_ts").alias("first_ts"),
            F.max("msg_ts").alias("last_ts"),
        )
    )
    field_names = array_join(
        from_json("schema_json", "fields array<struct<name: string>>")["fields"][
            "name"
        ],
        ",",
    )
    schema_metadata = registry.select(
        "schema_id", "subject", "version_no", field_names.alias("field_names")
    )
    return usage.join(schema_metadata, "schema_id", "left").select(
        *usage.columns,
        isnotnull("subject").alias("known"),
        "subject",
        "version_no",
        "field_names",
    )
