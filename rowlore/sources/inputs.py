"""Batch and streaming readers for the input tables, with explicit schemas.

A table ``name`` is read from the Parquet file or directory ``name.parquet`` in the data directory, unless
``Inputs`` configures a live source for it.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from rowlore import settings, shop
from rowlore.functions import frames
from rowlore.shop import ShopTable
from rowlore.sources import schema_registry
from rowlore.sources.brokers import KafkaSource, Subscription
from rowlore.sources.database import Database
from rowlore.sources.files import materialized

# If a batch references more schema ids than this, listing the whole registry takes fewer requests.
_MAX_SCHEMA_REQUESTS = 1000

_ROW_IMAGE_TYPE = "struct<{}>".format(
    ", ".join(f"{name}: {dtype}" for name, dtype in shop.image_fields().items())
)

SCHEMAS = {table.export_name: table.ddl for table in shop.EXPORTED_TABLES} | {
    "change_log": (
        f"lsn bigint, commit_ts timestamp, source_table string, op string, before_row {_ROW_IMAGE_TYPE}, after_row {_ROW_IMAGE_TYPE}"
    ),
    "topic_messages": (
        "topic string, partition_id int, msg_offset bigint, msg_ts timestamp, msg_key string, msg_value binary"
    ),
    "writer_schemas": schema_registry.SCHEMA,
    "store_calls": (
        "call_id bigint, called_at timestamp, collection_name string, call_type string, record_id string, "
        "entity string, sentence string, top_k int, embedding array<float>"
    ),
    "shop_questions": "question_id bigint, question string, collection_name string, embedding array<float>",
    "timing_lines": "file_path string, line_no bigint, line_text string",
}


@dataclass(frozen=True)
class Inputs:
    """A data directory, with optional live sources that override some of its tables.

    Attributes:
        database: JDBC source for the exported shop tables.
        brokers: Kafka source for ``topic_messages``.
        registry_url: Schema registry URL for ``writer_schemas``.
    """

    folder: str
    database: Database | None = None
    brokers: KafkaSource | None = None
    registry_url: str | None = None


# Input type accepted by every job: a data directory path or an ``Inputs`` instance.
InputsLike = str | Inputs


def _as_inputs(data: InputsLike) -> Inputs:
    return data if isinstance(data, Inputs) else Inputs(str(data))


def read_table(spark: SparkSession, data: InputsLike, name: str) -> DataFrame:
    """Read an input table. If no schema is declared, it is inferred from the files."""
    inputs = _as_inputs(data)
    exports = {table.export_name: table for table in shop.EXPORTED_TABLES}
    if inputs.database and name in exports:
        return inputs.database.read(spark, exports[name])
    if inputs.brokers and name == "topic_messages":
        return inputs.brokers.read(spark)
    if inputs.registry_url and name == "writer_schemas":
        return schema_registry.read(spark, inputs.registry_url)
    return spark.read.load(
        f"{inputs.folder}/{name}.parquet", "parquet", SCHEMAS.get(name)
    )


def read_exports(
    spark: SparkSession,
    data: InputsLike,
    tables: Sequence[ShopTable] = shop.TABLES,
    repeatable: bool = False,
) -> dict[ShopTable, DataFrame]:
    """Return a DataFrame for each exported table in ``tables``.

    A live database may change between two scans of a table. Set ``repeatable`` to materialize it first.
    """
    exports = {
        table: read_table(spark, data, table.export_name)
        for table in tables
        if table.exported
    }
    if repeatable and _as_inputs(data).database:
        return {table: materialized(df) for table, df in exports.items()}
    return exports


def stream_table(
    spark: SparkSession, data: InputsLike, name: str, bounded_batches: bool = True
) -> DataFrame:
    """Read an input table as a stream of its existing rows followed by new ones."""
    inputs = _as_inputs(data)
    if inputs.brokers and name == "topic_messages":
        return inputs.brokers.stream(spark)
    options = {} if bounded_batches else {"maxBytesPerTrigger": str(2**62)}
    return stream_files(
        spark, [f"{inputs.folder}/{name}.parquet"], SCHEMAS[name], **options
    )


def read_messages(
    spark: SparkSession,
    data: InputsLike,
    subscription: Subscription,
    streaming: bool = False,
) -> DataFrame:
    """Read messages from the subscribed topics. For Kafka, the topic filter and start position are pushed down."""
    if brokers := _as_inputs(data).brokers:
        df = (brokers.stream if streaming else brokers.read)(spark, subscription)
    else:
        df = (stream_table if streaming else read_table)(spark, data, "topic_messages")
    return (
        df
        if subscription.topics is None
        else df.filter(col("topic").isin(list(subscription.topics)))
    )


def read_writer_schemas(data: InputsLike, messages: DataFrame) -> DataFrame:
    """Read at least the writer schemas referenced by ``messages``. Registry lookups by id are cached."""
    spark = messages.sparkSession
    if url := _as_inputs(data).registry_url:
        framed_df = messages.filter(frames.has_header() & frames.has_magic_byte())
        id_rows = (
            framed_df.select(frames.schema_id())
            .distinct()
            .take(_MAX_SCHEMA_REQUESTS + 1)
        )
        if len(id_rows) <= _MAX_SCHEMA_REQUESTS:
            return schema_registry.read_schemas_by_id(
                spark, url, [schema_id for (schema_id,) in id_rows]
            )
    return read_table(spark, data, "writer_schemas")


def stream_files(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str, **options: str
) -> DataFrame:
    """Read Parquet paths that share a parent directory as one stream with size-limited micro-batches."""
    # The file stream source accepts a single directory or glob, so combine the names into a brace pattern.
    escaped_paths = [re.sub(r"[\\{}\[\]*?,]", r"\\\g<0>", path) for path in paths]
    parent = escaped_paths[0].rpartition("/")[0]
    alternatives = ",".join(path.rpartition("/")[2] for path in escaped_paths)
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", settings.BATCH_BYTES.of(spark)
    )
    return reader.options(**options).parquet(f"{parent}/{{{alternatives}}}")
