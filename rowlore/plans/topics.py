"""Topic jobs: frame parsing, schema resolution, decoding, dead-lettering, archiving and message counts."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rowlore import shop
from rowlore.operators import changes, decoding, keys
from rowlore.operators.decoding import MESSAGE_KEY
from rowlore.operators.sizing import bounded_shuffles, computed_once, measure_bytes
from rowlore.plans.registry import job
from rowlore.session import run_concurrently
from rowlore.shop import ShopTable
from rowlore.sources.files import Folder
from rowlore.sources.inputs import (
    InputsLike,
    read_table,
    read_writer_schemas,
    stream_table,
)
from rowlore.sources.reports import write_report
from rowlore.streaming.runner import consume
from rowlore.streaming.topics import MessageArchive, RunningCounts, StartPositions

# When the shop's live consumers were first started.
STARTUP_TIME = datetime(2025, 3, 10, tzinfo=UTC)


def _read_messages_and_registry(
    spark: SparkSession, data: InputsLike
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data, "topic_messages"), read_table(
        spark, data, "writer_schemas"
    )


@job
def frame_split(spark: SparkSession, data: InputsLike) -> DataFrame:
    """Split each message into its magic byte, schema id and body to inspect the wire format."""
    return decoding.split_frames(read_table(spark, data, "topic_messages"))


@job
def schema_resolve(spark: SparkSession, data: InputsLike) -> DataFrame:
    """Report which writer schemas each topic uses and when, including ids missing from the schema registry."""
    return decoding.summarize_schema_usage(*_read_messages_and_registry(spark, data))


@job
def topic_decode(
    spark: SparkSession,
    data: InputsLike,
    out: str | None = None,
    table: str = shop.ARTICLES.source,
) -> DataFrame:
    """Decode each topic into a typed table, handling mixed schema versions, and return the requested table.

    All row versions are retained, including deletes. Rejected messages go to a quarantine table.
    """
    (requested_table,) = shop.parse_table_list(table)
    folder = Folder.for_job(spark, out)
    messages, registry = _read_messages_and_registry(spark, data)
    projected = messages.select(*MESSAGE_KEY, "msg_value")
    size_bytes = measure_bytes(projected)
    deduplicated = decoding.repartition_messages(projected.distinct(), size_bytes)
    # Decoded rows are clustered by table, so each write skips the other tables' rows.
    with bounded_shuffles(messages, size=size_bytes), computed_once(
        decoding.decode(deduplicated, registry)
    ) as decoded:

        def write_typed_table(source_table: ShopTable) -> DataFrame:
            rows = changes.filter_by_tables(decoding.accepted(decoded), [source_table])
            columns = [
                "partition_id",
                "msg_offset",
                "schema_id",
                *changes.get_table_columns(source_table),
                "deleted",
            ]
            return write_report(
                folder / "decoded" / source_table.name, rows.select(columns)
            )

        outputs = run_concurrently(
            spark,
            *(partial(write_typed_table, source_table) for source_table in shop.TABLES),
            lambda: write_report(
                folder / "rejected_messages", decoding.rejected(decoded)
            ),
        )
    return outputs[shop.TABLES.index(requested_table)]


@job
def dead_letter(
    spark: SparkSession, data: InputsLike, out: str | None = None
) -> DataFrame:
    """Quarantine and return the messages that can't be rendered as sentences, with their rejection reasons.

    All other messages are written in full to a table of accepted messages.
    """
    folder = Folder.for_job(spark, out)
    messages, registry = _read_messages_and_registry(spark, data)
    size_bytes = measure_bytes(messages)
    decoded = decoding.decode(
        decoding.repartition_messages(messages.distinct(), size_bytes),
        registry,
        fields=[],
    )
    with bounded_shuffles(messages, size=size_bytes), computed_once(
        decoded.select(*messages.columns, "reason")
    ) as validated:
        rejected, _ = run_concurrently(
            spark,
            lambda: write_report(
                folder / "rejected_messages", decoding.rejected(validated)
            ),
            lambda: write_report(
                folder / "accepted_messages", decoding.accepted(validated)
            ),
        )
    return rejected


@job
def take_first(
    spark: SparkSession, data: InputsLike, tables: str = shop.ALL_TABLES
) -> DataFrame:
    """Return each topic's first accepted messages, up to its table's load limit."""
    first_messages = decoding.take_first_accepted(
        *_read_messages_and_registry(spark, data), shop.parse_table_list(tables)
    )
    return first_messages.selectExpr(
        "topic", "record_no", "partition_id", "msg_offset", "id AS row_id"
    )


@job
def arrival_ids(spark: SparkSession, data: InputsLike) -> DataFrame:
    """Map the sequential point ids that a load would assign to their messages and source rows, without loading."""
    messages, registry = _read_messages_and_registry(spark, data)
    decoded = decoding.decode(
        messages.select(*MESSAGE_KEY, "msg_value").distinct(), registry, fields=["id"]
    )
    non_deleted = (
        decoding.accepted(decoded)
        .filter("NOT deleted")
        .select(*MESSAGE_KEY, "source_table", "id")
    )
    return keys.point_ids(non_deleted).selectExpr(
        "point_id", *MESSAGE_KEY, "id AS row_id"
    )


@job
def topic_replay(
    spark: SparkSession,
    data: InputsLike,
    out: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Archive all topics from their earliest offsets, storing each message exactly once, even if malformed."""
    folder = Folder.for_job(spark, out) / "replay"
    archive = MessageArchive(folder / "messages")
    consume(
        stream_table(spark, data, "topic_messages"),
        folder / "checkpoint",
        archive.add,
        every,
    )
    return archive.read()


@job
def topic_tail(
    spark: SparkSession,
    data: InputsLike,
    out: str | None = None,
    start: datetime = STARTUP_TIME,
    every: str | None = None,
) -> DataFrame:
    """Archive the topics from the ``start`` timestamp onwards, skipping earlier offsets."""
    folder = Folder.for_job(spark, out) / "tail"
    archive = MessageArchive(folder / "messages")
    consume(
        StartPositions(folder / "start_positions", data, start).stream(),
        folder / "checkpoint",
        archive.add,
        every,
    )
    return archive.read()


@job
def ingest_counts(
    spark: SparkSession,
    data: InputsLike,
    out: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain per-topic running counts of deliveries, accepted messages, deletes and rejected messages."""
    folder = Folder.for_job(spark, out) / "ingest"
    running_counts = RunningCounts(folder)
    consume(
        stream_table(spark, data, "topic_messages").select(*MESSAGE_KEY, "msg_value"),
        folder / "checkpoint",
        lambda batch, step: running_counts.add(
            batch, step, read_writer_schemas(data, batch)
        ),
        every,
    )
    return running_counts.counts.read()
