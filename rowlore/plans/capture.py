"""Change data capture (CDC) jobs for the shop database: snapshots, change log processing and topic publishing."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowlore import shop
from rowlore.operators import changes, documents, publishing
from rowlore.operators.publishing import TopicStore
from rowlore.operators.ranking import split_by_position
from rowlore.operators.versions import KeyedTable
from rowlore.plans.registry import job
from rowlore.session import run_concurrently
from rowlore.shop import ShopTable
from rowlore.sources.brokers import KafkaSource
from rowlore.sources.files import Folder, scratch_scope
from rowlore.sources.inputs import InputsLike, read_exports, read_table, stream_table
from rowlore.sources.output import Step
from rowlore.sources.reports import write_report
from rowlore.streaming.capture import Capture


@job
def cdc_snapshot(
    spark: SparkSession, data: InputsLike, out: str | None = None
) -> DataFrame:
    """Emit every row of the exported tables as a snapshot event ordered before all live changes.

    The output is partitioned by source table and stores each row image as JSON. A rerun overwrites it.
    """
    snapshot_dfs = [
        changes.snapshot(export_df, table).select(
            "source_table",
            col("id").alias("row_id"),
            "op",
            "lsn",
            changes.image_json([table]).alias("row_json"),
        )
        for table, export_df in read_exports(spark, data).items()
    ]
    return write_report(
        Folder.for_job(spark, out) / "snapshot",
        reduce(DataFrame.union, snapshot_dfs),
        ["source_table"],
    )


@job
def table_filter(
    spark: SparkSession, data: InputsLike, tables: str = shop.ALL_TABLES
) -> DataFrame:
    """Return the distinct change log entries for the captured tables. Table names must match exactly."""
    log_df = changes.filter_by_tables(
        read_table(spark, data, "change_log"), shop.parse_table_list(tables)
    )
    return log_df.select("lsn", "commit_ts", "source_table", "op").distinct()


@job
def cdc_unwrap(
    spark: SparkSession,
    data: InputsLike,
    out: str | None = None,
    tables: str = shop.ALL_TABLES,
) -> DataFrame:
    """Flatten each change envelope of the captured tables into a JSON row with a ``deleted`` flag.

    Envelopes without a usable row image go to a quarantine table.
    """
    log_df = read_table(spark, data, "change_log")
    captured_tables = shop.parse_table_list(tables)
    write_report(
        Folder.for_job(spark, out) / "unusable_changes",
        changes.get_rejected_envelopes(log_df, captured_tables),
    )
    row_json = changes.image_json(captured_tables).alias("row_json")
    changes_df = changes.unwrap_envelopes(log_df, captured_tables).select(
        "lsn", "source_table", col("id").alias("row_id"), "deleted", row_json
    )
    return changes_df.distinct()


@job
def cdc_delete_rewrite(
    spark: SparkSession, data: InputsLike, tables: str = shop.ALL_TABLES
) -> DataFrame:
    """Return the before image of each delete event, with the id of the document to remove."""
    captured_tables = shop.parse_table_list(tables)
    deletes_df = changes.unwrap_envelopes(
        read_table(spark, data, "change_log"), captured_tables
    ).filter("deleted")
    row_json = changes.image_json(captured_tables).alias("row_json")
    return deletes_df.select(
        "lsn",
        "source_table",
        *documents.render_from_image(captured_tables, ["doc_id"]),
        row_json
    ).distinct()


@job
def topic_publish(
    spark: SparkSession,
    data: InputsLike,
    out: str | None = None,
    tables: str = shop.ALL_TABLES,
    topic_prefix: str = shop.TOPIC_PREFIX,
) -> DataFrame:
    """Encode change events as keyed, framed Avro messages using each topic's latest schema.

    The output is partitioned by topic. Changes whose topic has no schema go to a quarantine table.
    """
    folder = Folder.for_job(spark, out)
    captured_tables = shop.parse_table_list(tables)
    routes = publishing.find_routes(
        read_table(spark, data, "writer_schemas"), captured_tables, topic_prefix
    )
    changes_df = changes.unwrap_envelopes(
        read_table(spark, data, "change_log"), captured_tables
    )
    messages_df = publishing.encode(changes_df, routes).select(
        "lsn", "topic", "msg_key", "schema_id", "msg_value"
    )
    published_df, _ = run_concurrently(
        spark,
        lambda: write_report(folder / "published", messages_df.distinct(), ["topic"]),
        lambda: write_report(
            folder / "unroutable_changes",
            publishing.find_unroutable_changes(changes_df, routes),
        ),
    )
    return published_df


@job
def cdc_capture(
    spark: SparkSession,
    data: InputsLike,
    out: str | None = None,
    tables: str = shop.ALL_TABLES,
    topic_prefix: str = shop.TOPIC_PREFIX,
    partitions: int = shop.TOPIC_PARTITIONS,
    send_to: KafkaSource | None = None,
    every: str | None = None,
) -> DataFrame:
    """Publish each table's snapshot, followed by its changes, to one partitioned topic per table.

    Offsets are contiguous and follow log order. A rerun reads only new log entries and never changes
    a published message's partition or offset. If ``send_to`` is set, unsent messages also go to those brokers.
    """
    folder = Folder.for_job(spark, out)
    captured_tables = shop.parse_table_list(tables)
    return capture_to_topics(
        folder, data, captured_tables, topic_prefix, partitions, send_to, every
    ).read()


def capture_to_topics(
    folder: Folder,
    data: InputsLike,
    tables: Sequence[ShopTable] = shop.TABLES,
    topic_prefix: str = shop.TOPIC_PREFIX,
    partitions: int = shop.TOPIC_PARTITIONS,
    send_to: KafkaSource | None = None,
    every: str | None = None,
) -> TopicStore:
    """Publish pending snapshots and changes to the topics in ``folder``, recording rejects in ``unpublished``."""
    spark = folder.spark
    routes = publishing.find_routes(
        read_table(spark, data, "writer_schemas"), tables, topic_prefix
    )
    capture = Capture(folder, routes, partitions, send_to)
    with scratch_scope():
        capture.publish_snapshot(
            read_exports(spark, data, capture.awaiting_snapshot(), repeatable=True)
        )
    # Change log files aren't in LSN order, so all available files must be sorted in a single batch.
    capture.follow(
        stream_table(spark, data, "change_log", bounded_batches=False), every
    )
    return capture.topics


@job
def cdc_merge(
    spark: SparkSession,
    data: InputsLike,
    out: str | None = None,
    table: str = shop.ARTICLES.source,
    batches: int = 2,
) -> DataFrame:
    """Merge the change log into a replica of a captured table, in batches.

    Returns the current rows, each with the ``lsn`` of its latest change, or 0 if it comes from the export.
    """
    (source_table,) = shop.parse_table_list(table)
    target_table = KeyedTable(
        Folder.for_job(spark, out) / "merged" / source_table.name, ["id"]
    )
    if source_table.exported:
        target_table.load(
            read_table(spark, data, source_table.export_name), Step("snapshot")
        )
    changes_df = changes.unwrap_envelopes(
        read_table(spark, data, "change_log"), [source_table], old_rows=False
    )
    for batch_df in split_by_position(changes_df, "lsn", batches):
        target_table.merge(
            batch_df.select(
                *changes.get_table_columns(source_table),
                col("lsn").alias("position"),
                "deleted"
            )
        )
    return target_table.rows(*source_table.columns, "position").withColumnRenamed(
        "position", "lsn"
    )
