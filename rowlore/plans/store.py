"""Vector store jobs driven by the request log: collection management, writes, compaction and export."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, countDistinct, lit

from rowlore.functions import vectors
from rowlore.functions.text import NULL_TEXT
from rowlore.operators import calls, export
from rowlore.operators.calls import RECORD_KEY, SHOP_COLLECTIONS
from rowlore.operators.collection import CALL_NUMBERS, PAYLOAD, Collection, Settings
from rowlore.operators.ranking import split_by_position
from rowlore.operators.versions import ADD, DELETE, UPSERT
from rowlore.plans.corpus import open_store
from rowlore.plans.registry import job
from rowlore.session import run_concurrently
from rowlore.sources.files import Folder, materialized
from rowlore.sources.inputs import InputsLike, read_table, stream_table
from rowlore.sources.output import OutputTable
from rowlore.sources.reports import write_report
from rowlore.streaming import loaders
from rowlore.streaming.runner import consume

_SHOP_SETTINGS = [Settings(name, dim) for name, dim in SHOP_COLLECTIONS.items()]


def replay_request_log(
    spark: SparkSession, data: InputsLike, *columns: str
) -> DataFrame:
    """Replay the request log and return the final records of the shop's collections."""
    return calls.replay_writes(
        read_table(spark, data, "store_calls"), SHOP_COLLECTIONS, *columns
    )


def open_collection(spark: SparkSession, out: str | None, name: str) -> Collection:
    """Open a collection that an earlier job stored in ``out``."""
    return open_store(Folder.for_job(spark, out)).open(name)


def open_shop_collections(folder: Folder) -> list[Collection]:
    return [
        collection.take_feed(CALL_NUMBERS)
        for collection in open_store(folder).open_or_create(*_SHOP_SETTINGS)
    ]


def open_populated_collections(folder: Folder, data: InputsLike) -> list[Collection]:
    """Open the shop's collections, backfilling from the request log any that have never been written to."""
    request_log = read_table(folder.spark, data, "store_calls")

    def ensure_populated(collection: Collection) -> Collection:
        if not collection.table.exists:
            dims = {collection.settings.name: collection.settings.dim}
            collection.load(
                calls.replay_writes(
                    request_log, dims, *PAYLOAD, "embedding", "position"
                ).drop("collection_name")
            )
        return collection

    return _map_concurrently(open_shop_collections(folder), ensure_populated)


def union_collections(
    collections: Sequence[Collection], read: Callable[[Collection], DataFrame]
) -> DataFrame:
    """Apply ``read`` to each collection and union the results, adding a ``collection_name`` column."""

    def read_with_name(collection: Collection) -> DataFrame:
        return read(collection).select(
            lit(collection.settings.name).alias("collection_name"), "*"
        )

    return reduce(DataFrame.union, _map_concurrently(collections, read_with_name))


def _map_concurrently(
    collections: Sequence[Collection], action: Callable[[Collection], object]
) -> list:
    return run_concurrently(
        collections[0].spark,
        *(partial(action, collection) for collection in collections),
    )


def _write_batches(
    collections: Sequence[Collection],
    write: Callable[[Collection, DataFrame], None],
    batches: Sequence[DataFrame],
) -> None:
    def write_to_collection(collection: Collection) -> None:
        for batch in batches:
            write(
                collection, calls.filter_by_collection(batch, collection.settings.name)
            )

    _map_concurrently(collections, write_to_collection)


def _apply_calls(
    folder: Folder,
    data: InputsLike,
    collections: Sequence[Collection],
    op: str,
    batches: int = 1,
) -> None:
    """Apply the logged calls of type ``op`` and quarantine the invalid ones."""
    request_log = read_table(folder.spark, data, "store_calls")
    write = {
        ADD: Collection.insert,
        UPSERT: Collection.merge,
        DELETE: Collection.delete,
    }[op]
    valid_batches = [
        calls.get_valid_writes(batch, SHOP_COLLECTIONS, [op])
        for batch in split_by_position(request_log, "call_id", batches)
    ]
    rejected = calls.get_rejected_writes(
        calls.validate_writes(request_log, SHOP_COLLECTIONS, [op])
    )
    run_concurrently(
        folder.spark,
        lambda: _write_batches(collections, write, valid_batches),
        lambda: write_report(folder / f"refused_{op}s", rejected),
    )


def _read_stored_records(collections: Sequence[Collection]) -> DataFrame:
    records = union_collections(
        collections, lambda collection: collection.rows("position", *PAYLOAD, "vector")
    )
    return vectors.unpack(records).withColumnRenamed("position", "call_id")


@job
def collection_create(
    spark: SparkSession, data: InputsLike, out: str | None = None
) -> DataFrame:
    """Create the shop's two empty cosine collections and report the write calls that fail validation."""
    folder = Folder.for_job(spark, out)
    dims = {
        collection.settings.name: collection.settings.dim
        for collection in open_store(folder).create(*_SHOP_SETTINGS)
    }
    rejected = calls.get_rejected_writes(
        calls.validate_writes(read_table(spark, data, "store_calls"), dims)
    )
    return write_report(folder / "refused_calls", rejected)


@job
def collection_open(
    spark: SparkSession, data: InputsLike, out: str | None = None
) -> DataFrame:
    """Open or create the target collection of each logged write, and count dimension conflicts."""
    writes = read_table(spark, data, "store_calls").filter(
        "call_type IN ('add', 'upsert') AND size(embedding) > 0"
    )
    requests = writes.selectExpr(
        "call_id AS request_id", "collection_name", "size(embedding) AS dim"
    )
    return open_store(Folder.for_job(spark, out)).open_requested(
        requests.withColumn("metric", lit("cosine"))
    )


@job
def collection_drop(
    spark: SparkSession,
    data: InputsLike,
    out: str | None = None,
    name: str = "shop_768",
) -> DataFrame:
    """Drop and recreate one shop collection, and report both collections' record counts before and after."""

    def count_records(
        collections: Sequence[Collection], count_column: str
    ) -> DataFrame:
        return union_collections(
            collections,
            lambda collection: collection.rows("record_id").agg(
                count("*").alias(count_column)
            ),
        )

    folder = Folder.for_job(spark, out)
    counts_before = materialized(
        count_records(open_populated_collections(folder, data), "records_before")
    )
    open_store(folder).drop(name)
    remaining = open_store(folder).existing(list(SHOP_COLLECTIONS))
    counts_before = counts_before.withColumn(
        "recreated", ~col("collection_name").isin(list(remaining))
    )
    return counts_before.join(
        count_records(open_shop_collections(folder), "records_after"), "collection_name"
    )


@job
def vector_insert(
    spark: SparkSession, data: InputsLike, out: str | None = None, batches: int = 2
) -> DataFrame:
    """Bulk insert the logged records, skipping ids that already exist."""
    folder = Folder.for_job(spark, out)
    collections = open_shop_collections(folder)
    _apply_calls(folder, data, collections, ADD, batches)
    return _read_stored_records(collections)


@job
def vector_upsert(
    spark: SparkSession, data: InputsLike, out: str | None = None, batches: int = 2
) -> DataFrame:
    """Populate the collections from the logged adds, then apply the upserts with last-write-wins semantics."""
    folder = Folder.for_job(spark, out)
    collections = open_shop_collections(folder)
    _apply_calls(folder, data, collections, ADD)
    _apply_calls(folder, data, collections, UPSERT, batches)
    return _read_stored_records(collections)


@job
def vector_delete(
    spark: SparkSession, data: InputsLike, out: str | None = None
) -> DataFrame:
    """Populate the collections from the logged adds and upserts, then apply all logged deletes."""
    folder = Folder.for_job(spark, out)
    collections = open_shop_collections(folder)
    writes = calls.get_valid_writes(
        read_table(spark, data, "store_calls"), SHOP_COLLECTIONS, [ADD, UPSERT]
    )
    _write_batches(collections, partial(Collection.apply, ops=[ADD, UPSERT]), [writes])
    _apply_calls(folder, data, collections, DELETE)
    remaining = union_collections(
        collections, lambda collection: collection.rows("position", *PAYLOAD)
    )
    return remaining.withColumnRenamed("position", "call_id")


@job
def collection_replay(
    spark: SparkSession,
    data: InputsLike,
    out: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Rebuild the collections from the stream of mixed calls, in call order regardless of arrival order."""
    folder = Folder.for_job(spark, out)
    collections = open_shop_collections(folder)
    # A dropped and recreated collection gets a new folder, so the stream restarts with a fresh checkpoint.
    state_folder = (
        folder
        / "replayed_calls"
        / "+".join(collection.table.folder.name for collection in collections)
    )
    call_stream = stream_table(spark, data, "store_calls").drop("called_at", "top_k")
    replay_batch = partial(
        loaders.replay_calls, collections, OutputTable(state_folder / "quarantine")
    )
    consume(call_stream, state_folder / "checkpoint", replay_batch, every)
    return _read_stored_records(collections)


@job
def collection_compact(
    spark: SparkSession, data: InputsLike, out: str | None = None, batches: int = 2
) -> DataFrame:
    """Merge the request log into the collections in batches, then compact them to one version per id.

    Tombstones are retained so that replaying an old write can't restore a deleted record. Returns the
    latest versions, each with the number of writes that it superseded.
    """

    def to_changes(batch: DataFrame) -> DataFrame:
        return calls.get_valid_writes(batch, SHOP_COLLECTIONS).withColumn(
            "deleted", col("op") == DELETE
        )

    collections = open_shop_collections(Folder.for_job(spark, out))
    request_log = read_table(spark, data, "store_calls")
    _write_batches(
        collections,
        Collection.merge,
        [
            to_changes(batch)
            for batch in split_by_position(request_log, "call_id", batches)
        ],
    )
    _map_concurrently(collections, Collection.compact)
    superseded_counts = (
        to_changes(request_log)
        .groupBy(RECORD_KEY)
        .agg((countDistinct("position") - 1).alias("versions_dropped"))
    )
    return (
        union_collections(collections, lambda collection: collection.latest("sentence"))
        .join(superseded_counts, RECORD_KEY)
        .selectExpr(
            *RECORD_KEY,
            "position AS call_id",
            "op = 'delete' AS deleted",
            "sentence",
            "versions_dropped",
        )
    )


@job
def vector_export(
    spark: SparkSession,
    data: InputsLike,
    out: str | None = None,
    batch_size: int = 500,
    writer: export.Writer | None = None,
    collection: str | None = None,
) -> DataFrame:
    """Export records to an external vector store in batches, in each of three request formats.

    Reads the stored ``collection`` if given, otherwise replays the request log. Without a ``writer``,
    the requests are saved as JSON Lines, in one folder per format, and returned.
    """
    if collection:
        records = union_collections(
            [open_collection(spark, out, collection)], Collection.records
        )
    else:
        records = replay_request_log(spark, data, *PAYLOAD, "embedding")
    export_folder = Folder.for_job(spark, out).fresh("export-")
    export.export(
        records,
        writer or export.JsonLinesWriter(export_folder.uri),
        batch_size=batch_size,
    )
    return export.read_exported(export_folder).drop("version")


def count_records_per_entity(records: DataFrame) -> DataFrame:
    return (
        records.fillna({"entity": NULL_TEXT})
        .groupBy("collection_name", "entity")
        .agg(count("*").alias("records"))
    )


@job
def entity_count(
    spark: SparkSession,
    data: InputsLike,
    out: str | None = None,
    collection: str | None = None,
) -> DataFrame:
    """Count each collection's records per entity, giving exact totals that search hits can't provide.

    Reads the stored ``collection`` if given, otherwise replays the request log.
    """
    if collection:
        return count_records_per_entity(
            union_collections(
                [open_collection(spark, out, collection)], lambda c: c.rows("entity")
            )
        )
    return count_records_per_entity(replay_request_log(spark, data, "entity"))
