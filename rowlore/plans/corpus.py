"""Jobs that build the shop corpus: one document per row, foreign key links and embeddings."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, octet_length

from rowlore import shop
from rowlore.functions import vectors
from rowlore.functions.text import payload_json
from rowlore.models.base import Embedder
from rowlore.models.configured import get_configured_embedder
from rowlore.models.offline import hashing_embedder
from rowlore.operators import changes, documents, links
from rowlore.operators.collection import Collection
from rowlore.operators.documents import DOCUMENT_COLUMNS
from rowlore.operators.embedding import repartition_documents
from rowlore.operators.vector_store import VectorStore
from rowlore.plans.registry import job
from rowlore.shop import ShopTable
from rowlore.sources.files import Folder
from rowlore.sources.inputs import InputsLike, read_exports, read_table, stream_files
from rowlore.sources.output import Step
from rowlore.sources.reports import write_report
from rowlore.streaming.runner import consume

# Deliberate overestimate of a typical document's size in a compressed file.
_DOCUMENT_BYTES = 256


def read_snapshot_rows(
    spark: SparkSession, data: InputsLike, table: ShopTable
) -> DataFrame:
    """Read a table's snapshot from its export, or from the change log if the table is not exported."""
    if table.exported:
        return read_table(spark, data, table.export_name)
    return changes.extract_table_snapshot(read_table(spark, data, "change_log"), table)


def build_shop_documents(
    spark: SparkSession, data: InputsLike, columns: Sequence[str] = DOCUMENT_COLUMNS
) -> DataFrame:
    """Build documents from the snapshot of all ten tables."""
    return documents.corpus(
        read_exports(spark, data), read_table(spark, data, "change_log"), columns
    )


def as_records(corpus_df: DataFrame) -> DataFrame:
    """Repartition documents for embedding and rename ``doc_id`` to the collection key, ``record_id``."""
    return repartition_documents(corpus_df).withColumnRenamed("doc_id", "record_id")


def open_store(folder: Folder) -> VectorStore:
    """Open an output folder's vector store, which is shared by all jobs that use that folder."""
    return VectorStore(folder / "store")


def open_text_collection(folder: Folder, embedder: Embedder, name: str) -> Collection:
    """Get or create a text collection for the given model in an output folder."""
    (collection,) = open_store(folder).for_texts({name: embedder})
    return collection


def corpus_name(embedder: Embedder) -> str:
    """Return the name of the snapshot-only collection. No stream writes to it by default."""
    return f"corpus_{embedder.dim}"


def sync_corpus(
    folder: Folder, data: InputsLike, embedder: Embedder, name: str | None = None
) -> Collection:
    """Sync the corpus collection with the source tables, embedding only new or changed documents.

    An explicitly named collection is returned unchanged, unless it has never been loaded.
    """
    collection = open_text_collection(folder, embedder, name or corpus_name(embedder))
    if not collection.table.exists:
        collection.load(as_records(build_shop_documents(folder.spark, data)))
    elif name is None:
        collection.refresh(
            build_shop_documents(folder.spark, data).withColumnRenamed(
                "doc_id", "record_id"
            )
        )
    return collection


def _render_table(spark: SparkSession, data: InputsLike, table: ShopTable) -> DataFrame:
    return documents.render(read_snapshot_rows(spark, data, table), table)


@job
def render_address(spark: SparkSession, data: InputsLike) -> DataFrame:
    """Render each address as a sentence with its customer, street and city."""
    return _render_table(spark, data, shop.ADDRESS)


@job
def render_articles(spark: SparkSession, data: InputsLike) -> DataFrame:
    """Render each article as a sentence with its product, colour, size, description and prices."""
    return _render_table(spark, data, shop.ARTICLES)


@job
def render_colors(spark: SparkSession, data: InputsLike) -> DataFrame:
    """Render each colour as a sentence with its name and RGB code."""
    return _render_table(spark, data, shop.COLORS)


@job
def render_customer(spark: SparkSession, data: InputsLike) -> DataFrame:
    """Render each customer as a sentence with their name, date of birth, gender, email and current address."""
    return _render_table(spark, data, shop.CUSTOMER)


@job
def render_labels(spark: SparkSession, data: InputsLike) -> DataFrame:
    """Render each label as a sentence with its name and slug."""
    return _render_table(spark, data, shop.LABELS)


@job
def render_order(spark: SparkSession, data: InputsLike) -> DataFrame:
    """Render each order as a sentence with its customer, shipping address and amounts."""
    return _render_table(spark, data, shop.ORDER)


@job
def render_order_positions(spark: SparkSession, data: InputsLike) -> DataFrame:
    """Render each order position as a sentence with its order, article, quantity and price."""
    return _render_table(spark, data, shop.ORDER_POSITIONS)


@job
def render_products(spark: SparkSession, data: InputsLike) -> DataFrame:
    """Render each product as a sentence with its name, label, category and gender."""
    return _render_table(spark, data, shop.PRODUCTS)


@job
def render_sizes(spark: SparkSession, data: InputsLike) -> DataFrame:
    """Render each size as a sentence with its gender, category and US, UK and EU ranges."""
    return _render_table(spark, data, shop.SIZES)


@job
def render_stock(spark: SparkSession, data: InputsLike) -> DataFrame:
    """Render each stock entry as a sentence with its article and count."""
    return _render_table(spark, data, shop.STOCK)


@job
def corpus_union(
    spark: SparkSession, data: InputsLike, out: str | None = None
) -> DataFrame:
    """Write all ten tables as one corpus, partitioned by entity, with a JSON payload per document."""
    corpus_df = build_shop_documents(spark, data).withColumn("payload", payload_json())
    return write_report(Folder.for_job(spark, out) / "corpus", corpus_df, ["entity"])


@job
def document_id(spark: SparkSession, data: InputsLike) -> DataFrame:
    """Map every document id to its source table and row, so that a hit can be traced to the database."""
    return build_shop_documents(spark, data, ["doc_id", "source_table", "row_id"])


@job
def document_payload(spark: SparkSession, data: InputsLike) -> DataFrame:
    """Return each document's payload and its size in bytes, to check against an external store's limit."""
    payloads_df = build_shop_documents(spark, data).select(
        "doc_id", payload_json().alias("payload")
    )
    return payloads_df.withColumn("payload_bytes", octet_length("payload"))


def _resolve_links(spark: SparkSession, data: InputsLike) -> DataFrame:
    return links.resolve_links(
        build_shop_documents(spark, data, [*documents.ROW_KEY, "links"])
    )


@job
def document_refs(spark: SparkSession, data: InputsLike) -> DataFrame:
    """List foreign keys as links between documents and flag dangling references."""
    return links.with_doc_ids(_resolve_links(spark, data)).select(
        "doc_id", "ref_column", "linked_doc_id", "resolved"
    )


@job
def reference_closure(spark: SparkSession, data: InputsLike) -> DataFrame:
    """Compute the transitive closure of foreign key links, with the minimum hop count per document pair."""
    return links.with_doc_ids(
        links.transitive_closure(_resolve_links(spark, data).filter("resolved"))
    )


def _read_document_vectors(collection: Collection) -> DataFrame:
    return vectors.unpack(collection.rows("vector", "norm")).selectExpr(
        "record_id AS doc_id", "embedding", "norm"
    )


def _resolve_embedder(dim: int, embedder: Embedder | None) -> Embedder:
    if embedder and embedder.dim != dim:
        raise ValueError(
            f"{embedder.name} makes vectors of {embedder.dim} values, not {dim}."
        )
    return embedder or hashing_embedder(dim)


@job
def embed_384(
    spark: SparkSession,
    data: InputsLike,
    out: str | None = None,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Embed the corpus in 384 dimensions and store it with the model name. Reruns are incremental."""
    return _read_document_vectors(
        sync_corpus(Folder.for_job(spark, out), data, _resolve_embedder(384, embedder))
    )


@job
def embed_768(
    spark: SparkSession,
    data: InputsLike,
    out: str | None = None,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Embed the corpus in 768 dimensions and store it with the model name. Reruns are incremental."""
    return _read_document_vectors(
        sync_corpus(Folder.for_job(spark, out), data, _resolve_embedder(768, embedder))
    )


@job
def embed_with_model(
    spark: SparkSession,
    data: InputsLike,
    out: str | None = None,
    embedder: Embedder | None = None,
    collection: str | None = None,
    batch_bytes: int = 2**30,
) -> DataFrame:
    """Embed the corpus with a slow, pretrained model, committing each batch so that a run can resume.

    Documents that are missing or stale in the collection are staged to files, then streamed through the
    model in micro-batches of about ``batch_bytes``. A rerun after an interruption or a source change
    processes only the pending documents. If ``embedder`` is not given, the model configured in the session
    is used, falling back to the offline model.
    """
    embedder = embedder or get_configured_embedder(spark)
    target = open_text_collection(
        Folder.for_job(spark, out), embedder, collection or corpus_name(embedder)
    )
    pending_df = target.corrections(
        build_shop_documents(spark, data).withColumnRenamed("doc_id", "record_id")
    )

    def embed_batch(batch_df: DataFrame, _: Step) -> None:
        target.put(repartition_documents(batch_df, "record_id"))
        target.tidy()

    staging_dir = Folder.scratch(spark, "embedding")
    try:
        # A micro-batch reads whole files, so no file should be much larger than the batch size.
        sorted_df = pending_df.hint("rebalance").sortWithinPartitions("record_id")
        sorted_df.write.save(
            (staging_dir / "pending").path,
            "parquet",
            maxRecordsPerFile=1 + batch_bytes // _DOCUMENT_BYTES,
        )
        stream_df = stream_files(
            spark,
            [(staging_dir / "pending").path],
            pending_df.schema,
            maxBytesPerTrigger=str(batch_bytes),
        )
        consume(stream_df, staging_dir / "checkpoint", embed_batch)
    finally:
        staging_dir.discard()
    return _read_document_vectors(target)


@job
def embed_questions(
    spark: SparkSession,
    data: InputsLike,
    out: str | None = None,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Embed the questions with each target collection's model.

    If ``embedder`` is not given, the 384- and 768-dimensional offline models are used. A model that differs
    from the one used to populate an existing collection is rejected.
    """
    embedders = (
        [embedder] if embedder else [hashing_embedder(384), hashing_embedder(768)]
    )
    collections = open_store(Folder.for_job(spark, out)).for_texts(
        {corpus_name(model): model for model in embedders}
    )
    questions_df = read_table(spark, data, "shop_questions").select(
        "question_id", "question"
    )
    embedded_dfs = [
        collection.embed_questions(questions_df).withColumn(
            "dim", lit(collection.settings.dim)
        )
        for collection in collections
    ]
    return vectors.unpack(reduce(DataFrame.union, embedded_dfs)).select(
        "question_id", "dim", "embedding", "norm"
    )
