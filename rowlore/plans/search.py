"""Exact and approximate nearest-neighbour search.

The exact search jobs accept ``collection``, the name of a collection stored in ``out``, and then read only its vectors.
By default, text queries search the shop tables and vector queries search the records replayed from the request log.
"""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit

from rowlore.functions.text import payload_json
from rowlore.functions.vectors import pack
from rowlore.models.base import Embedder
from rowlore.models.offline import hashing_embedder
from rowlore.operators import calls
from rowlore.operators.calls import RECORD_KEY, SHOP_COLLECTIONS
from rowlore.operators.collection import PAYLOAD, Collection
from rowlore.operators.embedding import repartition_documents, embed
from rowlore.operators.index import VectorIndex, ProbeConfig
from rowlore.operators.nearest import nearest
from rowlore.plans.corpus import build_shop_documents
from rowlore.plans.registry import job
from rowlore.plans.store import open_collection, replay_request_log
from rowlore.session import run_concurrently
from rowlore.sources.files import Folder, materialized, scratch_scope
from rowlore.sources.inputs import InputsLike, read_table, stream_table
from rowlore.sources.literals import create_literal_df
from rowlore.sources.output import OutputTable
from rowlore.sources.reports import write_report
from rowlore.streaming import loaders
from rowlore.streaming.runner import consume

DEFAULT_K = 200
WIDE_K = 800
DEFAULT_RECALL = ProbeConfig().recall

# Question and k values for the standard search benchmark.
BENCHMARK_QUESTION = "What is the email of customer John Doe?"
BENCHMARK_DEPTHS = (1, 10, 100, 1000, 5000, 10000, 20000, 30000, 35000, 40000, 45000)

# The streaming index trains its centroids on calls made before this timestamp.
TRAINING_CUTOFF = datetime(2025, 3, 16, tzinfo=UTC)


def create_question_df(spark: SparkSession, question: str) -> DataFrame:
    return create_literal_df(
        spark, [(0, question)], "question_id bigint, question string"
    )


def search_documents(
    questions_df: DataFrame,
    documents_df: DataFrame,
    k: int,
    embedder: Embedder,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the ``k`` documents nearest to each question's text, with the given ``columns`` (default: all).

    Embeddings are computed and scored on the fly, and never persisted.
    """
    queries_df = embed(
        questions_df.select("question_id", "question"), embedder, "question"
    )
    records_df = embed(repartition_documents(documents_df), embedder)
    if columns is not None:
        records_df = records_df.select("doc_id", *columns, "vector")
    return nearest(queries_df, records_df, k, record_key="doc_id")


def filter_valid_queries(
    queries_df: DataFrame,
    rejects_dir: Folder | None = None,
    metric: str = "cosine",
    dims: Mapping[str, int] = SHOP_COLLECTIONS,
) -> DataFrame:
    """Return queries with a valid vector for their collection. Write rejects and reasons to ``rejects_dir``, if set."""
    validated_df = calls.validate_queries(queries_df, dims, metric)
    if rejects_dir:
        write_report(
            rejects_dir,
            validated_df.filter(isnotnull("reason")).drop("embedding").distinct(),
        )
    return validated_df.filter(isnull("reason")).drop("reason")


class VectorSearch:
    """Exact search with precomputed question vectors, over a stored collection or the replayed request log.

    If ``collection`` is given, all questions search it. Otherwise each searches its own ``collection_name``.
    """

    def __init__(
        self,
        spark: SparkSession,
        data: InputsLike,
        out: str | None = None,
        collection: str | None = None,
    ):
        self._data = data
        self._asked = read_table(spark, data, "shop_questions")
        self._stored = open_collection(spark, out, collection) if collection else None

    def questions(
        self, rejects_dir: Folder | None = None, metric: str = "cosine"
    ) -> DataFrame:
        if self._stored is None:
            return filter_valid_queries(self._asked, rejects_dir, metric)
        name, dim, *_ = self._stored.settings
        return filter_valid_queries(
            self._asked.withColumn("collection_name", lit(name)),
            rejects_dir,
            metric,
            {name: dim},
        )

    def hits(
        self,
        questions_df: DataFrame,
        k: int,
        columns: Sequence[str] = (),
        metric: str = "cosine",
    ) -> DataFrame:
        if self._stored is None:
            records_df = replay_request_log(
                questions_df.sparkSession, self._data, *columns, "embedding"
            )
            return nearest(
                questions_df, records_df, k, metric=metric, within=["collection_name"]
            )
        return nearest(
            questions_df, self._stored.rows(*columns, "vector"), k, metric=metric
        )


def _search_text(
    questions_df: DataFrame,
    data: InputsLike,
    out: str | None,
    collection: str | None,
    k: int,
    embedder: Embedder,
    columns: Sequence[str] = PAYLOAD,
) -> DataFrame:
    spark = questions_df.sparkSession
    if not collection:
        return search_documents(
            questions_df, build_shop_documents(spark, data), k, embedder, columns
        )
    stored_collection = open_collection(spark, out, collection).with_embedder(embedder)
    return stored_collection.search_text(questions_df, k, columns).withColumnRenamed(
        "record_id", "doc_id"
    )


@job
def text_search(
    spark: SparkSession,
    data: InputsLike,
    out: str | None = None,
    k: int = DEFAULT_K,
    embedder: Embedder | None = None,
    collection: str | None = None,
) -> DataFrame:
    """Find the exact ``k`` nearest sentences to each question's text across all ten tables."""
    questions_df = read_table(spark, data, "shop_questions")
    return _search_text(
        questions_df, data, out, collection, k, embedder or hashing_embedder(768)
    )


@job
def knn_join(
    spark: SparkSession,
    data: InputsLike,
    out: str | None = None,
    k: int = DEFAULT_K,
    collection: str | None = None,
) -> DataFrame:
    """Find the exact ``k`` nearest records to each question's vector by cosine similarity, within its collection.

    Questions with invalid vectors are written to a table with the rejection reason.
    """
    search = VectorSearch(spark, data, out, collection)
    return search.hits(
        search.questions(Folder.for_job(spark, out) / "unusable_questions"), k
    )


@job
def knn_l2(
    spark: SparkSession,
    data: InputsLike,
    out: str | None = None,
    k: int = DEFAULT_K,
    collection: str | None = None,
) -> DataFrame:
    """Find the exact ``k`` nearest records to each question's vector by squared Euclidean distance."""
    search = VectorSearch(spark, data, out, collection)
    return search.hits(search.questions(metric="l2"), k, metric="l2").withColumnRenamed(
        "score", "distance"
    )


@job
def knn_cosine(
    spark: SparkSession,
    data: InputsLike,
    out: str | None = None,
    k: int = WIDE_K,
    question_id: int | None = None,
    collection: str | None = None,
) -> DataFrame:
    """Find the ``k`` records nearest to one question's vector, with their payloads.

    ``question_id`` defaults to the first question with a valid vector.
    """
    search = VectorSearch(spark, data, out, collection)
    questions_df = search.questions()
    if question_id is not None:
        questions_df = questions_df.filter(col("question_id") == question_id)
    return search.hits(questions_df.orderBy("question_id").limit(1), k, PAYLOAD).drop(
        "question_id"
    )


@job
def hit_payloads(
    spark: SparkSession,
    data: InputsLike,
    out: str | None = None,
    k: int = DEFAULT_K,
    collection: str | None = None,
) -> DataFrame:
    """Return only the rank and payload of each question's hits, for use as prompt context."""
    search = VectorSearch(spark, data, out, collection)
    hits_df = search.hits(search.questions(), k, PAYLOAD)
    return hits_df.select("question_id", "hit_rank", payload_json().alias("payload"))


@job
def knn_sweep(
    spark: SparkSession,
    data: InputsLike,
    out: str | None = None,
    question: str = BENCHMARK_QUESTION,
    counts: Sequence[int] = BENCHMARK_DEPTHS,
    embedder: Embedder | None = None,
    collection: str | None = None,
) -> DataFrame:
    """Report the number of hits and the lowest-ranked hit for one question at each neighbour count.

    The corpus is ranked once, using the largest count. One row per count is appended to a CSV log.
    """
    counts, embedder = sorted(set(counts)), embedder or hashing_embedder(384)
    hits_df = _search_text(
        create_question_df(spark, question),
        data,
        out,
        collection,
        counts[-1],
        embedder,
        columns=(),
    )
    aggregates_sql = ", ".join(
        f"struct({count} AS neighbors, max(struct(hit_rank, doc_id, score)) FILTER (WHERE hit_rank <= {count}) AS last)"
        for count in map(int, counts)
    )
    report_df = hits_df.selectExpr(f"inline(array({aggregates_sql}))").selectExpr(
        "neighbors",
        "coalesce(last.hit_rank, 0) AS hits",
        "last.doc_id AS last_doc_id",
        "last.score AS lowest_score",
    )
    return (
        OutputTable(Folder.for_job(spark, out) / "sweep_log", file_format="csv")
        .append(report_df)
        .read_last_write()
    )


def _refresh_index(
    folder: Folder, data: InputsLike, keep_centres: bool = True
) -> VectorIndex:
    """Sync the folder's index with the records replayed from the request log, and return it."""
    index = VectorIndex(folder / "index")
    index.mirror(replay_request_log(folder.spark, data, "embedding"), keep_centres)
    return index


def prepare_index_search(
    collection: Collection, questions_df: DataFrame
) -> tuple[VectorIndex, DataFrame]:
    """Refresh a text collection's index and return it with the embedded questions that have nonzero vectors."""
    index = VectorIndex(collection.index_folder)
    index.follow(collection)
    queries_df = materialized(
        collection.embed_questions(questions_df.select("question_id", "question"))
    )
    return index, queries_df.filter("norm > 0").withColumn(
        "collection_name", lit(collection.settings.name)
    )


@job
def ann_index(
    spark: SparkSession, data: InputsLike, out: str | None = None
) -> DataFrame:
    """Train and write the ANN index, and return each record's cell and cosine similarity to its centroid.

    The centroids are retrained if the records have changed since the previous run.
    """
    index = _refresh_index(Folder.for_job(spark, out), data, keep_centres=False)
    return index.centres.similarity(index.members("vector")).select(
        *RECORD_KEY, "cell", "similarity"
    )


@job
def ann_calibrate(
    spark: SparkSession,
    data: InputsLike,
    out: str | None = None,
    k: int = DEFAULT_K,
    collection: str | None = None,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Calibrate the probe count per recall target on all questions, and save it with the index for later searches.

    This costs one exact search. It uses the index of the stored text ``collection``, or by default the request log's.
    """
    questions_df = read_table(spark, data, "shop_questions")
    if not collection:
        return _refresh_index(Folder.for_job(spark, out), data).calibrate(
            filter_valid_queries(questions_df), k
        )
    stored_collection = open_collection(spark, out, collection).with_embedder(
        embedder or hashing_embedder(768)
    )
    index, queries_df = prepare_index_search(stored_collection, questions_df)
    return index.calibrate(queries_df, k)


@job
def ann_search(
    spark: SparkSession,
    data: InputsLike,
    out: str | None = None,
    k: int = DEFAULT_K,
    recall: float = DEFAULT_RECALL,
    probes: int | None = None,
) -> DataFrame:
    """Find the approximate ``k`` nearest records for each question using the index.

    The index is first synced with the request log. ``probes`` is the number of cells to search. It defaults to the
    count ``ann_calibrate`` found for ``recall``, falling back to a quarter of the cells with ten candidates per hit.
    """
    folder = Folder.for_job(spark, out)
    questions_df = read_table(spark, data, "shop_questions")
    index, valid_questions_df = run_concurrently(
        spark,
        lambda: _refresh_index(folder, data),
        lambda: materialized(
            pack(filter_valid_queries(questions_df, folder / "unusable_questions"))
        ),
    )
    return index.search(valid_questions_df, k, probes or ProbeConfig(recall))


@job
def ann_search_bulk(
    spark: SparkSession,
    data: InputsLike,
    out: str | None = None,
    recall: float = DEFAULT_RECALL,
    probes: int | None = None,
) -> DataFrame:
    """Run all logged search requests against the index, each with its own k, and write their hits.

    Index refresh and probe count selection work as in ``ann_search``.
    """
    folder = Folder.for_job(spark, out)
    k = col("top_k")
    requests_df = read_table(spark, data, "store_calls").filter("call_type = 'query'")
    requests_df = requests_df.select("call_id", "collection_name", "top_k", "embedding")
    with scratch_scope():
        index, valid_requests_df = run_concurrently(
            spark,
            lambda: _refresh_index(folder, data),
            lambda: materialized(
                pack(
                    filter_valid_queries(
                        requests_df, folder / "unusable_requests"
                    ).dropDuplicates(["call_id"])
                )
            ),
        )
        return write_report(
            folder / "hits",
            index.search(
                valid_requests_df, k, probes or ProbeConfig(recall), ["call_id"]
            ),
        )


@job
def ann_recall(
    spark: SparkSession,
    data: InputsLike,
    out: str | None = None,
    widths: Sequence[int] = (1, 4, 8, 0),
    k: int = 10,
) -> DataFrame:
    """Measure recall against the fraction of records scanned for each probe count in ``widths``; 0 means all cells."""
    index = _refresh_index(Folder.for_job(spark, out), data, keep_centres=False)
    return index.recall_curve(
        filter_valid_queries(read_table(spark, data, "shop_questions")), widths, k
    )


@job
def stream_ann_index(
    spark: SparkSession,
    data: InputsLike,
    out: str | None = None,
    learn_before: datetime = TRAINING_CUTOFF,
    every: str | None = None,
) -> DataFrame:
    """Update the index incrementally from a stream of write calls, training the centroids only once."""
    folder = Folder.for_job(spark, out) / "streamed_index"
    index = VectorIndex(folder)
    if not index.is_learned:
        training_calls_df = read_table(spark, data, "store_calls").filter(
            col("called_at") < learn_before
        )
        index.learn(
            calls.replay_writes(training_calls_df, SHOP_COLLECTIONS, "embedding"),
            keep_records=False,
        )
    writes_df = calls.get_valid_writes(
        stream_table(spark, data, "store_calls"), SHOP_COLLECTIONS
    ).drop(*PAYLOAD)
    consume(
        writes_df, folder / "checkpoint", partial(loaders.apply_writes, index), every
    )
    return index.members("position").selectExpr(
        *RECORD_KEY, "position AS call_id", "cell"
    )
