"""Jobs for retrieval-augmented generation (RAG) and retrieval evaluation."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, isnotnull, lit

from rowlore import shop
from rowlore.functions.text import render_template
from rowlore.models.base import Embedder, LanguageModel
from rowlore.models.configured import get_configured_language_model
from rowlore.models.offline import extractive_model, hashing_embedder
from rowlore.operators import answers, documents, evaluation, links
from rowlore.operators.answers import PROMPT_TEMPLATE
from rowlore.operators.collection import PAYLOAD, Collection
from rowlore.operators.documents import DOCUMENT_COLUMNS
from rowlore.operators.index import ProbeConfig
from rowlore.operators.nearest import nearest
from rowlore.operators.ranking import first_per_key
from rowlore.operators.skew import lookup_join
from rowlore.plans.capture import capture_to_topics
from rowlore.plans.corpus import build_shop_documents, read_snapshot_rows, sync_corpus
from rowlore.plans.loads import feed_folder, topic_collection, topic_load
from rowlore.plans.registry import job
from rowlore.plans.search import (
    DEFAULT_K,
    DEFAULT_RECALL,
    WIDE_K,
    VectorSearch,
    prepare_index_search,
    search_documents,
    filter_valid_queries,
)
from rowlore.plans.store import union_collections, open_populated_collections
from rowlore.sources.files import Folder, materialized
from rowlore.sources.inputs import InputsLike, read_table, stream_files, stream_table
from rowlore.sources.literals import create_literal_df
from rowlore.sources.output import OutputTable, Step
from rowlore.streaming import loaders
from rowlore.streaming.runner import consume

# The shop assistant's sampling parameters and its template for follow-up questions about an address.
SAMPLING_PARAMS = {"temperature": 0.8, "top_k": 200}
ADDRESS_QUESTION = "Give the details of address with id {address_id}."

_FULL_ANSWER_COLUMNS = [
    "question_id",
    "hits",
    "top_id AS top_doc_id",
    "top_score",
    "prompt",
    "answer",
]
_BRIEF_ANSWER_COLUMNS = [
    "question_id",
    "hits",
    "top_id AS top_doc_id",
    "top_score",
    "answer",
]


def build_prompts(
    questions: DataFrame,
    collection: Collection,
    k: int,
    template: str = PROMPT_TEMPLATE,
) -> DataFrame:
    """Search a collection for each question's text and build its prompt."""
    return answers.with_prompts(
        answers.with_contexts(questions, collection.search_text(questions, k)), template
    )


def _read_questions(spark: SparkSession, data: InputsLike) -> DataFrame:
    return read_table(spark, data, "shop_questions")


def _build_replayed_contexts(
    spark: SparkSession, data: InputsLike, k: int = DEFAULT_K
) -> DataFrame:
    search = VectorSearch(spark, data)
    return answers.with_contexts(
        _read_questions(spark, data), search.hits(search.questions(), k, PAYLOAD)
    )


@job
def rag_answer(
    spark: SparkSession,
    data: InputsLike,
    out: str | None = None,
    questions: str | None = None,
    collection: str | None = None,
    k: int = DEFAULT_K,
    embedder: Embedder | None = None,
    model: LanguageModel | None = None,
    template: str = PROMPT_TEMPLATE,
) -> DataFrame:
    """Answer questions from the shop's rows: render, embed, store, retrieve the top ``k``, prompt, generate.

    ``questions`` is the path of a Parquet table of ``question_id, question``, by default the one in the data
    folder. The stored documents are synced first. A named ``collection`` that is already populated, such as one
    maintained by a stream, is searched as is.
    """
    folder = Folder.for_job(spark, out)
    corpus = sync_corpus(folder, data, embedder or hashing_embedder(768), collection)
    prompts = build_prompts(
        spark.read.parquet(questions) if questions else _read_questions(spark, data),
        corpus,
        k,
        template,
    )
    results = answers.write_answers(
        folder / "answers", prompts, model or extractive_model()
    )
    return results.selectExpr(*_FULL_ANSWER_COLUMNS)


@job
def indexed_answer(
    spark: SparkSession,
    data: InputsLike,
    out: str | None = None,
    collection: str | None = None,
    k: int = DEFAULT_K,
    recall: float = DEFAULT_RECALL,
    probes: int | None = None,
    embedder: Embedder | None = None,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Answer like ``rag_answer``, but use an ANN index to search only each question's nearest cells.

    The first run trains the index; later runs update it incrementally. ``probes`` is the number of cells
    to search. It defaults to the value that ``ann_calibrate`` found for ``recall``, or else to half of the
    cells, because a question's words often match a sentence far from its nearest centroids.
    """
    folder = Folder.for_job(spark, out)
    questions = _read_questions(spark, data)
    corpus = sync_corpus(folder, data, embedder or hashing_embedder(768), collection)
    index, queries = prepare_index_search(corpus, questions)
    hits = index.search(
        queries, k, probes or ProbeConfig(recall, share=0.5), columns=PAYLOAD
    )
    prompts = answers.with_prompts(answers.with_contexts(questions, hits))
    results = answers.write_answers(
        folder / "indexed_answers", prompts, model or extractive_model()
    )
    return results.selectExpr(*_FULL_ANSWER_COLUMNS)


@job
def rag_answer_stored(
    spark: SparkSession,
    data: InputsLike,
    out: str | None = None,
    k: int = WIDE_K,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Answer questions from the store's collections, using precomputed query vectors and a large context."""
    folder = Folder.for_job(spark, out)
    questions = _read_questions(spark, data)
    records = union_collections(
        open_populated_collections(folder, data),
        lambda collection: collection.rows(*PAYLOAD, "vector"),
    )
    hits = nearest(
        filter_valid_queries(questions, folder / "unusable_questions"),
        records,
        k,
        within=["collection_name"],
    )
    prompts = answers.with_prompts(answers.with_contexts(questions, hits))
    results = answers.write_answers(
        folder / "stored_answers", prompts, model or extractive_model()
    )
    return results.selectExpr(
        "question_id",
        "hits",
        "top_id AS top_record_id",
        "top_score",
        "prompt",
        "answer",
    )


@job
def capture_to_answer(
    spark: SparkSession,
    data: InputsLike,
    out: str | None = None,
    k: int = DEFAULT_K,
    embedder: Embedder | None = None,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Run the full pipeline: capture database changes to topics, stream them into a collection, and answer.

    Every stage checkpoints its progress, so an interrupted run resumes where it stopped, and a later
    run processes only new changes.
    """
    folder = Folder.for_job(spark, out)
    embedder = embedder or hashing_embedder(768)
    topics = capture_to_topics(folder, data)
    collection = topic_collection(folder, embedder, f"captured_{embedder.dim}")
    state_folder = feed_folder(collection, "capture")
    table = topics.table
    progress_table = OutputTable(state_folder / "consumed")
    schema = table.read_writes(table.writes).schema
    messages = stream_files(
        spark, table.paths(table.writes), schema, basePath=table.folder.path
    )
    # Compaction rewrites old messages into new files. File statistics let the scan skip them.
    new_messages = messages.filter(
        col("publication") > progress_table.last_step("topics")
    )
    topic_load(state_folder, data).run(
        new_messages, partial(loaders.upsert_messages, collection)
    )
    progress_table.commit({}, step=Step("topics", topics.publication))
    prompts = build_prompts(_read_questions(spark, data), collection, k)
    return answers.write_answers(
        folder / "answers", prompts, model or extractive_model()
    ).selectExpr(*_BRIEF_ANSWER_COLUMNS)


@job
def stream_questions(
    spark: SparkSession,
    data: InputsLike,
    out: str | None = None,
    collection: str | None = None,
    k: int = DEFAULT_K,
    embedder: Embedder | None = None,
    model: LanguageModel | None = None,
    every: str | None = None,
) -> DataFrame:
    """Answer a stream of questions, each exactly once, from a collection that is written only once."""
    folder, model = Folder.for_job(spark, out), model or extractive_model()
    corpus = sync_corpus(folder, data, embedder or hashing_embedder(384), collection)
    state_folder = folder / "streamed_questions"
    answers_table = OutputTable(state_folder / "answers")

    def answer_batch(batch: DataFrame, step: Step) -> None:
        if not answers_table.has_done(step):
            answers_table.append(
                answers.generate(build_prompts(batch, corpus, k), model), step
            ).tidy()

    question_stream = stream_table(spark, data, "shop_questions").select(
        "question_id", "question"
    )
    consume(question_stream, state_folder / "checkpoint", answer_batch, every)
    return answers_table.read().selectExpr(*_BRIEF_ANSWER_COLUMNS)


@job
def context_assemble(
    spark: SparkSession, data: InputsLike, k: int = DEFAULT_K
) -> DataFrame:
    """Aggregate the payloads of each question's hits, in rank order, into one JSON context."""
    return _build_replayed_contexts(spark, data, k).select(
        "question_id", "hits", "context"
    )


@job
def prompt_format(
    spark: SparkSession,
    data: InputsLike,
    k: int = DEFAULT_K,
    template: str = PROMPT_TEMPLATE,
) -> DataFrame:
    """Build each question's prompt from a template with ``{context}`` and ``{question}``."""
    return answers.with_prompts(
        _build_replayed_contexts(spark, data, k), template
    ).select("question_id", "prompt")


@job
def generate_answers(
    spark: SparkSession,
    data: InputsLike,
    out: str | None = None,
    model: LanguageModel | None = None,
    batches: int = 1,
) -> DataFrame:
    """Send the prompts to a language model and record failures as rows.

    A rerun sends only unanswered prompts. With multiple ``batches``, completed ones persist if the job is interrupted.
    """
    output_folder = Folder.for_job(spark, out) / "generated_answers"
    prompts = prompt_format(spark, data)
    results = answers.write_answers(
        output_folder, prompts, model or extractive_model(), batches
    )
    return results.select("question_id", "answer", "error")


@job
def generate_with_model(
    spark: SparkSession,
    data: InputsLike,
    out: str | None = None,
    model: LanguageModel | None = None,
    batches: int = 1,
) -> DataFrame:
    """Answer every question in free text, sampling at temperature 0.8 unless the model overrides it.

    Uses ``model``, falling back to the session's configured model, then the offline one. The result includes its name.
    """
    model = model or get_configured_language_model(spark)
    output_folder = Folder.for_job(spark, out) / "sampled_answers"
    prompts = answers.with_prompts(_build_replayed_contexts(spark, data))
    results = answers.write_answers(
        output_folder,
        prompts,
        replace(model, sampling={**SAMPLING_PARAMS, **model.sampling}),
        batches,
    )
    return results.select("question_id", "question", "model", "answer", "error")


@job
def follow_reference(
    spark: SparkSession,
    data: InputsLike,
    k: int = DEFAULT_K,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Enrich each question's hits with the documents referenced by their foreign keys.

    A customer's sentence contains only their address ID. This fetches the address document itself.
    """
    corpus = build_shop_documents(spark, data, [*DOCUMENT_COLUMNS, "links"])
    hits = search_documents(
        _read_questions(spark, data), corpus, k, embedder or hashing_embedder(768)
    )
    linked_hits = links.follow(
        hits.select("question_id", "hit_rank", "doc_id", "links"), corpus
    )
    return linked_hits.select(
        "question_id",
        "hit_rank",
        "ref_column",
        "doc_id",
        "linked_doc_id",
        "linked_sentence",
    )


@job
def linked_answer(
    spark: SparkSession,
    data: InputsLike,
    out: str | None = None,
    k: int = 20,
    embedder: Embedder | None = None,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Answer from a context in which every hit is followed by the documents that it links to.

    An address's sentence contains no name, so searching for a person never retrieves it. Including it with
    its customer lets one model call answer where they live. ``documents`` counts the documents in the context.
    """
    questions = _read_questions(spark, data)
    corpus = build_shop_documents(spark, data, [*DOCUMENT_COLUMNS, "links"])
    hits = search_documents(questions, corpus, k, embedder or hashing_embedder(768))
    prompts = answers.with_prompts(
        answers.with_contexts(
            questions, links.interleave_linked_documents(hits, corpus), "doc_id"
        )
    )
    results = answers.write_answers(
        Folder.for_job(spark, out) / "linked_answers",
        prompts,
        model or extractive_model(),
    )
    return results.selectExpr("question_id", "hits AS documents", "prompt", "answer")


@job
def chained_question(
    spark: SparkSession,
    data: InputsLike,
    out: str | None = None,
    k: int = DEFAULT_K,
    embedder: Embedder | None = None,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Answer where a customer lives with two-hop retrieval: find the customer, then search for their address ID.

    ``address_rank`` is the rank of the requested address in the second search.
    """
    folder = Folder.for_job(spark, out)
    corpus = sync_corpus(folder, data, embedder or hashing_embedder(768))
    follow_ups = materialized(
        _build_address_questions(
            corpus.search_text(_read_questions(spark, data), k, ["entity"]), data
        )
    )

    hits = materialized(corpus.search_text(follow_ups, k))
    prompts = answers.with_prompts(answers.with_contexts(follow_ups, hits))
    results = answers.write_answers(
        folder / "chained_answers", prompts, model or extractive_model()
    )
    ranks = hits.selectExpr("question_id", "record_id", "hit_rank AS address_rank")
    return (
        follow_ups.withColumn("record_id", documents.doc_id(shop.ADDRESS, "address_id"))
        .join(ranks, ["question_id", "record_id"], "left")
        .join(
            results.selectExpr("question_id", "top_id AS answer_doc_id", "answer"),
            "question_id",
        )
        .select(
            "question_id",
            "customer_doc_id",
            "address_id",
            "answer_doc_id",
            "answer",
            "address_rank",
        )
    )


def _build_address_questions(hits: DataFrame, data: InputsLike) -> DataFrame:
    """Build a follow-up question about the current address of each question's top customer hit, if any."""
    customer_hits = first_per_key(
        hits.filter(col("entity") == shop.CUSTOMER.entity), ["question_id"], "hit_rank"
    )
    addresses = read_snapshot_rows(hits.sparkSession, data, shop.CUSTOMER).select(
        documents.doc_id(shop.CUSTOMER).alias("customer_doc_id"),
        col("currentaddressid").alias("address_id"),
    )
    top_customers = customer_hits.selectExpr(
        "question_id", "record_id AS customer_doc_id"
    )
    matched = lookup_join(
        top_customers, addresses, ["customer_doc_id"], spread_by=["question_id"]
    ).filter(isnotnull("address_id"))
    return matched.withColumn("question", render_template(ADDRESS_QUESTION))


@job
def retrieval_eval(
    spark: SparkSession,
    data: InputsLike,
    dims: Sequence[int] = (384, 768),
    depths: Sequence[int] = (1, 10, 200),
) -> DataFrame:
    """Compute hit rate and mean reciprocal rank per embedding dimension and depth, for questions naming a customer."""
    corpus = build_shop_documents(spark, data, ["doc_id", "sentence"])
    names = evaluation.customer_names(read_snapshot_rows(spark, data, shop.CUSTOMER))
    mentions = materialized(
        evaluation.extract_mentioned_names(_read_questions(spark, data), names)
    )
    questions = _read_questions(spark, data).join(mentions, "question_id", "left_semi")

    def retrieve_hits(dim: int) -> DataFrame:
        hits = search_documents(questions, corpus, max(depths), hashing_embedder(dim))
        return hits.select(lit(dim).alias("dim"), "question_id", "hit_rank", "doc_id")

    ranks = evaluation.get_first_relevant_ranks(
        reduce(DataFrame.union, map(retrieve_hits, dims)), mentions, names, ["dim"]
    )
    eval_cases = questions.select("question_id", explode(lit(list(dims))).alias("dim"))
    metrics = evaluation.compute_ranking_metrics(
        eval_cases.join(ranks, ["dim", "question_id"], "left"), ["dim"], depths
    )
    param_grid = create_literal_df(
        spark, [(dim, k) for dim in dims for k in depths], "dim int, k int"
    )
    return param_grid.join(metrics, ["dim", "k"], "left").fillna({"questions": 0})
