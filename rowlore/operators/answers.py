"""Generate answers from search hits: assemble the context, render the prompt and call the language model."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    collect_list,
    concat,
    count,
    isnotnull,
    isnull,
    lit,
    min_by,
    sha2,
    sort_array,
    struct,
    when,
)

from rowlore.functions.text import render_template, payload_json, extract_placeholders
from rowlore.models.base import LanguageModel
from rowlore.operators.embedding import repartition_documents
from rowlore.operators.ranking import split_by_position
from rowlore.operators.versions import VERSION_COLUMNS, KeyedTable
from rowlore.session import ship_package
from rowlore.sources.files import Folder, materialized

# Preserves the original wording of the shop assistant's prompt.
PROMPT_TEMPLATE = (
    "You are an assistant who answers simple questions. Use the following context to answer the question concisely.\n"
    "\n"
    "Context: {context}\n"
    "Question: {question}\n"
    "Answer: "
)

_REPLY_FIELDS = ("answer", "error", "error_detail")


def with_contexts(
    questions: DataFrame, hits: DataFrame, record_key: str = "record_id"
) -> DataFrame:
    """Return every question with its ``hits, top_id, top_score`` and ``context``.

    The context is a JSON array of the hits' payloads in rank order and is never truncated. A question
    has at most ``k`` hits, which bounds the size of the collected list.
    """
    payloads = sort_array(
        collect_list(struct("hit_rank", payload_json().alias("payload")))
    )["payload"]
    agg_df = hits.groupBy("question_id").agg(
        count("*").cast("int").alias("hits"),
        min_by(record_key, "hit_rank").alias("top_id"),
        min_by("score", "hit_rank").alias("top_score"),
        concat(lit("["), array_join(payloads, ","), lit("]")).alias("context"),
    )
    # Contexts are far larger than Spark estimates, so they must not be broadcast.
    contexts = questions.select("question_id", "question").join(
        agg_df.hint("merge"), "question_id", "left"
    )
    return contexts.fillna({"hits": 0, "context": "[]"})


def with_prompts(contexts: DataFrame, template: str = PROMPT_TEMPLATE) -> DataFrame:
    """Replace ``context`` with the rendered ``prompt``, which is null for a null question."""
    if unknown := set(extract_placeholders(template)) - {"context", "question"}:
        raise ValueError(
            f"A prompt template can only hold {{context}} and {{question}}, not {sorted(unknown)}."
        )
    return contexts.withColumn(
        "prompt", when(isnotnull("question"), render_template(template))
    ).drop("context")


def generate(prompts: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the model's ``answer`` to each prompt, or ``error`` and ``error_detail`` on failure.

    The error is ``no_prompt`` for a null prompt, which isn't sent, and ``model_failed`` once retries
    are exhausted. A failure to load the model fails the job instead.
    """
    ship_package(prompts.sparkSession)
    reply_schema = ", ".join(f"{name} string" for name in _REPLY_FIELDS)
    # Sampling makes replies nondeterministic, so Spark must not evaluate the UDF twice.
    reply_udf = arrow_udf(
        lambda texts: _generate_replies(model, texts), reply_schema
    ).asNondeterministic()
    return (
        prompts.withColumn("_reply", reply_udf("prompt"))
        .select("*", "_reply.*")
        .drop("_reply")
    )


def _generate_replies(model: LanguageModel, prompts: pa.Array) -> pa.Array:
    call_model = model.ready()

    def generate_reply(prompt: str | None) -> dict[str, str]:
        if prompt is None:
            return {"error": "no_prompt"}
        try:
            return {"answer": call_model(prompt)}
        except Exception as exc:
            return {"error": "model_failed", "error_detail": repr(exc)}

    with ThreadPoolExecutor(model.concurrency) as pool:
        replies = list(pool.map(generate_reply, prompts.to_pylist()))
    return pa.array(replies, pa.struct({name: pa.string() for name in _REPLY_FIELDS}))


def write_answers(
    folder: Folder, prompts: DataFrame, model: LanguageModel, batches: int = 1
) -> DataFrame:
    """Generate answers, upsert them into a table and return its rows for the given questions.

    Prompts that this model has already answered for the same question are skipped; failed or changed prompts are
    resent. Each of the ``batches`` is committed separately, so an interruption loses at most one batch.
    """
    answers = KeyedTable(folder, ["question_id"])
    prompts = prompts.withColumns(
        {"model": lit(model.name), "prompt_digest": sha2("prompt", 256)}
    )
    if not answers.table.exists and batches == 1:
        answers.load(generate(prompts, model))
        return answers.rows().drop(*VERSION_COLUMNS)
    unanswered_df = prompts = materialized(prompts)
    if answers.table.exists:
        answered_df = answers.rows("model", "prompt_digest", "error").filter(
            isnull("error")
        )
        unanswered_df = prompts.join(
            answered_df, ["question_id", "model", "prompt_digest"], "left_anti"
        )
    for batch in split_by_position(unanswered_df, "question_id", batches):
        answers.put(generate(repartition_documents(batch, "question_id"), model))
    return (
        answers.rows()
        .drop(*VERSION_COLUMNS)
        .join(prompts.select("question_id"), "question_id", "left_semi")
    )
