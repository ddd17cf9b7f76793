"""Tests for searching, counting and exporting collections stored by an earlier job."""

import json
import re

import pytest

from rowlore import settings
from rowlore.models.offline import hashing_embedder
from rowlore.plans import corpus, search, store
from rowlore.sources.inputs import read_table
from tests.spies import Notebook, make_spy_embedder
from tests.support import assert_same_rows, get_executed_plan, collect_sorted_tuples


def write_questions_only_folder(
    spark, source_dir: str, data, condition: str = "true"
) -> str:
    """Write matching questions to a data folder with no topics, calls or shop tables, and return its path."""
    questions_df = read_table(spark, source_dir, "shop_questions").filter(condition)
    return data.add("shop_questions", questions_df.toArrow().to_pylist()).path


def test_text_search_on_stored_corpus_embeds_only_questions(
    spark, odd_shop, data, out, tmp_path, configure
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    embed_recorder = Notebook(tmp_path)
    questions_dir = write_questions_only_folder(spark, odd_shop, data)
    options = {
        "embedder": make_spy_embedder(embed_recorder, 384),
        "collection": "corpus_384",
    }
    corpus.embed_384(spark, odd_shop, out, options["embedder"])
    embed_recorder.take()
    hits_df = search.text_search(spark, questions_dir, out, **options)
    sweep_df = search.knn_sweep(spark, "", out, **options)
    assert_same_rows(
        hits_df, search.text_search(spark, odd_shop, embedder=hashing_embedder(384))
    )
    assert_same_rows(sweep_df, search.knn_sweep(spark, odd_shop))
    question_texts = [
        text
        for (text,) in collect_sorted_tuples(
            read_table(spark, questions_dir, "shop_questions"), "question"
        )
        if text is not None
    ]
    assert embed_recorder.take() == sorted(
        [*question_texts, search.BENCHMARK_QUESTION]
    ) and "EvalPython" not in get_executed_plan(hits_df)


def test_questions_are_embedded_once_when_too_many_to_broadcast(
    spark, odd_shop, folder, tmp_path, configure
):
    embed_recorder = Notebook(tmp_path)
    collection = corpus.sync_corpus(folder, odd_shop, make_spy_embedder(embed_recorder))
    embed_recorder.take()
    configure({settings.BLOCK_VECTORS.key: 8})
    questions_df = spark.range(20).selectExpr(
        "id AS question_id", "concat('Stock ', id) AS question"
    )
    assert (
        collection.search_text(questions_df, 1).count()
        == len(embed_recorder.take())
        == 20
    )


def test_vector_jobs_return_same_rows_from_stored_collection_and_log(
    spark, odd_shop, data, out
):
    collection_filter = "collection_name = 'shop_384'"
    store.collection_replay(spark, odd_shop, out)
    data_dir = write_questions_only_folder(spark, odd_shop, data, collection_filter)
    jobs = [search.knn_join, search.knn_l2, search.knn_cosine, search.hit_payloads]
    jobs += [store.entity_count, store.vector_export]
    store_results = [
        job(spark, data_dir, out, collection="shop_384").toArrow() for job in jobs
    ]
    data.add(
        "store_calls",
        read_table(spark, odd_shop, "store_calls")
        .filter(collection_filter)
        .toArrow()
        .to_pylist(),
    )
    for job, result in zip(jobs, store_results):
        assert len(result) > 0
        assert_same_rows(result, job(spark, data_dir))
