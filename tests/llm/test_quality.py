"""Test the quality classifier's held-out accuracy and check its components against reference implementations."""

import zlib
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from rowlore.llm import jobs, network, quality, word_vectors
from rowlore.llm.arrays import sigmoid
from rowlore.sources.literals import create_literal_df
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    documents,
    prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_sorted_tuples

LABELS_SCHEMA = "doc_id bigint, quality int"


def junk(random: Random, words: int) -> str:
    return prose(random, words).replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def model(spark):
    random = Random(0)
    rows = [
        (doc_id, (prose if doc_id % 2 else junk)(random, random.randint(20, 300)))
        for doc_id in range(80)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(80)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (3, 0),
        (999, 1),
        (5, 1),
    ]
    corpus_df = with_clashing_columns(
        documents(spark, [*rows, rows[0], (4, None), (None, "stray")])
    )
    return quality.train(
        corpus_df,
        with_clashing_columns(create_literal_df(spark, labels, LABELS_SCHEMA)),
        max_examples=60,
    )


def scores(spark, model, *texts) -> list[float]:
    scored_df = quality.classify(documents(spark, enumerate(texts)), model)
    return [score for _, score in collect_sorted_tuples(scored_df, "doc_id", "score")]


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_corpus, tmp_path
):
    corpus_df, labels_df = (
        spark.read.parquet(f"{sample_corpus}/{name}.parquet")
        for name in ("documents", "labels")
    )
    result_df = jobs.quality_scores(spark, sample_corpus)
    rows = result_df.join(labels_df, "doc_id", "left").collect()
    assert len(rows) == corpus_df.count() and all(
        row.predicted == (row.score >= 0.3) for row in rows
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    for label, min_recall in ((0, 0.8), (1, 0.95)):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.quality == label
                ]
            )
            >= min_recall
        )

    is_held_out = col("doc_id").isin([row.doc_id for row in rows if row.held_out])
    flipped_labels_df = labels_df.withColumn(
        "quality", when(is_held_out, 1 - col("quality")).otherwise(col("quality"))
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    corpus_df.select("doc_id", "text").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_same_rows(jobs.quality_scores(spark, str(tmp_path)), result_df)


def test_context_vector_sums_neighbour_index_vectors_within_each_document(spark):
    texts = ["a b, c a\nb", None, "", "c", "b c", "b c"]
    index_vectors = word_vectors.build_index_vectors(16)
    expected = np.zeros_like(word_vectors.build_index_vectors(16))
    buckets, offsets = word_vectors.hash_words_to_buckets(pa.array(texts))
    assert np.diff(offsets).tolist() == [7, 0, 0, 1, 2, 2]
    for start, end in pairwise(offsets):
        for pos in range(start, end):
            for neighbour_pos in set(range(max(start, pos - 2), min(end, pos + 3))) - {
                pos
            }:
                expected[buckets[pos]] += index_vectors[buckets[neighbour_pos]]
    corpus_df = documents(spark, enumerate(texts)).repartition(3)
    assert np.array_equal(
        word_vectors.compute_context_sums(corpus_df, "text", 16, 2), expected
    )


def test_pooling_covers_every_word_of_a_long_text():
    texts = pa.array([prose(Random(1), 20_000)])
    vectors = word_vectors.build_index_vectors(8)
    embeddings = vectors[word_vectors.hash_words_to_buckets(texts)[0]]
    mean = embeddings.mean(axis=0)
    adjacent_similarity = np.vecdot(embeddings[1:], embeddings[:-1]).mean()
    expected = [*mean, mean @ mean, adjacent_similarity, np.log(20_001)]
    assert word_vectors.pool(texts, vectors)[0] == pytest.approx(expected, abs=1e-6)


def test_network_learns_nonlinear_boundary_with_calibrated_probabilities():
    rng = np.random.default_rng(2)
    features = rng.standard_normal((6000, 2))
    labels = rng.random(6000) < sigmoid(4 * features[:, 0] * features[:, 1])
    probs = network.fit_network(
        features[:3000], labels[:3000].astype(float), 16
    ).probabilities(features[3000:])
    for bin_start in (0, 1 / 3, 2 / 3):
        in_bin = (probs >= bin_start) & (probs < bin_start + 1 / 3)
        assert in_bin.sum() > 500 and labels[3000:][in_bin].mean() == pytest.approx(
            probs[in_bin].mean(), abs=0.05
        )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(3)
    logits = 2 * rng.standard_normal(20_000)
    assert network.fit_temperature(
        3 * logits, rng.random(20_000) < sigmoid(logits)
    ) == pytest.approx(3, rel=0.1)


def test_score_uses_full_text_and_is_equal_for_null_and_blank_texts(spark, model):
    random = Random(4)
    clean_text = prose(random, 200)
    clean_score, junk_score, *blank_scores = scores(
        spark,
        model,
        clean_text,
        f"{clean_text} {100 * junk(random, 2000)}",
        None,
        "",
        " \t",
    )
    assert (
        clean_score > 0.9
        and junk_score < 0.1
        and len(set(blank_scores)) == 1
        and 0 <= blank_scores[0] <= 1
    )


@pytest.mark.parametrize("labels, expected", [([], 1 / 2), ([(0, 1), (1, 1)], 3 / 4)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, expected):
    corpus_df = documents(spark, [(doc_id, "text") for doc_id, _ in labels])
    fallback_model = quality.train(
        corpus_df, create_literal_df(spark, labels, LABELS_SCHEMA)
    )
    assert scores(spark, fallback_model, "any", None) == pytest.approx(2 * [expected])


def test_classify_preserves_all_rows_and_columns(spark, model):
    scored_df = quality.classify(
        with_clashing_columns(documents(spark, [(None, "a"), (None, "a")])), model
    )
    assert_clashing_columns_preserved(scored_df)
    assert (
        scored_df.count() == 2
        and quality.classify(documents(spark, []), model).isEmpty()
    )
