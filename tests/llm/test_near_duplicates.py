"""Tests for near-duplicate grouping, checked against a brute-force comparison of unhashed shingle sets."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowlore.llm import components, jobs, jobs_sql, near_duplicates, shingles
from rowlore.llm.prefix_filter import find_cross_component_pairs
from rowlore.sources.literals import create_literal_df
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    documents,
    prose,
    with_clashing_columns,
)
from tests.support import assert_matches_sql, collect_sorted_tuples

EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, None),
    (3, ""),
    (4, " \n\t"),
    (5, "Two words"),
    (6, "two\n\nWORDS "),
    (6, "two\n\nWORDS "),
    (7, "É"),
    (7, "É"),
    (8, "é"),
    (8, "two words"),
    (None, "é"),
    (None, "no id"),
    (-9, "a a a a a a a"),
    (10, "a a a a a"),
]


def shingles_of(text: str | None) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def meets_jaccard_threshold(left: set, right: set) -> bool:
    return bool(left) and 100 * len(left & right) >= 75 * len(left | right)


def find_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def brute_force_clusters(texts: list[str]) -> list[tuple]:
    shingle_sets = list(map(shingles_of, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b])
    ]
    labels = find_connected_components(range(len(shingle_sets)), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in labels.items()
    ]


def build_adversarial_corpus() -> list[str]:
    """Build a corpus with near-threshold clusters, a transitive chain, texts sharing a passage and many exact duplicates."""
    rng, texts = Random(0), []
    for _ in range(8):
        words = prose(rng, 90).split()
        for _ in range(15):
            edit_positions = rng.sample(range(90), rng.randint(1, 3))
            texts.append(
                " ".join(
                    prose(rng, 1) if i in edit_positions else word
                    for i, word in enumerate(words)
                )
            )
    chain_words = prose(rng, 700).split()
    shared_passage = prose(rng, 60)
    texts += [" ".join(chain_words[start : start + 74]) for start in range(0, 600, 10)]
    texts += [f"{shared_passage} {prose(rng, rng.randint(6, 40))}" for _ in range(150)]
    texts += 160 * texts[:1]
    rng.shuffle(texts)
    return texts


def test_groups_match_brute_force(spark):
    texts = build_adversarial_corpus()
    assert collect_sorted_tuples(
        near_duplicates.find_groups(documents(spark, enumerate(texts)))
    ) == brute_force_clusters(texts)


def test_large_input_strategies_match_brute_force(spark, as_if_huge, configure):
    configure({components.MAX_LOCAL_EDGES.key: 150})
    texts = build_adversarial_corpus()
    assert collect_sorted_tuples(
        near_duplicates.find_groups(documents(spark, enumerate(texts)).repartition(5))
    ) == brute_force_clusters(texts)


def test_job_matches_sql(spark, sample_corpus):
    assert_matches_sql(
        jobs.near_duplicate_groups(spark, sample_corpus),
        jobs_sql.NEAR_DUPLICATE_GROUPS,
        sample_corpus,
    )


def test_groups_edge_cases_and_compares_long_texts_without_truncation(spark):
    prefix = prose(Random(1), 30_000)
    suffixes = [prose(Random(seed), 30_000) for seed in (2, 3)]
    long_texts = [
        (20, f"{prefix} {suffixes[0]}"),
        (21, f"{prefix} {suffixes[1]}"),
        (22, f"changed {prefix} {suffixes[1]}"),
    ]
    df = with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS + long_texts))
    assert collect_sorted_tuples(near_duplicates.find_groups(df)) == [
        (-9, 1, -9, True),
        *((doc_id, 0, doc_id, True) for doc_id in (1, 2, 3, 4)),
        (5, 1, 5, True),
        *(2 * [(6, 1, 5, False)]),
        *(2 * [(7, 1, 7, True)]),
        (8, 1, 5, False),
        (8, 1, 8, True),
        (10, 1, -9, False),
        (20, 59_996, 20, True),
        (21, 59_996, 21, True),
        (22, 59_997, 21, False),
        (None, 1, 8, False),
        (None, 1, None, True),
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    df = with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    deduplicated_df = near_duplicates.drop_near_duplicates(df)
    assert [
        doc_id for (doc_id,) in collect_sorted_tuples(deduplicated_df, "doc_id")
    ] == [-9, 1, 2, 3, 4, 5, 7, 8, None]
    assert deduplicated_df.columns == df.columns
    assert_clashing_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicates.find_groups(documents(spark, [])).isEmpty()


def test_prefix_filter_has_no_false_negatives_and_ignores_shared_passage(spark):
    rng = Random(5)
    shingle_sets = [set(rng.sample(range(14), rng.randint(1, 12))) for _ in range(150)]
    shingle_sets += [
        {*range(100, 180), *range(1000 * node, 1000 * node + 20)}
        for node in range(1, 151)
    ]
    rows = [
        (node, node // 3, list(shingle_set))
        for node, shingle_set in enumerate(shingle_sets)
    ]
    df = create_literal_df(
        spark, rows, "node bigint, component bigint, shingles array<bigint>"
    )
    candidate_pairs = set(collect_sorted_tuples(find_cross_component_pairs(df, 75)))
    similar_pairs = {
        (a, b)
        for a, b in combinations(range(300), 2)
        if a // 3 != b // 3
        and meets_jaccard_threshold(shingle_sets[a], shingle_sets[b])
    }
    assert (
        similar_pairs
        and similar_pairs <= candidate_pairs
        and all(a // 3 != b // 3 and b < 150 for a, b in candidate_pairs)
    )


def test_finds_chain_and_star_components_over_multiple_contraction_rounds(
    spark, configure
):
    configure({components.MAX_LOCAL_EDGES.key: 100})
    edges = (
        [(node, node + 1) for node in range(300)]
        + [(node, 1000) for node in range(1001, 1200)]
        + [(-5, -5)]
    )
    actual = collect_sorted_tuples(
        components.connected_components(
            create_literal_df(spark, edges, "one bigint, other bigint")
        )
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert len(actual) == len(expected) and all(
        expected[node] == expected[label] for node, label in actual
    )
    assert len({label for _, label in actual}) == 3


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aAbÉ \n\x0b\x1c\x00\xa0", max_size=60), max_size=6)
)
def test_shingle_hashing_preserves_set_and_intersection_sizes(texts):
    hashes, offsets = shingles.build_shingle_sets(
        pa.array(["skipped", *texts], pa.string())[1:], 5
    )
    hashed_sets = [set(hashes[start:end]) for start, end in zip(offsets, offsets[1:])]
    exact_sets = list(map(shingles_of, texts))
    assert np.diff(offsets).tolist() == list(map(len, exact_sets))
    assert [len(a & b) for a, b in combinations(hashed_sets, 2)] == [
        len(a & b) for a, b in combinations(exact_sets, 2)
    ]


@pytest.mark.parametrize("size", [7, 70, 7000])
def test_sketch_similarity_is_unbiased_and_as_precise_as_independent_hashes(size):
    hashes = (
        np.random.default_rng(size)
        .integers(2**63, size=(200, size * 8 // 7))
        .astype(np.uint64)
    )
    left_sketches, right_sketches = (
        shingles.compute_similarity_sketches(
            shingle_sets.ravel(), size * np.arange(201), 128
        )
        for shingle_sets in (hashes[:, :size], hashes[:, -size:])
    )
    similarities = (left_sketches == right_sketches).mean(axis=1)
    assert similarities.mean() == pytest.approx(
        0.75, abs=0.01
    ) and similarities.std() < 1.15 * np.sqrt(0.75 * 0.25 / 128)


def test_single_shingle_fills_all_sketch_bins():
    (sketch,) = shingles.compute_similarity_sketches(
        np.array([7], np.uint64), np.array([0, 1]), 128
    )
    assert len(set(sketch)) == 128 and sketch.max() < np.iinfo(np.uint64).max


def test_deduplicates_identical_rows_with_salted_joins(spark, as_if_huge):
    rows = [(1, "the same row over and over")] * 40 + [
        (2, "the same row over and over"),
        (3, "another text"),
    ]
    deduplicated_df = near_duplicates.drop_near_duplicates(
        documents(spark, rows).repartition(4)
    )
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [(1,), (3,)]
