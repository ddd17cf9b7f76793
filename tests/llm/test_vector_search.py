"""Test exact and approximate vector search against a brute-force baseline."""

import math

import numpy as np
import pyarrow as pa
import pytest

from rowlore.llm import bit_search, jobs, jobs_sql, segment_search, tiles
from rowlore.sources.literals import create_literal_df
from tests.llm.corpora import VECTORS_SCHEMA, with_clashing_columns
from tests.support import (
    assert_has_no_cross_join,
    assert_matches_sql,
    collect_sorted_tuples,
)

EDGE_CASE_VECTORS = [
    (0, [1.0, 0.0]),
    (0, [1.0, 0.0]),
    (1, [2.0, 0.0]),
    (2, [2.0, 5.0]),
    (3, [-1.0, 0.5]),
    (4, [0.0, 0.0]),
    (5, None),
    (6, [None, 1.0]),
    (7, [math.nan, 1.0]),
    (8, [-math.inf, 1.0]),
    (9, []),
    (10, [1.0, 1.0, 1.0]),
    (11, [3.0]),
    (12, [-2.0]),
    (None, [9.0, 9.0]),
]
VALID_VECTORS = {
    vec_id: vector
    for vec_id, vector in EDGE_CASE_VECTORS
    if vec_id in (0, 1, 2, 3, 4, 10, 11, 12)
}


def brute_force_top_k(vectors: dict[int, list], query_ids, k: int) -> list[tuple]:
    hits = []
    for query_id in sorted(query_ids):
        query = vectors[query_id]
        candidate_ids = [
            vec_id
            for vec_id, vector in vectors.items()
            if vec_id != query_id and len(vector) == len(query)
        ]
        top_k = sorted(
            (-sum(a * b for a, b in zip(query, vectors[vec_id])), vec_id)
            for vec_id in candidate_ids
        )[:k]
        hits += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    return hits


def quantize_vectors(vectors: dict[int, list]) -> dict[int, list]:
    return {
        vec_id: [math.floor(64 * value) for value in vector]
        for vec_id, vector in vectors.items()
    }


def generate_vectors_with_duplicates(count: int, dim: int) -> dict[int, list]:
    """Generate vectors with varying norms around a common offset. One third of them are identical."""
    rng = np.random.default_rng(1)
    matrix = (
        0.3 + rng.standard_normal((count, dim)) * rng.uniform(0.5, 2, (count, 1))
    ).astype(np.float32)
    matrix[::3] = matrix[0]
    return dict(enumerate(matrix.tolist()))


def exact_search(rows, queries, k: int):
    quantized_dfs = [
        df.withColumn("embedding", segment_search.quantize("embedding"))
        for df in (rows, queries)
    ]
    return segment_search.search(*quantized_dfs, k)


def approximate_search(rows, queries, k: int):
    return bit_search.search(bit_search.build_index(rows), queries, k)


def test_exact_search_matches_brute_force_across_many_tiles(spark, configure):
    configure({tiles.BLOCK_VALUES.key: 4000})
    vectors = generate_vectors_with_duplicates(600, 21)
    vectors_df = create_literal_df(spark, vectors.items(), VECTORS_SCHEMA)
    hits_df = exact_search(vectors_df, vectors_df.filter("vec_id % 2 = 0"), 7)
    assert collect_sorted_tuples(hits_df) == brute_force_top_k(
        quantize_vectors(vectors), range(0, 600, 2), 7
    )
    assert_has_no_cross_join(hits_df)


def test_exact_job_matches_reference_sql(spark, sample_corpus):
    assert_matches_sql(
        jobs.exact_neighbours(spark, sample_corpus),
        jobs_sql.EXACT_NEIGHBOURS,
        sample_corpus,
    )


def test_approximate_search_has_high_recall_and_exact_scores(spark):
    vectors = generate_vectors_with_duplicates(3000, 48)
    vectors_df = create_literal_df(spark, vectors.items(), VECTORS_SCHEMA)
    hits = collect_sorted_tuples(
        approximate_search(vectors_df, vectors_df.filter("vec_id % 10 = 0"), 20)
    )
    ground_truth = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_top_k(vectors, range(0, 3000, 10), 20)
    }
    assert len(hits) == len(ground_truth)
    assert (
        np.mean([(query_id, vec_id) in ground_truth for query_id, _, vec_id, _ in hits])
        >= 0.98
    )
    exact_scores = [
        np.dot(vectors[query_id], vectors[vec_id]) for query_id, _, vec_id, _ in hits
    ]
    assert [score for *_, score in hits] == pytest.approx(exact_scores, 1e-12)
    assert hits == sorted(hits, key=lambda hit: (hit[0], -hit[3], hit[2]))


def test_approximate_job_meets_recall_target(spark, sample_corpus):
    vectors = dict(
        collect_sorted_tuples(
            spark.read.parquet(f"{sample_corpus}/embeddings.parquet"),
            "vec_id",
            "embedding",
        )
    )
    ground_truth = {
        (hit[0], hit[2])
        for hit in brute_force_top_k(
            vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
        )
    }
    hits = set(
        collect_sorted_tuples(
            jobs.approximate_neighbours(spark, sample_corpus), "query_id", "vec_id"
        )
    )
    assert len(hits) == len(ground_truth) and len(hits & ground_truth) >= 0.98 * len(
        ground_truth
    )


def test_search_skips_invalid_rows_and_compares_only_equal_dimensions(spark):
    vectors_df = with_clashing_columns(
        create_literal_df(spark, EDGE_CASE_VECTORS, VECTORS_SCHEMA)
    )
    assert collect_sorted_tuples(
        exact_search(vectors_df, vectors_df, 3)
    ) == brute_force_top_k(quantize_vectors(VALID_VECTORS), VALID_VECTORS, 3)
    nonzero_vectors = {
        vec_id: vector for vec_id, vector in VALID_VECTORS.items() if any(vector)
    }
    assert collect_sorted_tuples(
        approximate_search(vectors_df, vectors_df, 3)
    ) == brute_force_top_k(nonzero_vectors, nonzero_vectors, 3)


@pytest.mark.parametrize("search", [exact_search, approximate_search])
def test_search_returns_no_hits_when_either_input_is_empty(spark, search):
    vectors_df = create_literal_df(spark, EDGE_CASE_VECTORS, VECTORS_SCHEMA)
    empty_df = create_literal_df(spark, [], VECTORS_SCHEMA)
    assert (
        search(empty_df, vectors_df, 3).isEmpty()
        and search(vectors_df, empty_df, 3).isEmpty()
    )


@pytest.mark.parametrize("large", [2**30 + 1, 2**40 + 1])
def test_integer_scores_are_exact_beyond_double_precision_and_saturate_at_max_long(
    spark, large
):
    vectors = {0: [large, 1], 1: [large, 2], 2: [large, 3], 3: [1, -large]}
    vectors_df = create_literal_df(
        spark, vectors.items(), "vec_id bigint, embedding array<bigint>"
    )
    scores = dict(
        collect_sorted_tuples(
            segment_search.search(vectors_df, vectors_df.filter("vec_id = 0"), 3),
            "vec_id",
            "score",
        )
    )
    assert scores == {
        vec_id: min(score, 2**63 - 1)
        for _, _, vec_id, score in brute_force_top_k(vectors, [0], 3)
    }


def test_segment_bounds_hold_and_tighten_from_coarse_to_fine():
    left, right = np.random.default_rng(2).integers(-50, 50, (2, 200, 37)).astype(float)
    bounds = [
        segment_search.segment_statistics(left, length)
        @ segment_search.segment_statistics(right, length).T
        for length in (16, 4, 2)
    ]
    assert (np.diff([*bounds, left @ right.T], axis=0) <= 1e-6).all()


def test_segment_bounds_prune_most_candidates_for_smooth_vectors():
    vectors = np.random.default_rng(3).integers(-5, 6, (2000, 64)).cumsum(axis=1)
    thresholds = np.sort(vectors[:50] @ vectors.T)[:, -20]
    candidate_mask = segment_search.build_segmented_tile(
        vectors[:50], vectors, (16, 4, 2)
    ).screen(slice(50), slice(2000), thresholds)
    assert (
        candidate_mask[vectors[:50] @ vectors.T >= thresholds[:, None]].all()
        and candidate_mask.mean() < 0.02
    )


def test_binary_codes_use_one_bit_per_dimension_and_bound_meets_confidence_level():
    vectors = np.random.default_rng(4).standard_normal((4000, 128)) + 1
    centroid = vectors.mean(axis=0)
    scores = vectors[:40] @ vectors.T
    codes = bit_search.encode(vectors, centroid, seed=0)
    assert {len(bits) for bits in codes.field("bits").to_pylist()} == {16}
    index_table = pa.Table.from_struct_array(codes).append_column(
        "vector", pa.array(vectors.tolist())
    )
    screen = bit_search.build_quantized_tile(
        vectors[:40], index_table, centroid, seed=0, confidence=2.5
    ).screen
    assert (
        np.mean(
            [
                screen(slice(40), slice(row, row + 1), scores[:, row])
                for row in range(40, 1000)
            ]
        )
        > 0.99
    )
    assert screen(slice(40), slice(4000), np.sort(scores)[:, -20]).mean() < 0.15
