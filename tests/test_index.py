"""Tests for the IVF vector index: clustering is verified with NumPy, and ANN search against exact search."""

import math
import re
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest

from rowlore import shop
from rowlore.functions.vectors import pack
from rowlore.operators.cells import ConvergenceError, fit_cells
from rowlore.operators.centres import Centroids
from rowlore.operators.index import VectorIndex
from rowlore.plans import answers, search
from rowlore.plans.store_sql import REPLAYED_RECORDS, VECTOR_REJECT_REASON
from rowlore.sources.files import Folder
from rowlore.sources.literals import create_literal_df
from rowlore.sources.reports import read_report
from tests.builders import call
from tests.support import (
    LARGE_INPUT_CONF,
    assert_same_rows,
    run_duckdb_query,
    collect_sorted_tuples,
)

RECORDS_SCHEMA = "collection_name string, record_id string, embedding array<float>"
QUESTIONS_SCHEMA = "question_id bigint, collection_name string, embedding array<float>"


def l2_normalize(vectors) -> np.ndarray:
    vectors = np.array(vectors, float)
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def load_unit_vectors(data_dir: str) -> dict[str, dict[str, np.ndarray]]:
    """Return normalized embeddings by collection and record ID, skipping zero vectors."""
    by_collection = defaultdict(dict)
    for record in run_duckdb_query(REPLAYED_RECORDS, data_dir).to_pylist():
        if any(record["embedding"]):
            by_collection[record["collection_name"]][record["record_id"]] = (
                l2_normalize(record["embedding"])
            )
    return by_collection


def compute_centroid_similarities(
    vectors: dict[str, np.ndarray], cells: dict[str, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each record's cosine similarity to its assigned cell's mean and to the nearest cell mean."""
    matrix = np.array(list(vectors.values()))
    _, labels = np.unique([cells[key] for key in vectors], return_inverse=True)
    cosines = (
        matrix
        @ l2_normalize(
            [matrix[labels == label].mean(axis=0) for label in range(labels.max() + 1)]
        ).T
    )
    return cosines[np.arange(len(matrix)), labels], cosines.max(axis=1)


def check_hits_and_compute_recall(
    hits_df, queries: list[dict], data_dir: str
) -> list[float]:
    """Validate the hit count, scores and ranking of each query, and return per-query recall."""
    hits_by_query = defaultdict(list)
    unit_vectors = load_unit_vectors(data_dir)
    for key, *hit in collect_sorted_tuples(hits_df):
        hits_by_query[key].append(hit)
    recalls = []
    for query in queries:
        exact_scores = {
            key: vector @ l2_normalize(query["embedding"])
            for key, vector in unit_vectors[query["collection_name"]].items()
        }
        top_scores = sorted(exact_scores.values(), reverse=True)[: query["k"]]
        ranks, keys, scores = zip(*hits_by_query.pop(query["key"]))
        assert ranks == tuple(range(1, len(top_scores) + 1)) and len(set(keys)) == len(
            keys
        )
        assert scores == pytest.approx([exact_scores[key] for key in keys], abs=1e-6)
        assert all(
            (-score_a, key_a) < (-score_b, key_b)
            for (score_a, key_a), (score_b, key_b) in pairwise(zip(scores, keys))
        )
        recalls.append(np.mean(np.array(scores) >= top_scores[-1] - 1e-6))
    assert not hits_by_query
    return recalls


def load_valid_queries(source_sql: str, data_dir: str) -> list[dict]:
    valid_condition = f"collection_name IN ('shop_384', 'shop_768') AND {VECTOR_REJECT_REASON} IS NULL AND k > 0"
    queries = run_duckdb_query(
        f"SELECT DISTINCT * FROM ({source_sql}) WHERE {valid_condition}", data_dir
    ).to_pylist()
    return [query for query in queries if any(query["embedding"])]


@pytest.fixture(scope="module", params=["sample_shop", "odd_shop"])
def indexed(request, tmp_path_factory) -> tuple[str, str]:
    """Return a shop data directory and an output directory where tests share its index."""
    return request.getfixturevalue(request.param), str(tmp_path_factory.mktemp("index"))


def assert_cells_bounded_nonempty_and_converged(
    spark, indexed: tuple[str, str]
) -> None:
    rows = search.ann_index(spark, *indexed).collect()
    for name, vectors in load_unit_vectors(indexed[0]).items():
        members = {row.record_id: row for row in rows if row.collection_name == name}
        cells, max_cells = {key: row.cell for key, row in members.items()}, math.ceil(
            math.sqrt(len(vectors))
        )
        assert members.keys() == vectors.keys()
        assert (
            set(cells.values()) <= set(range(max_cells))
            and 2 * len(set(cells.values())) >= max_cells
        )
        assigned_similarity, nearest_similarity = compute_centroid_similarities(
            vectors, cells
        )
        assert [members[key].similarity for key in vectors] == pytest.approx(
            assigned_similarity, abs=1e-5
        )
        assert np.mean(assigned_similarity >= nearest_similarity - 1e-6) >= 0.85
        cell_by_vector = {}
        assert all(
            cell_by_vector.setdefault(vectors[key].tobytes(), cell) == cell
            for key, cell in cells.items()
        )


def test_cells_are_bounded_nonempty_and_converged(spark, indexed):
    assert_cells_bounded_nonempty_and_converged(spark, indexed)


@pytest.mark.parametrize("k", [10, 200])
def test_ann_search_has_high_recall(spark, indexed, k):
    source_sql = f"SELECT question_id AS key, collection_name, embedding, {k} AS k FROM shop_questions"
    hits_df = search.ann_search(spark, *indexed, k=k)
    assert (
        np.mean(
            check_hits_and_compute_recall(
                hits_df, load_valid_queries(source_sql, indexed[0]), indexed[0]
            )
        )
        >= 0.9
    )


def test_calibrated_search_uses_fewest_probes_for_target_recall(
    spark, sample_shop, out
):
    source_sql = "SELECT question_id AS key, collection_name, embedding, 10 AS k FROM shop_questions"
    queries = load_valid_queries(source_sql, sample_shop)
    curve = search.ann_calibrate(spark, sample_shop, out, k=10).collect()
    recalls = check_hits_and_compute_recall(
        search.ann_search(spark, sample_shop, out, k=10, recall=0.8),
        queries,
        sample_shop,
    )
    for name in ("shop_384", "shop_768"):
        qualifying_rows = [
            row
            for row in curve
            if row.collection_name == name
            and min(row.recall, row.best_hit_recall) >= 0.8
        ]
        actual_recall = np.mean(
            [
                recall
                for recall, query in zip(recalls, queries)
                if query["collection_name"] == name
            ]
        )
        assert (
            min(row.recall for row in qualifying_rows) - 1e-6 <= actual_recall < 0.97
            and max(row.recall for row in qualifying_rows) == 1
        )


def test_search_probes_more_cells_until_it_has_k_hits(spark, indexed):
    source_sql = "SELECT question_id AS key, collection_name, embedding, 200 AS k FROM shop_questions"
    hits_df = search.ann_search(spark, *indexed, probes=1)
    assert check_hits_and_compute_recall(
        hits_df, load_valid_queries(source_sql, indexed[0]), indexed[0]
    )


def test_bulk_search_uses_per_request_k_and_quarantines_invalid_requests(
    spark, indexed
):
    source_sql = "SELECT call_id AS key, collection_name, embedding, top_k AS k FROM store_calls WHERE call_type = 'query'"
    valid_queries = load_valid_queries(source_sql, indexed[0])
    assert (
        np.mean(
            check_hits_and_compute_recall(
                search.ann_search_bulk(spark, *indexed), valid_queries, indexed[0]
            )
        )
        >= 0.9
    )
    quarantined_df = read_report(Folder(spark, indexed[1]) / "unusable_requests")
    assert len(valid_queries) + quarantined_df.count() == len(
        run_duckdb_query(f"SELECT DISTINCT key FROM ({source_sql})", indexed[0])
    )


def test_recall_and_scanned_share_increase_with_probes(spark, indexed):
    curve = {
        (row.collection_name, row.probes): row
        for row in search.ann_recall(spark, *indexed).collect()
    }
    for name in ("shop_384", "shop_768"):
        for metric in ("recall", "scanned_share"):
            values = [curve[name, probes][metric] for probes in (1, 4, 8, 0)]
            assert values[0] > 0 and values == sorted(values) and values[-1] == 1
        assert curve[name, 4].recall >= curve[name, 4].scanned_share


def test_streaming_index_assigns_records_to_nearest_fixed_centroid(
    spark, sample_shop, out, folder
):
    rows = search.stream_ann_index(spark, sample_shop, out).collect()
    centroids = (
        VectorIndex(folder / "streamed_index").centres.frame.orderBy("cell").collect()
    )
    for name, vectors in load_unit_vectors(sample_shop).items():
        cells = {row.record_id: row.cell for row in rows if row.collection_name == name}
        collection_centroids = [
            centroid for centroid in centroids if centroid.collection_name == name
        ]
        matrix = l2_normalize(
            [
                np.frombuffer(centroid.vector, "<f4", offset=1)
                for centroid in collection_centroids
            ]
        )
        assert cells == {
            key: collection_centroids[np.argmax(matrix @ vector)].cell
            for key, vector in vectors.items()
        }
        assigned_similarity, nearest_similarity = compute_centroid_similarities(
            vectors, cells
        )
        assert np.mean(assigned_similarity >= nearest_similarity - 1e-6) >= 0.75


def test_cells_and_hits_are_independent_of_execution_strategy(
    spark, odd_shop, configure, tmp_path
):
    def index_and_search(output_dir: str) -> list:
        return [
            search.ann_index(spark, odd_shop, output_dir).toArrow(),
            search.ann_search(spark, odd_shop, output_dir, 3).toArrow(),
        ]

    in_place_results = index_and_search(str(tmp_path / "in_place"))
    configure(LARGE_INPUT_CONF)
    for tiled, expected in zip(
        index_and_search(str(tmp_path / "tiled")), in_place_results
    ):
        assert_same_rows(tiled, expected)


def test_index_jobs_handle_empty_input(spark, empty_shop, out):
    jobs = [
        search.ann_index,
        search.ann_search,
        search.ann_search_bulk,
        search.ann_recall,
        search.stream_ann_index,
    ]
    for job in jobs:
        assert job(spark, empty_shop, out).isEmpty()


def test_upserts_and_deletes_records_without_retraining(spark, folder):
    x_axis, y_axis = [1.0, 0.0], [0.0, 1.0]
    index = VectorIndex(folder)
    records = [
        ("c", "a", x_axis),
        ("c", "b", x_axis),
        ("c", "m", y_axis),
        ("c", "n", y_axis),
    ]
    index.learn(create_literal_df(spark, records, RECORDS_SCHEMA))
    initial_cells = dict(collect_sorted_tuples(index.members(), "record_id", "cell"))
    index.merge(
        create_literal_df(
            spark,
            [("c", "a", y_axis), ("c", "n", [0.0, 0.0]), ("new", "x", x_axis)],
            RECORDS_SCHEMA,
        )
    )
    index.delete(create_literal_df(spark, [("c", "b", None)], RECORDS_SCHEMA))
    assert dict(collect_sorted_tuples(index.members(), "record_id", "cell")) == {
        "a": initial_cells["m"],
        "m": initial_cells["m"],
        "x": 0,
    }
    hits_df = index.search(
        create_literal_df(
            spark, [(1, "c", x_axis), (2, "new", x_axis)], QUESTIONS_SCHEMA
        ),
        2,
        probes=1,
    )
    assert collect_sorted_tuples(hits_df, "question_id", "record_id") == [
        (1, "a"),
        (1, "m"),
        (2, "x"),
    ]
    with pytest.raises(FileExistsError):
        index.learn(create_literal_df(spark, [], RECORDS_SCHEMA))


def make_random_records_df(spark, collection_name: str, count: int):
    vectors = np.random.default_rng(count).standard_normal((count, 6)).tolist()
    return pack(
        create_literal_df(
            spark,
            [(collection_name, str(key), vector) for key, vector in enumerate(vectors)],
            RECORDS_SCHEMA,
        )
    )


def test_cells_are_unaffected_by_larger_collection_needing_more_iterations(
    spark, monkeypatch
):
    monkeypatch.setattr("rowlore.operators.cells._SETTLED_SHARE", 0.965)
    small_df = make_random_records_df(spark, "small", 40)
    large_df = make_random_records_df(spark, "large", 20_000)
    with pytest.raises(ConvergenceError, match="cells of large were"):
        fit_cells(small_df.union(large_df), most_passes=2)
    small_fit = fit_cells(small_df)
    combined_fit = fit_cells(small_df.union(large_df))
    assert_same_rows(
        combined_fit.members.filter("collection_name = 'small'"), small_fit.members
    )
    assert_same_rows(
        combined_fit.centres.frame.filter("collection_name = 'small'"),
        small_fit.centres.frame,
    )
    cell_sizes_df = combined_fit.members.groupBy("collection_name", "cell").count()
    assert_same_rows(combined_fit.centres.frame.drop("vector"), cell_sizes_df)


def test_index_jobs_apply_new_log_entries(spark, data, out, folder):
    rng = np.random.default_rng(0)
    topic_vectors = rng.standard_normal((6, 384))

    def make_calls(call_type: str, call_ids: range, keys: range) -> list[dict]:
        vectors = topic_vectors[
            rng.integers(6, size=len(keys))
        ] + 0.3 * rng.standard_normal((len(keys), 384))
        return [
            call(call_id, call_type, str(key), vector, top_k=20)
            for call_id, key, vector in zip(call_ids, keys, vectors.tolist())
        ]

    query_calls = make_calls("query", range(5), range(5))
    data.add(
        "shop_questions", [row | {"question_id": row["call_id"]} for row in query_calls]
    )
    data.add("store_calls", query_calls + make_calls("add", range(100, 160), range(60)))
    search.ann_search(spark, data.path, out)
    initial_centroids = VectorIndex(folder / "index").centres.frame.toArrow()
    new_calls = make_calls("add", range(200, 290), range(50, 140)) + make_calls(
        "upsert", range(300, 310), range(10)
    )
    new_calls += make_calls("delete", range(400, 410), range(10, 20))
    late_arriving_calls = make_calls("add", range(10, 15), range(20, 25)) + make_calls(
        "delete", range(20, 25), range(30, 35)
    )
    data.add("store_calls", new_calls + late_arriving_calls)

    queries = [
        row
        | {"key": row["call_id"], "k": 20, "embedding": np.float32(row["embedding"])}
        for row in query_calls
    ]
    for hits_df in (
        search.ann_search_bulk(spark, data.path, out),
        search.ann_search(spark, data.path, out, k=20),
    ):
        assert (
            np.mean(check_hits_and_compute_recall(hits_df, queries, data.path)) >= 0.9
        )
    assert_same_rows(VectorIndex(folder / "index").centres.frame, initial_centroids)
    assert_same_rows(
        search.ann_recall(spark, data.path, out), search.ann_recall(spark, data.path)
    )
    assert_cells_bounded_nonempty_and_converged(spark, (data.path, out))


def test_rare_vectors_get_separate_cells_when_duplicates_dominate(spark, folder):
    duplicates = [("c", f"copy {i}", [2.0 ** (i % 9), 0.0, 0.0]) for i in range(90)]
    rare_records = [
        ("c", f"rare {i}", [0.0, math.cos(i), math.sin(i)]) for i in range(10)
    ]
    index = VectorIndex(folder)
    index.learn(create_literal_df(spark, duplicates + rare_records, RECORDS_SCHEMA))
    cells = dict(collect_sorted_tuples(index.members(), "record_id", "cell"))
    assert (
        len({cells[key] for _, key, _ in duplicates}) == 1
        and len(set(cells.values())) >= 5
    )


def test_assignment_uses_exact_cosine_and_breaks_ties_by_lowest_cell(spark):
    angles = [0.0, 0.002, 0.002, 0.004, 1.0]
    rows = [
        ("c", str(cell), [math.cos(angle), math.sin(angle)] + [0.0] * 766)
        for cell, angle in enumerate(angles)
    ]
    points_df = pack(create_literal_df(spark, rows, RECORDS_SCHEMA))
    centroids = Centroids(
        points_df.selectExpr(
            "collection_name", "int(record_id) AS cell", "1L AS members", "vector"
        )
    )
    assert [
        cell
        for _, cell in collect_sorted_tuples(
            centroids.assign(points_df, ["record_id"]), "record_id", "cell"
        )
    ] == [0, 1, 1, 3, 4]


def test_indexed_answers_are_exact_with_all_cells_and_close_with_default_probes(
    spark, sample_shop, out
):
    exact_answers = answers.rag_answer(spark, sample_shop, out).toArrow()
    assert_same_rows(
        answers.indexed_answer(spark, sample_shop, out, probes=10**6), exact_answers
    )
    top_scores = dict(
        zip(*exact_answers.select(["question_id", "top_score"]).to_pydict().values())
    )
    approximate_df = answers.indexed_answer(spark, sample_shop, out)
    assert_same_rows(
        approximate_df.select("question_id", "hits"),
        exact_answers.select(["question_id", "hits"]),
    )
    assert (
        np.mean(
            [
                score == top_scores[question_id]
                for question_id, score in collect_sorted_tuples(
                    approximate_df, "question_id", "top_score"
                )
            ]
        )
        >= 0.9
    )


def test_large_collection_is_fully_indexed_with_cell_count_bounded_by_sample(
    spark, folder
):
    count, index = 150_000, VectorIndex(folder)
    embedding_expr = (
        "array(float(sin(id)), float(cos(id)), float(sin(id / 7))) AS embedding"
    )
    records_df = spark.range(count).selectExpr(
        "'c' AS collection_name", "string(id) AS record_id", embedding_expr
    )
    index.mirror(records_df)
    assert index.centres.cell_counts()["c"] <= 365 < math.sqrt(count)
    assert index.members().count() == count
    questions_df = records_df.filter("record_id LIKE '%0000'").withColumnRenamed(
        "record_id", "question_id"
    )
    assert_same_rows(
        index.search(questions_df, 10),
        index.exact_search(questions_df, 10).drop("cell"),
    )


def test_sampled_centroids_are_deterministic_and_can_be_refit_on_full_data(
    spark, folder
):
    vectors = np.random.default_rng(0).standard_normal((400, 6)).tolist()
    records_df = create_literal_df(
        spark,
        [("c", str(key), vector) for key, vector in enumerate(vectors)],
        RECORDS_SCHEMA,
    )
    first_index, second_index = (
        VectorIndex(folder / name, most_examples=50) for name in ("first", "second")
    )
    first_index.mirror(records_df)
    second_index.mirror(records_df.repartition(3))
    assert_same_rows(first_index.members(), second_index.members())
    assert first_index.centres.cell_counts()["c"] < 10
    assert (
        first_index.search(
            create_literal_df(spark, [(1, "c", vectors[0])], QUESTIONS_SCHEMA),
            300,
            probes=1,
        ).count()
        == 300
    )
    first_index.mirror(records_df, keep_centres=False)
    assert_same_rows(
        first_index.centres.frame, fit_cells(pack(records_df)).centres.frame
    )
