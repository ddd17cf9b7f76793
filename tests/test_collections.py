"""Tests for creating, opening, loading, refreshing and dropping vector collections."""

import math
import struct
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from rowlore.functions import vectors
from rowlore.models.offline import hashing_embedder
from rowlore.operators.collection import CollectionError, Settings
from rowlore.operators.vector_store import VectorStore
from rowlore.plans import corpus, store
from rowlore.sources.literals import create_literal_df
from rowlore.sources.reports import read_report
from tests.spies import Notebook, make_spy_embedder
from tests.support import assert_same_rows, collect_sorted_tuples


@pytest.fixture
def vector_store(folder) -> VectorStore:
    return VectorStore(folder)


def records(spark, **embeddings):
    rows = [
        (record_id, "note", f"About {record_id}.", embedding)
        for record_id, embedding in embeddings.items()
    ]
    return create_literal_df(
        spark,
        rows,
        "record_id string, entity string, sentence string, embedding array<float>",
    )


def make_sentences_df(spark, **sentences):
    rows = [(record_id, "note", sentence) for record_id, sentence in sentences.items()]
    return create_literal_df(
        spark, rows, "record_id string, entity string, sentence string"
    )


def test_pack_is_lossless_and_compresses_integer_vectors(spark):
    embeddings = [
        [127.0, -128.0],
        [128.0, 1.0],
        [0.0, -0.0],
        [0.5, 3.0e38],
        [1.0, 2.0, 2.0],
        [1.0] * 8,
        None,
    ]
    input_df = create_literal_df(
        spark, enumerate(embeddings), "id int, embedding array<float>"
    ).coalesce(1)

    def collect_embedding_bytes(df) -> list:
        return [
            values and struct.pack(f"{len(values)}f", *values)
            for _, values in collect_sorted_tuples(df, "id", "embedding")
        ]

    packed_df = vectors.pack(input_df)
    assert collect_embedding_bytes(
        vectors.unpack(packed_df)
    ) == collect_embedding_bytes(input_df)
    assert [row.vector and len(row.vector) for row in packed_df.collect()] == [
        3,
        9,
        9,
        9,
        4,
        9,
        None,
    ]
    assert packed_df.filter("id = 4").first().norm == 3


def test_all_finite_rejects_nulls_nans_and_infinities(spark):
    finite_vectors, invalid_vectors = [
        [0.0, -0.0],
        [3.0e38, -3.0e38],
        [0.0, 1.0e-45],
    ], [None, [], [None]]
    invalid_vectors += [
        vector
        for value in (None, math.nan, math.inf, -math.inf)
        for vector in ([value, 1.0], [1.0, value])
    ]
    input_df = create_literal_df(
        spark,
        enumerate(finite_vectors + invalid_vectors),
        "id int, embedding array<float>",
    )
    assert collect_sorted_tuples(input_df.filter(~vectors.all_finite()), "id") == [
        (3 + i,) for i in range(len(invalid_vectors))
    ]
    assert collect_sorted_tuples(input_df.filter(vectors.all_zero()), "id") == [(0,)]


def test_create_returns_empty_collection_and_rejects_existing_name(vector_store):
    (collection,) = vector_store.create(Settings("notes", 2, "l2"))
    assert collection.records().isEmpty()
    with pytest.raises(CollectionError):
        vector_store.create(Settings("other", 2), Settings("notes", 3))
    assert collect_sorted_tuples(
        vector_store.catalog(), "collection_name", "dim", "metric"
    ) == [("notes", 2, "l2")]


@pytest.mark.parametrize(
    "wanted", [Settings("notes", 0), Settings("notes", 2, "manhattan")]
)
def test_create_rejects_invalid_settings(vector_store, wanted):
    with pytest.raises(CollectionError):
        vector_store.create(wanted)


def test_reopen_preserves_collection_and_rejects_conflicting_settings(
    spark, vector_store
):
    vector_store.open_or_create(Settings("notes", 2))[0].insert(
        records(spark, a=[1.0, 0.5])
    )
    assert collect_sorted_tuples(
        vector_store.open_or_create(Settings("notes", 2))[0].records(), "embedding"
    ) == [([1.0, 0.5],)]
    for conflicting_settings in (Settings("notes", 3), Settings("notes", 2, "l2")):
        with pytest.raises(CollectionError):
            vector_store.open_or_create(conflicting_settings)
    with pytest.raises(CollectionError):
        vector_store.open("absent")


def test_arbitrary_collection_names_do_not_collide(spark, vector_store):
    names = ["a", "A", " a", "../a", ""]
    vector_store.create(*(Settings(name, 1) for name in names))[0].insert(
        records(spark, x=[1.0])
    )
    assert [vector_store.open(name).rows().count() for name in names] == [1, 0, 0, 0, 0]


@pytest.mark.parametrize("embedding", [None, [1.0], [1.0, None], [1.0, float("nan")]])
def test_merge_fails_atomically_on_invalid_vector(spark, vector_store, embedding):
    (collection,) = vector_store.create(Settings("notes", 2))
    with pytest.raises(PySparkException, match="needs 2 finite values"):
        collection.merge(records(spark, good=[1.0, 2.0], bad=embedding))
    assert collection.rows().isEmpty()


def test_search_uses_collection_metric(spark, vector_store):
    question_df = create_literal_df(
        spark, [(1, [1.0, 0.0])], "question_id bigint, embedding array<float>"
    )
    top_hits = []
    for collection in vector_store.create(
        Settings("by angle", 2), Settings("by distance", 2, "l2")
    ):
        collection.load(records(spark, aligned=[9.0, 0.0], close=[1.0, 0.5]))
        top_hits += collect_sorted_tuples(
            collection.search(question_df, 1), "record_id", "score"
        )
    assert top_hits == [("aligned", 1.0), ("close", 0.25)]


def test_drop_removes_only_target_and_reports_missing_collection(spark, vector_store):
    retained_collection, dropped_collection = vector_store.create(
        Settings("kept", 1), Settings("dropped", 1)
    )
    for collection in (retained_collection, dropped_collection):
        collection.insert(records(spark, a=[1.0]))
    assert vector_store.drop("dropped") == (True, [])
    assert not list(Path(dropped_collection.table.folder.path).rglob("*.parquet"))
    assert vector_store.drop("dropped") == (False, [])
    assert vector_store.open("kept").rows().count() == 1
    assert vector_store.create(Settings("dropped", 5))[0].rows().isEmpty()


def test_embed_questions_rejects_mismatched_embedder(spark, empty_shop, out, tmp_path):
    corpus.embed_384(spark, empty_shop, out)
    with pytest.raises(CollectionError):
        corpus.embed_questions(
            spark, empty_shop, out, make_spy_embedder(Notebook(tmp_path), dim=384)
        )


def test_precomputed_vector_collection_rejects_text_embedding(spark, vector_store):
    (collection,) = vector_store.create(Settings("notes", 8))
    with pytest.raises(CollectionError):
        collection.merge(make_sentences_df(spark, a="text"))
    with pytest.raises(CollectionError):
        collection.with_embedder(hashing_embedder(8))


def test_merge_embeds_only_latest_version_in_batch(spark, vector_store, tmp_path):
    recorder = Notebook(tmp_path)
    (collection,) = vector_store.for_texts({"notes": make_spy_embedder(recorder)})
    versions_df = spark.range(1000).selectExpr(
        "'a' AS record_id",
        "'note' AS entity",
        "string(id) AS sentence",
        "id AS position",
    )
    collection.merge(versions_df)
    assert recorder.take() == ["999"]


def test_refresh_embeds_only_changed_records_and_is_idempotent(
    spark, vector_store, tmp_path
):
    recorder = Notebook(tmp_path)
    (collection,) = vector_store.for_texts({"notes": make_spy_embedder(recorder)})
    collection.load(make_sentences_df(spark, same="same", edited="old", gone="gone"))
    recorder.take()
    source_df = make_sentences_df(spark, same="same", edited="Old", added="added")
    applied_changes = collect_sorted_tuples(
        collection.refresh(source_df), "record_id", "change_type"
    )
    assert applied_changes == [
        ("added", "insert"),
        ("edited", "update"),
        ("gone", "delete"),
    ]
    assert recorder.take() == ["Old", "added"]
    assert_same_rows(collection.rows("entity", "sentence"), source_df)
    assert collection.refresh(source_df).isEmpty() and recorder.take() == []


def test_later_change_overwrites_refreshed_record(spark, vector_store):
    (collection,) = vector_store.for_texts({"notes": hashing_embedder(8)})
    collection.merge(
        make_sentences_df(spark, a="stale").selectExpr("*", "5 AS position")
    )
    collection.merge(
        make_sentences_df(spark, b="busy").selectExpr("*", "900 AS position")
    )
    collection.refresh(make_sentences_df(spark, a="repaired", b="busy"))
    collection.merge(
        make_sentences_df(spark, a="newer").selectExpr("*", "6 AS position")
    )
    assert collect_sorted_tuples(collection.rows("sentence")) == [
        ("a", "newer"),
        ("b", "busy"),
    ]


@pytest.mark.parametrize(
    "job",
    [
        store.vector_insert,
        store.vector_upsert,
        store.vector_delete,
        store.collection_open,
        store.collection_compact,
    ],
    ids=lambda job: job.__name__,
)
def test_store_job_is_idempotent(spark, odd_shop, out, job):
    first_result = job(spark, odd_shop, out).toArrow()
    assert_same_rows(job(spark, odd_shop, out), first_result)


def test_invalid_writes_are_quarantined_with_reason(spark, odd_shop, out, folder):
    store.vector_upsert(spark, odd_shop, out)
    quarantined_df = read_report(folder / "refused_adds").union(
        read_report(folder / "refused_upserts")
    )
    assert_same_rows(
        quarantined_df,
        store.collection_create(spark, odd_shop).filter("call_type <> 'delete'"),
    )


def test_compaction_leaves_one_stored_version_per_record(spark, odd_shop, out, folder):
    compacted_df = store.collection_compact(spark, odd_shop, out, batches=4)
    assert not compacted_df.filter("versions_dropped > 0").isEmpty()
    collections = store.open_shop_collections(folder)
    assert [len(collection.table.writes) for collection in collections] == [1, 1]
    versions_df = store.union_collections(
        collections,
        lambda collection: collection.table.read().select("record_id", "position"),
    )
    assert_same_rows(
        versions_df, compacted_df.select("collection_name", "record_id", "call_id")
    )
