"""Near-duplicate detection by Jaccard similarity of word shingles, using locality-sensitive hashing (LSH).

1. Compute one sketch per text. Documents with identical shingle sets collapse into a single node.
2. Split the sketches into bands. Nodes that match on a band share an LSH bucket.
3. Verify each node against its bucket's most central node using their full shingle sets. This takes one
   comparison per member and connects a near-duplicate cluster of any size.
4. Buckets that still span multiple components may contain more edges. Run an exact prefix filter on their
   nodes and verify the resulting candidate pairs. No bucket is capped or skipped.

The duplicate groups are the connected components of the verified edges.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    crc32,
    explode,
    max_by,
    monotonically_increasing_id,
    xxhash64,
)

from rowlore.llm.arrays import to_list_array
from rowlore.llm.components import connected_components
from rowlore.llm.frames import (
    nest_columns,
    materialize_and_clean_up,
    make_text_udf,
    with_struct_fields,
)
from rowlore.llm.prefix_filter import find_cross_component_pairs
from rowlore.llm.shingles import (
    are_similar,
    hash_bands,
    compute_set_digests,
    build_shingle_sets,
    compute_similarity_sketches,
)
from rowlore.operators.skew import input_partition, measured_join, salted_join
from rowlore.sources.files import materialized

_DOCUMENT_KEY = ["key_hash", "text_hash"]
# Number of hash values used to break ties between equally central nodes.
_LOTS = 2**20


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, the LSH false negative rate is about five in a million for a pair at the threshold, and
    under one in ten billion at 85% similarity. Shingles are compared by their 64-bit hashes.

    Attributes:
        words: number of words per shingle.
        percent: minimum Jaccard similarity, as a percentage.
        bands, band_bins: number of bands per sketch and bins per band.
    """

    words: int = 5
    percent: int = 75
    bands: int = 32
    band_bins: int = 4

    def __post_init__(self):
        if (
            min(self.words, self.bands, self.band_bins) < 1
            or not 1 <= self.percent <= 100
        ):
            raise ValueError(
                "words, bands and band_bins must be positive, and percent between 1 and 100."
            )


def find_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Assign each row to a near-duplicate group.

    Returns ``key``, ``n_shingles``, ``component_id`` (the group's smallest key) and a ``kept`` flag per row.
    A text that is null or has no words has no shingles and forms a singleton group. Each row is grouped by its
    own text, even if its key is duplicated. A null key is kept only if its group has no non-null key.
    """
    groups = materialize_and_clean_up(lambda: _groups(documents, similarity, key, text))
    return groups.select(col("key").alias(key), "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that ``find_groups`` marks as kept, with all columns, deduplicated on key and text."""

    def find_duplicate_keys() -> DataFrame:
        key_counts = (
            _groups(documents, similarity, key, text)
            .groupBy(*_DOCUMENT_KEY, "kept")
            .count()
        )
        return key_counts.filter("NOT kept OR count > 1").drop("count")

    duplicate_keys = materialize_and_clean_up(find_duplicate_keys)
    rows = nest_columns(documents, key_hash=xxhash64(key), text_hash=xxhash64(text))
    deduped = measured_join(
        rows,
        duplicate_keys.drop("kept"),
        _DOCUMENT_KEY,
        "left_anti",
        spread_by=[input_partition()],
    )
    if not (retained_keys := duplicate_keys.filter("kept").drop("kept")).isEmpty():
        exact_duplicates = measured_join(
            rows,
            retained_keys,
            _DOCUMENT_KEY,
            "left_semi",
            spread_by=[input_partition()],
        )
        deduped = deduped.unionByName(exact_duplicates.dropDuplicates(_DOCUMENT_KEY))
    return deduped.select("row.*")


def _groups(
    documents: DataFrame, similarity: SimilarityConfig, key: str, text: str
) -> DataFrame:
    rows = documents.select(col(key).alias("key"), col(text).alias("text"))
    rows = rows.withColumns(
        {"key_hash": xxhash64("key"), "text_hash": xxhash64("text")}
    )
    sketches = materialized(
        _compute_sketches(rows, similarity).withColumn(
            "row_no", monotonically_increasing_id()
        )
    )
    nonempty = sketches.filter("size > 0")
    nodes = materialized(
        nonempty.groupBy("digest").agg(
            F.min("row_no").alias("node"), F.min("key").alias("least_key")
        )
    )
    unique_sketches = nonempty.withColumnRenamed("row_no", "node").join(
        nodes.select("node"), "node", "left_semi"
    )

    members = materialized(_find_shared_buckets(unique_sketches))
    candidate_keys = sketches.select(col("row_no").alias("node"), *_DOCUMENT_KEY).join(
        members, "node", "left_semi"
    )
    texts = measured_join(
        rows, candidate_keys, _DOCUMENT_KEY, spread_by=[input_partition()]
    ).select("node", "text")
    components = _find_duplicate_components(
        members, materialized(texts.distinct()), similarity
    )

    connected_nodes = nodes.join(components, "node")
    component_ids = connected_nodes.groupBy("component").agg(
        F.min("least_key").alias("component_id")
    )
    labels = salted_join(components, component_ids, ["component"], spread_by=["node"])
    groups = nodes.join(labels, "node", "left").select(
        "digest", coalesce("component_id", "least_key").alias("group")
    )
    grouped = salted_join(nonempty, groups, ["digest"], spread_by=["row_no"])
    return grouped.unionByName(
        sketches.filter("size = 0").withColumn("group", col("key"))
    ).select(
        "key",
        *_DOCUMENT_KEY,
        col("size").alias("n_shingles"),
        col("group").alias("component_id"),
        col("key").eqNullSafe(col("group")).alias("kept"),
    )


def _compute_sketches(df: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Replace ``text`` with the ``size``, ``digest`` and LSH ``buckets`` of its shingle set."""

    def sketch_texts(texts: pa.Array) -> pa.Array:
        shingles, offsets = build_shingle_sets(texts, similarity.words)
        sketches = compute_similarity_sketches(
            shingles, offsets, similarity.bands * similarity.band_bins
        )
        buckets = to_list_array(
            hash_bands(sketches, similarity.bands).ravel(),
            similarity.bands * np.arange(len(offsets)),
        )
        columns = [np.diff(offsets), compute_set_digests(shingles, offsets), buckets]
        return pa.StructArray.from_arrays(columns, ["size", "digest", "buckets"])

    sketch_udf = make_text_udf(
        df.sparkSession,
        sketch_texts,
        "size bigint, digest binary, buckets array<bigint>",
    )
    return with_struct_fields(df, sketch_udf("text")).drop("text")


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return one row per ``bucket`` and ``node`` for buckets with more than one node.

    ``members`` is the bucket size and ``typical`` is a centrality score. The node with the largest total
    bucket size is the most representative of its cluster.
    """
    entries = sketches.select("node", (crc32("digest") % _LOTS).alias("lot"), "buckets")
    entries = entries.select("node", "lot", explode("buckets").alias("bucket"))
    shared_buckets = (
        entries.groupBy("bucket").agg(count("*").alias("members")).filter("members > 1")
    )
    members = measured_join(entries, shared_buckets, ["bucket"], spread_by=["node"])
    centrality = F.sum("members").over(Window.partitionBy("node"))
    return members.select(
        "bucket", "node", "members", (centrality * _LOTS + col("lot")).alias("typical")
    )


def _find_duplicate_components(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return connected components covering every edge that an all-pairs comparison within each bucket would find."""
    hubs = materialized(
        members.groupBy("bucket").agg(max_by("node", "typical").alias("hub"))
    )
    hub_pairs = salted_join(members, hubs, ["bucket"], spread_by=["node"]).filter(
        "node != hub"
    )
    hub_pairs = materialized(
        hub_pairs.select("node", "hub").distinct().toDF("one", "other")
    )
    components = connected_components(
        _verify_candidate_pairs(hub_pairs, texts, similarity)
    )

    labeled = members.filter("members > 2").join(components, "node", "left")
    labeled = materialized(
        labeled.select(
            "bucket", "node", coalesce("component", "node").alias("component")
        )
    )
    mixed_buckets = (
        labeled.groupBy("bucket")
        .agg((F.min("component") != F.max("component")).alias("mixed"))
        .filter("mixed")
    )
    unresolved = (
        measured_join(
            labeled, mixed_buckets, ["bucket"], "left_semi", spread_by=["node"]
        )
        .drop("bucket")
        .distinct()
    )

    def shingle_texts(batch: pa.Array) -> pa.Array:
        shingles, offsets = build_shingle_sets(batch, similarity.words)
        return to_list_array(shingles.view(np.int64), offsets)

    shingles_col = make_text_udf(texts.sparkSession, shingle_texts, "array<bigint>")(
        "text"
    )
    sets = materialized(
        texts.join(unresolved, "node").select(
            "node", "component", shingles_col.alias("shingles")
        )
    )
    if (
        sets.isEmpty()
        or (
            pairs := materialized(find_cross_component_pairs(sets, similarity.percent))
        ).isEmpty()
    ):
        return components
    return connected_components(
        _verify_candidate_pairs(pairs, texts, similarity).union(components)
    )


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Filter materialized ``(one, other)`` pairs to those whose full shingle sets meet the Jaccard threshold."""

    @arrow_udf("boolean")
    def is_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            are_similar(left, right, similarity.words, similarity.percent), pa.bool_()
        )

    pairs = salted_join(
        pairs, texts.toDF("one", "one_text"), ["one"], spread_by=["other"]
    )
    pairs = salted_join(
        pairs, texts.toDF("other", "other_text"), ["other"], spread_by=["one"]
    )
    return pairs.filter(
        is_similar.asNondeterministic()("one_text", "other_text")
    ).select("one", "other")
