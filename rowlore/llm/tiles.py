"""Batch top-k vector search, partitioned into tiles of bounded size.

Queries and vectors are hash-partitioned into blocks by id, so duplicate vectors are distributed evenly. Each
task scans one vector block for one query block and emits ``k`` hits per query. Search methods differ in their
pre-filter (``Tile.screen``), a cheap test that prunes most pairs before the exact inner product is computed.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    forall,
    isnotnull,
    lit,
    sequence,
)

from rowlore.functions.columns import hash_bucket
from rowlore.llm.arrays import positions_within_rows
from rowlore.llm.frames import prepare_session
from rowlore.operators.ranking import top_k
from rowlore.settings import Limit

# Approximate number of values per block. Larger blocks use more memory but are replicated less in the shuffle.
BLOCK_VALUES = Limit("spark.rowlore.llm.blockValues", 2**20)

_QUERY_BATCH_SIZE = 256
_VECTOR_BATCH_SIZE = 1024
_PRODUCT_VALUES_PER_BATCH = 2**16
_MAX_INT64 = 2**63 - 1


@dataclass(frozen=True)
class Tile:
    """The query and vector matrices of one tile, in a dtype with enough precision for their inner products.

    ``screen(queries, vectors, thresholds)`` takes two slices and returns a mask of the candidate pairs
    that may reach each query's score threshold.
    """

    queries: np.ndarray
    vectors: np.ndarray
    screen: Callable[[slice, slice, np.ndarray], np.ndarray]


def filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return the searchable rows as ``id`` and ``vector``.

    Drops rows with a null id, and vectors that are null, empty or contain a null, NaN or infinity.
    Deduplicates by id, keeping the greatest vector.
    """
    is_finite = forall(
        "vector",
        lambda value: coalesce(F.abs(value.cast("double")) < float("inf"), lit(False)),
    )
    df = df.select(
        col(id_col).cast("bigint").alias("id"), col(vector_col).alias("vector")
    )
    valid_df = df.filter(isnotnull("id") & (F.size("vector") > 0) & is_finite)
    return valid_df.groupBy("id").agg(F.max("vector").alias("vector"))


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a matrix with one row per vector."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def search_tiles(
    queries: DataFrame,
    vectors: DataFrame,
    build_tile: Callable[[pa.Table, pa.Table], Tile],
    *,
    k: int,
    score_type: str,
    skip_own: bool,
) -> DataFrame:
    """Return each query's top ``k`` vectors by inner product, as ``query_id, rank, vec_id, score``.

    A query is only compared with vectors of the same dimension. Both inputs are read twice and must have
    a unique ``id`` and a ``vector`` column.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    prepare_session(vectors.sparkSession)
    num_query_blocks = _count_required_blocks(queries, k)
    num_vector_blocks = _count_required_blocks(vectors, k)

    def group_by_tile(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        replica_col: str,
        num_replicas: int,
    ):
        return df.select(
            *(col(name).alias(name) for name in df.columns),
            F.size("vector").alias("length"),
            hash_bucket(num_blocks, "id").cast("int").alias(block_col),
            explode(sequence(lit(0), lit(num_replicas - 1))).alias(replica_col),
        ).groupBy("length", "query_block", "vector_block")

    def scan_tile(query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
        if not len(query_table) or not len(vector_table):
            return pa.table({})
        vector_table = vector_table.sort_by("id")
        tile = build_tile(query_table, vector_table)
        query_ids = query_table["id"].to_numpy()
        ids = vector_table["id"].to_numpy()
        self_match_idx = np.where(
            np.isin(query_ids, ids) & skip_own, np.searchsorted(ids, query_ids), -1
        )
        results = [
            _scan_top_k(tile, start, self_match_idx, k)
            for start in range(0, len(query_ids), _QUERY_BATCH_SIZE)
        ]
        query_idx, vector_idx, scores = map(np.concatenate, zip(*results))
        scores = scores.astype(np.int64 if score_type == "bigint" else np.float64)
        return pa.table(
            {
                "query_id": query_ids[query_idx],
                "vec_id": ids[vector_idx],
                "score": scores,
            }
        )

    hits = (
        group_by_tile(
            queries, "query_block", num_query_blocks, "vector_block", num_vector_blocks
        )
        .cogroup(
            group_by_tile(
                vectors,
                "vector_block",
                num_vector_blocks,
                "query_block",
                num_query_blocks,
            )
        )
        .applyInArrow(scan_tile, f"query_id bigint, vec_id bigint, score {score_type}")
    )
    ranked_df = top_k(
        hits,
        ["query_id"],
        [desc("score"), "vec_id"],
        k,
        rank="rank",
        spread_by="vec_id",
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def _count_required_blocks(df: DataFrame, k: int) -> int:
    num_values = df.agg(F.sum(F.size("vector") + k)).first()[0] or 0
    return 1 + num_values // BLOCK_VALUES.of(df.sparkSession)


def _scan_top_k(
    tile: Tile, start: int, self_match_idx: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the top-k hits for one batch of a tile's queries. A query's threshold is its k-th best score so far."""
    query_slice = slice(start, start + _QUERY_BATCH_SIZE)
    queries = tile.queries[query_slice]
    self_match_idx = self_match_idx[query_slice]
    thresholds = np.full(len(queries), -np.inf)
    top_hits = []
    for vector_slice in _iter_growing_slices(len(tile.vectors), 2 * k):
        query_idx, vector_idx = np.nonzero(
            tile.screen(query_slice, vector_slice, thresholds)
        )
        vector_idx += vector_slice.start
        scores = _exact_products(queries, query_idx, tile.vectors, vector_idx)
        mask = (scores >= thresholds[query_idx]) & (
            vector_idx != self_match_idx[query_idx]
        )
        query_idx, vector_idx, scores = map(
            np.concatenate,
            zip(*top_hits, (query_idx[mask], vector_idx[mask], scores[mask])),
        )
        order = np.lexsort((vector_idx, -scores, query_idx))
        ranks = positions_within_rows(np.bincount(query_idx))
        kth_idx = order[ranks == k - 1]
        top_idx = order[ranks < k]
        thresholds[query_idx[kth_idx]] = scores[kth_idx]
        top_hits = [(query_idx[top_idx], vector_idx[top_idx], scores[top_idx])]
    query_idx, vector_idx, scores = top_hits[0]
    return query_idx + start, vector_idx, scores


def _iter_growing_slices(count: int, size: int) -> Iterator[slice]:
    """Yield slices that double in size up to a cap. The first is small because it has no threshold to prune with."""
    start = 0
    while start < count:
        size = min(size, _VECTOR_BATCH_SIZE)
        yield slice(start, start + size)
        start, size = start + size, 2 * size


def _exact_products(
    queries: np.ndarray,
    query_idx: np.ndarray,
    vectors: np.ndarray,
    vector_idx: np.ndarray,
) -> np.ndarray:
    products = paired_dot_products(queries, query_idx, vectors, vector_idx)
    return (
        products.clip(-_MAX_INT64, _MAX_INT64).astype(np.int64)
        if products.dtype == object
        else products
    )


def paired_dot_products(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute the inner products of the given row pairs. Equal pairs give equal results regardless of position."""
    products = np.empty(len(left_idx), left.dtype)
    batch_size = 1 + _PRODUCT_VALUES_PER_BATCH // left.shape[1]
    for start in range(0, len(products), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = np.einsum(
            "ij,ij->i", left.take(left_idx[batch], 0), right.take(right_idx[batch], 0)
        )
    return products
