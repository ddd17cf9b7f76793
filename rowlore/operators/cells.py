"""Cluster each collection's vectors into cells using spherical k-means on Spark.

Each iteration scans all training examples and shuffles only partial sums. Collections are trained together
but converge independently. Initial centroids are selected by hash and sums use fixed-point integers, so a
collection's cells depend only on its own vectors, not on other collections, row order, partitioning or
retries. MLlib's k-means doesn't guarantee this, and it compares a vector with one centroid at a time.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, expr

from rowlore.functions import scoring, vectors
from rowlore.functions.batches import groups
from rowlore.functions.columns import hash_bucket, lookup
from rowlore.operators.calls import RECORD_KEY
from rowlore.operators.centres import CELL_KEY, CENTROID_SCHEMA, Centroids
from rowlore.operators.ranking import top_k
from rowlore.operators.skew import measured_join
from rowlore.sources.files import materialized

# Yields about 360 cells with about 360 training vectors each.
MAX_TRAINING_EXAMPLES = 2**17

_MAX_ITERATIONS = 50
_FIXED_POINT_SCALE = 2**24
_WARM_UP_ITERATIONS = 3
_SETTLED_SHARE = 0.87
_CELLS_PER_BATCH = 128
_MAX_BUFFERED_SUMS = 16_384

_ID_COLUMNS = ["record_id"]


class ConvergenceError(Exception):
    """Raised when clustering doesn't converge within the iteration limit. Nothing has been persisted."""


class ClusteringResult(NamedTuple):
    """Points with their ``cell``, and the centroids: each cell's mean unit vector, over the sample if one was used."""

    members: DataFrame
    centres: Centroids
    is_sampled: bool = False


def fit_cells(
    points: DataFrame, most_passes: int = _MAX_ITERATIONS
) -> ClusteringResult:
    """Fit ``ceil(sqrt(n))`` cells for each collection of ``n`` non-zero vectors.

    After a few warm-up iterations, a collection converges once nearly all its points are nearest to their
    own cell's centroid. This usually takes one more iteration and is capped at ``most_passes``.
    """
    points = materialized(points)
    return _fit_until_converged(points, _count_by_collection(points), most_passes)


def fit_cells_from_sample(
    points: DataFrame, max_examples: int = MAX_TRAINING_EXAMPLES
) -> ClusteringResult:
    """Fit cells like ``fit_cells``, but train larger collections on a sample of about ``max_examples`` vectors.

    Vectors are sampled by id hash, then every point is assigned to its nearest centroid in a single pass.
    The sample size also bounds the number of cells, so the cost is linear in the number of points.
    ``points`` is scanned several times, so it should come from a persisted table.
    """
    collection_sizes = _count_by_collection(points)
    if max(collection_sizes.values(), default=0) <= max_examples:
        return _fit_until_converged(points, collection_sizes, _MAX_ITERATIONS)
    sample = points.filter(
        hash_bucket(lookup("collection_name", collection_sizes), *_ID_COLUMNS)
        < max_examples
    )
    centroids = fit_cells(sample.select(*RECORD_KEY, "vector", "norm")).centres
    return ClusteringResult(
        centroids.assign(points, _ID_COLUMNS), centroids, is_sampled=True
    )


def _count_by_collection(points: DataFrame) -> dict[str, int]:
    # Safe to collect: there is only one row per collection.
    return dict(points.groupBy("collection_name").count().collect())


def _fit_until_converged(
    points: DataFrame, collection_sizes: Mapping[str, int], most_passes: int
) -> ClusteringResult:
    centroids = _init_centroids(
        points,
        {name: math.isqrt(size - 1) + 1 for name, size in collection_sizes.items()},
    )
    for _ in range(_WARM_UP_ITERATIONS):
        centroids = _compute_centroids(centroids.assign(points, _ID_COLUMNS))

    # Assign points to the current centroids, then use the resulting cell means as the next centroids.
    unconverged = set(collection_sizes)
    final_centroids = []
    final_means = []
    for _ in range(most_passes):
        members = centroids.assign(
            _filter_by_collections(points, unconverged), _ID_COLUMNS
        )
        means = _compute_centroids(members)
        converged = _find_converged_collections(members, means)
        if converged == set(collection_sizes):
            return ClusteringResult(members, means)
        final_centroids.append(_filter_by_collections(centroids.frame, converged))
        final_means.append(_filter_by_collections(means.frame, converged))
        unconverged = unconverged - converged
        centroids = means
        if not unconverged:
            centroids, means = (
                Centroids(reduce(DataFrame.union, dfs))
                for dfs in (final_centroids, final_means)
            )
            return ClusteringResult(centroids.assign(points, _ID_COLUMNS), means)
    raise ConvergenceError(
        f"The cells of {', '.join(sorted(unconverged))} were still moving after {most_passes} passes."
    )


def _filter_by_collections(df: DataFrame, names: set[str]) -> DataFrame:
    return df.filter(col("collection_name").isin(names))


def _init_centroids(points: DataFrame, cell_counts: Mapping[str, int]) -> Centroids:
    """Select initial centroids: one vector for each of the distinct directions with the lowest hashes."""
    directions = (
        points.withColumn("direction", arrow_udf(_hash_directions, "bigint")("vector"))
        .groupBy("collection_name", "direction")
        .agg(F.min("record_id").alias("record_id"))
    )
    max_cells = max(cell_counts.values(), default=1)
    ranked = top_k(
        directions,
        ["collection_name"],
        ["direction"],
        max_cells,
        rank="rank",
        spread_by="direction",
    )
    seed_keys = ranked.filter(col("rank") <= lookup("collection_name", cell_counts))
    seeds = measured_join(points, seed_keys, RECORD_KEY, spread_by=_ID_COLUMNS)
    return Centroids(
        seeds.selectExpr(
            "collection_name", "rank - 1 AS cell", "1L AS members", "vector"
        )
    )


def _find_converged_collections(members: DataFrame, centroids: Centroids) -> set[str]:
    """Return the collections in which nearly all members are nearest to their own cell's centroid."""
    reassigned = centroids.assign(members, _ID_COLUMNS, "nearest")
    unchanged_fractions = reassigned.groupBy("collection_name").agg(
        avg(expr("int(cell = nearest)"))
    )
    return {
        name
        for name, fraction in unchanged_fractions.collect()
        if fraction >= _SETTLED_SHARE
    }


def _compute_centroids(members: DataFrame) -> Centroids:
    """Compute the mean of each cell's unit vectors. Map-side aggregation avoids skew from very large cells."""
    partial_sums = members.select(*CELL_KEY, "vector").mapInArrow(
        _sum_members, CENTROID_SCHEMA
    )
    return Centroids(
        partial_sums.repartition(*CELL_KEY).mapInArrow(_average_sums, CENTROID_SCHEMA)
    )


def _sum_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, sums = Counter(), defaultdict(int)

    def flush() -> Iterator[pa.RecordBatch]:
        for cell_keys in batched(list(sums), _CELLS_PER_BATCH):
            yield _build_centroid_batch(
                cell_keys,
                counts,
                pa.array([sums.pop(key).tobytes() for key in cell_keys]),
            )
        counts.clear()

    for batch in batches:
        for (name,), members in groups(batch, ["collection_name"]):
            members = members.sort_by("cell")
            cell_ids, offsets, sizes = np.unique(
                members["cell"].to_numpy(), return_index=True, return_counts=True
            )
            totals = np.add.reduceat(
                _to_fixed_point_unit_vectors(vectors.as_matrix(members["vector"])),
                offsets,
            )
            for cell_id, size, total in zip(cell_ids.tolist(), sizes.tolist(), totals):
                counts[name, cell_id] += size
                sums[name, cell_id] += total
        if len(sums) > _MAX_BUFFERED_SUMS:
            yield from flush()
    yield from flush()


def _average_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, sums = Counter(), defaultdict(int)
    for batch in batches:
        for name, cell_id, count, partial_sum in zip(*batch.to_pydict().values()):
            counts[name, cell_id] += count
            sums[name, cell_id] += np.frombuffer(partial_sum, np.int64)
    for cell_keys in batched(sums, _CELLS_PER_BATCH):
        means = pa.array(
            [sums[key] / (counts[key] * _FIXED_POINT_SCALE) for key in cell_keys]
        )
        yield _build_centroid_batch(
            cell_keys,
            counts,
            vectors.build_packed_array(
                vectors.iter_matrices(means), len(cell_keys)
            ).field("vector"),
        )


def _build_centroid_batch(
    cell_keys: Sequence[tuple[str, int]], counts: Counter, values: pa.Array
) -> pa.RecordBatch:
    names, cell_ids = zip(*cell_keys)
    columns = [
        pa.array(names),
        pa.array(cell_ids, pa.int32()),
        pa.array([counts[key] for key in cell_keys]),
        values,
    ]
    return pa.record_batch(columns, [*CELL_KEY, "members", "vector"])


def _to_fixed_point_unit_vectors(matrix: np.ndarray) -> np.ndarray:
    return np.rint(scoring.l2_normalize(matrix) * _FIXED_POINT_SCALE).astype(np.int64)


def _hash_directions(column: pa.Array) -> pa.Array:
    hashes = np.zeros(len(column), np.int64)
    for indices, matrix in vectors.iter_matrices(column):
        hashes[indices] = _to_fixed_point_unit_vectors(matrix) @ np.random.PCG64(
            0
        ).random_raw(matrix.shape[1]).view(np.int64)
    return pa.array(hashes)
