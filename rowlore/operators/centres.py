"""Cell centroids of a vector index, and nearest-cell lookup."""

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    greatest,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from rowlore import settings
from rowlore.functions import scoring, vectors
from rowlore.functions.batches import group_row_indices, scatter_to_array
from rowlore.operators.nearest import nearest
from rowlore.operators.sizing import collect_if_within_limit
from rowlore.operators.skew import salted_join
from rowlore.session import ship_package
from rowlore.sources.files import materialized

CELL_KEY = ["collection_name", "cell"]
CENTROID_SCHEMA = "collection_name string, cell int, members bigint, vector binary"


class _CentreMatrix(NamedTuple):
    """One collection's centroids, sorted by cell id."""

    cells: np.ndarray
    sizes: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, centroids: pa.Table) -> "_CentreMatrix":
        centroids = centroids.sort_by("cell")
        matrix = vectors.as_matrix(centroids["vector"]).astype(np.float32, copy=False)
        return cls(
            centroids["cell"].to_numpy(), centroids["members"].to_numpy(), matrix
        )

    def costs(self, points: np.ndarray) -> np.ndarray:
        """Return negated cosine similarities to each centroid; lower is nearer.

        Rounding removes floating-point noise that depends on a point's position in the matrix product.
        """
        return -scoring.round_to_six_decimals(
            np.nan_to_num(scoring.cosines(points, self.matrix), nan=-2)
        )

    def nearest(self, points: np.ndarray) -> np.ndarray:
        """Return the lowest-cost cell for each point, scoring in float32 and rescoring only near ties."""
        norms = np.sqrt(scoring.squared_norms(self.matrix))
        approx_scores = scoring.l2_normalize(points).astype(np.float32) @ self.matrix.T
        approx_scores /= np.where(norms > 0, norms, 1)
        approx_scores[:, norms == 0] = -2
        best_indices = approx_scores.argmax(axis=1)
        tolerance = 1e-5 + 2 * points.shape[1] * np.finfo(np.float32).eps
        if (
            is_near_tie := (
                approx_scores >= approx_scores.max(axis=1, keepdims=True) - tolerance
            ).sum(axis=1)
            > 1
        ).any():
            best_indices[is_near_tie] = self.costs(points[is_near_tie]).argmin(axis=1)
        return self.cells[best_indices]


class Centroids:
    """Cell centroids, with columns ``collection_name, cell, members`` and the centroid as ``vector``.

    Centroids within the broadcast limit are broadcast to avoid shuffling the input vectors. Larger
    sets fall back to the regular nearest-neighbour search.
    """

    def __init__(self, df: DataFrame):
        spark = df.sparkSession
        ship_package(spark)
        self._fetched = collect_if_within_limit(
            df, settings.BROADCAST_CENTROIDS.of(spark)
        )
        self._frame = df
        if self._fetched is None:
            self._frame = materialized(df)
        else:
            collections = group_row_indices(self._fetched, ["collection_name"])
            by_collection = {
                name: _CentreMatrix.of(self._fetched.take(indices))
                for (name,), indices in collections
            }
            self._shared = spark.sparkContext.broadcast(by_collection)

    @property
    def frame(self) -> DataFrame:
        if self._fetched is None:
            return self._frame
        return self._frame.sparkSession.createDataFrame(
            self._fetched, self._frame.schema
        )

    def cell_counts(self) -> dict[str, int]:
        """Return the number of cells in each collection."""
        if self._fetched is None:
            return dict(self._frame.groupBy("collection_name").count().collect())
        return Counter(self._fetched["collection_name"].to_pylist())

    def assign(
        self, df: DataFrame, key: Sequence[str], output_column: str = "cell"
    ) -> DataFrame:
        """Add the cell whose centroid is nearest to each row's ``vector``; null for a null or zero vector."""
        return (
            self._with_cells(df, key, lit(1), lit(0))
            .withColumn(output_column, get("_cells", 0))
            .drop("_cells")
        )

    def route(
        self,
        df: DataFrame,
        key: Sequence[str],
        num_probes: int | Column,
        min_records: int | Column = 0,
    ) -> DataFrame:
        """Return the cells nearest to each row's ``vector`` as the key, ``collection_name, cell`` and ``cell_rank``.

        Each row gets ``num_probes`` cells, plus more as needed to cover ``min_records`` records. Ties go
        to the lower cell id. A collection without centroids routes to cell 0 only.
        """
        routed = self._with_cells(df, key, lit(num_probes), lit(min_records))
        ranked = routed.select(
            *key, "collection_name", posexplode("_cells").alias("place", "cell")
        )
        return ranked.withColumn("cell_rank", col("place") + 1).drop("place")

    def similarity(self, members: DataFrame) -> DataFrame:
        """Add each member's cosine similarity to its cell's centroid, or 0 if the centroid is a zero vector."""
        centroids = self.frame.select(*CELL_KEY, col("vector").alias("_centre"))
        joined = salted_join(members, centroids, CELL_KEY, spread_by=["record_id"])
        cosine_udf = arrow_udf(_paired_cosines, "double")
        return joined.withColumn("similarity", cosine_udf("vector", "_centre")).drop(
            "_centre"
        )

    def _with_cells(
        self, df: DataFrame, key: Sequence[str], num_probes: Column, min_records: Column
    ) -> DataFrame:
        df = df.withColumns(
            {"_probes": num_probes.cast("int"), "_covering": min_records.cast("int")}
        )
        assigned = (
            self._searched(df, key)
            if self._fetched is None
            else self._compared_in_place(df)
        )
        return assigned.drop("_probes", "_covering")

    def _compared_in_place(self, df: DataFrame) -> DataFrame:
        broadcast_centroids = self._shared

        def nearest_cells(points: pa.Array) -> pa.Array:
            batch = pa.RecordBatch.from_struct_array(points)
            results = []
            for (name, is_nonzero), indices in group_row_indices(
                batch, ["collection_name", "has_direction"]
            ):
                if is_nonzero:
                    centroids = broadcast_centroids.value.get(name)
                    chunk_size = scoring.get_scoring_batch_size(
                        len(centroids.cells) if centroids else 1
                    )
                    for chunk_indices in np.split(
                        indices, range(chunk_size, len(indices), chunk_size)
                    ):
                        results.append(
                            (
                                chunk_indices,
                                _find_nearest_cells(
                                    batch.take(chunk_indices), centroids
                                ),
                            )
                        )
            return scatter_to_array(results, len(batch), pa.list_(pa.int32()))

        point = expr(
            "struct(collection_name, vector, _probes, _covering, norm > 0 AS has_direction)"
        )
        # Mark the UDF nondeterministic so Spark doesn't inline it into filters on its result and evaluate it twice.
        return df.withColumn(
            "_cells", arrow_udf(nearest_cells, "array<int>").asNondeterministic()(point)
        )

    def _searched(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        query_key = ["_collection", *key, "_probes", "_covering"]
        df = df.withColumn("_collection", col("collection_name"))
        max_cells = greatest("_probes", "_covering")
        ranked = nearest(
            df,
            self._frame,
            max_cells,
            query_key=query_key,
            record_key="cell",
            within=["collection_name"],
        )
        preceding_records = F.sum("members").over(
            Window.partitionBy(query_key).orderBy("hit_rank")
        ) - col("members")
        selected_cells = (
            ranked.withColumn("_covered", preceding_records)
            .filter("hit_rank <= _probes OR _covered < _covering")
            .groupBy(query_key)
            .agg(
                sort_array(collect_list(struct("hit_rank", "cell")))["cell"].alias(
                    "_cells"
                )
            )
        )
        cell_ids = when(col("norm") > 0, coalesce("_cells", array(lit(0))))
        return (
            df.join(selected_cells, query_key, "left")
            .withColumn("_cells", cell_ids)
            .drop("_collection")
        )


def _find_nearest_cells(
    points: pa.RecordBatch, centroids: _CentreMatrix | None
) -> pa.Array:
    if centroids is None:
        return pa.repeat([0], len(points))
    (cell_ids, sizes, _), matrix = centroids, vectors.as_matrix(points["vector"])
    num_probes = points["_probes"].to_numpy()[:, None]
    min_records = points["_covering"].to_numpy()[:, None]
    if num_probes.max() == 1 and min_records.max() == 0:
        return pa.FixedSizeListArray.from_arrays(centroids.nearest(matrix), 1)
    order = centroids.costs(matrix).argsort(axis=1, kind="stable")
    preceding_records = sizes[order].cumsum(axis=1) - sizes[order]
    is_selected = (np.arange(len(cell_ids)) < num_probes) | (
        preceding_records < min_records
    )
    return pa.ListArray.from_arrays(
        np.append(0, is_selected.sum(axis=1).cumsum()), cell_ids[order[is_selected]]
    )


def _paired_cosines(left: pa.Array, right: pa.Array) -> pa.Array:
    cosines = np.zeros(len(left))
    for indices, left_matrix in vectors.iter_matrices(left):
        right_matrix = vectors.as_matrix(right.take(indices))
        cosines[indices] = np.vecdot(
            scoring.l2_normalize(left_matrix), scoring.l2_normalize(right_matrix)
        )
    return pa.array(cosines)
