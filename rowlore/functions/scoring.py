"""Vector similarity scoring and per-task top-k selection."""

from collections.abc import Callable, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowlore.functions.batches import chunks
from rowlore.functions.vectors import select_product_dtype, iter_matrices

_MAX_SCORES_PER_BATCH = 2**21
_MAX_VECTORS_PER_BATCH = 1024
_ROUNDING_MARGIN = 2e-6


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.vecdot(matrix, matrix)


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit length in double precision. All-zero rows are unchanged."""
    matrix = matrix.astype(np.float64, copy=False)
    norms = np.sqrt(squared_norms(matrix))
    return matrix / np.where(norms > 0, norms, 1)[:, None]


def cosines(queries: np.ndarray, records: np.ndarray) -> np.ndarray:
    """Return pairwise cosine similarities between queries and records, with NaN for zero vectors.

    A single square root of the product keeps results such as 1/128 exact, so they round correctly.
    """
    dtype = select_product_dtype(queries, records)
    queries = queries.astype(dtype, copy=False)
    records = records.astype(dtype, copy=False)
    scale = np.multiply.outer(
        squared_norms(queries), squared_norms(records), dtype=np.float64
    )
    with np.errstate(invalid="ignore"):
        return np.divide(queries @ records.T, np.sqrt(scale, out=scale), out=scale)


def squared_distances(queries: np.ndarray, records: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances between queries and records."""
    queries = queries.astype(np.float64, copy=False)
    records = records.astype(np.float64, copy=False)
    scale = np.add.outer(squared_norms(queries), squared_norms(records))
    distances = np.maximum(scale - 2 * (queries @ records.T), 0)
    # The subtraction above suffers catastrophic cancellation for nearby vectors with large norms.
    is_inexact = (scale > 1e4) & (distances < scale / 16)
    for row in np.flatnonzero(is_inexact.any(axis=1)):
        distances[row, is_inexact[row]] = squared_norms(
            records[is_inexact[row]] - queries[row]
        )
    return distances


def round_to_six_decimals(values: np.ndarray) -> np.ndarray:
    """Round half away from zero to six decimals, normalizing negative zero."""
    return np.trunc(values * 1e6 + np.copysign(0.5, values)) / 1e6 + 0.0


def get_scoring_batch_size(num_targets: int) -> int:
    """Return how many vectors to score against ``num_targets`` vectors in one matrix multiplication."""
    return int(
        np.clip(
            _MAX_SCORES_PER_BATCH // max(num_targets, 1), 64, _MAX_VECTORS_PER_BATCH
        )
    )


class Metric(NamedTuple):
    """A scoring function and the ``sign`` that converts its scores to costs (lower is better)."""

    scores: Callable[[np.ndarray, np.ndarray], np.ndarray]
    sign: int


METRICS = {"cosine": Metric(cosines, -1), "l2": Metric(squared_distances, 1)}


class TopKAccumulator:
    """Track the top-k records per query within a task. Memory use is bounded regardless of the record count.

    ``queries`` holds each query's ``vector`` and result limit ``_k``. Queries are identified by row
    index (``_slot``). Results include ``record_columns``, the first of which is the tie-breaker.
    """

    def __init__(
        self, queries: pa.Table, metric: Metric, record_columns: Sequence[str]
    ):
        self._queries = queries.combine_chunks()
        self._metric = metric
        self._record_columns = list(record_columns)
        self._key = self._record_columns[0]
        self._k = queries["_k"].to_numpy().astype(np.int64)
        self._worst_allowed = np.full(len(queries), np.inf)
        self._pieces: list[pa.Table] = []
        self._size = 0
        self._room = 2 * self._k.sum()
        # The k-th result of each query that had k results at the last trim.
        self._last_entries: pa.Table | None = None

    def offer(self, query_ids: np.ndarray, records: pa.RecordBatch) -> None:
        """Score records against the queries at row indices ``query_ids`` and buffer the top-k candidates."""
        query_groups = [
            (batch_ids[indices], query_matrix)
            for batch_ids in np.split(
                query_ids,
                range(_MAX_VECTORS_PER_BATCH, len(query_ids), _MAX_VECTORS_PER_BATCH),
            )
            for indices, query_matrix in iter_matrices(
                self._queries["vector"].take(batch_ids)
            )
        ]
        for chunk in chunks(records, _MAX_VECTORS_PER_BATCH):
            for record_group, query_group in product(
                iter_matrices(chunk["vector"]), query_groups
            ):
                self._score(*query_group, chunk, *record_group)

    def hits(self) -> list[pa.RecordBatch]:
        """Return the current top-k results: query columns except ``vector``, record columns and ``score``."""
        if not self._size:
            return []
        top_k = self._trim()
        query_rows = self._queries.drop_columns("vector").take(top_k["_slot"])
        scores = self._metric.sign * top_k["_cost"].to_numpy() + 0.0
        columns = [
            *query_rows.columns,
            *top_k.select(self._record_columns).columns,
            scores,
        ]
        names = [*query_rows.column_names, *self._record_columns, "score"]
        return pa.table(columns, names).to_batches(max_chunksize=2**15)

    def _score(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        records: pa.RecordBatch,
        indices: np.ndarray,
        matrix: np.ndarray,
    ) -> None:
        """Score ``matrix`` (the record vectors at ``indices``) against ``queries`` (the vectors for ``query_ids``)."""
        if matrix.shape[1] != queries.shape[1]:
            raise ValueError(
                f"Vectors of {queries.shape[1]} and {matrix.shape[1]} values can't be compared."
            )
        rows, cols, costs = self._contenders(
            query_ids, self._metric.sign * self._metric.scores(queries, matrix)
        )
        query_idx, record_idx = query_ids[rows], indices[cols]
        if len(query_idx) > 2 * self._k[query_ids].sum():
            selected = self._ahead_on_ties(
                query_idx, costs, records[self._key], record_idx
            )
            query_idx, record_idx, costs = (
                query_idx[selected],
                record_idx[selected],
                costs[selected],
            )
        if len(query_idx):
            candidate_columns = {
                name: records[name].take(record_idx) for name in self._record_columns
            }
            self._pieces.append(
                pa.table(candidate_columns | {"_slot": query_idx, "_cost": costs})
            )
            self._size += len(query_idx)
        if self._size > self._room:
            self._trim()

    def _contenders(
        self, query_ids: np.ndarray, costs: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the row index, column index and rounded cost of each top-k candidate in ``costs``."""
        k = self._k[query_ids]
        thresholds = self._worst_allowed[query_ids]
        # Ranking uses rounded costs, so keep any cost that could round to the threshold.
        is_candidate = costs <= thresholds[:, None] + _ROUNDING_MARGIN
        if np.count_nonzero(is_candidate) > 2 * k.sum():
            rows_with_k = np.flatnonzero(k <= costs.shape[1])
            thresholds[rows_with_k] = np.fmin(
                thresholds[rows_with_k], np.sort(costs)[rows_with_k, k[rows_with_k] - 1]
            )
            self._worst_allowed[query_ids] = thresholds
            is_candidate = costs <= thresholds[:, None] + _ROUNDING_MARGIN
        rows, cols = np.divmod(np.flatnonzero(is_candidate), costs.shape[1])
        return rows, cols, round_to_six_decimals(costs[rows, cols])

    def _ahead_on_ties(
        self,
        query_idx: np.ndarray,
        costs: np.ndarray,
        keys: pa.Array,
        record_idx: np.ndarray,
    ) -> np.ndarray:
        """Return top-k candidate indices after breaking ties by key, which is needed for heavily duplicated vectors.

        Candidates that don't outrank their query's current k-th result are pruned before sorting.
        """
        kth_costs = np.full(len(self._k), np.inf)
        kth_ranks = np.zeros(len(self._k), np.uint64)
        if (kth_hits := self._last_entries) is None:
            key_ranks = pc.rank(keys).to_numpy()
        else:
            key_ranks = pc.rank(
                pa.chunked_array([keys, *kth_hits[self._key].chunks])
            ).to_numpy()
            kth_costs[kth_hits["_slot"]], kth_ranks[kth_hits["_slot"]] = (
                kth_hits["_cost"],
                key_ranks[len(keys) :],
            )
        ranks = key_ranks[record_idx]
        eligible = np.flatnonzero(
            np.where(
                costs == kth_costs[query_idx],
                ranks < kth_ranks[query_idx],
                costs < kth_costs[query_idx],
            )
        )
        order = eligible[
            np.lexsort((ranks[eligible], costs[eligible], query_idx[eligible]))
        ]
        return order[
            _positions_within_runs(query_idx[order]) < self._k[query_idx[order]]
        ]

    def _trim(self) -> pa.Table:
        """Trim the buffer to the top ``k`` per query and use the k-th cost as the threshold for later records."""
        candidates = pa.concat_tables(self._pieces).combine_chunks()
        sort_columns = ["_slot", "_cost", self._key]
        order = pc.sort_indices(
            candidates, [(name, "ascending") for name in sort_columns]
        ).to_numpy()
        query_idx = candidates["_slot"].to_numpy()[order]
        remaining_capacity = self._k[query_idx] - 1 - _positions_within_runs(query_idx)
        kth_hits = self._last_entries = candidates.select(sort_columns).take(
            order[remaining_capacity == 0]
        )
        self._worst_allowed[kth_hits["_slot"]] = kth_hits["_cost"]
        top_k = candidates.take(order[remaining_capacity >= 0])
        self._pieces, self._size = [top_k], len(top_k)
        return top_k


def _positions_within_runs(sorted_values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values. Input must be ascending."""
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)
