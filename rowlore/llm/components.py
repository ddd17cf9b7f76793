"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into its lowest-hash neighbour, itself included. That removes a constant
fraction of the nodes in expectation for any graph, so even a chain takes logarithmically many iterations.
An iteration is an aggregation and two salted joins, and never collects a node's adjacency list.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from rowlore.functions.batches import chunks
from rowlore.llm.frames import prepare_session
from rowlore.operators.skew import salted_join
from rowlore.settings import Limit
from rowlore.sources.files import materialized

# Contract until at most this many edges (16 MB) remain, then finish in one task. Doesn't affect component membership.
MAX_LOCAL_EDGES = Limit("spark.rowlore.llm.remainingLinks", 1_000_000)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a materialized table mapping each ``node`` in the edges ``(one, other)`` to its ``component``.

    Node ids are longs, and each component is labelled with an arbitrary member's id. Every iteration is
    materialized to shared storage, so losing an executor reruns only that executor's tasks.
    """
    prepare_session(edges.sparkSession)
    return _contract_components(materialized(edges.select("one", "other")), 0)


def _contract_components(edges: DataFrame, iteration: int) -> DataFrame:
    if edges.count() <= MAX_LOCAL_EDGES.of(edges.sparkSession):
        return materialized(
            edges.coalesce(1).mapInArrow(
                _run_union_find, "node bigint, component bigint"
            )
        )

    endpoints = edges.toDF("node", "near").union(edges.select("other", "one"))
    neighbourhoods = endpoints.select(
        "node", explode(array("node", "near")).alias("near")
    )
    min_hash_neighbour = min_by("near", xxhash64(lit(iteration), "near"))
    parents = materialized(
        neighbourhoods.groupBy("node").agg(min_hash_neighbour.alias("parent"))
    )

    joined = salted_join(
        edges, parents.toDF("one", "one_parent"), ["one"], spread_by=["other"]
    )
    joined = salted_join(
        joined, parents.toDF("other", "other_parent"), ["other"], spread_by=["one"]
    )
    endpoints = "one_parent", "other_parent"
    contracted = joined.select(
        least(*endpoints).alias("one"), greatest(*endpoints).alias("other")
    ).filter("one != other")
    parent_components = _contract_components(
        materialized(contracted.distinct()), iteration + 1
    ).toDF("parent", "component")
    labelled = salted_join(
        parents, parent_components, ["parent"], "left", spread_by=["node"]
    )
    return materialized(
        labelled.select("node", coalesce("component", "parent").alias("component"))
    )


def _run_union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find with path compression, attaching roots to smaller roots until no edge spans two trees."""
    endpoints = [
        np.column_stack([batch["one"].to_numpy(), batch["other"].to_numpy()])
        for batch in batches
    ]
    nodes, edges = np.unique(
        np.concatenate([np.empty((0, 2), np.int64), *endpoints]), return_inverse=True
    )
    edges = edges.reshape(-1, 2)
    roots = np.arange(len(nodes))
    while len(edges):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    yield from chunks(
        pa.record_batch({"node": nodes, "component": nodes[roots]}), 2**16
    )
