"""Consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, SODA 2018).

Each shard has many virtual nodes on a hash ring. A key is assigned to the next node clockwise whose shard isn't
full. As a result, no shard exceeds its capacity, and adding a shard moves few keys.

Keys are assigned one arc at a time, where an arc is the hash range preceding a node. All keys in an arc have the
same probe sequence, so assignments depend only on per-arc row counts. Only those are collected to the driver.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    floor,
    monotonically_increasing_id,
    shiftright,
    when,
    xxhash64,
)

from rowlore.llm.arrays import GOLDEN_GAMMA, mix64
from rowlore.llm.frames import (
    nest_columns,
    prepare_session,
    unique_column_name,
    unnest_columns,
)
from rowlore.operators.ranking import number_rows
from rowlore.operators.skew import find_hot_keys
from rowlore.sources.files import materialized
from rowlore.sources.literals import create_literal_df

_MAX_NODES = 2**20


@dataclass(frozen=True)
class Ring:
    """A hash ring of virtual nodes in clockwise order. A node's position doesn't depend on the number of shards."""

    positions: np.ndarray
    shards: np.ndarray

    @classmethod
    def of(cls, num_shards: int, virtual_nodes: int) -> "Ring":
        if (
            min(num_shards, virtual_nodes) < 1
            or num_shards * virtual_nodes > _MAX_NODES
        ):
            raise ValueError(
                f"A ring needs between 1 and {_MAX_NODES} virtual nodes in all."
            )
        shard, node = np.divmod(np.arange(num_shards * virtual_nodes), virtual_nodes)
        positions = mix64(((shard << 32) + node).view(np.uint64) + GOLDEN_GAMMA).view(
            np.int64
        )
        order = np.argsort(positions)
        return cls(positions[order], shard[order])

    def arcs_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.positions, positions) % len(self.positions)

    def routes(
        self, arc_counts: dict[int, int], capacities: list[int]
    ) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield row range assignments as (arc, start row, exclusive end row, shard, first slot).

        Each route exhausts an arc or fills a shard, so the route count is at most the node count plus shard count.
        """
        loads = [0] * len(capacities)
        for arc, row_count in sorted(arc_counts.items()):
            node, assigned = arc, 0
            while assigned < row_count:
                shard = int(self.shards[node % len(self.shards)])
                if route_size := min(
                    row_count - assigned, capacities[shard] - loads[shard]
                ):
                    yield arc, assigned, assigned + route_size, shard, loads[shard]
                    assigned, loads[shard] = (
                        assigned + route_size,
                        loads[shard] + route_size,
                    )
                node += 1


def shard_capacities(rows: int, num_shards: int, slack: float) -> list[int]:
    """Split a total capacity of ``rows * (1 + slack)``, rounded up, as evenly as possible across the shards."""
    base_capacity, remainder = divmod(rows + math.ceil(rows * slack), num_shards)
    return [base_capacity + (shard < remainder) for shard in range(num_shards)]


def assign_shards(
    rows: DataFrame,
    num_shards: int,
    *,
    key: str = "doc_id",
    ties: Sequence[str] = (),
    slack: float = 0.0,
    virtual_nodes: int = 256,
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a ``slot``, its contiguous zero-based index in that shard.

    Every row gets a slot. Null is treated as a regular key, and rows with duplicate keys overflow like any others.
    The result is independent of input partitioning, except that rows with the same key may swap assignments.

    Args:
        ties: tie-breaker columns that order rows with the same key, except for hot keys too large for one task.
        slack: fraction by which a shard may exceed the mean row count. At 0, shard sizes differ by at most one.
            More slack means less overflow, and therefore less data movement when shards or rows are added.
    """
    if slack < 0:
        raise ValueError("slack can't be negative.")
    spark = rows.sparkSession
    ring = Ring.of(num_shards, virtual_nodes)
    prepare_session(spark)

    @arrow_udf("bigint")
    def find_arc(positions: pa.Array) -> pa.Array:
        return pa.array(ring.arcs_of(positions.to_numpy()))

    keyed = nest_columns(rows, position=xxhash64(key), tie=xxhash64(key, *ties))
    keyed = keyed.withColumns(
        {"arc": find_arc("position"), "turn": shiftright("position", 32)}
    )
    if hot_hashes := [key_hash for key_hash, _ in find_hot_keys(rows, [key])]:
        # Give each hot-key row its own sort key, and materialize so that task retries see the same values.
        sort_key = when(
            col("position").isin(hot_hashes), monotonically_increasing_id()
        ).otherwise(col("turn"))
        keyed = materialized(keyed.withColumn("turn", sort_key))

    arc_counts = dict(keyed.groupBy("arc").count().collect())
    routes = create_literal_df(
        spark,
        ring.routes(
            arc_counts, shard_capacities(sum(arc_counts.values()), num_shards, slack)
        ),
        "route_arc bigint, first bigint, end bigint, shard int, first_slot bigint",
    )
    index = col("number") - 1
    routed = number_rows(keyed, ["arc"], ["turn", "position", "tie"], "number").join(
        broadcast(routes),
        (col("arc") == col("route_arc"))
        & (index >= col("first"))
        & (index < col("end")),
    )
    return unnest_columns(
        routed,
        {"shard": col("shard"), "slot": col("first_slot") + index - col("first")},
    )


def write_shards(
    sharded: DataFrame, path: str, *, rows_per_file: int = 100_000
) -> None:
    """Write a new Parquet dataset partitioned as ``shard=S/part=P``, with a sorted range of slots in each file.

    This lets multiple tasks write a large shard. If the input already has a ``part`` column, the partition
    column is named ``part_``.
    """
    part_col = unique_column_name(sharded, "part")
    partitioned = sharded.withColumn(
        part_col, floor(col("slot") / rows_per_file)
    ).repartition("shard", part_col)
    partitioned.sortWithinPartitions("shard", part_col, "slot").write.partitionBy(
        "shard", part_col
    ).parquet(path)
