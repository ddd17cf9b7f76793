"""Exact k-nearest-neighbour search for a DataFrame of queries.

Each task multiplies its records by the query matrix and keeps the top ``k`` candidates per query,
so the cross product is never materialized and only candidates are shuffled. Queries that fit in one
block are broadcast, which avoids shuffling the records. Otherwise, both sides are split into bounded
blocks and each pair of blocks is scored as one tile. Duplicate vectors that cannot reach the top ``k``
are dropped before tiling. When a query searches several groups, those groups share blocks.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    isnull,
    lit,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from rowlore import settings
from rowlore.functions.batches import group_row_indices, groups, runs
from rowlore.functions.columns import hash_bucket
from rowlore.functions.scoring import METRICS, Metric, TopKAccumulator
from rowlore.operators.ranking import top_k
from rowlore.operators.sizing import collect_if_within_limit
from rowlore.operators.skew import lookup_join, measured_join
from rowlore.session import ship_package
from rowlore.sources.files import materialized

# Up to this many total hits, candidates include their payload columns. Above it, payloads are joined after ranking.
_MAX_HITS_WITH_PAYLOADS = 150_000

# Maximum size of a record block, as a multiple of the query block size.
_MAX_TILE_LENGTH = 16

# The equivalent limit for a record block that a task buffers in memory.
_MAX_BUFFERED_TILE_LENGTH = 8


class _SearchSpec(NamedTuple):
    metric: Metric
    query_key: list[str]
    within: list[str]
    record_columns: list[str]


def nearest(
    queries: DataFrame,
    records: DataFrame,
    k: int | Column,
    *,
    metric: str = "cosine",
    query_key: Sequence[str] = ("question_id",),
    record_key: str = "record_id",
    within: Sequence[str] = (),
    routes: DataFrame | None = None,
) -> DataFrame:
    """Return the ``k`` nearest records per query, with the query key, ``hit_rank``, record columns and ``score``.

    Scores are rounded to six decimals before ranking, and ties are broken by ascending record key.
    Null vectors are excluded, as are zero vectors for the cosine metric.

    Args:
        queries: one row per query key, with a ``vector`` or ``embedding`` column.
        records: the record key, a ``vector`` or ``embedding`` column, and any payload columns.
        k: the number of hits per query, as a constant or a column of ``queries``.
        within: grouping columns. A query is only compared with records that match on these columns.
        routes: for queries that search several groups, one row per query key and ``within`` values.
    """
    spark, query_key, within = records.sparkSession, list(query_key), list(within)
    ship_package(spark)
    query_group_cols = within if routes is None else []
    queries = queries.select(
        *query_key,
        lit(k).cast("int").alias("_k"),
        _get_vector_column(queries),
        *query_group_cols,
    )
    queries = queries.filter("_k > 0")
    payload_cols = [
        name
        for name in records.columns
        if name not in (record_key, *within, "vector", "embedding", "norm")
    ]

    collected = _collect_queries(queries, routes, query_key, within)
    include_payload = not payload_cols or (
        collected is not None and collected.hits <= _MAX_HITS_WITH_PAYLOADS
    )
    spec = _SearchSpec(
        METRICS[metric],
        query_key,
        within,
        [record_key, *(payload_cols if include_payload else within)],
    )
    record_vectors = records.select(
        *dict.fromkeys([*spec.record_columns, *within]), _get_vector_column(records)
    )
    fields = [
        *queries.select(*query_key, "_k").schema,
        *records.select(spec.record_columns).schema,
    ]
    schema = StructType(fields).toNullable().add("score", "double")
    if collected is not None:
        candidates = _score_with_broadcast(collected, record_vectors, spec, schema)
    else:
        queries = materialized(queries)
        record_vectors = _limit_duplicate_vectors(record_vectors, queries, spec)
        if routes is None:
            candidates = _score_tiles(queries, record_vectors, spec, schema)
        else:
            candidates = _score_routed_tiles(
                queries, routes, record_vectors, spec, schema
            )

    order_by = [desc("score") if spec.metric.sign < 0 else asc("score"), record_key]
    max_rank = k if isinstance(k, int) else col("_k")
    hits = top_k(
        candidates, query_key, order_by, max_rank, rank="hit_rank", spread_by=record_key
    )
    if not include_payload:
        join_keys = [*within, record_key]
        hits = lookup_join(
            hits,
            records.select(*join_keys, *payload_cols),
            join_keys,
            spread_by=query_key,
        )
    return hits.select(*query_key, "hit_rank", record_key, *payload_cols, "score")


def _get_vector_column(df: DataFrame) -> Column:
    return col("vector" if "vector" in df.columns else "embedding").alias("vector")


class _CollectedQueries(NamedTuple):
    """A query table small enough to broadcast, with the query row indices for each group."""

    table: pa.Table
    slots_of_group: dict[tuple, np.ndarray]

    @property
    def hits(self) -> int:
        return int(self.table["_k"].to_numpy().sum())


def _collect_queries(
    queries: DataFrame,
    routes: DataFrame | None,
    query_key: list[str],
    within: list[str],
) -> _CollectedQueries | None:
    spark = queries.sparkSession
    max_queries = settings.BLOCK_VECTORS.of(spark)
    # Count first, so that an oversized table is rejected before any vectors are read or computed.
    if (
        queries.select("_k").limit(max_queries + 1).count() > max_queries
        or (table := collect_if_within_limit(queries, max_queries)) is None
    ):
        return None
    table = table.filter(table["vector"].is_valid())
    query_groups = table.drop_columns("vector").append_column(
        "_slot", pa.array(np.arange(len(table)))
    )
    if routes is not None:
        collected_routes = collect_if_within_limit(
            routes.select(*query_key, *within), settings.BROADCAST_ROUTES.of(spark)
        )
        if collected_routes is None:
            return None
        query_groups = query_groups.join(collected_routes, query_key, join_type="inner")
    query_indices = query_groups["_slot"].to_numpy()
    indices_by_group = {
        group: query_indices[indices]
        for group, indices in group_row_indices(query_groups, within)
    }
    return _CollectedQueries(
        table.select([*query_key, "_k", "vector"]).combine_chunks(), indices_by_group
    )


def _score_with_broadcast(
    queries: _CollectedQueries,
    records: DataFrame,
    spec: _SearchSpec,
    schema: StructType,
) -> DataFrame:
    """Broadcast the queries and score each record partition, reading only the queried groups."""
    broadcast_queries = records.sparkSession.sparkContext.broadcast(queries)
    if not queries.hits:
        records = records.limit(0)
    for column, values in zip(spec.within, zip(*queries.slots_of_group)):
        records = records.filter(col(column).isin(set(values)))

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, indices_by_group = broadcast_queries.value
        accumulator = TopKAccumulator(table, spec.metric, spec.record_columns)
        for batch in batches:
            for group, group_records in groups(batch, spec.within):
                if group in indices_by_group:
                    accumulator.offer(indices_by_group[group], group_records)
        yield from accumulator.hits()

    return records.mapInArrow(score_partition, schema)


def _limit_duplicate_vectors(
    records: DataFrame, queries: DataFrame, spec: _SearchSpec
) -> DataFrame:
    """Keep the first ``k`` duplicates of each vector. Ties are broken by key, so the rest can never be hits."""
    (cutoff_rank,) = queries.selectExpr("coalesce(max(_k), 0) + 1L").first()
    record_key = spec.record_columns[0]
    dedup_keys = [*spec.within, "_hash", "_second_hash"]
    hashes = {"_hash": xxhash64("vector"), "_second_hash": xxhash64(lit(1), "vector")}
    hashed = materialized(records.withColumns(hashes))
    ranked = top_k(
        hashed.select(*dedup_keys, record_key),
        dedup_keys,
        [record_key],
        cutoff_rank,
        rank="_copy",
        spread_by=record_key,
    )
    cutoffs = ranked.filter(col("_copy") == cutoff_rank).select(
        *dedup_keys, col(record_key).alias("_first_surplus")
    )
    joined = measured_join(hashed, cutoffs, dedup_keys, "left", spread_by=[record_key])
    return joined.filter(
        isnull("_first_surplus") | (col(record_key) < col("_first_surplus"))
    ).select(records.columns)


def _score_tiles(
    queries: DataFrame, records: DataFrame, spec: _SearchSpec, schema: StructType
) -> DataFrame:
    """Hash-partition each group's queries and records into blocks, and score every pair of blocks.

    A task buffers a tile's queries and streams its records. Record blocks can therefore be large,
    which reduces both query replication and the number of partial top-k results.
    """
    group_cols = ["_all", *spec.within]
    queries = queries.withColumn("_all", lit(0))
    records = records.withColumn("_all", lit(0))
    grid, num_partitions = _plan_tile_grid(queries, records, group_cols)

    def assign_tiles(
        df: DataFrame, keys: list[str], prefix: str, other_prefix: str
    ) -> DataFrame:
        block_cols = {
            f"{prefix}_block": hash_bucket(col(f"{prefix}_blocks"), *keys),
            f"{other_prefix}_block": explode(
                sequence(lit(0), col(f"{other_prefix}_blocks") - 1)
            ),
            "_is_record": lit(prefix == "_record"),
        }
        tiled = measured_join(df, grid, group_cols, spread_by=keys).withColumns(
            block_cols
        )
        return tiled.drop(f"{prefix}_blocks", f"{other_prefix}_blocks")

    query_tiles = assign_tiles(
        queries.withColumnRenamed("vector", "_asked"),
        spec.query_key,
        "_query",
        "_record",
    )
    record_tiles = assign_tiles(records, spec.record_columns[:1], "_record", "_query")
    tile_keys = [*spec.within, "_query_block", "_record_block"]

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile_batches in runs(batches, tile_keys):
            yield from _search_tile(tile_batches, spec)

    combined = query_tiles.unionByName(
        record_tiles, allowMissingColumns=True
    ).repartition(num_partitions, *tile_keys)
    return combined.sortWithinPartitions(*tile_keys, "_is_record").mapInArrow(
        score_partition, schema
    )


def _plan_tile_grid(
    queries: DataFrame, records: DataFrame, group_cols: list[str]
) -> tuple[DataFrame, int]:
    """Return the ``_query_blocks`` and ``_record_blocks`` counts per group, and the number of partitions to use.

    A tile's cost depends on computation rather than data size, so Spark can't size these tasks itself.
    """
    spark = records.sparkSession
    block_size = settings.BLOCK_VECTORS.of(spark)
    query_counts = queries.groupBy(group_cols).agg(count("*").alias("_queries"))
    group_sizes = materialized(
        query_counts.join(
            records.groupBy(group_cols).agg(count("*").alias("_records")), group_cols
        )
    )
    group_sizes = group_sizes.withColumn(
        "_query_blocks", ceil(col("_queries") / block_size)
    )
    (total_rows,) = group_sizes.selectExpr(
        "coalesce(sum(_queries + _query_blocks * _records), 0)"
    ).first()
    record_block_size = min(
        max(total_rows // (4 * spark.sparkContext.defaultParallelism), block_size),
        _MAX_TILE_LENGTH * block_size,
    )
    grid = group_sizes.select(
        *group_cols,
        "_query_blocks",
        ceil(col("_records") / record_block_size).alias("_record_blocks"),
    )
    return grid, 1 + total_rows // record_block_size


def _search_tile(
    batches: Iterator[pa.RecordBatch], spec: _SearchSpec
) -> list[pa.RecordBatch]:
    """Return the top-k candidates of one tile. Queries must precede records, and either side may be empty."""
    query_batches, accumulator = [], None
    for batch in batches:
        record_offset = batch["_is_record"].false_count
        if record_offset:
            query_batches.append(
                batch[:record_offset].select([*spec.query_key, "_k", "_asked"])
            )
        if query_batches and record_offset < len(batch):
            if accumulator is None:
                queries = pa.Table.from_batches(query_batches).rename_columns(
                    {"_asked": "vector"}
                )
                accumulator = TopKAccumulator(queries, spec.metric, spec.record_columns)
            accumulator.offer(np.arange(len(queries)), batch[record_offset:])
    return accumulator.hits() if accumulator else []


def _score_routed_tiles(
    queries: DataFrame,
    routes: DataFrame,
    records: DataFrame,
    spec: _SearchSpec,
    schema: StructType,
) -> DataFrame:
    """Pack the queried groups into evenly sized blocks, and score each block against the queries routed to it.

    A query is shuffled once per block with its list of groups, and yields one partial top-k result per block
    regardless of the number of groups. A task buffers a block's records and streams its queries. With many queries
    or few blocks, a block is scored by several parallel tasks (lanes), each handling a subset of the queries.
    """
    spark = records.sparkSession
    query_key = spec.query_key
    within = spec.within
    routes = materialized(routes.select(*query_key, *within))
    group_sizes = (
        records.groupBy(within)
        .agg(count("*").alias("_size"))
        .join(routes.select(within).distinct(), within)
    )
    # The unpartitioned window sees only one row per group. A group's ID is the offset of its first record.
    group_offset = col("_group")
    group_size = col("_size")
    layout = materialized(
        group_sizes.withColumn(
            "_group", F.sum(group_size).over(Window.orderBy(*within)) - group_size
        )
    )
    (num_records,) = layout.selectExpr("coalesce(sum(_size), 1)").first()
    num_query_blocks, num_record_blocks, num_lanes = _compute_routed_grid(
        queries.count(),
        num_records,
        settings.BLOCK_VECTORS.of(spark),
        spark.sparkContext.defaultParallelism,
    )

    def get_block_id(offset: Column) -> Column:
        return floor(offset / math.ceil(num_records / num_record_blocks))

    block_routes = (
        measured_join(routes, layout, within, spread_by=query_key)
        .withColumn(
            "_record_block",
            explode(
                sequence(
                    get_block_id(group_offset),
                    get_block_id(group_offset + group_size - 1),
                )
            ),
        )
        .groupBy(*query_key, "_record_block")
        .agg(collect_list(group_offset).alias("_groups"))
    )
    query_tiles = (
        block_routes.join(
            queries.withColumnRenamed("vector", "_asked").hint("merge"), query_key
        )
        .withColumn("_query_block", hash_bucket(num_query_blocks, *query_key))
        .withColumn("_lane", col("_query_block") % num_lanes)
    )
    record_tiles = (
        measured_join(records, layout, within, spread_by=spec.record_columns[:1])
        .withColumn(
            "_record_block",
            get_block_id(
                group_offset + hash_bucket(group_size, spec.record_columns[0])
            ),
        )
        .withColumn("_lane", explode(sequence(lit(0), lit(num_lanes - 1))))
        .drop("_size")
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records_by_group = {}
        for run in runs(batches, ["_query_block", "_group"]):
            batch = pa.concat_batches(list(run))
            if (group := batch["_group"][0].as_py()) is not None:
                records_by_group[group] = batch.select([*spec.record_columns, "vector"])
            else:
                yield from _search_routed_block(batch, records_by_group, spec)

    tile_id = (col("_record_block") * num_lanes + col("_lane")).cast("int")
    combined = query_tiles.unionByName(
        record_tiles, allowMissingColumns=True
    ).repartitionById(num_record_blocks * num_lanes, tile_id)
    return combined.sortWithinPartitions(
        asc_nulls_first("_query_block"), "_group"
    ).mapInArrow(score_partition, schema)


def _compute_routed_grid(
    num_queries: int, num_records: int, block_size: int, num_cores: int
) -> tuple[int, int, int]:
    """Return the query block, record block and lane counts that use all cores while bounding task size."""
    num_waves = math.ceil(
        num_records / (_MAX_BUFFERED_TILE_LENGTH * block_size * num_cores)
    )
    num_record_blocks = min(num_waves * num_cores, math.ceil(num_records / block_size))
    num_query_blocks = math.ceil(max(num_queries, 1) / block_size)
    num_lanes = max(
        math.ceil(num_query_blocks / _MAX_TILE_LENGTH), num_cores // num_record_blocks
    )
    return (
        num_lanes * math.ceil(num_query_blocks / num_lanes),
        num_record_blocks,
        num_lanes,
    )


def _search_routed_block(
    queries: pa.RecordBatch,
    records_by_group: dict[int, pa.RecordBatch],
    spec: _SearchSpec,
) -> list[pa.RecordBatch]:
    """Return the top-k candidates of a query block, scoring each query against the buffered groups it is routed to."""
    query_table = pa.table(
        queries.select([*spec.query_key, "_k", "_asked"])
    ).rename_columns({"_asked": "vector"})
    accumulator = TopKAccumulator(query_table, spec.metric, spec.record_columns)
    query_indices = queries["_groups"].value_parent_indices().to_numpy()
    for (group,), indices in group_row_indices(
        pa.table({"_group": queries["_groups"].flatten()}), ["_group"]
    ):
        if group in records_by_group:
            accumulator.offer(query_indices[indices], records_by_group[group])
    return accumulator.hits()
