"""Deduplicate, rank and number rows within groups without shuffling an entire group to one task."""

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    max_by,
    min_by,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from rowlore import settings
from rowlore.functions.columns import hash_bucket
from rowlore.operators.sizing import input_bytes

_MAX_PARTIAL_GROUPS = 16_000
_MERGE_FAN_IN = 128
_LEAF_BITS = 16
_BLOCK_BITS = 24


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    *order_by: str | Column,
    tasks: int | None = None,
) -> DataFrame:
    """Return the last row per key, ordered by ``order_by``. Uses map-side aggregation before the shuffle.

    ``tasks`` overrides the session's shuffle partition count. Spark does no map-side aggregation before an explicit
    repartition, so keys are first salted with the input partition ID and pre-aggregated to avoid skew from hot keys.
    """
    if tasks:
        salted_keys = [*keys, "_heat"]
        salted = df.withColumn("_heat", spark_partition_id()).repartition(
            tasks, *salted_keys
        )
        df = (
            _pick_one_per_key(salted, salted_keys, max_by, order_by)
            .drop("_heat")
            .repartition(tasks, *keys)
        )
    return _pick_one_per_key(df, keys, max_by, order_by)


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: str | Column
) -> DataFrame:
    """Return the first row per key, ordered by ``order_by``. Uses map-side aggregation before the shuffle."""
    return _pick_one_per_key(df, keys, min_by, order_by)


def _pick_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable,
    order_by: Sequence[str | Column],
) -> DataFrame:
    value_struct = struct(*(column for column in df.columns if column not in keys))
    return (
        df.groupBy(*keys)
        .agg(agg_func(value_struct, struct(*order_by)).alias("_picked"))
        .select(*keys, "_picked.*")
    )


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    k: int | Column,
    *,
    rank: str,
    spread_by: str,
) -> DataFrame:
    """Return the first ``k`` rows per key, ordered by ``order_by``, with a 1-based ``rank`` column.

    For a constant ``k``, Spark limits each task's output to its local top ``k``. If the input is so
    large that even those would overload one task, ranking runs in stages: each key's rows are
    bucketed by the hash of ``spread_by``, and only the top ``k`` of each bucket reach the next stage.
    """

    def filter_top_k(candidates: DataFrame, *salt_cols: Column) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*keys, *salt_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank, row_number).filter(col(rank) <= k)

    num_buckets = min(
        1 + input_bytes(df) // settings.RANK_BYTES.of(df.sparkSession),
        _MAX_PARTIAL_GROUPS,
    )
    while num_buckets > 1:
        df = filter_top_k(df, hash_bucket(num_buckets, spread_by))
        num_buckets = 1 + num_buckets // _MERGE_FAN_IN
    return filter_top_k(df)


def number_rows(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Assign consecutive 1-based row numbers within groups of any size, ordered by ``order_by``.

    The first sort column must be an integer with few duplicates per group, and neither it nor the group
    columns may be null. Its high bits bucket rows into leaves of 2^16 values, and leaves into blocks.
    A row's number is its position in its leaf plus the row count of all preceding leaves, so every
    window is bounded and the result depends on neither sampling nor input partitioning.
    """
    leaf_key = [*group_cols, "_leaf"]
    block_key = [*group_cols, "_block"]
    is_block = isnull("_leaf")
    df = df.withColumn("_leaf", shiftright(col(order_by[0]).cast("bigint"), _LEAF_BITS))
    buckets = df.select(*leaf_key, shiftright("_leaf", _BLOCK_BITS).alias("_block"))
    counts = buckets.groupingSets([buckets.columns, block_key], *buckets.columns).agg(
        count("*").alias("_size")
    )
    # Block offsets are relative to their group, and leaf offsets are relative to their block.
    offset_window = Window.partitionBy(
        *group_cols, when(~is_block, col("_block"))
    ).orderBy("_block", "_leaf")
    counts = counts.withColumn(
        "_before", F.sum("_size").over(offset_window) - col("_size")
    )
    block_offset = F.max(when(is_block, col("_before"))).over(
        Window.partitionBy(block_key)
    )
    leaf_offsets = counts.select(
        *leaf_key, (block_offset + col("_before")).alias("_before_leaf")
    ).filter(~is_block)
    # The window already partitions and sorts the rows by leaf, so the join needs no extra shuffle.
    ranked = df.withColumn(
        output_col, F.row_number().over(Window.partitionBy(leaf_key).orderBy(*order_by))
    )
    joined = ranked.join(leaf_offsets.hint("merge"), leaf_key, "left")
    return joined.withColumn(output_col, col("_before_leaf") + col(output_col)).drop(
        "_leaf", "_before_leaf"
    )


def split_by_position(
    df: DataFrame, position_col: str, num_splits: int
) -> list[DataFrame]:
    """Split the rows into up to ``num_splits`` consecutive log position ranges, to be applied in order.

    The bounds are plain range filters, so data skipping prunes the files outside each range.
    """
    if num_splits == 1:
        return [df]
    min_position, max_position = df.agg(
        F.min(position_col), F.max(position_col)
    ).first()
    if min_position is None:
        return [df]
    bounds = sorted(
        {
            min_position + (max_position + 1 - min_position) * i // num_splits
            for i in range(num_splits + 1)
        }
    )
    return [
        df.filter(col(position_col).between(start, end - 1))
        for start, end in pairwise(bounds)
    ]
