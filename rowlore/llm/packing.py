"""Pack documents into fixed-length training sequences, splitting only those longer than one sequence.

Chunks are hashed into partitions of bounded size, and each partition is bin-packed with best-fit decreasing.
Nearly full sequences are finalized. Underfilled ones become the items of the next round, which merges several
partitions, as in a tree reduction. The rounds shuffle only item ids and lengths, never the tokens.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    isnotnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sequence,
    struct,
    substring,
    transform,
)

from rowlore.functions.columns import hash_bucket
from rowlore.llm.bpe import PACKED_ID_BYTES
from rowlore.llm.frames import (
    nest_columns,
    evaluate_once,
    prepare_session,
    unnest_columns,
)
from rowlore.sources.files import materialized


def chunk_documents(
    encoded: DataFrame,
    capacity: int,
    *,
    end_id: int,
    key: str = "doc_id",
    ids: str = "token_ids",
) -> DataFrame:
    """Append ``end_id`` to each document's packed ``ids`` and split them into chunks of ``capacity`` tokens.

    Returns ``key``, the zero-based chunk index ``piece``, ``start``, ``length`` and the chunk's ``ids``. Only a
    document's last chunk can be shorter. A document without ids yields one chunk holding the end token. Each row
    is treated as a separate document, regardless of its key.
    """
    chunk_bytes = capacity * PACKED_ID_BYTES
    terminated_ids = concat(
        coalesce(ids, lit(b"")), lit(end_id.to_bytes(PACKED_ID_BYTES, "little"))
    )
    chunks = evaluate_once(
        terminated_ids,
        lambda packed_ids: transform(
            sequence(lit(1), octet_length(packed_ids), lit(chunk_bytes)),
            lambda start: substring(packed_ids, start, chunk_bytes),
        ),
    )
    return encoded.select(key, posexplode(chunks).alias("piece", ids)).select(
        key,
        "piece",
        (col("piece").cast("bigint") * capacity).alias("start"),
        (octet_length(ids) / PACKED_ID_BYTES).cast("bigint").alias("length"),
        ids,
    )


def pack(
    chunks: DataFrame,
    capacity: int,
    *,
    length: str = "length",
    nearly_full: float = 0.99,
    partition_items: int = 32_768,
    fan_in: int = 8,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in that sequence. Chunks are contiguous from offset 0.

    Every row is packed, including duplicates. Rows whose length is null, below 1 or above ``capacity`` can't be
    packed and get nulls. Chunks are identified by their input position, so repartitioning the input gives a
    different packing of the same quality. Each round is materialized before it is used.

    Args:
        nearly_full: fraction of ``capacity`` at which a sequence is finalized.
        partition_items: approximate number of items a task packs at a time.
        fan_in: number of partitions merged in the next round. Each forwards its least-filled sequences, limited
            to keep that round within ``partition_items``. Its remaining sequences are finalized as they are.
    """
    if capacity < 1 or not 2 <= fan_in <= partition_items:
        raise ValueError(
            "capacity must be positive, and fan_in between 2 and partition_items."
        )
    prepare_session(chunks.sparkSession)

    def pack_partition(items: pa.Table) -> pa.Table:
        items = items.sort_by([("size", "descending"), ("item", "ascending")])
        bin_ids, offsets, loads = best_fit(items["size"].to_pylist(), capacity)
        underfilled = np.flatnonzero((loads > 0) & (loads < nearly_full * capacity))
        is_final = np.ones(len(items), bool)
        is_final[
            underfilled[
                np.argsort(loads[underfilled], kind="stable")[
                    : partition_items // fan_in
                ]
            ]
        ] = False
        columns = {
            "bin": items["item"].take(bin_ids),
            "offset": offsets,
            "open_fill": pa.array(loads, mask=is_final),
        }
        return pa.table({"item": items["item"], "part": items["part"], **columns})

    def pack_recursively(items: DataFrame, num_partitions: int) -> DataFrame:
        schema = "item bigint, part bigint, bin bigint, offset bigint, open_fill bigint"
        packed = materialized(
            items.groupBy("part").applyInArrow(pack_partition, schema)
        )
        if num_partitions == 1:
            return packed.select("item", "bin", "offset")
        underfilled = packed.filter(isnotnull("open_fill")).select(
            "item",
            col("open_fill").alias("size"),
            floor(col("part") / fan_in).alias("part"),
        )
        merged = pack_recursively(underfilled, -(-num_partitions // fan_in)).toDF(
            "bin", "outer_bin", "outer_offset"
        )
        offset = col("offset") + coalesce("outer_offset", lit(0))
        joined = packed.join(merged, "bin", "left")
        return joined.select(
            "item", coalesce("outer_bin", "bin").alias("bin"), offset.alias("offset")
        )

    rows = materialized(
        nest_columns(
            chunks, item=monotonically_increasing_id(), size=col(length).cast("bigint")
        )
    )
    items = rows.filter(col("size").between(1, capacity)).select("item", "size")
    num_partitions = 1 + items.count() // partition_items
    assignments = pack_recursively(
        items.withColumn("part", hash_bucket(num_partitions, "item").cast("bigint")),
        num_partitions,
    )
    return unnest_columns(
        rows.join(assignments, "item", "left"),
        {"sequence_id": col("bin"), "offset": col("offset")},
    )


def assemble_sequences(
    packed_chunks: DataFrame, *, ids: str = "token_ids"
) -> DataFrame:
    """Concatenate chunks into sequences, returning ``sequence_id``, packed ``ids`` and chunk start ``offsets``."""
    sorted_chunks = array_sort(
        collect_list(struct("offset", col(ids).alias("ids")))
    ).alias("pieces")
    sequences = (
        packed_chunks.filter(isnotnull("sequence_id"))
        .groupBy("sequence_id")
        .agg(sorted_chunks)
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, chunk: concat(acc, chunk)
    )
    return sequences.select(
        "sequence_id",
        concatenated_ids.alias(ids),
        col("pieces.offset").alias("offsets"),
    )


def best_fit(
    sizes: list[int], capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign each item, in order, to the bin with the least free space that still fits it.

    Returns, per item, its bin id (the index of the bin's first item), its offset in that bin, and the final
    load of the bin that it opened (0 if it opened none).
    """
    bin_ids, offsets, loads = [], [], [0] * len(sizes)
    bins_by_free_space: dict[int, list[int]] = {}
    free_space_mask = (
        0  # Bit r is set while some bin has a remaining capacity of exactly r.
    )
    for item, size in enumerate(sizes):
        bin_id = item
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        bin_ids.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += size
        bins_by_free_space.setdefault(capacity - loads[bin_id], []).append(bin_id)
        free_space_mask |= 1 << (capacity - loads[bin_id])
    return (
        np.array(bin_ids, np.int64),
        np.array(offsets, np.int64),
        np.array(loads, np.int64),
    )
