"""Test sharding against a reference implementation that inserts keys sequentially."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from rowlore.llm import sharding
from rowlore.llm.__main__ import main
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    documents,
    with_clashing_columns,
)
from tests.support import (
    assert_has_no_cross_join,
    get_executed_plan,
    collect_sorted_tuples,
)


def assert_shards_balanced_and_contiguous(sharded_df, num_shards: int) -> None:
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_sorted_tuples(sharded_df, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert len(slots_by_shard) == num_shards and max(sizes) - min(sizes) <= 1
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def get_shard_assignments(
    spark, num_keys: int, num_shards: int, **options
) -> dict[int, int]:
    return dict(
        collect_sorted_tuples(
            sharding.assign_shards(
                spark.range(num_keys), num_shards, key="id", **options
            ),
            "id",
            "shard",
        )
    )


@pytest.mark.parametrize("slack", [0, 0.1])
def test_assignments_match_sequential_hash_ring_insertion(spark, slack):
    df = spark.range(1003).withColumn("position", xxhash64("id"))
    ring = sharding.Ring.of(7, 3)
    capacities = sharding.shard_capacities(1003, 7, slack)
    loads = Counter()
    expected = []
    for node, _, key in sorted(
        (ring.arcs_of(position), position, key) for key, position in df.collect()
    ):
        while loads[shard := ring.shards[node % 21]] == capacities[shard]:
            node += 1
        expected.append((key, shard, loads[shard]))
        loads[shard] += 1
    sharded_df = sharding.assign_shards(
        df.repartition(5), 7, key="id", slack=slack, virtual_nodes=3
    )
    assert collect_sorted_tuples(sharded_df, "id", "shard", "slot") == sorted(expected)
    assert_has_no_cross_join(sharded_df)
    assert "SinglePartition" not in get_executed_plan(sharded_df)


def test_adding_shard_reassigns_near_minimal_fraction_of_keys(spark):
    before = get_shard_assignments(spark, 50_000, 24)
    after = get_shard_assignments(spark, 50_000, 25)
    assert 1 / 25 <= np.mean([before[key] != after[key] for key in before]) < 2 / 25


def test_keys_move_only_to_new_shard_given_spare_capacity(spark):
    before = get_shard_assignments(spark, 5000, 6, slack=1)
    after = get_shard_assignments(spark, 5000, 7, slack=1)
    assert {after[key] for key in before if before[key] != after[key]} == {6}


def test_shards_stay_balanced_with_null_and_hot_keys(spark, either_size):
    df = documents(
        spark,
        [(None, None)] * 50 + [(1, "copy")] * 100 + [(key, "") for key in range(150)],
    )
    sharded_df = sharding.assign_shards(with_clashing_columns(df), 8, ties=["text"])
    assert_shards_balanced_and_contiguous(sharded_df, 8)
    assert_clashing_columns_preserved(sharded_df)
    assert collect_sorted_tuples(sharded_df, "doc_id", "text") == collect_sorted_tuples(
        df, "doc_id", "text"
    )


@pytest.mark.parametrize("count", [0, 2])
def test_handles_fewer_rows_than_shards(spark, count):
    assert len(set(get_shard_assignments(spark, count, 5).values())) == count


def test_job_outputs_size_and_checksum_per_document(spark, tmp_path):
    texts = [None, "", "é" * 1_000_000, *map(str, range(60))]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    main(["document_shards", str(tmp_path), str(tmp_path / "result")])
    sharded_df = spark.read.parquet(str(tmp_path / "result"))
    contents = [(text or "").encode() for text in texts]
    expected = [
        (doc_id, len(content) + 8, zlib.crc32(content), "rows", None)
        for doc_id, content in enumerate(contents)
    ]
    assert collect_sorted_tuples(sharded_df.drop("shard", "slot")) == expected
    assert_shards_balanced_and_contiguous(sharded_df, 24)


def test_shards_are_written_as_files_of_consecutive_slots(spark, out):
    sharding.write_shards(
        sharding.assign_shards(spark.range(30), 2, key="id"), out, rows_per_file=10
    )
    assert spark.read.parquet(out).count() == 30
    assert [
        row.slot for row in spark.read.parquet(f"{out}/shard=1/part=1").collect()
    ] == list(range(10, 15))
