"""Tests comparing the skew-aware ranking and join operators with the equivalent plain windows and joins."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    countDistinct,
    row_number,
    spark_partition_id,
    xxhash64,
)

from rowlore import settings
from rowlore.operators import ranking, sizing, skew
from rowlore.sources.literals import create_literal_df
from tests.support import assert_same_rows, get_executed_plan, collect_sorted_tuples


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows have key 0 and another third have a null key."""
    return spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(2000).selectExpr("id DIV 2 AS key", "id AS value")


@pytest.mark.parametrize("groups", [[], ["half"]])
def test_number_rows_matches_row_number_across_full_bigint_range(
    spark, either_size, groups
):
    boundary_ids_df = create_literal_df(spark, [(-(2**63),), (2**63 - 1,)], "id bigint")
    ids_df = (
        spark.range(-70_000, 140_000, 701)
        .union(spark.range(300).select(xxhash64("id")))
        .union(boundary_ids_df)
    )
    df = ids_df.selectExpr(
        "id", "pmod(id, 2) AS half", "explode(array(2, 1)) AS second"
    )
    expected_df = df.withColumn(
        "number", row_number().over(Window.partitionBy(groups).orderBy("id", "second"))
    )
    assert_same_rows(
        ranking.number_rows(df, groups, ["id", "second"], "number").select(
            expected_df.columns
        ),
        expected_df,
    )


def test_number_rows_distributes_large_group_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = ranking.number_rows(
        spark.range(0, 2**23, 128).selectExpr("id", "'hot' AS name"),
        ["name"],
        ["id"],
        "n",
    )
    partition_stats_df = numbered_df.groupBy(spark_partition_id()).agg(
        F.count("n").alias("rows"), F.max("n").alias("last")
    )
    max_partition_rows, max_row_number = partition_stats_df.agg(
        F.max("rows"), F.max("last")
    ).first()
    assert max_row_number == 2**16 and max_partition_rows < max_row_number / 4


def test_multi_stage_top_k_matches_single_window(facts, configure):
    configure({settings.RANK_BYTES.key: 100})
    order_by = [xxhash64("id").desc()]
    top_k_df = ranking.top_k(facts, ["key"], order_by, 5, rank="rank", spread_by="id")
    rank_col = row_number().over(Window.partitionBy("key").orderBy(order_by))
    expected_df = facts.withColumn("rank", rank_col).filter("rank <= 5")
    assert get_executed_plan(top_k_df).count("Exchange hashpartitioning") > 1
    assert_same_rows(top_k_df, expected_df)


@pytest.mark.parametrize("count", [1, 3, 50])
def test_split_by_position_returns_each_row_once_in_order(spark, count):
    df = spark.range(-4, 9).selectExpr("id * abs(id) AS position")
    assert [
        row
        for slice_df in ranking.split_by_position(df, "position", count)
        for row in collect_sorted_tuples(slice_df)
    ] == collect_sorted_tuples(df)


@pytest.mark.parametrize("join", [skew.salted_join, skew.measured_join])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(facts, lookup, as_if_huge, join, how):
    assert_same_rows(
        join(facts, lookup, ["key"], how, spread_by=["id"]),
        facts.join(lookup, "key", how),
    )


def test_salted_join_distributes_hot_keys_across_tasks(
    facts, lookup, as_if_huge, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    joined_df = skew.salted_join(facts, lookup, ["key"], "left", spread_by=["id"])
    joined_df = joined_df.withColumn("task", spark_partition_id())
    tasks_per_key = dict(
        collect_sorted_tuples(joined_df.groupBy("key").agg(countDistinct("task")))
    )
    assert tasks_per_key[0] == tasks_per_key[None] == 8 and tasks_per_key[1] == 1


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10**6, True), (10**4, False)])
def test_lookup_is_broadcast_only_when_measured_size_is_within_limit(
    facts, lookup, configure, limit, is_broadcast
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            settings.BROADCAST_BYTES.key: limit,
        }
    )
    assert (
        "Broadcast"
        in get_executed_plan(
            skew.measured_join(facts, lookup, ["key"], spread_by=["id"])
        )
    ) == is_broadcast


def test_broadcast_size_estimate_includes_string_bytes(spark, configure):
    configure({settings.BROADCAST_BYTES.key: 1000})
    assert sizing.fits_broadcast(spark.range(2).selectExpr("repeat('x', 400) AS text"))
    assert not sizing.fits_broadcast(
        spark.range(2).selectExpr("repeat('é', 400) AS text")
    )


def test_broadcast_size_estimate_includes_hash_table_overhead(spark, configure):
    keys_df = spark.range(200_000).select(
        xxhash64("id").alias("one"), xxhash64("id", "id").alias("other")
    )
    configure({"spark.sql.adaptive.enabled": "false"})
    joined_df = keys_df.join(broadcast(keys_df), keys_df.columns, "left_anti")
    joined_df.collect()
    exchange = joined_df._jdf.queryExecution().executedPlan()
    while exchange.nodeName() != "BroadcastExchange":
        exchange = exchange.children().last()
    broadcast_bytes = exchange.metrics().apply("dataSize").value()
    doubled_row_bytes = 2 * 24 * keys_df.count()
    assert broadcast_bytes > doubled_row_bytes
    configure({settings.BROADCAST_BYTES.key: doubled_row_bytes})
    assert not sizing.fits_broadcast(keys_df)
    configure({settings.BROADCAST_BYTES.key: broadcast_bytes})
    assert sizing.fits_broadcast(keys_df)


@pytest.mark.parametrize("limit", [10**6, 1])
def test_lookup_join_matches_left_join(facts, lookup, configure, limit):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            settings.BROADCAST_BYTES.key: limit,
        }
    )
    assert_same_rows(
        skew.lookup_join(facts, lookup, ["key"], spread_by=["id"]),
        facts.join(lookup, "key", "left"),
    )


def test_collect_if_within_limit_returns_all_rows_or_none(spark):
    assert (
        len(sizing.collect_if_within_limit(spark.range(3), 3)) == 3
        and sizing.collect_if_within_limit(spark.range(4), 3) is None
    )


def test_duplicate_rows_are_salted_by_input_partition(spark, as_if_huge, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    duplicates_df = spark.range(0, 3200, 1, 32).selectExpr("id div 3200 AS key")
    lookup_df = spark.range(3).selectExpr("id AS key", "id + 7 AS value")
    joined_df = skew.salted_join(
        duplicates_df, lookup_df, ["key"], spread_by=[skew.input_partition()]
    )
    partition_counts = (
        joined_df.select("value", spark_partition_id().alias("task"))
        .groupBy("value", "task")
        .count()
        .collect()
    )
    assert {row["value"] for row in partition_counts} == {7}
    assert sum(row["count"] for row in partition_counts) == 3200
    assert max(row["count"] for row in partition_counts) <= 1200
