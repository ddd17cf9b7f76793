"""Tests that drift checks sort documents in bounded partitions, even with few shuffle partitions configured."""

import re

from pyspark.sql.functions import expr

from rowlore import settings
from rowlore.operators.ranking import last_per_key
from rowlore.operators.sizing import estimate_sort_partitions
from tests.support import collect_sorted_tuples


def test_last_per_key_with_explicit_tasks_handles_skewed_rare_and_null_keys(spark):
    df = spark.range(0, 1000, 1, 5).withColumn(
        "key", expr("CASE WHEN id < 2 THEN id WHEN id >= 300 THEN 9 END")
    )
    latest_df = last_per_key(df.union(df), ["key"], "id", tasks=11)
    assert collect_sorted_tuples(latest_df, "key", "id") == [
        (0, 0),
        (1, 1),
        (9, 999),
        (None, 299),
    ]


def test_estimate_sort_partitions_returns_none_for_enough_partitions_or_unknown_size(
    spark, configure
):
    configure({"spark.sql.shuffle.partitions": 2, settings.SORT_BYTES.key: 100})
    unknown_size_df = spark.createDataFrame(
        spark.sparkContext.parallelize([(1,)]), "id int"
    )
    assert estimate_sort_partitions(unknown_size_df) is None
    assert (
        estimate_sort_partitions(spark.range(1000), unknown_size_df)
        == estimate_sort_partitions(spark.range(1000))
        > 2
    )
    configure({"spark.sql.adaptive.coalescePartitions.initialPartitionNum": 1000})
    assert estimate_sort_partitions(spark.range(1000)) is None
