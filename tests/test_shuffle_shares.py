"""Tests that topic jobs bound shuffle partition sizes even when the session has few shuffle partitions."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from rowlore import settings, shop
from rowlore.operators import sizing
from rowlore.plans import topics
from rowlore.sources.inputs import stream_table
from rowlore.streaming.runner import consume
from rowlore.streaming.topics import StartPositions
from tests.builders import SCHEMA_REGISTRY, make_message_row
from tests.support import get_executed_plan, collect_sorted_tuples

PRODUCT_COUNT = 300
BEFORE_STARTUP = topics.STARTUP_TIME - timedelta(days=1)
FEW_PARTITIONS_CONF = {"spark.sql.shuffle.partitions": 2, settings.SORT_BYTES.key: 800}
LARGE_SORT_BYTES_CONF = {settings.SORT_BYTES.key: 50_000}
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
SHUFFLE_PARTITIONS_PATTERN = r"Exchange hashpartitioning\(.*(?:record_id|msg_offset|_leaf)#.*, (\d+)\), ENSURE_REQUIREMENTS"


@pytest.fixture
def cap_shop(data) -> str:
    products = [
        {"id": product_id, "name": f"Cap {product_id}"}
        for product_id in range(PRODUCT_COUNT)
    ]
    data.add("shop_products", products[1:]).add(
        "writer_schemas", SCHEMA_REGISTRY.values()
    )
    data.add(
        "topic_messages",
        [
            make_message_row(shop.PRODUCTS, row["id"], row, sent=BEFORE_STARTUP)
            for row in products * 2
        ],
    )
    data.add(
        "shop_questions",
        [{"question_id": 1, "question": "Cap 7", "collection_name": "shop_384"}],
    )
    return data.with_other_tables_empty().path


@pytest.fixture
def widths(spark, configure, monkeypatch) -> list[int]:
    """Capture each write's planned partition counts for message or record shuffles, with the session default set to two."""
    configure(FEW_PARTITIONS_CONF)
    dataframe_cls = type(spark.range(0))
    partition_counts = []
    original_write = dataframe_cls.write.fget

    def spy_write(df):
        partition_counts.extend(
            map(
                int,
                re.findall(
                    SHUFFLE_PARTITIONS_PATTERN, get_executed_plan(df.select("*"))
                ),
            )
        )
        return original_write(df)

    monkeypatch.setattr(dataframe_cls, "write", property(spy_write))
    return partition_counts


def test_partitions_are_not_coalesced_and_hot_key_is_preaggregated_before_single_shuffle(
    spark, configure
):
    configure(
        FEW_PARTITIONS_CONF
        | {"spark.sql.adaptive.coalescePartitions.minPartitionSize": 1}
    )
    df = spark.range(0, 2000, 1, 8).selectExpr(
        "greatest(id, 999) AS key", "sha2(string(id), 256) AS value"
    )
    with sizing.bounded_shuffles(df):
        aggregated_df = df.groupBy("key").agg(F.max("value"))
        plan = get_executed_plan(aggregated_df)
        partition_sizes = aggregated_df.rdd.glom().map(len).collect()
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "partial_max"
    )
    assert len(partition_sizes) == sizing.estimate_sort_partitions(df) == 5
    assert sum(partition_sizes) == 1001 and max(partition_sizes) <= 250


@pytest.mark.parametrize(
    "chosen",
    [{}, {INITIAL_PARTITIONS_KEY: "3", ADVISORY_PARTITION_SIZE_KEY: "5m"}],
    ids=["unset", "chosen"],
)
def test_overlapping_or_failing_contexts_restore_session_config(
    spark, configure, chosen
):
    configure(FEW_PARTITIONS_CONF | chosen)
    first_context = sizing.bounded_shuffles(spark.range(4000))
    first_context.__enter__()
    with pytest.raises(ConnectionError), sizing.bounded_shuffles(spark.range(8000)):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(INITIAL_PARTITIONS_KEY) == "20"
        assert spark.conf.get(ADVISORY_PARTITION_SIZE_KEY) == chosen.get(
            ADVISORY_PARTITION_SIZE_KEY, "800"
        )
        raise ConnectionError
    assert all(
        spark.conf.get(key, None) == chosen.get(key)
        for key in (INITIAL_PARTITIONS_KEY, ADVISORY_PARTITION_SIZE_KEY)
    )


def test_batches_split_by_many_start_offsets_keep_file_size_estimate(
    spark, data, folder
):
    offset_timestamps = [(0, BEFORE_STARTUP), (1, topics.STARTUP_TIME)]
    rows = [
        make_message_row(
            shop.STOCK, offset, {"id": 1}, partition=partition, sent=timestamp
        )
        for partition in range(300)
        for offset, timestamp in offset_timestamps
    ]
    start_offsets = StartPositions(
        folder / "positions", data.add("topic_messages", rows).path, topics.STARTUP_TIME
    )
    data.add(
        "topic_messages",
        [
            make_message_row(
                shop.STOCK, 0, {"id": 1}, partition=300, sent=BEFORE_STARTUP
            )
        ],
    )
    messages_df = stream_table(spark, data.path, "topic_messages")
    sizes = []
    counts = []

    def record_batch_stats(batch_df, step):
        sizes.append(sizing.input_bytes(batch_df))
        counts.append(collect_sorted_tuples(batch_df.groupBy("msg_offset").count()))

    for stream_df in (
        messages_df,
        start_offsets.below(messages_df),
        start_offsets.onward(messages_df),
    ):
        consume(stream_df, folder.fresh("checkpoint-"), record_batch_stats)
    assert counts == [[(0, 301), (1, 300)], [(0, 300)], [(0, 1), (1, 300)]]
    assert sizes == [sizes[0]] * 3


def test_deduplicates_messages_in_bounded_partitions(spark, cap_shop, widths):
    assert (
        topics.topic_decode(spark, cap_shop, table=shop.PRODUCTS.source).count()
        == PRODUCT_COUNT
    )
    assert topics.dead_letter(spark, cap_shop).isEmpty()
    assert min(widths) > 4


def test_deduplicates_highly_compressible_messages_in_bounded_partitions(
    spark, repetitive_shop, widths, configure
):
    configure(LARGE_SORT_BYTES_CONF)
    assert (
        topics.topic_decode(spark, repetitive_shop, table=shop.PRODUCTS.source).count()
        == 600
    )
    assert topics.dead_letter(spark, repetitive_shop).isEmpty()
    assert min(widths) > 4
