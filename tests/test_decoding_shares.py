"""Tests that decoding partition sizes stay bounded, even when the messages come from only a few files."""

from datetime import timedelta

import pytest

from rowlore import settings, shop
from rowlore.operators import decoding
from rowlore.plans import topics
from tests.builders import SCHEMA_REGISTRY, make_message_row

MESSAGE_COUNT = 600


@pytest.fixture
def one_file_shop(data) -> str:
    products = [
        {"id": product_id, "name": f"Cap {product_id}"}
        for product_id in range(MESSAGE_COUNT)
    ]
    data.add("shop_products", products).add("writer_schemas", SCHEMA_REGISTRY.values())
    # An initial load followed by a sync only reads messages sent before startup.
    before_startup = topics.STARTUP_TIME - timedelta(days=1)
    data.add(
        "topic_messages",
        [
            make_message_row(shop.PRODUCTS, row["id"], row, sent=before_startup)
            for row in products
        ],
    )
    return data.with_other_tables_empty().path


def test_repartition_exceeds_core_count_but_skips_input_of_unknown_size(
    spark, configure
):
    configure({settings.DECODE_BYTES.key: 100})
    num_cores = spark.sparkContext.defaultParallelism
    assert (
        decoding.repartition_messages(
            spark.range(0, 200 * num_cores, 1, 1)
        ).rdd.getNumPartitions()
        >= 4 * num_cores
    )
    unknown_size_df = spark.createDataFrame(
        spark.sparkContext.parallelize([(1,), (2,)], 2), "id int"
    )
    assert decoding.repartition_messages(unknown_size_df).rdd.getNumPartitions() == 2
