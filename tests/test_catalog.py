"""Tests for sampling, constraints and key generation, covering reruns and results with no SQL reference query."""

import hashlib
import math
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import collect_list, lit, sort_array, struct

from rowlore import shop
from rowlore.functions.draws import SeededRandom
from rowlore.operators import assortment, constraints, sampling
from rowlore.operators.constraints import TableConstraints
from rowlore.plans import catalog
from rowlore.plans.corpus import read_snapshot_rows
from rowlore.sources.inputs import read_table
from rowlore.sources.literals import create_literal_df
from rowlore.sources.output import OutputTable
from rowlore.sources.reports import read_report
from tests.builders import change
from tests.support import assert_same_rows, run_duckdb_query, collect_sorted_tuples

OFFERED_ARTICLES_SQL = """
SELECT gender, a.id, coalesce(reducedprice, originalprice) AS price
FROM shop_articles AS a JOIN shop_products AS p ON productid = p.id WHERE gender IS NOT NULL
"""


def md5_first_32_bits(text: str) -> int:
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16)


def test_scaled_random_is_exact_for_max_long(spark):
    scaled_df = spark.range(-2, 3).select(
        SeededRandom(7).scaled(2**63 - 1, "big", "id")
    )
    expected = [
        (2**63 - 1) * md5_first_32_bits(f"7:big:{row_id}") >> 32
        for row_id in range(-2, 3)
    ]
    assert [row[0] for row in scaled_df.collect()] == expected


@pytest.mark.parametrize("which", ["sample_shop", "odd_shop", "empty_shop"])
def test_basket_has_expected_number_of_distinct_articles_from_gender_pool(
    spark, request, which
):
    data_dir = request.getfixturevalue(which)
    pools = defaultdict(dict)
    baskets = defaultdict(list)
    for article in run_duckdb_query(OFFERED_ARTICLES_SQL, data_dir).to_pylist():
        pools[article["gender"]][article["id"]] = article["price"]
    for customer_id, *item in collect_sorted_tuples(
        catalog.sample_many(spark, data_dir)
    ):
        baskets[customer_id].append(item)
    for customer in run_duckdb_query("FROM shop_customer", data_dir).to_pylist():
        pool, basket = pools[customer["gender"]], baskets.pop(customer["id"], [])
        basket_size = min(
            1 + (5 * md5_first_32_bits(f"42:basket:{customer['id']}") >> 32), len(pool)
        )
        article_ids = [article_id for _, article_id, _, _ in basket]
        assert len(set(article_ids)) == basket_size
        assert basket == [
            [pick_no, article_id, 1, pool[article_id]]
            for pick_no, article_id in enumerate(article_ids, 1)
        ]
    assert not baskets


@pytest.mark.parametrize("which", ["sample_shop", "odd_shop", "empty_shop"])
def test_generated_orders_have_expected_customer_timestamp_basket_and_total(
    spark, request, which
):
    data_dir = request.getfixturevalue(which)
    pools = defaultdict(dict)
    lines_by_order = defaultdict(list)
    for article in run_duckdb_query(OFFERED_ARTICLES_SQL, data_dir).to_pylist():
        pools[article["gender"]][article["id"]] = article["price"]
    customers = run_duckdb_query("FROM shop_customer ORDER BY id", data_dir).to_pylist()
    max_order_id, max_position_id = (
        run_duckdb_query(f"SELECT coalesce(max(id), 0) FROM {table_name}", data_dir)[0][
            0
        ].as_py()
        for table_name in ("shop_order", "shop_order_positions")
    )
    rows = (
        catalog.order_fill(spark, data_dir)
        .orderBy("order_id", "pick_no")
        .toArrow()
        .to_pylist()
    )
    for row in rows:
        lines_by_order[row["order_id"]].append(row)
    assert list(lines_by_order) == list(
        range(max_order_id + 1, max_order_id + 1 + 2 * len(customers))
    )
    position_ids = [row["position_id"] for row in rows if row["pick_no"]]
    assert position_ids == list(
        range(max_position_id + 1, max_position_id + 1 + len(position_ids))
    )

    for order_id, lines in lines_by_order.items():
        customer = customers[
            len(customers) * md5_first_32_bits(f"42:customer:{order_id}") >> 32
        ]
        pool = pools[customer["gender"]]
        basket_size = min(
            1 + (5 * md5_first_32_bits(f"42:basket:{order_id}") >> 32), len(pool)
        )
        prices = {
            line["article_id"]: line["price"] for line in lines if line["amount"] == 1
        }
        assert [line["pick_no"] for line in lines] == (
            list(range(1, basket_size + 1)) or [0]
        )
        assert len(prices) == basket_size and prices.items() <= pool.items()
        non_null_prices = [price for price in prices.values() if price is not None]
        age = timedelta(
            seconds=63_072_000 * md5_first_32_bits(f"42:ordertime:{order_id}") >> 32
        )
        expected_header = {
            "customer_id": customer["id"],
            "shippingaddressid": customer["currentaddressid"],
            "ordertimestamp": catalog.SNAPSHOT_TIME - age,
            "total": sum(non_null_prices) if non_null_prices else None,
            "shippingcost": Decimal("3.90"),
        }
        assert all(expected_header.items() <= line.items() for line in lines)


def test_order_fill_rerun_does_not_insert_duplicates(spark, odd_shop, out):
    for num_orders in (9, 4):
        catalog.order_fill(spark, odd_shop, out, num_orders)
    orders_df, positions_df = (
        spark.read.parquet(f"{out}/filled_orders/{table_name}")
        for table_name in ("order", "order_positions")
    )
    assert (
        orders_df.count() == 4
        and positions_df.join(
            orders_df, positions_df.orderid == orders_df.id, "left_anti"
        ).isEmpty()
    )


def test_baskets_are_independent_of_execution_strategy(spark, odd_shop, request):
    baskets = catalog.sample_many(spark, odd_shop).toArrow()
    request.getfixturevalue("as_if_huge")
    assert_same_rows(catalog.sample_many(spark, odd_shop), baskets)


def test_sample_distinct_is_uniform_over_permutations(spark):
    choosers_df = spark.range(24_000).selectExpr("id AS chooser", "'all' AS pool")
    candidates_df = spark.range(4).selectExpr(
        "id * id * 100000 AS candidate", "'all' AS pool"
    )
    samples_df = sampling.sample_distinct(
        choosers_df,
        "chooser",
        lit(3),
        candidates_df,
        "candidate",
        "pool",
        SeededRandom(),
    )
    ordered_samples = sort_array(collect_list(struct("pick_no", "candidate")))
    sequences_df = samples_df.groupBy("chooser").agg(ordered_samples.alias("picks"))
    counts = [count for _, count in sequences_df.groupBy("picks").count().collect()]
    assert len(counts) == 4 * 3 * 2 and all(
        abs(count - 1000) < 4 * math.sqrt(1000) for count in counts
    )


def test_variants_are_independent_of_color_block_size(spark, odd_shop):
    tables = [
        read_snapshot_rows(spark, odd_shop, table)
        for table in (shop.PRODUCTS, shop.COLORS, shop.SIZES)
    ]
    expected_df = catalog.variant_expand(spark, odd_shop)
    assert not expected_df.isEmpty()
    assert_same_rows(
        assortment.variants(*tables, SeededRandom(), colors_per_block=3), expected_df
    )


def test_constraints_support_arbitrary_table_with_null_and_duplicate_keys(
    spark, either_size
):
    rows = [
        ("a", "😀😀", 1),
        ("a", "😀😀", 1),
        (None, "abc", 2),
        ("b", None, 3),
        ("c", None, None),
        ("d", "", 1),
    ]
    rules = TableConstraints(
        key="code",
        not_null=["level"],
        unique=["label"],
        max_length={"label": 2},
        enum={"level": [1, 2]},
    )
    checked_df = constraints.check_constraints(
        create_literal_df(spark, rows, "code string, label string, level int"), rules
    )
    assert Counter(
        (row.code, *violation)
        for row in checked_df.collect()
        for violation in row.violations
    ) == {
        ("a", "code", "unique"): 2,
        ("a", "label", "unique"): 2,
        (None, "code", "not_null"): 1,
        (None, "label", "max_length"): 1,
        ("b", "level", "enum"): 1,
        ("c", "level", "not_null"): 1,
    }


def test_constraint_check_writes_every_row_as_clean_or_violating(
    spark, sample_shop, out, folder
):
    catalog.constraint_check(spark, sample_shop, out)
    for table_name in catalog.SHOP_RULES:
        clean_df, violating_df = (
            read_report(folder / outcome / table_name)
            for outcome in ("clean", "violating")
        )
        assert_same_rows(
            clean_df.union(violating_df.drop("violations")),
            read_table(spark, sample_shop, table_name),
        )


def test_sequence_keys_preserves_assigned_keys_and_resumes_from_high_water_mark(
    spark, data, out, folder
):
    data.add("shop_order", [{"id": 40}]).add(
        "change_log", [change(7, shop.ORDER, "c", {"id": 1})]
    )
    catalog.sequence_keys(spark, data.with_other_tables_empty().path, out)
    data.add(
        "change_log",
        [
            change(3, shop.ORDER, "c", {"id": 2}),
            change(9, shop.CUSTOMER, "c", {"id": 5}),
        ],
    )
    assert collect_sorted_tuples(
        catalog.sequence_keys(spark, data.path, out), "lsn", "new_id"
    ) == [(3, 42), (7, 41), (9, 1)]
    high_water_marks = dict(
        collect_sorted_tuples(OutputTable(folder / "sequences" / "marks").read())
    )
    assert high_water_marks == {table.source: 0 for table in shop.EXPORTED_TABLES} | {
        "webshop.order": 42,
        "webshop.customer": 1,
    }


def test_parent_child_keys_restart_remaps_foreign_keys_without_duplicates(
    spark, data, out, folder, monkeypatch
):
    change_log = [
        change(1, shop.ORDER, "c", {"id": 900}),
        change(2, shop.ORDER, "c", {"id": 800}),
        change(3, shop.ORDER_POSITIONS, "c", {"id": 1, "orderid": 800}),
        change(4, shop.ORDER_POSITIONS, "c", {"id": 2, "orderid": 40}),
    ]
    data.add("shop_order", [{"id": 40}]).add(
        "change_log", change_log
    ).with_other_tables_empty()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(catalog, "salted_join", lambda *_, **__: 1 / 0)
        catalog.parent_child_keys(spark, data.path, out)
    for _ in range(2):
        assert collect_sorted_tuples(
            catalog.parent_child_keys(spark, data.path, out), "position_id", "order_id"
        ) == [(1, 42)]
    assert collect_sorted_tuples(
        OutputTable(folder / "inserted" / "order").read(), "id", "source_id"
    ) == [(41, 900), (42, 800)]


def test_stock_levels_is_idempotent(spark, odd_shop, out):
    first_result = catalog.stock_levels(spark, odd_shop, out).toArrow()
    assert_same_rows(catalog.stock_levels(spark, odd_shop, out), first_result)
