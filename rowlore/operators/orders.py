"""Synthetic order generation with random customers, timestamps and baskets."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from rowlore.functions.draws import SeededRandom
from rowlore.operators import sampling
from rowlore.operators.keys import after_mark
from rowlore.operators.pricing import SHIPPING_COST
from rowlore.shop import MONEY

_TWO_YEARS_IN_SECONDS = 730 * 24 * 60 * 60
_MAX_BASKET_SIZE = 5


def random_order_timestamp(
    as_of: datetime, order_id_col: str, rng: SeededRandom
) -> Column:
    """Return a random timestamp in the two years up to ``as_of``, offset from it by whole seconds."""
    age_in_seconds = rng.scaled(_TWO_YEARS_IN_SECONDS, "ordertime", order_id_col)
    return timestamp_micros(unix_micros(lit(as_of)) - age_in_seconds * 1_000_000)


def assign_random_customers(
    orders: DataFrame, customers: DataFrame, rng: SeededRandom
) -> DataFrame:
    """Assign each ``order_id`` a random ``customer_id``, with their ``gender`` and address as ``shippingaddressid``."""
    candidates = customers.selectExpr(
        "id AS customer_id", "currentaddressid AS shippingaddressid", "gender"
    )
    return sampling.sample_one(
        orders, "order_id", candidates, "customer_id", rng, "customer"
    )


def generate_baskets(
    buyers: DataFrame, key: str, available_articles: DataFrame, rng: SeededRandom
) -> DataFrame:
    """Sample one to five distinct articles per ``key`` from those available for its ``gender``, each with quantity 1."""
    basket_size = 1 + rng.scaled(_MAX_BASKET_SIZE, "basket", key)
    items = sampling.sample_distinct(
        buyers.select(key, "gender"),
        key,
        basket_size,
        available_articles,
        "article_id",
        "gender",
        rng,
    )
    return items.selectExpr(key, "pick_no", "article_id", "1 AS amount", "price")


def build_orders(
    orders: DataFrame, baskets: DataFrame, as_of: datetime, rng: SeededRandom
) -> DataFrame:
    """Build the order table rows. The total is the sum of the non-null prices and excludes shipping."""
    totals = baskets.groupBy("order_id").agg(F.sum("price").alias("total"))
    return orders.join(totals, "order_id", "left").select(
        col("order_id").alias("id"),
        col("customer_id").alias("customer"),
        random_order_timestamp(as_of, "order_id", rng).alias("ordertimestamp"),
        "shippingaddressid",
        "total",
        lit(SHIPPING_COST).cast(MONEY).alias("shippingcost"),
    )


def build_order_positions(baskets: DataFrame, high_water_mark: int) -> DataFrame:
    """Build the order position rows, with sequential IDs above ``high_water_mark`` by order and ``pick_no``."""
    positions = after_mark(baskets, high_water_mark, ["order_id", "pick_no"], "id")
    return positions.selectExpr(
        "id",
        "order_id AS orderid",
        "article_id AS articleid",
        "amount",
        "price",
        "pick_no",
    )
