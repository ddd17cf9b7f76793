"""Shop pricing: discounts, price terms and order totals. Monetary amounts are always exact decimals."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, least, lit, when

from rowlore.functions.draws import SeededRandom
from rowlore.operators.skew import salted_join
from rowlore.shop import MONEY

# Shop-wide pricing constants.
TAX_RATE = Decimal("19.0")
SHIPPING_COST = Decimal("3.90")
MAX_DISCOUNT_PERCENT = 40


def paid_price() -> Column:
    """Return an article's selling price: the reduced price if set, otherwise the original price."""
    return coalesce("reducedprice", "originalprice")


def with_paid_prices(positions: DataFrame, articles: DataFrame) -> DataFrame:
    """Join order positions to their article's ``paid_price``, which is null if the article is missing or has no price."""
    prices = articles.select(
        col("id").alias("articleid"), paid_price().alias("paid_price")
    )
    return salted_join(
        positions.select("id", "orderid", "articleid"),
        prices,
        ["articleid"],
        "left",
        spread_by=["id"],
    )


def compute_order_totals(
    orders: DataFrame, positions: DataFrame, articles: DataFrame
) -> DataFrame:
    """Count each order's positions and sum their paid prices. The total excludes shipping."""
    totals = (
        with_paid_prices(positions, articles)
        .groupBy(col("orderid").alias("order_id"))
        .agg(
            count("*").alias("positions"),
            count("paid_price").alias("priced_positions"),
            F.sum("paid_price").alias("total"),
        )
    )
    return (
        orders.select(col("id").alias("order_id"))
        .join(totals, "order_id", "left")
        .fillna({"positions": 0, "priced_positions": 0})
        .withColumn("shippingcost", lit(SHIPPING_COST).cast(MONEY))
    )


def _reduced_price(price: Column, discount_percent: Column) -> Column:
    return F.round(price * (100 - discount_percent) * Decimal("0.01"), 2).cast(MONEY)


def _tax_rate() -> Column:
    return lit(TAX_RATE).cast("decimal(4,1)")


def apply_discounts(articles: DataFrame) -> DataFrame:
    """Compute reduced and paid prices, rounded to cents. Discounts outside 0 to 100 percent are ignored."""
    discount_percent = when(
        col("discountinpercent").between(0, 100), col("discountinpercent")
    )
    reduced_price = _reduced_price(col("originalprice"), discount_percent)
    return articles.select(
        col("id").alias("article_id"),
        discount_percent.alias("discount_percent"),
        reduced_price.alias("reduced_price"),
        coalesce(reduced_price, "originalprice").alias("paid_price"),
        _tax_rate().alias("tax_rate"),
    )


def with_random_price_terms(articles: DataFrame, rng: SeededRandom) -> DataFrame:
    """Add random price terms per product and an EAN per article. Hashing the product ID avoids a join."""
    discount_percent = least(
        ceil(50 * rng.uniform("percentage", "productid")), lit(MAX_DISCOUNT_PERCENT)
    )
    price_terms = {
        "reduced": rng.uniform("reduced", "productid") > 0.5,
        "percentage": discount_percent.cast("int"),
        "price": ceil(101 * rng.uniform("price", "productid") + 50).cast(MONEY),
        "ean": ceil(10**8 * rng.uniform("ean", "id")).cast("string"),
    }
    return articles.withColumns(price_terms)


def assign_prices(articles: DataFrame, rng: SeededRandom) -> DataFrame:
    """Assign new articles an EAN, a tax rate and prices based on their product's random price terms."""
    discount_percent = when(col("reduced"), col("percentage"))
    price_cols = {
        "originalprice": col("price"),
        "reducedprice": _reduced_price(col("price"), discount_percent),
        "discountinpercent": discount_percent,
        "taxrate": _tax_rate(),
    }
    return (
        with_random_price_terms(articles, rng)
        .withColumns(price_cols)
        .drop("reduced", "percentage", "price")
    )
