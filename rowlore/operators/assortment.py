"""Transformations for the shop's assortment: products, articles, sizes and variants."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from rowlore import shop
from rowlore.functions.columns import hash_bucket
from rowlore.functions.draws import SeededRandom
from rowlore.functions.text import render_template
from rowlore.operators.keys import after_mark, highest_id
from rowlore.operators.pricing import paid_price, assign_prices
from rowlore.operators.sizing import fits_broadcast, repartition_across_cores
from rowlore.operators.skew import measured_join, salted_join
from rowlore.sources.files import materialized
from rowlore.sources.literals import create_literal_df

# Template for the shop's standard product description.
DESCRIPTION = "The stylish {display_name}is just what you need right now!"

_RANGE_PATTERN = r"^(?:\[(-?[0-9]{1,9})|\(),(-?[0-9]{1,9})?\)\z"
_COLORS_PER_BLOCK = 1024


def with_products(articles: DataFrame, products: DataFrame) -> DataFrame:
    """Inner join articles to products, adding the product name, label, category and gender."""
    articles = articles.selectExpr(
        "id AS article_id", "productid AS product_id", "originalprice", "reducedprice"
    )
    products = products.selectExpr(
        "id AS product_id", "name AS product_name", "labelid", "category", "gender"
    )
    joined = salted_join(articles, products, ["product_id"], spread_by=["article_id"])
    return joined.select(
        "article_id", *products.columns, "originalprice", "reducedprice"
    )


def articles_by_gender(articles: DataFrame, products: DataFrame) -> DataFrame:
    """Return the articles offered to each gender at the price paid, as ``gender, article_id, price``."""
    offered_articles = with_products(articles, products).filter(isnotnull("gender"))
    return offered_articles.select("gender", "article_id", paid_price().alias("price"))


def summarize_assortment_per_customer(
    customers: DataFrame, offered_articles: DataFrame
) -> DataFrame:
    """Return the article count and price range of the assortment for each customer's gender.

    Articles are aggregated by gender before the join to avoid producing a row per customer-article pair.
    """
    gender_stats = offered_articles.groupBy("gender").agg(
        count("*").alias("articles"),
        F.min(when(isnotnull("price"), struct("price", "article_id"))).alias(
            "cheapest"
        ),
        F.max("price").alias("highest_price"),
    )
    return measured_join(
        customers.select("id", "gender"),
        gender_stats,
        ["gender"],
        "left",
        spread_by=["id"],
    ).selectExpr(
        "id AS customer_id",
        "gender",
        "coalesce(articles, 0) AS articles",
        "cheapest.price AS lowest_price",
        "highest_price",
        "cheapest.article_id AS cheapest_article_id",
    )


def with_sizes(products: DataFrame, sizes: DataFrame) -> DataFrame:
    """Join each row to every size for its gender. Requires ``product_id`` and ``gender`` columns."""
    sizes = sizes.selectExpr("gender", "id AS size_id", "size AS size_name")
    return measured_join(products, sizes, ["gender"], spread_by=["product_id"])


def build_product_texts(products: DataFrame) -> DataFrame:
    """Build each product's ``display_name`` and ``description``; both are null if the category or name is null."""
    display_names = products.select(
        col("id").alias("product_id"),
        render_template("{category} {name}").alias("display_name"),
    )
    return display_names.withColumn("description", render_template(DESCRIPTION))


def parse_size_ranges(sizes: DataFrame) -> DataFrame:
    """Parse each size's US, UK and EU range into half-open bounds and a parse ``status``."""
    unpivot_expr = (
        "stack(3, 'us', size_us, 'uk', size_uk, 'eu', size_eu) AS (size_system, text)"
    )
    raw_ranges = sizes.selectExpr("id AS size_id", unpivot_expr)
    lower, upper = (
        regexp_extract("text", _RANGE_PATTERN, group).try_cast("int")
        for group in (1, 2)
    )
    is_range = col("text").rlike(_RANGE_PATTERN) & coalesce(lower < upper, lit(True))
    status = (
        when(isnull("text"), "missing")
        .when(col("text") == "empty", "empty")
        .when(is_range, "range")
    )
    return raw_ranges.select(
        "size_id",
        "size_system",
        status.otherwise("invalid").alias("status"),
        when(is_range, lower).alias("lower_bound"),
        when(is_range, upper).alias("upper_bound"),
    )


def count_products_by_category_and_gender(products: DataFrame) -> DataFrame:
    """Count products for every combination of the category and gender enums, including those with no products."""
    enum_pairs = product(enumerate(shop.CATEGORIES, 1), enumerate(shop.GENDERS, 1))
    combinations = create_literal_df(
        products.sparkSession,
        [
            (category, gender, category_no, gender_no)
            for (category_no, category), (gender_no, gender) in enum_pairs
        ],
        "category string, gender string, category_no int, gender_no int",
    )
    valid_products = products.filter(
        col("category").isin(*shop.CATEGORIES) & col("gender").isin(*shop.GENDERS)
    )
    counts = valid_products.groupBy("category", "gender").agg(
        count("*").alias("products")
    )
    return combinations.join(counts, ["category", "gender"], "left").fillna(
        {"products": 0}
    )


def variants(
    products: DataFrame,
    colors: DataFrame,
    sizes: DataFrame,
    rng: SeededRandom,
    colors_per_block: int = _COLORS_PER_BLOCK,
) -> DataFrame:
    """Generate variants of each product in one to six random colours and all sizes for its gender.

    Each product gets the colours with its lowest random values. Colours are ranked in an array column,
    one bounded block at a time, so only the selected colours are exploded into rows.
    """

    def with_sort_key(color: Column) -> Column:
        sort_key = rng.uniform("color", "product_id", color["id"])
        return struct(
            sort_key.alias("draw"),
            color["id"].alias("color_id"),
            color["name"].alias("color_name"),
        )

    def select_colors(candidates: Column) -> Column:
        return F.slice(sort_array(candidates), 1, col("wanted")).alias("picks")

    colors = materialized(colors.select("id", "name"))
    num_blocks = 1 + colors.count() // colors_per_block
    color_blocks = colors.groupBy(hash_bucket(num_blocks, "id").alias("block"))
    color_blocks = color_blocks.agg(collect_list(struct("id", "name")).alias("palette"))
    product_columns = ["product_id", "product_name", "gender", "wanted"]
    product_blocks = repartition_across_cores(
        products.filter(isnotnull("gender")), "id", bytes_per_task=8 * 2**10
    ).select(
        col("id").alias("product_id"),
        col("name").alias("product_name"),
        "gender",
        floor(5 * rng.uniform("colors", "id") + 1.5).cast("int").alias("wanted"),
        explode(sequence(lit(0), lit(num_blocks - 1).cast("bigint"))).alias("block"),
    )
    block_selection = select_colors(transform("palette", with_sort_key))
    if num_blocks == 1 and fits_broadcast(colors):
        selected_colors = product_blocks.join(broadcast(color_blocks), "block").select(
            *product_columns, block_selection
        )
    else:
        block_candidates = salted_join(
            product_blocks, color_blocks, ["block"], spread_by=["product_id"]
        ).select(*product_columns, block_selection)
        selected_colors = block_candidates.groupBy(product_columns).agg(
            select_colors(flatten(collect_list("picks")))
        )
    # The picks array is never empty. inline_outer stops Spark from recomputing it for an emptiness check.
    product_variants = with_sizes(
        selected_colors.select(*product_columns, inline_outer("picks")), sizes
    )
    return product_variants.select(
        "product_id", "color_id", "size_id", "product_name", "color_name", "size_name"
    )


def generate_missing_articles(
    variants: DataFrame, articles: DataFrame, products: DataFrame, rng: SeededRandom
) -> DataFrame:
    """Generate a full article row for each variant missing from ``articles``, with ids above the current maximum."""
    variant_key = ["productid", "colorid", "size"]
    expected = variants.select("product_id", "color_id", "size_id").toDF(*variant_key)
    missing = expected.join(
        articles.select(variant_key).distinct(), variant_key, "left_anti"
    )
    descriptions = build_product_texts(products).selectExpr(
        "product_id AS productid", "description", "true AS currentlyactive"
    )
    new_articles = materialized(
        salted_join(missing, descriptions, ["productid"], spread_by=variant_key)
    )
    return assign_prices(
        after_mark(new_articles, highest_id(articles), variant_key, "id"), rng
    ).select(*shop.ARTICLES.columns)


def generate_opening_stock(
    articles: DataFrame, rng: SeededRandom, id_offset: int = 0
) -> DataFrame:
    """Generate one stock entry per article, with a ``stock_id`` above ``id_offset`` and a random count from 0 to 9."""
    entries = after_mark(
        articles.selectExpr("id AS articleid"), id_offset, ["articleid"], "stock_id"
    )
    return entries.withColumn(
        "stock_count", rng.scaled(10, "stock", "articleid").cast("int")
    )
