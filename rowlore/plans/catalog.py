"""Shop catalog jobs: assortment, pricing, key assignment, constraint checks and synthetic order generation."""

from collections.abc import Mapping
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, inline, isnotnull, lit

from rowlore import shop
from rowlore.functions.draws import DEFAULT_SEED, SeededRandom
from rowlore.operators import assortment, changes, constraints, keys, orders, pricing
from rowlore.operators.constraints import TableConstraints
from rowlore.operators.skew import salted_join
from rowlore.plans.corpus import read_snapshot_rows
from rowlore.plans.registry import job
from rowlore.session import run_concurrently
from rowlore.shop import ShopTable
from rowlore.sources.files import Folder, materialized, scratch_scope
from rowlore.sources.inputs import InputsLike, read_exports, read_table
from rowlore.sources.output import OutputTable
from rowlore.sources.reports import read_report, replacing, write_report, write_table

SNAPSHOT_TIME = datetime(2025, 4, 1, tzinfo=UTC)

# Constraints declared in the source database schema.
SHOP_RULES = {
    "shop_customer": TableConstraints(
        not_null=["firstname", "lastname", "email"],
        unique=["email"],
        max_length={"firstname": 50, "lastname": 50, "email": 100},
        enum={"gender": shop.GENDERS},
    ),
    "shop_products": TableConstraints(
        not_null=["name"],
        max_length={"name": 255},
        enum={"gender": shop.GENDERS, "category": shop.CATEGORIES},
    ),
    "shop_articles": TableConstraints(not_null=["originalprice"]),
}


def _tables(
    spark: SparkSession, data: InputsLike, *tables: ShopTable
) -> list[DataFrame]:
    return [read_snapshot_rows(spark, data, table) for table in tables]


@job
def article_products(spark: SparkSession, data: InputsLike) -> DataFrame:
    """Inner join articles to products to add the product name, label, category and gender."""
    return assortment.with_products(*_tables(spark, data, shop.ARTICLES, shop.PRODUCTS))


@job
def eligible_articles(spark: SparkSession, data: InputsLike) -> DataFrame:
    """Return the count and the minimum and maximum price of the articles matching each customer's gender."""
    customers_df, articles_df, products_df = _tables(
        spark, data, shop.CUSTOMER, shop.ARTICLES, shop.PRODUCTS
    )
    return assortment.summarize_assortment_per_customer(
        customers_df, assortment.articles_by_gender(articles_df, products_df)
    )


@job
def product_sizes(spark: SparkSession, data: InputsLike) -> DataFrame:
    """List the eligible sizes for each product by joining on an exact gender match."""
    products_df, sizes_df = _tables(spark, data, shop.PRODUCTS, shop.SIZES)
    product_sizes_df = assortment.with_sizes(
        products_df.selectExpr("id AS product_id", "gender"), sizes_df
    )
    return product_sizes_df.select("product_id", "size_id", "gender", "size_name")


@job
def product_text(spark: SparkSession, data: InputsLike) -> DataFrame:
    """Build each product's display name and standard description."""
    return assortment.build_product_texts(
        read_snapshot_rows(spark, data, shop.PRODUCTS)
    )


@job
def size_ranges(spark: SparkSession, data: InputsLike) -> DataFrame:
    """Parse the US, UK and EU size ranges from text such as ``[3,6)`` into integer bounds."""
    return assortment.parse_size_ranges(read_snapshot_rows(spark, data, shop.SIZES))


@job
def enum_expand(spark: SparkSession, data: InputsLike) -> DataFrame:
    """Count the products in every combination of category and gender, to show gaps in the assortment."""
    return assortment.count_products_by_category_and_gender(
        read_snapshot_rows(spark, data, shop.PRODUCTS)
    )


@job
def variant_expand(
    spark: SparkSession,
    data: InputsLike,
    out: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write each product's variants: the cross product of one to six random colours and all sizes for its gender."""
    variants_df = assortment.variants(
        *_tables(spark, data, shop.PRODUCTS, shop.COLORS, shop.SIZES),
        SeededRandom(seed),
    )
    return write_report(Folder.for_job(spark, out) / "variants", variants_df)


@job
def paid_price(spark: SparkSession, data: InputsLike) -> DataFrame:
    """Price each order position as one unit at its article's reduced price, falling back to the original price."""
    priced_df = pricing.with_paid_prices(
        *_tables(spark, data, shop.ORDER_POSITIONS, shop.ARTICLES)
    )
    return priced_df.selectExpr(
        "id AS position_id", "orderid", "articleid", "1 AS amount", "paid_price"
    )


@job
def order_totals(spark: SparkSession, data: InputsLike) -> DataFrame:
    """Sum the paid prices of each order's articles. The total excludes the flat shipping cost."""
    return pricing.compute_order_totals(
        *_tables(spark, data, shop.ORDER, shop.ORDER_POSITIONS, shop.ARTICLES)
    )


@job
def discount_price(spark: SparkSession, data: InputsLike) -> DataFrame:
    """Derive each article's reduced and paid price from its original price and discount percentage."""
    return pricing.apply_discounts(read_snapshot_rows(spark, data, shop.ARTICLES))


@job
def price_terms(
    spark: SparkSession, data: InputsLike, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate random price terms per product, shared by its articles, and a random EAN per article."""
    articles_df = (
        read_snapshot_rows(spark, data, shop.ARTICLES)
        .select("id", "productid")
        .filter(isnotnull("productid"))
    )
    return pricing.with_random_price_terms(
        articles_df, SeededRandom(seed)
    ).withColumnRenamed("id", "article_id")


@job
def stock_levels(
    spark: SparkSession,
    data: InputsLike,
    out: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write one stock row per article, with a surrogate key and a random opening count from 0 to 9."""
    stock_df = assortment.generate_opening_stock(
        read_snapshot_rows(spark, data, shop.ARTICLES), SeededRandom(seed)
    )
    return write_report(Folder.for_job(spark, out) / "stock", stock_df)


@job
def article_fill(
    spark: SparkSession,
    data: InputsLike,
    out: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate an article with a price, description and stock entry for every missing product variant.

    The articles and stock entries are written as rows ready to insert, with ids continuing from each table's
    maximum id. The job is idempotent.
    """
    folder = Folder.for_job(spark, out) / "filled"
    rng = SeededRandom(seed)
    products_df, articles_df, stock_df = _tables(
        spark, data, shop.PRODUCTS, shop.ARTICLES, shop.STOCK
    )
    with scratch_scope(), replacing(folder) as staging_folder:
        variants_df = assortment.variants(
            products_df, *_tables(spark, data, shop.COLORS, shop.SIZES), rng
        )
        write_table(
            staging_folder / shop.ARTICLES.name,
            assortment.generate_missing_articles(
                variants_df, articles_df, products_df, rng
            ),
        )
        opening_stock_df = assortment.generate_opening_stock(
            read_report(staging_folder / shop.ARTICLES.name),
            rng,
            keys.highest_id(stock_df),
        )
        write_table(staging_folder / shop.STOCK.name, opening_stock_df)
    new_articles_df, new_stock_df = (
        read_report(folder / table.name) for table in (shop.ARTICLES, shop.STOCK)
    )
    return new_articles_df.join(
        new_stock_df.withColumnRenamed("articleid", "id").hint("merge"), "id"
    )


@job
def order_timestamps(
    spark: SparkSession,
    data: InputsLike,
    as_of: datetime = SNAPSHOT_TIME,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fill null order timestamps with ``as_of`` and generate a random timestamp per order in the two years before it."""
    return read_snapshot_rows(spark, data, shop.ORDER).select(
        col("id").alias("order_id"),
        coalesce("ordertimestamp", lit(as_of)).alias("filled_ts"),
        orders.random_order_timestamp(as_of, "id", SeededRandom(seed)).alias(
            "drawn_ts"
        ),
    )


@job
def sample_one(
    spark: SparkSession, data: InputsLike, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each order a uniformly sampled customer and that customer's current address."""
    orders_df = read_snapshot_rows(spark, data, shop.ORDER).selectExpr("id AS order_id")
    return orders.assign_random_customers(
        orders_df, read_snapshot_rows(spark, data, shop.CUSTOMER), SeededRandom(seed)
    ).drop("gender")


@job
def sample_many(
    spark: SparkSession, data: InputsLike, seed: int = DEFAULT_SEED
) -> DataFrame:
    """For each customer, sample a basket of one to five distinct articles matching their gender."""
    customers_df, articles_df, products_df = _tables(
        spark, data, shop.CUSTOMER, shop.ARTICLES, shop.PRODUCTS
    )
    customer_genders_df = customers_df.selectExpr("id AS customer_id", "gender")
    return orders.generate_baskets(
        customer_genders_df,
        "customer_id",
        assortment.articles_by_gender(articles_df, products_df),
        SeededRandom(seed),
    )


@job
def order_fill(
    spark: SparkSession,
    data: InputsLike,
    out: str | None = None,
    count: int | None = None,
    as_of: datetime = SNAPSHOT_TIME,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate ``count`` orders (default: twice the customer count), each with a random customer, timestamp and basket.

    Orders and positions are written as two tables of rows ready to insert, with ids continuing from each table's
    maximum id. Both are committed together, and a rerun overwrites them. Returns each position joined to its
    order; an order whose customer has no eligible articles has one row, with ``pick_no`` 0.
    """
    folder = Folder.for_job(spark, out) / "filled_orders"
    rng = SeededRandom(seed)
    customers_df, articles_df, products_df = _tables(
        spark, data, shop.CUSTOMER, shop.ARTICLES, shop.PRODUCTS
    )
    max_order_id, max_position_id = map(
        keys.highest_id, _tables(spark, data, shop.ORDER, shop.ORDER_POSITIONS)
    )
    count = 2 * customers_df.count() if count is None else count
    with scratch_scope(), replacing(folder) as staging_folder:
        order_ids_df = spark.range(max_order_id + 1, max_order_id + 1 + count).toDF(
            "order_id"
        )
        orders_df = materialized(
            orders.assign_random_customers(order_ids_df, customers_df, rng)
        )
        baskets_df = orders.generate_baskets(
            orders_df,
            "order_id",
            assortment.articles_by_gender(articles_df, products_df),
            rng,
        )
        baskets_df = materialized(baskets_df)
        write_table(
            staging_folder / shop.ORDER.name,
            orders.build_orders(orders_df, baskets_df, as_of, rng),
        )
        write_table(
            staging_folder / shop.ORDER_POSITIONS.name,
            orders.build_order_positions(baskets_df, max_position_id),
        )

    order_headers_df = read_report(folder / shop.ORDER.name).withColumnsRenamed(
        {"id": "orderid", "customer": "customer_id"}
    )
    return order_headers_df.join(
        read_report(folder / shop.ORDER_POSITIONS.name), "orderid", "left"
    ).selectExpr(
        "orderid AS order_id",
        "coalesce(pick_no, 0) AS pick_no",
        *(
            "customer_id",
            "shippingaddressid",
            "ordertimestamp",
            "total",
            "shippingcost",
        ),
        *("id AS position_id", "articleid AS article_id", "amount", "price"),
    )


@job
def constraint_check(
    spark: SparkSession,
    data: InputsLike,
    out: str | None = None,
    rules: Mapping[str, TableConstraints] = SHOP_RULES,
) -> DataFrame:
    """Validate tables against key, not-null, unique, length and enum constraints, and list every violation.

    Valid rows are written to a clean table and invalid rows to a quarantine table, keeping all source columns.
    """
    folder = Folder.for_job(spark, out)

    def validate_table(table_name: str) -> DataFrame:
        checked_df = constraints.check_constraints(
            read_table(spark, data, table_name), rules[table_name]
        )
        write_report(
            folder / "clean" / table_name,
            checked_df.filter("size(violations) = 0").drop("violations"),
        )
        invalid_df = write_report(
            folder / "violating" / table_name, checked_df.filter("size(violations) > 0")
        )
        row_id = col(rules[table_name].key).alias("row_id")
        return invalid_df.select(
            lit(table_name).alias("table_name"), row_id, inline("violations")
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(validate_table, table_name) for table_name in rules)
        ),
    )


@job
def sequence_keys(
    spark: SparkSession, data: InputsLike, out: str | None = None
) -> DataFrame:
    """Assign consecutive surrogate keys to change log inserts in LSN order, continuing from each table's maximum key.

    Assigned keys never change. Each table's high-water mark is persisted so that later runs resume from it.
    """
    folder = Folder.for_job(spark, out) / "sequences"
    assigned_keys = OutputTable(folder / "keys")
    high_water_marks = OutputTable(folder / "marks")
    log_df = changes.filter_by_tables(
        read_table(spark, data, "change_log"), shop.EXPORTED_TABLES
    )
    inserts_df = log_df.filter("op = 'c' AND after_row IS NOT NULL")
    inserts_df = inserts_df.selectExpr(
        "lsn", "source_table", "after_row.id AS source_id"
    ).distinct()
    if assigned_keys.exists:
        inserts_df = inserts_df.join(assigned_keys.read(), "lsn", "left_anti")

    def compute_high_water_marks() -> DataFrame:
        used_key_dfs = [
            export_df.select(
                lit(table.source).alias("source_table"),
                coalesce(F.max("id"), lit(0)).alias("mark"),
            )
            for table, export_df in read_exports(spark, data).items()
        ]
        if assigned_keys.exists:
            used_key_dfs.append(assigned_keys.read().select("source_table", "new_id"))
        if high_water_marks.exists:
            used_key_dfs.append(high_water_marks.read())
        return (
            reduce(DataFrame.union, used_key_dfs)
            .groupBy("source_table")
            .agg(F.max("mark").alias("mark"))
        )

    assigned_keys.append(
        keys.after_marks(
            materialized(inserts_df),
            dict(compute_high_water_marks().collect()),
            ["lsn"],
            "new_id",
        )
    )
    high_water_marks.replace(compute_high_water_marks())
    return assigned_keys.read().select("lsn", "source_table", "source_id", "new_id")


@job
def parent_child_keys(
    spark: SparkSession, data: InputsLike, out: str | None = None
) -> DataFrame:
    """Insert new orders and their positions from the change log, remapping foreign keys to the new order ids.

    Orders are committed first, so an interrupted run never leaves orphaned positions. A rerun inserts
    only new rows.
    """
    folder = Folder.for_job(spark, out) / "inserted"
    log_df = read_table(spark, data, "change_log")

    def insert(table: ShopTable, df: DataFrame) -> DataFrame:
        return keys.insert_with_keys(
            OutputTable(folder / table.name), df, read_snapshot_rows(spark, data, table)
        )

    new_orders_df = insert(shop.ORDER, keys.first_inserts(log_df, shop.ORDER))
    order_keys_df = new_orders_df.selectExpr(
        "source_id AS source_order_id", "id AS orderid"
    )
    source_positions_df = keys.first_inserts(
        log_df, shop.ORDER_POSITIONS
    ).withColumnRenamed("orderid", "source_order_id")
    new_positions_df = insert(
        shop.ORDER_POSITIONS,
        salted_join(
            source_positions_df, order_keys_df, ["source_order_id"], spread_by=["lsn"]
        ),
    )
    return new_positions_df.selectExpr(
        "id AS position_id",
        "orderid AS order_id",
        "source_id AS source_position_id",
        "source_order_id",
        "articleid",
        "amount",
        "price",
    )
