"""DuckDB reference queries for the catalog jobs."""

from rowlore.plans.corpus_sql import SNAPSHOT_ROWS


def _seeded_uniform(salt: str, key_sql: str) -> str:
    return f"(('0x' || md5('42:{salt}:' || {key_sql})[:8])::BIGINT / 4294967296)"


_PAID_PRICE = "coalesce(reducedprice, originalprice)"
_SIZES = f"SELECT * FROM ({SNAPSHOT_ROWS}) WHERE source_table = 'webshop.sizes'"
_COLORS = f"SELECT * FROM ({SNAPSHOT_ROWS}) WHERE source_table = 'webshop.colors'"
_GENDERS = "['male', 'female', 'unisex']"
_CATEGORIES = (
    "['Apparel', 'Footwear', 'Sportswear', 'Traditional', 'Formal Wear', 'Accessories', 'Watches & Jewelry', "
    "'Luggage', 'Cosmetics']"
)

ARTICLES_WITH_PRODUCTS = """
SELECT a.id AS article_id, p.id AS product_id, name AS product_name, labelid, category, gender,
    originalprice, reducedprice
FROM shop_articles AS a JOIN shop_products AS p ON productid = p.id
"""

ASSORTMENT_PER_CUSTOMER = f"""
SELECT id AS customer_id, c.gender, count(article_id) AS articles,
    min({_PAID_PRICE}) AS lowest_price, max({_PAID_PRICE}) AS highest_price,
    first(article_id ORDER BY {_PAID_PRICE}, article_id) FILTER ({_PAID_PRICE} IS NOT NULL) AS cheapest_article_id
FROM shop_customer AS c LEFT JOIN ({ARTICLES_WITH_PRODUCTS}) USING (gender) GROUP BY id, c.gender
"""

SIZES_PER_PRODUCT = f"""
SELECT p.id AS product_id, s.id AS size_id, gender, size_name
FROM shop_products AS p JOIN ({_SIZES}) AS s USING (gender)
"""

PRICED_POSITIONS = f"""
SELECT p.id AS position_id, orderid, articleid, 1 AS amount, {_PAID_PRICE} AS paid_price
FROM shop_order_positions AS p LEFT JOIN shop_articles AS a ON articleid = a.id
"""

ORDER_TOTALS = f"""
SELECT id AS order_id, count(position_id) AS positions, count(paid_price) AS priced_positions,
    sum(paid_price)::DECIMAL(29, 2) AS total, 3.90::DECIMAL(19, 2) AS shippingcost
FROM shop_order LEFT JOIN ({PRICED_POSITIONS}) ON orderid = id GROUP BY id
"""

DISCOUNTED_PRICES = """
SELECT id AS article_id, CASE WHEN discountinpercent BETWEEN 0 AND 100 THEN discountinpercent END AS discount_percent,
    round(originalprice * (100 - discount_percent) * 0.01, 2)::DECIMAL(19, 2) AS reduced_price,
    coalesce(reduced_price, originalprice) AS paid_price, 19.0::DECIMAL(4, 1) AS tax_rate
FROM shop_articles
"""

PRICE_TERMS = f"""
SELECT id AS article_id, productid, {_seeded_uniform("reduced", "productid")} > 0.5 AS reduced,
    least(ceil(50 * {_seeded_uniform("percentage", "productid")}), 40)::INTEGER AS percentage,
    ceil(101 * {_seeded_uniform("price", "productid")} + 50)::DECIMAL(19, 2) AS price,
    ceil(100000000 * {_seeded_uniform("ean", "id")})::BIGINT::VARCHAR AS ean
FROM shop_articles WHERE productid IS NOT NULL
"""

PRODUCT_TEXTS = """
SELECT id AS product_id, category || ' ' || name AS display_name,
    'The stylish ' || display_name || 'is just what you need right now!' AS description
FROM shop_products
"""

SIZE_BOUNDS = rf"""
SELECT size_id, size_system,
    CASE WHEN is_range THEN 'range' WHEN text IS NULL THEN 'missing' WHEN text = 'empty' THEN 'empty'
        ELSE 'invalid' END AS status,
    IF(is_range, a, NULL) AS lower_bound, IF(is_range, b, NULL) AS upper_bound
FROM (
    SELECT *, TRY_CAST(split_part(text, ',', 1)[2:] AS INTEGER) AS a,
        TRY_CAST(split_part(text, ',', 2)[:-2] AS INTEGER) AS b,
        regexp_replace(text, '-?[0-9]{{1,9}}', '0', 'g') AS form,
        form IN ('[0,)', '(,0)', '(,)') OR (form = '[0,0)' AND a < b) AS is_range
    FROM (
        SELECT id AS size_id, unnest(['us', 'uk', 'eu']) AS size_system, unnest([size_us, size_uk, size_eu]) AS text
        FROM ({_SIZES})
    )
)
"""

PRODUCTS_PER_COMBINATION = f"""
SELECT category, gender, list_position({_CATEGORIES}, category) AS category_no,
    list_position({_GENDERS}, gender) AS gender_no, count(id) AS products
FROM (SELECT *, unnest({_GENDERS}) AS gender FROM (SELECT unnest({_CATEGORIES}) AS category))
LEFT JOIN shop_products USING (category, gender) GROUP BY category, gender
"""

VARIANTS = f"""
SELECT product_id, color_id, size_id, product_name, color_name, size_name FROM (
    SELECT p.id AS product_id, c.id AS color_id, p.name AS product_name, c.name AS color_name
    FROM shop_products AS p JOIN ({_COLORS}) AS c ON p.gender IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY {_seeded_uniform("color", "p.id || ':' || c.id")}, c.id)
        <= floor(5 * {_seeded_uniform("colors", "p.id")} + 1.5)
) JOIN ({SIZES_PER_PRODUCT}) USING (product_id)
"""

OPENING_STOCK = f"""
SELECT id AS articleid, row_number() OVER (ORDER BY id) AS stock_id,
    floor(10 * {_seeded_uniform("stock", "id")})::INTEGER AS stock_count
FROM shop_articles
"""

MISSING_ARTICLES = f"""
WITH lacking AS (
    SELECT product_id AS productid, color_id AS colorid, size_id AS size, description,
        row_number() OVER (ORDER BY product_id, color_id, size_id) AS place
    FROM ({VARIANTS}) JOIN ({PRODUCT_TEXTS}) USING (product_id)
    ANTI JOIN shop_articles AS a ON a.productid = product_id AND a.colorid = color_id AND a.size = size_id
), drawn AS (
    SELECT *, (SELECT coalesce(max(id), 0) FROM shop_articles) + place AS id,
        ceil(101 * {_seeded_uniform("price", "productid")} + 50)::DECIMAL(19, 2) AS originalprice,
        CASE WHEN {_seeded_uniform("reduced", "productid")} > 0.5
            THEN least(ceil(50 * {_seeded_uniform("percentage", "productid")}), 40)::INTEGER END AS discountinpercent
    FROM lacking
)
SELECT id, productid, ceil(100000000 * {_seeded_uniform("ean", "id")})::BIGINT::VARCHAR AS ean, colorid, size, description,
    originalprice, round(originalprice * (100 - discountinpercent) * 0.01, 2)::DECIMAL(19, 2) AS reducedprice,
    19.0::DECIMAL(4, 1) AS taxrate, discountinpercent, true AS currentlyactive,
    (SELECT coalesce(max(id), 0) FROM ({SNAPSHOT_ROWS}) WHERE source_table = 'webshop.stock') + place AS stock_id,
    floor(10 * {_seeded_uniform("stock", "id")})::INTEGER AS stock_count
FROM drawn
"""

ORDER_TIMESTAMPS = f"""
SELECT id AS order_id, coalesce(ordertimestamp, TIMESTAMPTZ '2025-04-01 00:00:00+00') AS filled_ts,
    to_timestamp(epoch(TIMESTAMP '2025-04-01') - floor(63072000 * {_seeded_uniform("ordertime", "id")})) AS drawn_ts
FROM shop_order
"""

SAMPLED_CUSTOMERS = f"""
SELECT o.id AS order_id, c.id AS customer_id, currentaddressid AS shippingaddressid
FROM (SELECT id, floor((SELECT count(*) FROM shop_customer) * {_seeded_uniform("customer", "id")}) AS place FROM shop_order) AS o
LEFT JOIN (SELECT *, row_number() OVER (ORDER BY id) - 1 AS place FROM shop_customer) AS c USING (place)
"""

_VIOLATION_CHECKS = (
    ("customer", "firstname", "not_null", "firstname IS NULL"),
    ("customer", "lastname", "not_null", "lastname IS NULL"),
    ("customer", "email", "not_null", "email IS NULL"),
    (
        "customer",
        "email",
        "unique",
        "email IN (SELECT email FROM shop_customer GROUP BY email HAVING count(*) > 1)",
    ),
    ("customer", "firstname", "max_length", "length(firstname) > 50"),
    ("customer", "lastname", "max_length", "length(lastname) > 50"),
    ("customer", "email", "max_length", "length(email) > 100"),
    ("customer", "gender", "enum", f"NOT list_contains({_GENDERS}, gender)"),
    ("products", "name", "not_null", "name IS NULL"),
    ("products", "name", "max_length", "length(name) > 255"),
    ("products", "gender", "enum", f"NOT list_contains({_GENDERS}, gender)"),
    ("products", "category", "enum", f"NOT list_contains({_CATEGORIES}, category)"),
    ("articles", "originalprice", "not_null", "originalprice IS NULL"),
)

VIOLATIONS = " UNION ALL ".join(
    f"SELECT 'shop_{table}' AS table_name, id AS row_id, '{column}' AS column_name, '{rule}' AS rule "
    f"FROM shop_{table} WHERE {violation_predicate}"
    for table, column, rule, violation_predicate in _VIOLATION_CHECKS
)

_HIGH_WATER_MARKS = " UNION ALL ".join(
    f"SELECT 'webshop.{table}' AS source_table, coalesce(max(id), 0) AS mark FROM shop_{table}"
    for table in (
        "address",
        "articles",
        "customer",
        "order",
        "order_positions",
        "products",
    )
)

NEW_KEYS = f"""
SELECT lsn, source_table, source_id, mark + row_number() OVER (PARTITION BY source_table ORDER BY lsn) AS new_id
FROM (
    SELECT DISTINCT lsn, source_table, after_row.id AS source_id
    FROM change_log WHERE op = 'c' AND after_row IS NOT NULL
) JOIN ({_HIGH_WATER_MARKS}) USING (source_table)
"""

NEW_POSITIONS = """
WITH inserted AS (
    SELECT lsn, source_table, after_row.* FROM change_log WHERE op = 'c' AND after_row.id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_table, after_row.id ORDER BY lsn) = 1
), new_orders AS (
    SELECT id AS source_order_id,
        (SELECT coalesce(max(id), 0) FROM shop_order) + row_number() OVER (ORDER BY lsn) AS order_id
    FROM inserted WHERE source_table = 'webshop.order'
)
SELECT (SELECT coalesce(max(id), 0) FROM shop_order_positions) + row_number() OVER (ORDER BY lsn) AS position_id,
    order_id, id AS source_position_id, source_order_id, articleid, amount, price
FROM inserted JOIN new_orders ON orderid = source_order_id WHERE source_table = 'webshop.order_positions'
"""
