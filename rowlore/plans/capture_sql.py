"""DuckDB reference queries for the CDC jobs."""

_COLUMNS = {
    "address": "id customerid firstname lastname address1 city zip",
    "articles": (
        "id productid ean colorid size description originalprice reducedprice taxrate discountinpercent "
        "currentlyactive"
    ),
    "colors": "id name rgb",
    "customer": "id firstname lastname gender email dateofbirth currentaddressid",
    "labels": "id name slugname",
    "order": "id customer ordertimestamp shippingaddressid total shippingcost",
    "order_positions": "id orderid articleid amount price",
    "products": "id name labelid category gender currentlyactive",
    "sizes": "id gender category size_name size_us size_uk size_eu",
    "stock": "id articleid count",
}
CAPTURED_TABLE_NAMES = ", ".join(f"'webshop.{table}'" for table in _COLUMNS)


def json_text(value_sql: str) -> str:
    """Build SQL that encodes a value as a JSON string, with upper-case hex escapes to match Spark."""
    tokens_sql = (
        rf"regexp_extract_all(to_json({value_sql})::VARCHAR, '\\u....|\\.|[^\\]+')"
    )
    return rf"array_to_string([IF(p[:2] = '\u', '\u' || upper(p[3:]), p) FOR p IN {tokens_sql}], '')"


def _json_member(column: str) -> str:
    if column == "dateofbirth":
        value_sql = "(dateofbirth - DATE '1970-01-01')"
    elif column == "ordertimestamp":
        value_sql = "epoch_us(ordertimestamp)"
    else:
        value_sql = f"IF(typeof({column}) = 'VARCHAR', {json_text(f'{column}::VARCHAR')}, {column}::VARCHAR)"
    return f"""IF({column} IS NULL, NULL, '"{column.removesuffix("_name")}":' || {value_sql})"""


def _row_json(table: str) -> str:
    return f"'{{' || concat_ws(',', {', '.join(map(_json_member, _COLUMNS[table].split()))}) || '}}'"


_ANY_ROW_JSON = (
    "CASE source_table "
    + " ".join(f"WHEN 'webshop.{t}' THEN {_row_json(t)}" for t in _COLUMNS)
    + " END"
)
_EXPORTED = ("address", "articles", "customer", "order", "order_positions", "products")

EXPORTED_ROWS = " UNION ALL BY NAME ".join(
    f"SELECT 0::BIGINT AS lsn, 'webshop.{table}' AS source_table, 'r' AS op, false AS deleted, * FROM shop_{table}"
    for table in _EXPORTED
)

FLAT_CHANGES = f"""
SELECT DISTINCT lsn, source_table, op, op = 'd' AS deleted, image.*
FROM (SELECT *, IF(op = 'd', before_row, after_row) AS image FROM change_log)
WHERE source_table IN ({CAPTURED_TABLE_NAMES}) AND op IN ('r', 'c', 'u', 'd') AND image.id IS NOT NULL
"""

CURRENT_ROWS = f"""
SELECT * FROM (({FLAT_CHANGES}) UNION ALL BY NAME ({EXPORTED_ROWS}))
QUALIFY row_number() OVER (PARTITION BY source_table, id ORDER BY lsn DESC) = 1 AND NOT deleted
"""

SNAPSHOT_CHANGES = " UNION ALL ".join(
    f"SELECT 'webshop.{table}' AS source_table, id AS row_id, 'r' AS op, 0::BIGINT AS lsn, "
    f"{_row_json(table)} AS row_json FROM shop_{table}"
    for table in _EXPORTED
)

CAPTURED_ENTRIES = f"""
SELECT DISTINCT lsn, commit_ts, source_table, op FROM change_log WHERE source_table IN ({CAPTURED_TABLE_NAMES})
"""

UNWRAPPED_CHANGES = f"""
SELECT lsn, source_table, id AS row_id, deleted, {_ANY_ROW_JSON} AS row_json FROM ({FLAT_CHANGES})
"""

DOC_ID = """CASE source_table[9:]
    WHEN 'articles' THEN 'article' WHEN 'colors' THEN 'color' WHEN 'labels' THEN 'label' WHEN 'sizes' THEN 'size'
    WHEN 'order_positions' THEN 'order_position' WHEN 'products' THEN 'product' ELSE source_table[9:]
END || '_id: ' || id"""

DELETED_ROWS = f"""
SELECT lsn, source_table, {DOC_ID} AS doc_id, {_ANY_ROW_JSON} AS row_json FROM ({FLAT_CHANGES}) WHERE deleted
"""

MERGED_ARTICLES = f"""
SELECT {", ".join(_COLUMNS["articles"].split())}, lsn FROM ({CURRENT_ROWS}) WHERE source_table = 'webshop.articles'
"""
