"""DuckDB SQL reference queries for the corpus jobs."""

import re

from rowlore import shop
from rowlore.plans.capture_sql import DOC_ID, EXPORTED_ROWS, json_text


def _build_sentence_sql(template: str) -> str:
    return (
        "'"
        + re.sub(
            r"\{(\w+)\}",
            r"' || coalesce(\1::VARCHAR, 'None') || '",
            template.replace("'", "''"),
        )
        + "'"
    )


_SENTENCE_TEMPLATES = {table.source: table.sentence for table in shop.TABLES}
_SENTENCE_TEMPLATES["webshop.sizes"] = _SENTENCE_TEMPLATES["webshop.sizes"].replace(
    "{size}", "{size_name}"
)

# Derives doc_id, entity and sentence from a row image of any table.
DOCUMENT = f"""
{DOC_ID} AS doc_id,
CASE source_table[9:] WHEN 'colors' THEN 'color' WHEN 'labels' THEN 'label' ELSE source_table[9:] END AS entity,
CASE source_table {" ".join(f"WHEN '{source}' THEN {_build_sentence_sql(template)}" for source, template in _SENTENCE_TEMPLATES.items())}
END AS sentence
"""

SNAPSHOT_ROWS = f"""
(
    SELECT lsn, source_table, after_row.* FROM change_log
    WHERE op = 'r' AND after_row.id IS NOT NULL
        AND source_table IN ('webshop.colors', 'webshop.labels', 'webshop.sizes', 'webshop.stock')
    QUALIFY row_number() OVER (PARTITION BY source_table, after_row.id ORDER BY lsn DESC) = 1
) UNION ALL BY NAME ({EXPORTED_ROWS})
"""

DOCUMENTS = f"SELECT {DOCUMENT} FROM ({SNAPSHOT_ROWS})"

ADDRESS_DOCUMENTS = f"{DOCUMENTS} WHERE source_table = 'webshop.address'"
ARTICLE_DOCUMENTS = f"{DOCUMENTS} WHERE source_table = 'webshop.articles'"
COLOR_DOCUMENTS = f"{DOCUMENTS} WHERE source_table = 'webshop.colors'"
CUSTOMER_DOCUMENTS = f"{DOCUMENTS} WHERE source_table = 'webshop.customer'"
LABEL_DOCUMENTS = f"{DOCUMENTS} WHERE source_table = 'webshop.labels'"
ORDER_DOCUMENTS = f"{DOCUMENTS} WHERE source_table = 'webshop.order'"
ORDER_POSITION_DOCUMENTS = f"{DOCUMENTS} WHERE source_table = 'webshop.order_positions'"
PRODUCT_DOCUMENTS = f"{DOCUMENTS} WHERE source_table = 'webshop.products'"
SIZE_DOCUMENTS = f"{DOCUMENTS} WHERE source_table = 'webshop.sizes'"
STOCK_DOCUMENTS = f"{DOCUMENTS} WHERE source_table = 'webshop.stock'"

PAYLOAD = f"""'{{' || {json_text("coalesce(entity, 'None')")} || ':'
    || IF(sentence IS NULL, 'null', {json_text("sentence")}) || '}}'"""

DOCUMENTS_WITH_PAYLOADS = f"SELECT *, {PAYLOAD} AS payload FROM ({DOCUMENTS})"

DOCUMENT_SOURCES = (
    f"SELECT {DOC_ID} AS doc_id, source_table, id AS row_id FROM ({SNAPSHOT_ROWS})"
)

PAYLOAD_SIZES = f"SELECT doc_id, payload, strlen(payload)::INTEGER AS payload_bytes FROM ({DOCUMENTS_WITH_PAYLOADS})"

_FOREIGN_KEYS = (
    ("address", "customerid", "customer"),
    ("articles", "productid", "product"),
    ("articles", "colorid", "color"),
    ("articles", "size", "size"),
    ("customer", "currentaddressid", "address"),
    ("order", "customer", "customer"),
    ("order", "shippingaddressid", "address"),
    ("order_positions", "orderid", "order"),
    ("order_positions", "articleid", "article"),
    ("products", "labelid", "label"),
    ("stock", "articleid", "article"),
)
_ALL_LINKS = " UNION ALL ".join(
    f"SELECT doc_id, '{column}' AS ref_column, '{target}_id: ' || {column} AS linked_doc_id "
    f"FROM sources WHERE source_table = 'webshop.{table}' AND {column} IS NOT NULL"
    for table, column, target in _FOREIGN_KEYS
)

DOCUMENT_LINKS = f"""
WITH sources AS MATERIALIZED (SELECT *, {DOC_ID} AS doc_id FROM ({SNAPSHOT_ROWS}))
SELECT *, linked_doc_id IN (SELECT doc_id FROM sources) AS resolved FROM ({_ALL_LINKS})
"""

REACHABLE_DOCUMENTS = f"""
WITH RECURSIVE links AS MATERIALIZED (SELECT DISTINCT doc_id, linked_doc_id FROM ({DOCUMENT_LINKS}) WHERE resolved),
chains AS (
    SELECT [doc_id, linked_doc_id] AS visited FROM links
    UNION ALL
    SELECT list_append(visited, linked_doc_id) FROM chains JOIN links ON doc_id = visited[-1]
    WHERE NOT list_contains(visited, linked_doc_id)
)
SELECT visited[1] AS doc_id, visited[-1] AS linked_doc_id, min(len(visited) - 1)::INTEGER AS hops
FROM chains GROUP BY ALL
"""


def hashed_weights(texts_sql: str, dim: int) -> str:
    """Build SQL for the offline model's sparse vector of each distinct text, as ``text, position, weight`` rows."""
    return rf"""
    SELECT text, (n // 2) % {dim} AS position, sum(1 - 2 * (n % 2))::BIGINT AS weight FROM (
        SELECT text, unnest([('0x' || substr(md5(word), 1 + 8 * j, 8))::BIGINT FOR j IN range(4)]) AS n FROM (
            SELECT text, unnest(regexp_extract_all({lower_case("text")}, '[\p{{L}}\p{{N}}]+')) AS word
            FROM (SELECT DISTINCT * FROM ({texts_sql}) AS given(text))
        )
    ) GROUP BY ALL
    """


def lower_case(text_expr: str) -> str:
    """Build SQL for Unicode default lowercasing. DuckDB maps per character, missing the dotted I and final sigma rules."""
    return rf"lower(regexp_replace(replace({text_expr}, 'İ', 'i' || chr(775)), '(\pL)Σ($|\PL)', '\1ς\2', 'g'))"


def with_norms(rows_sql: str, dim: int) -> str:
    """Build SQL that adds a ``norm`` column with the L2 norm of each row's sentence embedding."""
    return f"""
    WITH to_embed AS MATERIALIZED ({rows_sql})
    SELECT to_embed.*, norm FROM to_embed LEFT JOIN (
        SELECT text, sqrt(sum(weight * weight)) AS norm
        FROM ({hashed_weights("SELECT sentence FROM to_embed", dim)}) GROUP BY text
    ) ON text = sentence
    """


def _dense_vectors(rows_sql: str, key_columns: str, text_column: str, dim: int) -> str:
    return f"""
    WITH to_embed AS MATERIALIZED ({rows_sql}), sparse AS (
        SELECT text, list(position ORDER BY position) AS positions, list(weight ORDER BY position) AS weights,
            sqrt(sum(weight * weight)) AS length
        FROM ({hashed_weights(f"SELECT {text_column} FROM to_embed", dim)}) GROUP BY text
    )
    SELECT {key_columns},
        IF({text_column} IS NULL, NULL, [coalesce(weights[list_position(positions, p)], 0)::FLOAT FOR p IN range({dim})])
            AS embedding,
        IF({text_column} IS NULL, NULL, coalesce(length, 0)) AS norm
    FROM to_embed LEFT JOIN sparse ON text = {text_column}
    """


DOCUMENT_VECTORS_384 = _dense_vectors(DOCUMENTS, "doc_id", "sentence", 384)
DOCUMENT_VECTORS_768 = _dense_vectors(DOCUMENTS, "doc_id", "sentence", 768)

QUESTION_TEXTS = "SELECT question_id, question FROM shop_questions"

QUESTION_VECTORS = " UNION ALL ".join(
    f"({_dense_vectors(QUESTION_TEXTS, f'question_id, {dim} AS dim', 'question', dim)})"
    for dim in (384, 768)
)
