"""DuckDB SQL reference queries for the load jobs."""

from rowlore.plans.capture_sql import CURRENT_ROWS
from rowlore.plans.corpus_sql import DOCUMENT, DOCUMENTS, PAYLOAD, with_norms
from rowlore.plans.topics_sql import (
    ACCEPTED_MESSAGES,
    MESSAGES_SINCE_START,
    NUMBERED_MESSAGES,
)


def _first_versions(messages_sql: str) -> str:
    return f"""
    SELECT {DOCUMENT}, msg_offset FROM ({messages_sql}) WHERE NOT deleted
    QUALIFY row_number() OVER (PARTITION BY source_table, id ORDER BY msg_offset, partition_id) = 1
    """


def _last_versions(messages_sql: str) -> str:
    return f"""
    SELECT {DOCUMENT}, msg_offset FROM ({messages_sql})
    QUALIFY row_number() OVER (PARTITION BY source_table, id ORDER BY msg_offset DESC, partition_id DESC) = 1
        AND NOT deleted
    """


FIRST_DOCUMENTS = _first_versions(ACCEPTED_MESSAGES)
LAST_DOCUMENTS = _last_versions(ACCEPTED_MESSAGES)

INSERTED_RECORDS = with_norms(FIRST_DOCUMENTS, 384)

UPSERTED_RECORDS = with_norms(LAST_DOCUMENTS, 768)

_SYNCED_CUSTOMER_MESSAGES = f"""
SELECT * FROM ({ACCEPTED_MESSAGES}) SEMI JOIN ({MESSAGES_SINCE_START}) USING (topic, partition_id, msg_offset)
WHERE source_table = 'webshop.customer'
"""
SYNCED_CUSTOMERS = f"SELECT * EXCLUDE (entity) FROM ({with_norms(_last_versions(_SYNCED_CUSTOMER_MESSAGES), 768)})"

_HISTORY = f"FROM ({ACCEPTED_MESSAGES}) ANTI JOIN ({MESSAGES_SINCE_START}) USING (topic, partition_id, msg_offset)"
LOADED_THEN_SYNCED_RECORDS = with_norms(
    f"""
    WITH followed AS MATERIALIZED ({_SYNCED_CUSTOMER_MESSAGES})
    SELECT *, 'load' AS phase FROM ({_first_versions(f"{_HISTORY} ANTI JOIN followed USING (source_table, id)")})
    UNION ALL SELECT *, 'sync' FROM ({_last_versions("FROM followed")})
    """,
    768,
)

PUSHED_REQUESTS = f"""
SELECT doc_id, IF(deleted, 'delete', 'lists') AS shape, IF(deleted, NULL, {PAYLOAD}) AS payload FROM (
    SELECT {DOCUMENT}, deleted FROM ({_SYNCED_CUSTOMER_MESSAGES})
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_offset DESC, partition_id DESC) = 1
)
"""

CURRENT_DOCUMENTS = f"SELECT {DOCUMENT}, lsn FROM ({CURRENT_ROWS})"

SYNCED_RECORDS = with_norms(CURRENT_DOCUMENTS, 768)

NUMBERED_RECORDS = with_norms(
    "SELECT * EXCLUDE (doc_id) "
    f"FROM (SELECT point_id, topic, partition_id, msg_offset, {DOCUMENT} FROM ({NUMBERED_MESSAGES}))",
    384,
)

LOAD_MATRIX = f"""
WITH accepted AS MATERIALIZED ({ACCEPTED_MESSAGES}), loaded AS MATERIALIZED (
    SELECT 'insert' AS write_mode, * FROM ({_first_versions("FROM accepted")})
    UNION ALL SELECT 'upsert', * FROM ({_last_versions("FROM accepted")})
    UNION ALL SELECT 'numbered', {DOCUMENT}, msg_offset FROM accepted WHERE NOT deleted
), embedded AS (
    SELECT 384 AS dim, * FROM ({with_norms("FROM loaded", 384)})
    UNION ALL SELECT 768, * FROM ({with_norms("FROM loaded", 768)})
), grid AS (
    SELECT *, unnest(['address', 'articles', 'color', 'customer', 'label', 'order', 'order_positions', 'products',
        'sizes', 'stock']) AS entity
    FROM (SELECT *, unnest([384, 768]) AS dim FROM (SELECT unnest(['insert', 'upsert', 'numbered']) AS write_mode))
)
SELECT write_mode, dim, entity, count(norm) AS records, coalesce(sum(round(norm * norm)), 0)::BIGINT AS sum_squares
FROM grid LEFT JOIN embedded USING (write_mode, dim, entity) GROUP BY ALL
"""

CHANGED_DOCUMENTS = with_norms(
    f"""
    SELECT doc_id, CASE WHEN earlier.sentence IS NULL THEN 'insert' WHEN later.sentence IS NULL THEN 'delete'
        ELSE 'update' END AS change_type, later.sentence
    FROM ({DOCUMENTS}) AS earlier FULL JOIN ({CURRENT_DOCUMENTS}) AS later USING (doc_id)
    WHERE earlier.sentence IS DISTINCT FROM later.sentence
    """,
    768,
)

DRIFTED_RECORDS = f"""
SELECT doc_id, coalesce(given.entity, kept.entity) AS entity,
    CASE WHEN kept.sentence IS NULL THEN 'missing' WHEN given.sentence IS NULL THEN 'orphan' ELSE 'stale' END AS status,
    given.sentence AS source_sentence, kept.sentence AS stored_sentence
FROM ({DOCUMENTS}) AS given FULL JOIN ({_last_versions(ACCEPTED_MESSAGES)}) AS kept USING (doc_id)
WHERE given.sentence IS DISTINCT FROM kept.sentence
"""

CORRECTIONS = with_norms(
    f"""
    SELECT doc_id, CASE status WHEN 'missing' THEN 'insert' WHEN 'orphan' THEN 'delete' ELSE 'update' END
        AS change_type, source_sentence AS sentence
    FROM ({DRIFTED_RECORDS})
    """,
    768,
)
