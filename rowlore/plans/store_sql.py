"""DuckDB reference queries for the vector store jobs."""

VECTOR_REJECT_REASON = """CASE
    WHEN embedding IS NULL THEN 'no_vector'
    WHEN 'shop_' || len(embedding) <> collection_name THEN 'wrong_size'
    WHEN len([x FOR x IN embedding IF isfinite(x)]) < len(embedding) THEN 'bad_number'
END"""

_CLASSIFIED_CALLS = f"""
SELECT DISTINCT ON (call_id) *, CASE
    WHEN collection_name NOT IN ('shop_384', 'shop_768') THEN 'unknown_collection'
    WHEN record_id IS NULL OR record_id = '' THEN 'no_id'
    WHEN call_type <> 'delete' THEN {VECTOR_REJECT_REASON}
END AS reason
FROM store_calls WHERE call_type IN ('add', 'upsert', 'delete')
"""
_VALID_CALLS = f"SELECT * FROM ({_CLASSIFIED_CALLS}) WHERE reason IS NULL"
_RECORD_COLUMNS = "collection_name, record_id, call_id, entity, sentence, embedding"
_RECORD_WINDOW = "PARTITION BY collection_name, record_id"

REJECTED_CALLS = f"""
SELECT call_id, collection_name, call_type, record_id, reason FROM ({_CLASSIFIED_CALLS}) WHERE reason IS NOT NULL
"""

OPENED_COLLECTIONS = """
SELECT collection_name, dim, 'cosine' AS metric, min(call_id) AS created_by,
    count(*) FILTER (asked = dim) AS opens, count(*) FILTER (asked <> dim) AS conflicts
FROM (
    SELECT *, first_value(asked) OVER (PARTITION BY collection_name ORDER BY call_id) AS dim FROM (
        SELECT DISTINCT call_id, collection_name, len(embedding)::INTEGER AS asked
        FROM store_calls WHERE call_type IN ('add', 'upsert') AND len(embedding) > 0
    )
)
GROUP BY collection_name, dim
"""

INSERTED_RECORDS = f"""
SELECT {_RECORD_COLUMNS} FROM ({_VALID_CALLS}) WHERE call_type = 'add' QUALIFY call_id = min(call_id) OVER ({_RECORD_WINDOW})
"""

UPSERTED_RECORDS = f"""
WITH upserts AS (
    SELECT {_RECORD_COLUMNS} FROM ({_VALID_CALLS}) WHERE call_type = 'upsert'
    QUALIFY call_id = max(call_id) OVER ({_RECORD_WINDOW})
)
SELECT * FROM upserts UNION ALL SELECT * FROM ({INSERTED_RECORDS}) ANTI JOIN upserts USING (collection_name, record_id)
"""

RECORDS_AFTER_DELETES = f"""
SELECT * EXCLUDE (embedding) FROM ({UPSERTED_RECORDS})
ANTI JOIN ({_VALID_CALLS} AND call_type = 'delete') USING (collection_name, record_id)
"""

# An add takes effect only as a record's first call or immediately after a delete.
REPLAYED_RECORDS = f"""
SELECT {_RECORD_COLUMNS} FROM (
    SELECT * FROM ({_VALID_CALLS})
    QUALIFY call_type <> 'add' OR lag(call_type, 1, 'delete') OVER ({_RECORD_WINDOW} ORDER BY call_id) = 'delete'
)
QUALIFY call_id = max(call_id) OVER ({_RECORD_WINDOW}) AND call_type <> 'delete'
"""

SIZES_AROUND_DROP = f"""
SELECT collection_name, count(record_id) AS records_before, collection_name = 'shop_768' AS recreated,
    count(record_id) FILTER (collection_name <> 'shop_768') AS records_after
FROM (SELECT unnest(['shop_384', 'shop_768']) AS collection_name) LEFT JOIN ({REPLAYED_RECORDS}) USING (collection_name)
GROUP BY collection_name
"""

COMPACTED_VERSIONS = f"""
SELECT collection_name, record_id, call_id, call_type = 'delete' AS deleted,
    IF(call_type = 'delete', NULL, sentence) AS sentence, count(*) OVER ({_RECORD_WINDOW}) - 1 AS versions_dropped
FROM ({_VALID_CALLS}) QUALIFY call_id = max(call_id) OVER ({_RECORD_WINDOW})
"""

RECORDS_PER_ENTITY = f"""
SELECT collection_name, coalesce(entity, 'None') AS entity, count(*) AS records FROM ({REPLAYED_RECORDS}) GROUP BY 1, 2
"""
