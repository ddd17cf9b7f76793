"""DuckDB reference queries for the topic jobs. Avro is decoded from hex text, one field per recursive step."""

from rowlore.plans.capture_sql import CAPTURED_TABLE_NAMES

DISTINCT_MESSAGES = "SELECT DISTINCT * FROM topic_messages"

SPLIT_FRAMES = f"""
SELECT topic, partition_id, msg_offset, octet_length(msg_value)::INTEGER AS value_bytes,
    CASE WHEN value_bytes >= 5 THEN ('0x' || hex(msg_value)[1:2])::INTEGER END AS magic,
    CASE WHEN value_bytes >= 5 THEN ('0x' || hex(msg_value)[3:10])::BIGINT END AS schema_id,
    CASE WHEN value_bytes >= 5 THEN unhex(hex(msg_value)[11:]) END AS body
FROM ({DISTINCT_MESSAGES})
"""

SCHEMA_USAGE = f"""
SELECT topic, schema_id, count(*) AS messages, min(msg_ts) AS first_ts, max(msg_ts) AS last_ts,
    subject IS NOT NULL AS known, subject, version_no,
    array_to_string(json_extract_string(schema_json, '$.fields[*].name'), ',') AS field_names
FROM ({SPLIT_FRAMES}) JOIN ({DISTINCT_MESSAGES}) USING (topic, partition_id, msg_offset)
LEFT JOIN writer_schemas USING (schema_id)
WHERE magic = 0
GROUP BY topic, schema_id, subject, version_no, schema_json
"""

_PRINTED_FIELDS = """string_split(CASE source_table[9:]
    WHEN 'address' THEN 'id customerid address1 city'
    WHEN 'articles' THEN 'id productid colorid size description originalprice reducedprice taxrate discountinpercent'
    WHEN 'colors' THEN 'id name rgb'
    WHEN 'customer' THEN 'id firstname lastname dateofbirth gender email currentaddressid'
    WHEN 'labels' THEN 'id name slugname'
    WHEN 'order' THEN 'id customer shippingaddressid total shippingcost'
    WHEN 'order_positions' THEN 'id orderid articleid amount price'
    WHEN 'products' THEN 'id name labelid category gender'
    WHEN 'sizes' THEN 'id gender category size size_us size_uk size_eu'
    WHEN 'stock' THEN 'id articleid count'
END, ' ')"""

_IMAGE_FIELDS = (
    "id customerid address1 city productid ean colorid size description originalprice reducedprice taxrate "
    "discountinpercent currentlyactive name rgb firstname lastname dateofbirth gender email currentaddressid slugname "
    "customer shippingaddressid total shippingcost orderid articleid amount price labelid category size_us size_uk "
    "size_eu count"
).split()

# Every distinct message with its rejection reason, if any, and its decoded fields as text.
DECODED_MESSAGES = f"""
WITH RECURSIVE layouts AS (
    SELECT schema_id, json_extract_string(schema_json, '$.fields[*].name') AS names,
        json_extract(schema_json, '$.fields[*].type')::VARCHAR[] AS types
    FROM writer_schemas
), framed AS MATERIALIZED (
    SELECT *, regexp_extract(topic, '^kafka_postgres_[.](.*)$', 1) AS source_table
    FROM ({SPLIT_FRAMES}) JOIN ({DISTINCT_MESSAGES}) USING (topic, partition_id, msg_offset)
    LEFT JOIN layouts USING (schema_id)
), walk AS (
    SELECT topic, partition_id, msg_offset, types AS unread, hex(body) AS rest, []::VARCHAR[] AS fields
    FROM framed WHERE types IS NOT NULL
    UNION ALL
    SELECT topic, partition_id, msg_offset, unread[2:], here[used + 1:], list_append(fields, IF(absent, NULL, shown))
    FROM (
        SELECT *,
            CASE WHEN absent THEN 0 WHEN kind LIKE '%boolean%' THEN 2 WHEN kind LIKE '%double%' THEN 16
                WHEN digits = '' OR (sized AND number < 0) THEN NULL
                ELSE length(digits) + IF(sized, span, 0) END AS used,
            CASE WHEN kind LIKE '%boolean%' THEN (here[1:2] <> '00')::VARCHAR
                WHEN kind LIKE '%double%' THEN 'a double'
                WHEN kind LIKE '%"scale":2%' THEN TRY((unscaled::DECIMAL(30, 0) * 0.01)::VARCHAR)
                WHEN kind LIKE '%"scale":1%' THEN TRY((unscaled::DECIMAL(30, 0) * 0.1)::VARCHAR)
                WHEN kind LIKE '%string%' THEN TRY(decode(unhex(content)))
                WHEN kind LIKE '%"date"%' THEN TRY((DATE '1970-01-01' + number::INTEGER)::VARCHAR)
                ELSE number::VARCHAR END AS shown
        FROM (
            SELECT *, (zigzag // 2 + zigzag % 2) * (1 - 2 * (zigzag % 2)) AS number,
                regexp_matches(kind, 'string|bytes') AS sized,
                (2 * least(greatest(number, 0), length(here)))::BIGINT AS span,
                substr(here, length(digits) + 1, span) AS content,
                TRY_CAST('0x0' || content AS UBIGINT)::HUGEINT
                    - IF(content >= '8', 1::HUGEINT << least(4 * span, 64), 0) AS unscaled
            FROM (
                SELECT *, list_sum([
                    (('0x' || substr(digits, 2 * i + 1, 2))::INTEGER % 128)::HUGEINT << (7 * i)
                    FOR i IN range(length(digits) // 2)
                ]) AS zigzag
                FROM (
                    SELECT *, unread[1] AS kind, kind LIKE '[%' AS optional,
                        optional AND rest[1:2] = IF(kind LIKE '["null"%', '00', '02') AS absent,
                        IF(optional, rest[3:], rest) AS here,
                        regexp_extract(here, '^(?:[89A-F].){{0,9}}[0-7].') AS digits
                    FROM walk WHERE len(unread) > 0
                )
                WHERE NOT optional OR rest[1:2] IN ('00', '02')
            )
        )
    )
    WHERE used <= length(here) AND (absent OR shown IS NOT NULL)
)
SELECT topic, partition_id, msg_offset, msg_value, schema_id, source_table,
    CASE WHEN source_table NOT IN ({CAPTURED_TABLE_NAMES}) THEN 'unknown_topic'
        WHEN msg_value IS NULL THEN 'no_value'
        WHEN value_bytes < 5 THEN 'short_frame'
        WHEN magic <> 0 THEN 'bad_magic'
        WHEN names IS NULL THEN 'unknown_schema'
        WHEN fields IS NULL THEN 'bad_body'
        WHEN NOT list_has_all(names, {_PRINTED_FIELDS}) THEN 'missing_field' END AS reason,
    coalesce(fields[list_position(names, '__deleted')] = 'true', false) AS deleted,
    {", ".join(f'''fields[list_position(names, '{field}')] AS "{field}"''' for field in _IMAGE_FIELDS)},
    fields[list_position(names, 'size')] AS size_name
FROM framed LEFT JOIN (SELECT * FROM walk WHERE len(unread) = 0) USING (topic, partition_id, msg_offset)
"""

ACCEPTED_MESSAGES = f"SELECT * FROM ({DECODED_MESSAGES}) WHERE reason IS NULL"

REJECTED_MESSAGES = f"""
SELECT topic, partition_id, msg_offset, reason, msg_value FROM ({DECODED_MESSAGES}) WHERE reason IS NOT NULL
"""

DECODED_ARTICLES = f"""
SELECT partition_id, msg_offset, schema_id, id::BIGINT AS id, productid::BIGINT AS productid, ean,
    colorid::BIGINT AS colorid, size::BIGINT AS size, description, originalprice::DECIMAL(19, 2) AS originalprice,
    reducedprice::DECIMAL(19, 2) AS reducedprice, taxrate::DECIMAL(4, 1) AS taxrate,
    discountinpercent::INTEGER AS discountinpercent, currentlyactive::BOOLEAN AS currentlyactive, deleted
FROM ({ACCEPTED_MESSAGES}) WHERE source_table = 'webshop.articles'
"""

FIRST_MESSAGES = f"""
SELECT topic, (row_number() OVER (PARTITION BY topic ORDER BY msg_offset, partition_id))::INTEGER AS record_no,
    partition_id, msg_offset, id::BIGINT AS row_id
FROM ({ACCEPTED_MESSAGES})
QUALIFY record_no <= MAP {{
    'address': 1000, 'articles': 17730, 'colors': 143, 'customer': 1000, 'labels': 1170, 'order': 2000,
    'order_positions': 5985, 'products': 1000, 'sizes': 15, 'stock': 17730
}}[source_table[9:]]
"""

# A table's ids start at its base id, or right after the previous table's last id if that is higher.
NUMBERED_MESSAGES = f"""
WITH stored AS MATERIALIZED (
    SELECT *, MAP {{
        'address': 1, 'articles': 2000, 'colors': 20000, 'customer': 21000, 'labels': 23000,
        'order_positions': 25000, 'order': 35000, 'products': 38000, 'sizes': 40000, 'stock': 42000
    }}[source_table[9:]] AS base
    FROM ({ACCEPTED_MESSAGES}) WHERE NOT deleted
), placed AS (SELECT *, row_number() OVER (ORDER BY base, msg_offset, partition_id) AS place FROM stored)
SELECT *, place + max(base - place) OVER (ORDER BY place) AS point_id FROM placed
"""

POINT_IDS = f"SELECT point_id, topic, partition_id, msg_offset, id::BIGINT AS row_id FROM ({NUMBERED_MESSAGES})"

MESSAGES_SINCE_START = f"""
SELECT * FROM ({DISTINCT_MESSAGES})
QUALIFY msg_offset >= min(msg_offset) FILTER (msg_ts >= TIMESTAMPTZ '2025-03-10 00:00:00+00')
    OVER (PARTITION BY topic, partition_id)
"""

COUNTS_PER_TOPIC = f"""
SELECT topic, deliveries, count(*) FILTER (reason IS NULL) AS accepted,
    count(*) FILTER (reason IS NULL AND deleted) AS deletes, count(reason) AS rejected
FROM ({DECODED_MESSAGES}) JOIN (SELECT topic, count(*) AS deliveries FROM topic_messages GROUP BY topic) USING (topic)
GROUP BY topic, deliveries
"""
