"""DuckDB reference queries for the timing jobs."""

MEASUREMENTS = r"""
SELECT file_path, line_no, IF(contains(name, '-query-time-'), 'query', 'ingest') AS kind,
    split_part(name, '-', 1) AS store, TRY_CAST(name[-7:-5] AS INTEGER) AS dim,
    TRY_CAST(fields[1] AS INTEGER) AS quantity, TRY_CAST(fields[2] AS DECIMAL(12, 2)) AS time_in_sec
FROM (
    SELECT *, string_split(file_path, '/')[-1] AS name, [
        regexp_replace(trim(field, ' '), '^"(.*)"$', '\1')
        FOR field IN string_split(regexp_replace(line_text, '\r$', ''), ',')
    ] AS fields
    FROM timing_lines
)
WHERE regexp_full_match(name, '[a-z]+(-query-time)?-(384|768)\.csv') AND len(fields) = 2
    AND regexp_full_match(fields[1], '[0-9]{1,9}') AND regexp_full_match(fields[2], '[0-9]{1,9}(\.[0-9]{1,2})?')
"""

LOGGED_LINES = f"""
SELECT kind, store, dim, quantity || ',' || time_in_sec AS line_text, count(*) AS copies
FROM ({MEASUREMENTS}) GROUP BY ALL
"""

_MEANS = f"""
SELECT kind, store, dim, quantity, count(*) AS measurements,
    (round_even(sum((time_in_sec * 100)::BIGINT) / count(*), 0)::BIGINT * 0.01)::DECIMAL(12, 2) AS mean_sec
FROM ({MEASUREMENTS}) GROUP BY ALL
"""

MEAN_LOAD_TIMES = f"""
SELECT store, dim, quantity AS records, measurements, mean_sec FROM ({_MEANS}) WHERE kind = 'ingest'
"""

MEAN_SEARCH_TIMES = f"""
SELECT store, dim, quantity AS neighbors, measurements, mean_sec FROM ({_MEANS}) WHERE kind = 'query'
"""

COMPARED_MEANS = f"""
SELECT kind, dim, quantity, max(mean_sec) FILTER (store = 'alder') AS alder_sec,
    max(mean_sec) FILTER (store = 'birch') AS birch_sec, max(mean_sec) FILTER (store = 'cedar') AS cedar_sec
FROM ({_MEANS}) WHERE store IN ('alder', 'birch', 'cedar') GROUP BY ALL
"""
