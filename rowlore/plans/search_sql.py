"""DuckDB SQL reference queries for the exact search jobs, using brute-force scoring of every question-record pair."""

from rowlore.plans.corpus_sql import DOCUMENTS, PAYLOAD, QUESTION_TEXTS, hashed_weights
from rowlore.plans.store_sql import REPLAYED_RECORDS, VECTOR_REJECT_REASON

_DIM_MATCHED_QUESTIONS = f"""
SELECT question_id, collection_name, embedding::DOUBLE[] AS asked FROM shop_questions
WHERE collection_name IN ('shop_384', 'shop_768') AND {VECTOR_REJECT_REASON} IS NULL
"""
_VALID_QUESTIONS = (
    f"{_DIM_MATCHED_QUESTIONS} AND len([x FOR x IN embedding IF x <> 0]) > 0"
)


def text_hits(questions_sql: str, documents_sql: str, dim: int, k: int) -> str:
    return f"""
    WITH asked AS MATERIALIZED ({questions_sql}), searched AS MATERIALIZED ({documents_sql}),
    asked_weights AS MATERIALIZED (
        SELECT question_id, position, weight
        FROM asked JOIN ({hashed_weights("SELECT question FROM asked", dim)}) ON text = question
    ), searched_weights AS MATERIALIZED (
        SELECT doc_id, position, weight
        FROM searched JOIN ({hashed_weights("SELECT sentence FROM searched", dim)}) ON text = sentence
    ), dots AS (
        SELECT question_id, doc_id, sum(q.weight * d.weight) AS dot
        FROM asked_weights AS q JOIN searched_weights AS d USING (position) GROUP BY ALL
    ), scored AS (
        SELECT question_id, doc_id, round(coalesce(dot, 0) / sqrt(q.squares * d.squares), 6) AS score
        FROM (SELECT question_id, sum(weight * weight) AS squares FROM asked_weights GROUP BY ALL) AS q
        JOIN (SELECT doc_id, sum(weight * weight) AS squares FROM searched_weights GROUP BY ALL) AS d
            ON q.squares > 0 AND d.squares > 0
        LEFT JOIN dots USING (question_id, doc_id)
    ), ranked AS (
        SELECT *, (row_number() OVER (PARTITION BY question_id ORDER BY score DESC, doc_id))::INTEGER AS hit_rank
        FROM scored QUALIFY hit_rank <= {k}
    )
    SELECT question_id, hit_rank, doc_id, entity, sentence, score FROM ranked JOIN searched USING (doc_id)
    """


def cosine_hits(k: int) -> str:
    return f"""
    WITH askers AS MATERIALIZED ({_VALID_QUESTIONS}), records AS MATERIALIZED (
        SELECT * FROM ({REPLAYED_RECORDS}) WHERE len([x FOR x IN embedding IF x <> 0]) > 0
    )
    SELECT *, (row_number() OVER (PARTITION BY question_id ORDER BY score DESC, record_id))::INTEGER AS hit_rank FROM (
        SELECT question_id, record_id, entity, sentence,
            round(list_cosine_similarity(asked, embedding::DOUBLE[]), 6) AS score
        FROM askers JOIN records USING (collection_name)
    ) QUALIFY hit_rank <= {k}
    """


TEXT_HITS = text_hits(QUESTION_TEXTS, DOCUMENTS, 768, 200)

COSINE_HITS = (
    f"SELECT question_id, hit_rank, record_id, score FROM ({cosine_hits(200)})"
)

HIT_PAYLOADS = (
    f"SELECT question_id, hit_rank, {PAYLOAD} AS payload FROM ({cosine_hits(200)})"
)

FIRST_QUESTION_HITS = f"""
SELECT hit_rank, record_id, entity, sentence, score FROM ({cosine_hits(800)})
WHERE question_id = (SELECT min(question_id) FROM ({_VALID_QUESTIONS}))
"""

EUCLIDEAN_HITS = f"""
WITH askers AS MATERIALIZED ({_DIM_MATCHED_QUESTIONS}), records AS MATERIALIZED ({REPLAYED_RECORDS})
SELECT question_id, (row_number() OVER (PARTITION BY question_id ORDER BY distance, record_id))::INTEGER AS hit_rank,
    record_id, distance
FROM (
    SELECT question_id, record_id,
        round(list_sum([(pair[1] - pair[2]) ** 2 FOR pair IN list_zip(asked, embedding::DOUBLE[])]), 6) AS distance
    FROM askers JOIN records USING (collection_name)
) QUALIFY hit_rank <= 200
"""

_BENCHMARK_QUESTION = (
    "SELECT 0 AS question_id, 'What is the email of customer John Doe?' AS question"
)
_BENCHMARK_DEPTHS = "SELECT unnest([1, 10, 100, 1000, 5000, 10000, 20000, 30000, 35000, 40000, 45000]) AS neighbors"
_BENCHMARK_HITS = text_hits(_BENCHMARK_QUESTION, DOCUMENTS, 384, 45000)

HITS_PER_DEPTH = f"""
WITH found AS MATERIALIZED ({_BENCHMARK_HITS}), depths AS (
    SELECT neighbors, least(neighbors, (SELECT count(*) FROM found))::INTEGER AS hits FROM ({_BENCHMARK_DEPTHS})
)
SELECT neighbors, hits, doc_id AS last_doc_id, score AS lowest_score FROM depths LEFT JOIN found ON hit_rank = hits
"""
