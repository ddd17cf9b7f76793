"""DuckDB reference queries for the question-answering jobs, assuming the offline models."""

from rowlore.plans.corpus_sql import (
    DOCUMENT_LINKS,
    DOCUMENTS,
    PAYLOAD,
    QUESTION_TEXTS,
    lower_case,
)
from rowlore.plans.loads_sql import CURRENT_DOCUMENTS
from rowlore.plans.search_sql import TEXT_HITS, cosine_hits, text_hits


def _build_answers_sql(hits_sql: str, id_column: str) -> str:
    return f"""
    SELECT *, 'You are an assistant who answers simple questions. '
        || 'Use the following context to answer the question concisely.' || chr(10) || chr(10)
        || 'Context: ' || context || chr(10) || 'Question: ' || question || chr(10) || 'Answer: ' AS prompt,
        IF(question IS NULL, NULL, first_sentence) AS answer
    FROM (
        SELECT question_id, question, count(hit_rank)::INTEGER AS hits,
            max({id_column}) FILTER (hit_rank = 1) AS top_{id_column}, max(score) FILTER (hit_rank = 1) AS top_score,
            max(sentence) FILTER (hit_rank = 1) AS first_sentence,
            concat('[', string_agg({PAYLOAD}, ',' ORDER BY hit_rank) FILTER (hit_rank > 0), ']') AS context
        FROM ({QUESTION_TEXTS}) LEFT JOIN ({hits_sql}) USING (question_id) GROUP BY question_id, question
    )
    """


_BRIEF_ANSWER_COLUMNS = "question_id, hits, top_doc_id, top_score, answer"
_STORE_ANSWERS = _build_answers_sql(cosine_hits(200), "record_id")

CORPUS_ANSWERS = f"""
SELECT question_id, hits, top_doc_id, top_score, prompt, answer FROM ({_build_answers_sql(TEXT_HITS, "doc_id")})
"""

WIDE_CONTEXT_ANSWERS = f"""
SELECT question_id, hits, top_record_id, top_score, prompt, answer FROM ({_build_answers_sql(cosine_hits(800), "record_id")})
"""

CURRENT_ANSWERS = f"""
SELECT {_BRIEF_ANSWER_COLUMNS} FROM ({_build_answers_sql(text_hits(QUESTION_TEXTS, CURRENT_DOCUMENTS, 768, 200), "doc_id")})
"""

STREAMED_ANSWERS = f"SELECT {_BRIEF_ANSWER_COLUMNS} FROM ({_build_answers_sql(text_hits(QUESTION_TEXTS, DOCUMENTS, 384, 200), 'doc_id')})"

CONTEXTS = f"SELECT question_id, hits, context FROM ({_STORE_ANSWERS})"

PROMPTS = f"SELECT question_id, prompt FROM ({_STORE_ANSWERS})"

ANSWERS_OR_ERRORS = f"""
SELECT question_id, answer,
    CASE WHEN prompt IS NULL THEN 'no_prompt' WHEN answer IS NULL THEN 'model_failed' END AS error
FROM ({_STORE_ANSWERS})
"""

FOLLOWED_LINKS = f"""
SELECT question_id, hit_rank, ref_column, hit.doc_id, linked_doc_id, target.sentence AS linked_sentence
FROM ({TEXT_HITS}) AS hit JOIN ({DOCUMENT_LINKS}) USING (doc_id)
LEFT JOIN ({DOCUMENTS}) AS target ON target.doc_id = linked_doc_id
"""

_INTERLEAVED_HITS = f"""
WITH found AS MATERIALIZED ({text_hits(QUESTION_TEXTS, DOCUMENTS, 768, 20)}), offered AS (
    SELECT question_id, hit_rank AS place, '' AS ref_column, doc_id FROM found
    UNION ALL
    SELECT question_id, hit_rank, ref_column, linked_doc_id FROM found JOIN ({DOCUMENT_LINKS}) USING (doc_id)
)
SELECT question_id, row_number() OVER (PARTITION BY question_id ORDER BY place, ref_column) AS hit_rank,
    doc_id, entity, sentence, NULL::DOUBLE AS score
FROM (SELECT DISTINCT ON (question_id, doc_id) * FROM offered ORDER BY place, ref_column)
JOIN ({DOCUMENTS}) USING (doc_id)
"""

LINKED_ANSWERS = f"""
SELECT question_id, hits AS documents, prompt, answer FROM ({_build_answers_sql(_INTERLEAVED_HITS, "doc_id")})
"""

_FOLLOW_UPS = "SELECT question_id, 'Give the details of address with id ' || address_id || '.' AS question FROM homes"

CHAINED_ANSWERS = f"""
WITH homes AS MATERIALIZED (
    SELECT question_id, customer_doc_id, currentaddressid AS address_id FROM (
        SELECT question_id, arg_min(doc_id, hit_rank) AS customer_doc_id
        FROM ({TEXT_HITS}) WHERE entity = 'customer' GROUP BY question_id
    ) JOIN shop_customer ON customer_doc_id = 'customer_id: ' || id
    WHERE currentaddressid IS NOT NULL
)
SELECT question_id, customer_doc_id, address_id,
    arg_min(doc_id, hit_rank) AS answer_doc_id, arg_min(sentence, hit_rank) AS answer,
    min(hit_rank) FILTER (doc_id = 'address_id: ' || address_id) AS address_rank
FROM homes JOIN ({text_hits(_FOLLOW_UPS, DOCUMENTS, 768, 200)}) USING (question_id) GROUP BY ALL
"""

_CUSTOMER_NAME_PHRASE = lower_case(
    "'of customer ' || firstname || ' ' || lastname || '?'"
)

RETRIEVAL_SCORES = f"""
WITH expected AS MATERIALIZED (
    SELECT question_id, 'customer_id: ' || id AS doc_id, unnest([384, 768]) AS dim
    FROM shop_questions JOIN shop_customer ON contains({lower_case("question")}, {_CUSTOMER_NAME_PHRASE})
), found AS (
    SELECT 384 AS dim, * FROM ({text_hits(QUESTION_TEXTS, DOCUMENTS, 384, 200)})
    UNION ALL SELECT 768, * FROM ({TEXT_HITS})
), ranks AS (
    SELECT dim, question_id, min(hit_rank) AS best FROM expected LEFT JOIN found USING (dim, question_id, doc_id)
    GROUP BY ALL
), grid AS (SELECT *, unnest([1, 10, 200]) AS k FROM (SELECT unnest([384, 768]) AS dim))
SELECT dim, k, count(question_id) AS questions,
    count(*) FILTER (best <= k) / nullif(questions, 0) AS hit_rate,
    sum(IF(best <= k, 1 / best, 0)) / nullif(questions, 0) AS mrr
FROM grid LEFT JOIN ranks USING (dim) GROUP BY dim, k
"""
