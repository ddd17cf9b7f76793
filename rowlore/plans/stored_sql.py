"""DuckDB reference queries for the jobs that read stored collections after the topics are loaded."""

from rowlore.plans.corpus_sql import QUESTION_TEXTS
from rowlore.plans.loads_sql import FIRST_DOCUMENTS, LAST_DOCUMENTS
from rowlore.plans.search_sql import text_hits

_COLLECTIONS = {384: FIRST_DOCUMENTS, 768: LAST_DOCUMENTS}

HITS_IN_NAMED_COLLECTIONS = " UNION ALL ".join(
    f"""({text_hits(f"{QUESTION_TEXTS} WHERE collection_name = 'shop_{dim}'", documents, dim, 200)})"""
    for dim, documents in _COLLECTIONS.items()
)

STORED_RECORDS_PER_ENTITY = " UNION ALL ".join(
    f"SELECT 'shop_{dim}' AS collection_name, entity, count(*) AS records FROM ({documents}) GROUP BY entity"
    for dim, documents in _COLLECTIONS.items()
)
