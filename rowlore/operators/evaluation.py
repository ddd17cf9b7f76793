"""Evaluate retrieval on questions that name a customer, for which the ground truth is known."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    concat,
    count,
    explode,
    length,
    lit,
    lower,
    regexp_extract_all,
    split,
    transform,
    when,
)

from rowlore import shop
from rowlore.operators.documents import doc_id
from rowlore.operators.skew import lookup_join, salted_join


def customer_names(customers: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and lowercase full ``name`` of each customer with both a first and a last name."""
    full_name = lower(concat("firstname", lit(" "), "lastname"))
    named_customers = customers.dropna(subset=["firstname", "lastname"])
    return named_customers.select(
        doc_id(shop.CUSTOMER).alias("doc_id"), full_name.alias("name")
    )


def extract_mentioned_names(questions: DataFrame, names: DataFrame) -> DataFrame:
    """Return ``question_id, name`` for each known name that appears in a question as "of customer NAME?".

    Every substring between that prefix and a question mark is a candidate, unless it is longer than the
    longest name. Candidates are matched with an equi-join, which avoids a cross join with all customers.
    """
    (max_name_length,) = names.agg(coalesce(F.max(length("name")), lit(0))).first()
    name_pattern = lit(rf"(?s)of customer (?=(.{{0,{max_name_length}}})\?)")
    segments = split("stretch", r"\?")
    candidate_names = transform(
        segments, lambda _, i: array_join(F.slice(segments, 1, i + 1), "?")
    )
    candidates = questions.select(
        "question_id",
        explode(regexp_extract_all(lower("question"), name_pattern)).alias("stretch"),
    ).select("question_id", explode(candidate_names).alias("name"))
    known_names = names.select("name").distinct()
    return salted_join(
        candidates, known_names, ["name"], "left_semi", spread_by=["question_id"]
    ).distinct()


def get_first_relevant_ranks(
    hits: DataFrame, mentions: DataFrame, names: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``rank`` of the first hit matching a mentioned customer, grouped by ``keys`` and question."""
    relevant = lookup_join(hits, names, ["doc_id"], spread_by=["question_id"]).join(
        mentions, ["question_id", "name"]
    )
    return relevant.groupBy(*keys, "question_id").agg(F.min("hit_rank").alias("rank"))


def compute_ranking_metrics(
    ranks: DataFrame, keys: Sequence[str], cutoffs: Sequence[int]
) -> DataFrame:
    """Compute hit rate and mean reciprocal rank at each cutoff ``k``. A null ``rank`` counts as a miss."""
    ranks_at_k = ranks.select(*keys, "rank", explode(lit(list(cutoffs))).alias("k"))
    in_top_k = col("rank") <= col("k")
    return ranks_at_k.groupBy(*keys, "k").agg(
        count("*").alias("questions"),
        avg(when(in_top_k, 1).otherwise(0)).alias("hit_rate"),
        avg(when(in_top_k, 1 / col("rank")).otherwise(0)).alias("mrr"),
    )
