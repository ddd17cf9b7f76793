"""Skew-resistant joins for data where one key holds a large fraction of the rows.

All of them are inner, left, semi or anti joins of ``facts``, the side that may have hot keys, to a
``lookup`` with few rows per key. ``spread_by`` names the columns used for salting, which should vary within
a key. If the fact rows may be exact duplicates, salt by ``input_partition``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)

from rowlore import settings
from rowlore.functions.columns import hash_bucket
from rowlore.operators.sizing import fits_broadcast, is_auto_broadcastable
from rowlore.sources.files import materialized
from rowlore.sources.literals import create_literal_df

# Any key outside this many most frequent keys holds under 0.01% of the rows, and is joined without salting.
_MAX_SALTED_KEYS = 10_000
_SAMPLES_PER_SALT_BUCKET = 256


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str | Column],
    hint: str | None = None,
) -> DataFrame:
    """Run ``facts.join(lookup, keys, how)`` with hot keys salted. Join key types must match on both sides.

    Adaptive query execution splits a skewed partition only if neither side ends in an aggregate and no
    later step relies on the join's partitioning, so skew is handled explicitly. A hot key's fact rows are
    distributed across salt buckets, and only that key's lookup rows are replicated per bucket. A join
    ``hint`` applies to the lookup.
    """
    keys = list(keys)
    hot_keys = (
        []
        if is_auto_broadcastable(lookup) or is_auto_broadcastable(facts)
        else find_hot_keys(facts, keys)
    )
    if not hot_keys:
        return facts.join(lookup.hint(hint) if hint else lookup, keys, how)
    bucket_counts = broadcast(
        create_literal_df(
            facts.sparkSession, hot_keys, "_key_hash bigint, _shares bigint"
        )
    )
    num_buckets = coalesce("_shares", lit(1))

    def with_bucket_count(df: DataFrame) -> DataFrame:
        hashed = df.withColumn("_key_hash", xxhash64(*keys))
        return hashed.join(bucket_counts, "_key_hash", "left").drop("_key_hash")

    salted_facts = (
        with_bucket_count(facts)
        .withColumn("_salt", hash_bucket(num_buckets, *spread_by))
        .drop("_shares")
    )
    salted_lookup = (
        with_bucket_count(lookup)
        .withColumn("_salt", explode(sequence(lit(0), num_buckets - 1)))
        .drop("_shares")
    )
    return salted_facts.join(
        salted_lookup.hint(hint) if hint else salted_lookup, [*keys, "_salt"], how
    ).drop("_salt")


def input_partition() -> Column:
    """Return the input partition ID, a salt source that can differ even between duplicate rows.

    Unlike a random number or a row counter, it is stable when a retried task reads its rows in a different order.
    """
    return spark_partition_id()


def find_hot_keys(facts: DataFrame, keys: list[str]) -> list:
    """Return the hash of each hot key and the number of salt buckets it needs.

    Hot keys are detected from a small sample, which avoids shuffling every key to count it.
    Sampling only affects how the work is partitioned: every row is still joined.
    """
    hot_key_threshold = settings.HOT_KEY_ROWS.of(facts.sparkSession)
    samples_per_bucket = min(hot_key_threshold, _SAMPLES_PER_SALT_BUCKET)
    sampled = facts.select(xxhash64(*keys).alias("_key_hash")).sample(
        samples_per_bucket / hot_key_threshold, seed=0
    )
    counts = (
        sampled.groupBy("_key_hash").count().filter(col("count") > samples_per_bucket)
    )
    top_keys = counts.orderBy(desc("count")).limit(_MAX_SALTED_KEYS)
    return top_keys.select(
        "_key_hash", ceil(col("count") / samples_per_bucket)
    ).collect()


def measured_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str | Column],
) -> DataFrame:
    """Like ``salted_join``, for a narrow lookup that is often far smaller than Spark's size estimate.

    The lookup is materialized and measured first. If it is small enough, it is broadcast to avoid shuffling the facts.
    """
    if not is_auto_broadcastable(lookup):
        lookup = materialized(lookup)
        if fits_broadcast(lookup):
            return facts.join(broadcast(lookup), list(keys), how)
    return salted_join(facts, lookup, keys, how, spread_by=spread_by)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Left-join rows such as search hits to a far larger table, pre-filtering it to avoid a full shuffle."""
    if not is_auto_broadcastable(lookup):
        facts = materialized(facts)
        fact_keys = facts.select(*keys).distinct()
        if fits_broadcast(fact_keys):
            lookup = lookup.join(broadcast(fact_keys), list(keys), "left_semi")
    return salted_join(facts, lookup, keys, "left", spread_by=spread_by)
