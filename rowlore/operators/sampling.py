"""Uniform random sampling from candidate pools of any size.

Candidates are indexed once. Each sample is then a random index resolved by an equi-join, which
avoids a cross join between the input rows and the candidates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    count,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
)

from rowlore.functions.draws import SeededRandom
from rowlore.operators.ranking import number_rows
from rowlore.operators.skew import measured_join, salted_join
from rowlore.sources.files import materialized


def sample_one(
    df: DataFrame,
    id_col: str,
    candidates: DataFrame,
    candidate_id_col: str,
    rng: SeededRandom,
    purpose: str,
) -> DataFrame:
    """Join each row to one candidate, sampled with replacement. Candidate columns are null if there are no candidates."""
    indexed_candidates = number_rows(
        candidates.withColumn("_pool", lit(purpose)),
        ["_pool"],
        [candidate_id_col],
        "_place",
    )
    samples = df.withColumn(
        "_place", 1 + rng.scaled(candidates.count(), purpose, id_col)
    )
    return salted_join(
        samples, indexed_candidates, ["_place"], "left", spread_by=[id_col]
    ).drop("_pool", "_place")


def sample_distinct(
    df: DataFrame,
    id_col: str,
    sample_size: Column,
    candidates: DataFrame,
    candidate_id_col: str,
    pool_col: str,
    rng: SeededRandom,
) -> DataFrame:
    """Sample ``sample_size`` candidates from each row's pool without replacement, or all of them if there are fewer.

    Returns one row per sample, with a 1-based ``pick_no``. Each index is drawn from the remaining candidates
    and shifted past the indices already selected, which is exactly uniform and avoids rejection sampling.
    """

    def skip_selected(index: Column, selected_index: Column) -> Column:
        return when(index >= selected_index, index + 1).otherwise(index)

    def append_sample(selected: Column, draw_number: Column) -> Column:
        remaining_index = 1 + rng.below(
            col("_size") - size(selected), "pick", id_col, draw_number
        )
        return array_append(
            selected, aggregate(sort_array(selected), remaining_index, skip_selected)
        )

    draw_numbers = sequence(lit(1), least(sample_size, "_size").cast("int"))
    sampled_indices = aggregate(
        draw_numbers, array().cast("array<bigint>"), append_sample
    )

    candidates = materialized(candidates)
    pool_sizes = candidates.groupBy(pool_col).agg(count("*").alias("_size"))
    samples = (
        measured_join(
            df.filter(sample_size > 0), pool_sizes, [pool_col], spread_by=[id_col]
        )
        .select("*", posexplode(sampled_indices).alias("_turn", "_place"))
        .withColumn("pick_no", col("_turn") + 1)
    )
    indexed_candidates = number_rows(
        candidates, [pool_col], [candidate_id_col], "_place"
    )
    return salted_join(
        samples, indexed_candidates, [pool_col, "_place"], spread_by=[id_col]
    ).drop("_size", "_turn", "_place")
