"""Prefix filtering for set similarity joins, avoiding an all-pairs comparison (Xiao et al., WWW 2008).

Shingles are ordered by ascending document frequency. The overlap of two sets is bounded by the length of either
set's suffix from their first shared shingle. Similar sets must therefore share a shingle in their prefixes, and
boilerplate common to many documents sorts too late to generate candidates. There are no false negatives.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    row_number,
    struct,
)

from rowlore.operators.skew import salted_join
from rowlore.sources.files import materialized


def find_cross_component_pairs(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Return candidate pairs ``(one, other)`` of nodes from different components.

    The candidates include every such pair whose Jaccard similarity is at least ``percent``.
    ``shingle_sets`` is a materialized DataFrame of ``node``, ``component`` and the array ``shingles``.
    """
    prefixes = materialized(_compute_prefixes(shingle_sets, percent))
    component_stats = prefixes.groupBy("shingle", "component").agg(
        count("*").alias("members"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        count("*").alias("families"),
        F.max(struct("members", "component"))["component"].alias("largest"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    # Materialize the right side so that AQE can also split skewed keys that fall below the salting threshold.
    joined = salted_join(
        prefixes,
        materialized(shingle_stats.filter("families > 1")),
        ["shingle"],
        spread_by=["node"],
    )
    candidates = materialized(
        joined.filter("reach >= least_size AND size <= most_reach")
    )

    # Keep each shingle's largest component on one side of the join, so its members are never paired together.
    minority = candidates.filter("component != largest").select(
        "shingle", struct("*").alias("outsider")
    )
    pairs = salted_join(candidates, minority, ["shingle"], spread_by=["node"]).filter(
        "component != outsider.component AND size <= outsider.reach AND outsider.size <= reach"
    )
    node_cols = "node", "outsider.node"
    return pairs.select(
        least(*node_cols).alias("one"), greatest(*node_cols).alias("other")
    ).distinct()


def _compute_prefixes(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Return each set's prefix shingles with ``reach``, the maximum size of a similar set that first matches there."""
    postings = shingle_sets.selectExpr(
        "node", "component", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("holders"),
        (F.min("component") != F.max("component")).alias("crosses"),
    )
    # A shingle that occurs in only one component can't contribute to cross-component overlap.
    shared_postings = salted_join(
        postings, shingle_stats.filter("crosses"), ["shingle"], spread_by=["node"]
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("holders"), "shingle")
    ranked = shared_postings.withColumn(
        "left", row_number().over(frequency_window).cast("bigint")
    )
    max_match_size = expr(f"left * {100 + percent} div {percent} - size")
    prefixes = ranked.filter(100 * col("left") >= percent * col("size").cast("bigint"))
    return prefixes.select(
        "shingle", "node", "component", "size", max_match_size.alias("reach")
    )
