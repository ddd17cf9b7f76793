"""Resolve foreign keys, which sentences contain only as numbers, into links between documents.

Links are joined on row ids and table numbers, which shuffle and sort much faster than document ids.
"""

from functools import cache, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, isnotnull, lit, row_number

from rowlore import shop
from rowlore.operators.documents import ROW_KEY, build_doc_id
from rowlore.operators.ranking import first_per_key
from rowlore.operators.skew import lookup_join, salted_join
from rowlore.shop import ShopTable
from rowlore.sources.files import materialized

_TARGET = ("linked_id", "linked_table_no")
_VIA = ("via_id", "via_table_no")


def _explode_links(documents: DataFrame) -> DataFrame:
    """Explode ``links`` into one row per non-null foreign key."""
    return (
        documents.select("*", inline("links"))
        .drop("links")
        .filter(isnotnull("linked_id"))
    )


def with_doc_ids(links: DataFrame) -> DataFrame:
    """Replace each link's numeric source and target keys with ``doc_id`` and ``linked_doc_id``."""
    doc_id_cols = [
        build_doc_id(*ROW_KEY).alias("doc_id"),
        build_doc_id(*_TARGET).alias("linked_doc_id"),
    ]
    return links.select(*doc_id_cols, "*").drop(*ROW_KEY, *_TARGET)


def resolve_links(documents: DataFrame) -> DataFrame:
    """Return every link with a ``resolved`` flag indicating whether its target exists in ``documents``."""
    table_nos = {
        target.number
        for table in shop.TABLES
        for target in _get_referenced_tables(table)
    }
    targets = (
        documents.filter(col("table_no").isin(table_nos))
        .select(*ROW_KEY, lit(True))
        .toDF(*_TARGET, "resolved")
    )
    return salted_join(
        _explode_links(documents), targets, _TARGET, "left", spread_by=ROW_KEY
    ).fillna({"resolved": False})


def follow(hits: DataFrame, documents: DataFrame) -> DataFrame:
    """Return one row per hit and link, with ``linked_entity`` and ``linked_sentence`` (null for dangling links)."""
    targets = documents.selectExpr(
        "doc_id AS linked_doc_id",
        "entity AS linked_entity",
        "sentence AS linked_sentence",
    )
    links = (
        _explode_links(hits)
        .withColumn("linked_doc_id", build_doc_id(*_TARGET))
        .drop(*_TARGET)
    )
    return lookup_join(
        links, targets, ["linked_doc_id"], spread_by=["question_id", "hit_rank"]
    )


def interleave_linked_documents(hits: DataFrame, documents: DataFrame) -> DataFrame:
    """Insert linked documents after each hit and renumber the ranks, keeping each document's first occurrence."""
    hits = materialized(hits)
    linked = follow(hits.select("question_id", "hit_rank", "links"), documents).filter(
        isnotnull("linked_sentence")
    )
    linked = linked.withColumnsRenamed(
        {f"linked_{name}": name for name in ("doc_id", "entity", "sentence")}
    )
    # A hit has a null ``ref_column``, so it sorts before its linked documents.
    order_cols = ["hit_rank", "ref_column"]
    combined = hits.drop("links").unionByName(linked, allowMissingColumns=True)
    new_rank = row_number().over(Window.partitionBy("question_id").orderBy(order_cols))
    return first_per_key(combined, ["question_id", "doc_id"], *order_cols).withColumn(
        "hit_rank", new_rank
    )


def transitive_closure(links: DataFrame) -> DataFrame:
    """Return all other documents reachable from each document, with the shortest path length in ``hops``.

    Only tables in a foreign key cycle (here, customers and addresses) require iteration. Every other
    table needs a single join: its documents reach their direct targets and everything already known
    to be reachable from those targets.
    """
    links = materialized(_drop_self_loops(links).select(*ROW_KEY, *_TARGET))
    cycle_tables = {
        target
        for table in shop.TABLES
        if table in _get_reachable_tables(table)
        for target in _get_reachable_tables(table)
    }
    referenced_tables = {
        target for table in shop.TABLES for target in _get_referenced_tables(table)
    }

    def get_direct_links(*tables: ShopTable) -> DataFrame:
        return links.filter(
            col("table_no").isin([table.number for table in tables])
        ).withColumn("hops", lit(1))

    cycle_paths = _shortest_paths_by_doubling(get_direct_links(*cycle_tables))

    def get_paths_for_tables(tables: list[ShopTable]) -> list[DataFrame]:
        dfs = [
            get_paths(table)
            for table in dict.fromkeys(tables)
            if table.foreign_keys and table not in cycle_tables
        ]
        return [*dfs, cycle_paths] if cycle_tables.intersection(tables) else dfs

    @cache
    def get_paths(table: ShopTable) -> DataFrame:
        paths = get_direct_links(table)
        if target_paths := get_paths_for_tables(_get_referenced_tables(table)):
            paths = paths.union(
                _extend_paths(paths, reduce(DataFrame.union, target_paths))
            )
        if _has_converging_paths(table):
            paths = _keep_shortest_paths(paths)
        return (
            materialized(paths)
            if target_paths and table in referenced_tables
            else paths
        )

    return reduce(DataFrame.union, get_paths_for_tables(list(shop.TABLES)))


def _get_referenced_tables(table: ShopTable) -> list[ShopTable]:
    return [shop.TABLES_BY_NAME[name] for name in table.foreign_keys.values()]


def _get_reachable_tables(table: ShopTable) -> set[ShopTable]:
    """Return the tables reachable from ``table`` through one or more foreign keys."""
    reachable, frontier = set(), set(_get_referenced_tables(table))
    while frontier:
        reachable |= frontier
        frontier = {
            target for source in frontier for target in _get_referenced_tables(source)
        } - reachable
    return reachable


def _has_converging_paths(table: ShopTable) -> bool:
    """Return whether two of a table's foreign keys can lead to the same document."""
    branches = [
        {target} | _get_reachable_tables(target)
        for target in _get_referenced_tables(table)
    ]
    return len(set().union(*branches)) < sum(map(len, branches))


def _shortest_paths_by_doubling(direct_links: DataFrame) -> DataFrame:
    """Compute all shortest paths. Each iteration doubles the maximum path length, so few iterations are needed."""
    paths, max_hops = direct_links, 1
    while not (frontier := paths.filter(col("hops") == max_hops)).isEmpty():
        paths = materialized(
            _keep_shortest_paths(paths.union(_extend_paths(frontier, paths)))
        )
        max_hops = max_hops * 2
    return paths


def _extend_paths(prefixes: DataFrame, suffixes: DataFrame) -> DataFrame:
    prefixes = prefixes.toDF(*ROW_KEY, *_VIA, "head_hops")
    suffixes = suffixes.toDF(*_VIA, *_TARGET, "hops")
    joined = salted_join(prefixes, suffixes, _VIA, spread_by=ROW_KEY)
    return _drop_self_loops(joined).selectExpr(
        *ROW_KEY, *_TARGET, "head_hops + hops AS hops"
    )


def _drop_self_loops(paths: DataFrame) -> DataFrame:
    return paths.filter("row_id <> linked_id OR table_no <> linked_table_no")


def _keep_shortest_paths(paths: DataFrame) -> DataFrame:
    return paths.groupBy(*ROW_KEY, *_TARGET).agg(F.min("hops").alias("hops"))
