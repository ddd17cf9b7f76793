"""Render table rows as one-sentence documents with ids that are unique across tables.

In addition to ``doc_id, entity, sentence``, callers can request ``source_table``, ``row_id`` and
``table_no`` (the document id as a numeric composite key), and ``links`` (the row's foreign keys).
Templates compile to ``concat`` calls, so rendering runs entirely in the JVM.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    isnull,
    lit,
    unix_date,
    when,
)

from rowlore import shop
from rowlore.functions.columns import lookup
from rowlore.functions.text import NULL_TEXT, render_template
from rowlore.operators import changes
from rowlore.operators.ranking import last_per_key
from rowlore.operators.sizing import estimate_sort_partitions
from rowlore.shop import ShopTable

DOCUMENT_COLUMNS = ("doc_id", "entity", "sentence")
ROW_KEY = ("row_id", "table_no")

_LINK_TYPE = "struct<ref_column: string, linked_id: bigint, linked_table_no: int>"


def doc_id(table: ShopTable, row_id: str | Column = "id") -> Column:
    """Build the document id for a row of the given table, such as ``order_id: 417``."""
    return concat(lit(f"{table.id_prefix}: "), row_id)


def build_doc_id(row_id_col: str, table_no_col: str) -> Column:
    """Build the document id for a row of any table from its row id and table number columns."""
    prefixes = {table.number: f"{table.id_prefix}: " for table in shop.TABLES}
    return concat(lookup(table_no_col, prefixes), row_id_col)


def _document_column(
    name: str,
    table: ShopTable,
    null_text: str = NULL_TEXT,
    stored_as: Mapping[str, str] | None = None,
) -> Column:
    match name:
        case "doc_id":
            return doc_id(table)
        case "entity":
            return lit(table.entity)
        case "sentence":
            return render_template(table.sentence, null_text, stored_as)
        case "source_table":
            return lit(table.source)
        case "row_id":
            return col("id")
        case "table_no":
            return lit(table.number)
        case "links":
            links = [
                expr(
                    f"CAST(('{key}', `{key}`, {shop.TABLES_BY_NAME[target].number}) AS {_LINK_TYPE})"
                )
                for key, target in table.foreign_keys.items()
            ]
            return array(*links).cast(f"array<{_LINK_TYPE}>")
    raise ValueError(f"Documents have no column {name!r}.")


def render(
    df: DataFrame,
    table: ShopTable,
    columns: Sequence[str] = DOCUMENT_COLUMNS,
    *,
    null_text: str = NULL_TEXT,
    dates_as_days: bool = False,
) -> DataFrame:
    """Render one document per table row.

    With ``dates_as_days``, dates are rendered as days since the Unix epoch, matching their encoding in topics.
    """
    if dates_as_days:
        df = df.withColumns(
            {
                name: unix_date(name)
                for name, dtype in table.columns.items()
                if dtype == "date"
            }
        )
    return df.select(
        *(_document_column(name, table, null_text) for name in columns)
    ).toDF(*columns)


def render_from_image(
    tables: Sequence[ShopTable], columns: Sequence[str] = DOCUMENT_COLUMNS
) -> list[Column]:
    """Build the column expressions that render a row image as a document, dispatching on ``source_table``."""

    def build_column(name: str) -> Column:
        by_source = {
            table.source: _document_column(name, table, stored_as=table.renamed)
            for table in tables
        }
        return lookup("source_table", by_source).alias(name)

    return [build_column(name) for name in columns]


def get_rendered_fields(tables: Sequence[ShopTable]) -> list[str]:
    """Return the row image fields needed to render documents for the given tables."""
    return list(
        dict.fromkeys(
            table.image_field(column)
            for table in tables
            for column in ("id", *table.printed)
        )
    )


def corpus(
    exports: Mapping[ShopTable, DataFrame],
    cdc_log: DataFrame | None = None,
    columns: Sequence[str] = DOCUMENT_COLUMNS,
) -> DataFrame:
    """Render documents for the exported tables and, if ``cdc_log`` is given, for its snapshots of the other tables."""
    document_dfs = [render(df, table, columns) for table, df in exports.items()]
    if cdc_log is not None:
        cdc_tables = [table for table in shop.TABLES if not table.exported]
        document_cols = render_from_image(
            cdc_tables, list(dict.fromkeys([*ROW_KEY, *columns]))
        )
        snapshot_reads = changes.extract_after_images(cdc_log, cdc_tables, "r").select(
            *document_cols, "lsn"
        )
        document_dfs.append(
            last_per_key(snapshot_reads, ROW_KEY, "lsn").select(*columns)
        )
    return reduce(DataFrame.union, document_dfs)


def detect_drift(source: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the documents that differ between the source and the store, with both sentences.

    ``status`` is "missing" for documents only in the source, "orphan" for those only in the store, and
    "stale" otherwise. ``doc_id`` must be unique on each side. Large inputs are repartitioned to bound partition size.
    """
    if num_partitions := estimate_sort_partitions(source, stored):
        source = source.repartition(num_partitions, "doc_id")
        stored = stored.repartition(num_partitions, "doc_id")
    source = source.selectExpr(
        "doc_id", "entity AS source_entity", "sentence AS source_sentence"
    )
    stored = stored.selectExpr(
        "doc_id",
        "entity AS stored_entity",
        "sentence AS stored_sentence",
        "true AS is_stored",
    )
    status = (
        when(isnull("is_stored"), "missing")
        .when(isnull("source_sentence"), "orphan")
        .otherwise("stale")
    )
    return (
        source.join(stored, "doc_id", "full")
        .filter("(source_sentence = stored_sentence) IS NOT TRUE")
        .select(
            "doc_id",
            coalesce("source_entity", "stored_entity").alias("entity"),
            status.alias("status"),
            "source_sentence",
            "stored_sentence",
        )
    )
