"""Convert change data capture (CDC) envelopes and table exports to flat change records.

A flat change record is ``lsn, source_table, op, deleted`` followed by a row image: the union of the
given tables' columns, null where they belong to another table. This lets a single log scan serve
every table while Spark still prunes the columns that a job doesn't use.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from rowlore import shop
from rowlore.functions.columns import lookup
from rowlore.functions.text import row_json
from rowlore.operators.ranking import last_per_key
from rowlore.shop import ShopTable

SNAPSHOT_LSN = 0

_IS_ROW_CHANGE = "op IN ('r', 'c', 'u', 'd')"
_HAS_IMAGE = "IF(op = 'd', before_row.id, after_row.id) IS NOT NULL"


def filter_by_tables(df: DataFrame, tables: Sequence[ShopTable]) -> DataFrame:
    """Return the rows whose ``source_table`` exactly matches one of the given tables."""
    return df.filter(col("source_table").isin([table.source for table in tables]))


def unwrap_envelopes(
    change_log: DataFrame,
    tables: Sequence[ShopTable] = shop.TABLES,
    old_rows: bool = True,
) -> DataFrame:
    """Flatten the given tables' CDC envelopes into change records, without deduplicating them.

    Deletes use the before image. If ``old_rows`` is false, only its id is used, which halves the data read.
    """

    def build_field_expr(name: str) -> str:
        if old_rows or name == "id":
            return f"IF(op = 'd', before_row.{name}, after_row.{name}) AS {name}"
        return f"after_row.{name}"

    image_exprs = map(build_field_expr, shop.image_fields(tables))
    valid_envelopes = (
        filter_by_tables(change_log, tables).filter(_IS_ROW_CHANGE).filter(_HAS_IMAGE)
    )
    return valid_envelopes.selectExpr(
        "lsn", "source_table", "op", "op = 'd' AS deleted", *image_exprs
    )


def get_rejected_envelopes(
    change_log: DataFrame, tables: Sequence[ShopTable] = shop.TABLES
) -> DataFrame:
    """Return the given tables' distinct envelopes that ``unwrap_envelopes`` drops, with their rejection reasons."""
    rejected_envelopes = filter_by_tables(change_log, tables).filter(
        f"NOT ({_IS_ROW_CHANGE} AND {_HAS_IMAGE})"
    )
    return rejected_envelopes.selectExpr(
        "lsn",
        "source_table",
        "op",
        f"IF({_IS_ROW_CHANGE}, 'no_image', 'unknown_op') AS reason",
        "to_json(struct(before_row, after_row)) AS envelope",
    ).distinct()


def snapshot(df: DataFrame, table: ShopTable) -> DataFrame:
    """Convert each table row to a flat change record that sorts before all logged changes."""
    metadata_exprs = [
        f"bigint({SNAPSHOT_LSN}) AS lsn",
        f"'{table.source}' AS source_table",
        "'r' AS op",
        "false AS deleted",
    ]
    return df.selectExpr(
        *metadata_exprs,
        *(f"`{column}` AS `{table.image_field(column)}`" for column in table.columns),
    )


def get_table_columns(table: ShopTable) -> list[Column]:
    """Return expressions that select one table's columns from a row image."""
    return [
        expr(f"`{table.image_field(column)}` AS `{column}`") for column in table.columns
    ]


def image_json(tables: Sequence[ShopTable]) -> Column:
    """Serialize a row image to JSON, including only its source table's columns."""
    return lookup(
        "source_table",
        {table.source: row_json(table.columns, table.renamed) for table in tables},
    )


def extract_after_images(
    change_log: DataFrame, tables: Sequence[ShopTable], op: str
) -> DataFrame:
    """Return the after images for one operation type, such as ``r`` for the log's initial snapshot."""
    envelopes = filter_by_tables(change_log, tables).filter(
        (col("op") == op) & col("after_row.id").isNotNull()
    )
    return envelopes.select("lsn", "source_table", "after_row.*")


def extract_table_snapshot(change_log: DataFrame, table: ShopTable) -> DataFrame:
    """Extract a table's snapshot from the log, keeping the latest read event for each id."""
    read_events = extract_after_images(change_log, [table], "r").select(
        *get_table_columns(table), "lsn"
    )
    return last_per_key(read_events, ["id"], "lsn").drop("lsn")
