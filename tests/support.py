"""Helpers shared by the tests."""

import hashlib
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from rowlore import settings

# Low thresholds force small test inputs through the code paths for large, skewed tables.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    settings.BROADCAST_BYTES.key: 100,
    settings.BROADCAST_SCHEMAS.key: 2,
    settings.BROADCAST_CENTROIDS.key: 2,
    settings.BROADCAST_ROUTES.key: 8,
    settings.BLOCK_VECTORS.key: 8,
    settings.HOT_KEY_ROWS.key: 4,
    settings.RANK_BYTES.key: 200,
    settings.CACHE_BYTES.key: 1,
    settings.BATCH_BYTES.key: 1,
    settings.OPEN_WRITES.key: 2,
}


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with the input tables as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(sql).arrow())


def _normalize_column(column: pa.ChunkedArray) -> list:
    if pa.types.is_floating(column.type):
        return [
            None if value is None else float(f"{value:.11g}")
            for value in column.to_pylist()
        ]
    if pa.types.is_list(column.type):
        return [
            (
                hashlib.sha1(item.values.to_numpy() + 0).hexdigest()
                if item.is_valid
                else None
            )
            for item in column
        ]
    return column.to_pylist()


def to_row_multiset(table: pa.Table | DataFrame) -> Counter:
    """Return the rows as a multiset, with floats rounded to 11 significant digits and vectors hashed."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return Counter(zip(*map(_normalize_column, table.columns)))


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    actual = to_row_multiset(actual)
    expected = to_row_multiset(expected)
    extra = sorted(actual - expected, key=repr)
    missing = sorted(expected - actual, key=repr)
    if extra or missing:
        raise AssertionError(
            f"{len(extra)} rows too many: {extra[:3]!r:.1500}\n{len(missing)} rows lacking: {missing[:3]!r:.1500}"
        )


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    actual = result_df.toArrow()
    expected = run_duckdb_query(sql, data_dir)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted ascending with nulls last."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()),
        key=lambda row: [(value is None, value) for value in row],
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_has_no_cross_join(df: DataFrame) -> None:
    plan = get_executed_plan(df)
    assert (
        "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    ), plan
