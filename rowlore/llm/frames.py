"""DataFrame steps that the operators share."""

import contextvars
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, transform

from rowlore.llm.arrays import flatten_bytes
from rowlore.session import ship_package, tune_session
from rowlore.sources.files import materialized, scratch_scope

_SLICE_BYTES = 2**19


def prepare_session(spark: SparkSession) -> None:
    """Make a session ready to run this package's code in its tasks."""
    tune_session(spark)
    ship_package(spark)


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive whole texts, about half a megabyte at a time, so that work on them stays in the cache."""
    _, bounds = flatten_bytes(texts)
    cuts = np.flatnonzero(np.diff(bounds[:-1] // _SLICE_BYTES)) + 1
    return (texts[start:end] for start, end in zip([0, *cuts], [*cuts, len(texts)]))


def make_text_udf(
    spark: SparkSession, kernel: Callable[[pa.Array], pa.Array], returns: str
) -> Callable[[str | Column], Column]:
    """A column function that hands slices of texts to ``kernel``. No other column leaves the JVM."""
    prepare_session(spark)

    def on_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([kernel(part) for part in iter_text_slices(texts)])

    on_texts.__name__ = kernel.__name__
    # The mark only keeps the optimizer from running the kernel again for a filter on its result.
    return arrow_udf(on_texts, returns).asNondeterministic()


def unique_column_name(rows: DataFrame, wish: str) -> str:
    """A name for a working column that none of the caller's columns has."""
    taken = {name.lower() for name in rows.columns}
    while wish in taken:
        wish += "_"
    return wish


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, computing it once."""
    name = unique_column_name(rows, "fields")
    rows = rows.withColumn(name, struct)
    return rows.withColumns(
        {field: col(name)[field] for field in rows.schema[name].dataType.names}
    ).drop(name)


def nest_columns(rows: DataFrame, **working: Column) -> DataFrame:
    """The caller's columns in one struct ``row``, so that they can't clash with the working columns beside it."""
    return rows.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in working.items())
    )


def unnest_columns(rows: DataFrame, results: dict[str, Column]) -> DataFrame:
    """Undo ``boxed``, and add results that are computed from the working columns."""
    name = unique_column_name(rows.select("row.*"), "results")
    # The box stays shut meanwhile: inside a lambda, a name would mean an unpacked column of the same projection.
    rows = rows.select(
        "row",
        F.struct(*(value.alias(field) for field, value in results.items())).alias(name),
    )
    return with_struct_fields(rows.select("row.*", name), col(name)).drop(name)


def evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``use`` may read a large value for each element of an array without copying it."""
    return transform(array(value), lambda bound: use(bound))[0]


def materialize_and_clean_up(build: Callable[[], DataFrame]) -> DataFrame:
    """Compute rows into a scratch table, and remove the scratch tables that were made on the way."""
    caller = contextvars.copy_context()
    with scratch_scope():
        return caller.run(materialized, build())
