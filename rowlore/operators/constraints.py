"""Validate a DataFrame against database-style table constraints."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from rowlore.operators.skew import measured_join


@dataclass(frozen=True)
class TableConstraints:
    """Constraints on a table's columns.

    The key must be non-null and unique. Nulls violate only ``not_null``; strings are compared exactly.
    """

    key: str = "id"
    not_null: Sequence[str] = ()
    unique: Sequence[str] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)
    enum: Mapping[str, Sequence[str]] = field(default_factory=dict)


def check_constraints(df: DataFrame, constraints: TableConstraints) -> DataFrame:
    """Add a ``violations`` array with one ``(column_name, rule)`` per violated constraint, empty for valid rows."""
    violations = [
        *(
            _violation(name, "not_null", isnull(name))
            for name in dict.fromkeys([constraints.key, *constraints.not_null])
        ),
        *(
            _violation(name, "max_length", length(name) > limit)
            for name, limit in constraints.max_length.items()
        ),
        *(
            _violation(name, "enum", ~col(name).isin(list(values)))
            for name, values in constraints.enum.items()
        ),
    ]
    flagged = df
    for name in dict.fromkeys([constraints.key, *constraints.unique]):
        # Aggregate first to avoid skew: a value shared by a third of all rows would otherwise send them to one task.
        counts = df.filter(isnotnull(name)).groupBy(name).agg(count("*").alias("_rows"))
        duplicates = counts.filter("_rows > 1").select(
            name, lit(True).alias(f"_shared_{name}")
        )
        flagged = measured_join(
            flagged, duplicates, [name], "left", spread_by=df.columns
        )
        violations.append(_violation(name, "unique", col(f"_shared_{name}")))
    return flagged.select(
        *df.columns, array_compact(array(*violations)).alias("violations")
    )


def _violation(column: str, rule: str, is_violated: Column) -> Column:
    return when(
        is_violated, struct(lit(column).alias("column_name"), lit(rule).alias("rule"))
    )
