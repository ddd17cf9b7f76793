"""Parse and aggregate timing logs: CSV lines with a quantity and its elapsed time in seconds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    count,
    lit,
    substring,
    substring_index,
    when,
)

LOG_KEY = ["kind", "store", "dim"]

_FILE_NAME_PATTERN = r"^[a-z]+(?:-query-time)?-(?:384|768)\.csv\z"
_MEASUREMENT_PATTERN = (
    r'^ *("?)[0-9]{1,9}\1 *, *("?)[0-9]{1,9}(?:\.[0-9]{1,2})?\2 *\r?\z'
)
_HEADER_OR_BLANK_PATTERN = r'^\x{FEFF}?(?: *"?[A-Za-z_]+"? *, *"?[A-Za-z_]+"?)?\s*\z'


def _select_timing_lines(lines: DataFrame) -> DataFrame:
    file_name = substring_index("file_path", "/", -1)
    return lines.filter(file_name.rlike(_FILE_NAME_PATTERN)).select(
        "file_path",
        "line_no",
        when(file_name.contains("-query-time-"), "query")
        .otherwise("ingest")
        .alias("kind"),
        substring_index(file_name, "-", 1).alias("store"),
        substring("file_path", -len("384.csv"), 3).try_cast("int").alias("dim"),
        "line_text",
    )


def parse_measurements(lines: DataFrame) -> DataFrame:
    """Parse the well-formed lines of ``STORE-DIM.csv`` and ``STORE-query-time-DIM.csv`` files into typed columns.

    Fields may be padded with spaces and enclosed in double quotes.
    """

    def parse_field(index: int, data_type: str) -> Column:
        return btrim(substring_index("line_text", ",", index), lit(' "\r')).try_cast(
            data_type
        )

    fields = {
        "quantity": parse_field(1, "int"),
        "time_in_sec": parse_field(-1, "decimal(12,2)"),
    }
    return (
        _select_timing_lines(lines)
        .filter(col("line_text").rlike(_MEASUREMENT_PATTERN))
        .withColumns(fields)
        .drop("line_text")
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines of timing files that are not measurements, headers or blank."""
    text = col("line_text")
    return _select_timing_lines(
        lines.filter(
            ~text.rlike(_MEASUREMENT_PATTERN) & ~text.rlike(_HEADER_OR_BLANK_PATTERN)
        )
    )


def compute_means(measurements: DataFrame) -> DataFrame:
    """Compute the count (``measurements``) and mean time (``mean_sec``) per log and quantity.

    The mean is rounded once, half-even to two decimals, using an integer quotient and remainder.
    ``avg`` would round to six decimals first, causing double-rounding errors near ties in very large groups.
    """
    hundredths = (col("time_in_sec") * 100).cast("decimal(18,0)")
    sums = measurements.groupBy(*LOG_KEY, "quantity").agg(
        count("*").alias("n"), F.sum(hundredths).alias("total")
    )
    quotients = sums.selectExpr(
        "*", "total DIV n AS quotient", "2 * mod(total, n) AS twice_rest"
    )
    round_up_expr = "twice_rest > n OR (twice_rest = n AND (quotient & 1) = 1)"
    mean_expr = f"CAST((quotient + int({round_up_expr})) * 0.01 AS decimal(12,2))"
    return quotients.selectExpr(
        *LOG_KEY, "quantity", "n AS measurements", f"{mean_expr} AS mean_sec"
    )


def compare_stores(measurements: DataFrame, stores: Sequence[str]) -> DataFrame:
    """Pivot mean times into one ``STORE_sec`` column per store, null where that store has no measurement."""
    means = compute_means(measurements.filter(col("store").isin(list(stores))))
    pivoted = (
        means.groupBy("kind", "dim", "quantity")
        .pivot("store", list(stores))
        .agg(F.max("mean_sec"))
    )
    return pivoted.toDF(
        "kind", "dim", "quantity", *(f"{store}_sec" for store in stores)
    )
