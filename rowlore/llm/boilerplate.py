"""Remove boilerplate lines shared by many sites, such as cookie notices and licence footers.

Lines are classified by distinct site count, so one site can't make a line boilerplate by repeating it. Each
line hash gets a HyperLogLog sketch of its sites. Sketches have a bounded size and merge before the shuffle,
so frequent lines don't cause skew. Estimates too close to the threshold to be reliable fall back to an
exact distinct count.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    split,
    transform,
    unhex,
    when,
    xxhash64,
)

from rowlore.llm.frames import (
    nest_columns,
    evaluate_once,
    materialize_and_clean_up,
    unnest_columns,
)
from rowlore.operators.skew import input_partition, measured_join
from rowlore.sources.files import materialized

_DOCUMENT_KEY = ["key_hash", "text_hash"]
_TRIM_CHARS = " \t\r\f\v"
# Skip the exact count only if the estimate is this many standard errors, and at least two sites, from the threshold.
_STANDARD_ERRORS = 6


def remove_boilerplate(
    documents: DataFrame,
    min_sites: int = 10,
    *,
    key: str = "doc_id",
    text: str = "text",
    site: str = "source",
    keep_first: bool = False,
    sketch_bits: int = 12,
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites from ``text``, and add ``n_lines`` and ``n_removed``.

    Lines are split on line feeds and trimmed for comparison. Blank lines are always kept, and retained lines
    keep their order and content. No rows are dropped: null text stays null with zero lines, and text that is
    all boilerplate becomes empty. Null sites aren't counted, but their documents are still cleaned.

    Args:
        keep_first: keep each boilerplate line in the document with the smallest key, so that a widely
            syndicated article isn't lost altogether.
        sketch_bits: log2 of the maximum number of registers per sketch.
    """
    key_columns = {"key_hash": xxhash64(key), "text_hash": xxhash64(text)}

    def find_removals() -> DataFrame:
        columns = [
            value.alias(name)
            for name, value in (
                key_columns | {"key": col(key), "site": col(site)}
            ).items()
        ]
        lines = materialized(
            hash_lines(documents.select(*columns, col(text).alias("text")))
        )
        boilerplate = find_boilerplate_lines(lines, min_sites, sketch_bits).select(
            "line_hash", "first_key"
        )
        matches = measured_join(
            lines,
            boilerplate,
            ["line_hash"],
            spread_by=[*_DOCUMENT_KEY, "line_no", input_partition()],
        )
        if keep_first:
            matches = matches.filter(~col("key").eqNullSafe(col("first_key")))
        return matches.groupBy(*_DOCUMENT_KEY).agg(
            collect_set("line_no").alias("removed")
        )

    removals = materialize_and_clean_up(find_removals)
    joined = measured_join(
        nest_columns(documents, **key_columns),
        removals,
        _DOCUMENT_KEY,
        "left",
        spread_by=[input_partition()],
    )
    original = col("row")[text]
    removed = col("removed")
    return unnest_columns(
        joined,
        {
            text: when(removed.isNull(), original).otherwise(
                _remove_lines(original, removed)
            ),
            "n_lines": when(original != "", size(_split_lines(original)))
            .otherwise(0)
            .cast("bigint"),
            "n_removed": coalesce(array_size(removed), lit(0)).cast("bigint"),
        },
    )


def hash_lines(documents: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per non-blank line, with a 0-based ``line_no`` and a 128-bit ``line_hash``."""
    lines = documents.select(
        "*", posexplode(_split_lines(col("text"))).alias("line_no", "line")
    ).drop("text")
    content = btrim("line", lit(_TRIM_CHARS))
    return (
        lines.filter(content != "")
        .withColumn("line_hash", unhex(md5(content)))
        .drop("line")
    )


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return each ``line_hash`` with at least ``min_sites`` distinct ``site`` values, and its smallest ``key``."""
    if min_sites < 1:
        raise ValueError("min_sites must be at least 1.")
    error_margin = max(
        2, math.ceil(_STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits) * min_sites)
    )
    estimate = hll_sketch_estimate(
        hll_sketch_agg(col("site").cast("string"), sketch_bits)
    )
    approx_counts = lines.groupBy("line_hash").agg(
        estimate.alias("sites"), F.min("key").alias("first_key")
    )
    candidates = materialized(
        approx_counts.filter(col("sites") >= min_sites - error_margin)
    )
    is_certain = col("sites") >= min_sites + error_margin

    borderline = candidates.filter(~is_certain).drop("sites")
    occurrences = measured_join(
        lines,
        borderline,
        ["line_hash"],
        spread_by=["key", "line_no", input_partition()],
    )
    exact_counts = occurrences.groupBy("line_hash", "first_key").agg(
        count_distinct("site").alias("sites")
    )
    return candidates.filter(is_certain).unionByName(
        exact_counts.filter(col("sites") >= min_sites)
    )


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        indices = array_except(sequence(lit(0), size(lines) - 1), line_numbers)
        return array_join(transform(indices, lambda index: get(lines, index)), "\n")

    return evaluate_once(_split_lines(text), join_remaining_lines)
