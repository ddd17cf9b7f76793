"""Read and write timing logs as plain CSV files."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    regexp_replace,
)

from rowlore.operators.skew import salted_join
from rowlore.operators.timings import LOG_KEY
from rowlore.sources.files import Folder, materialized
from rowlore.sources.literals import create_literal_df

_LOG_KEY_SCHEMA = "kind string, store string, dim int"
_HEADER = "quantity,time_in_sec"


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all CSV files under ``folder``, including ``TimingLogs`` output, as ``file_path, line_no, line_text``.

    Large files are still read in splits. A line number is the line's position within its split plus
    the number of lines in the file's preceding splits.
    """
    text_df = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.csv").text(
        folder, lineSep="\n"
    )
    path = col("_metadata.file_path")
    # Append to each part file's path the trial file name for its kind, store and dimension.
    for kind, infix in (("ingest", ""), ("query", "-query-time")):
        path = regexp_replace(
            path, rf"/kind={kind}/store=(\w+)/dim=(\d+)/[^/]+$", f"$0/$1{infix}-$2.csv"
        )
    lines_df = materialized(
        text_df.select(
            path.alias("file_path"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("counter"),
            col("value").alias("line_text"),
        )
    )
    splits_df = lines_df.groupBy("file_path", "split").agg(
        F.min("counter").alias("first"), count("*").alias("size")
    )
    prior_line_count = F.sum("size").over(
        Window.partitionBy("file_path").orderBy("split")
    ) - col("size")
    offsets_df = splits_df.select(
        "file_path", "split", (prior_line_count + 1 - col("first")).alias("shift")
    )
    joined_df = salted_join(
        lines_df, offsets_df, ["file_path", "split"], spread_by=["counter"]
    )
    return joined_df.selectExpr("file_path", "counter + shift AS line_no", "line_text")


class TimingLogs:
    """Append-only CSV timing logs, partitioned by kind, store and dimension."""

    def __init__(self, folder: Folder):
        self._folder = folder

    def append(self, measurements: DataFrame) -> None:
        """Append each measurement's ``quantity`` and ``time_in_sec``, rounding the time to two decimal places."""
        lines_df = measurements.select(
            *LOG_KEY, "quantity", col("time_in_sec").cast("decimal(12,2)")
        )
        lines_df.write.mode("append").partitionBy(*LOG_KEY).csv(
            self._folder.path, header=True
        )

    def record(
        self, kind: str, store: str, dim: int, measurements: Iterable[tuple[int, float]]
    ) -> None:
        """Append a small number of in-memory ``(quantity, seconds)`` measurements taken by a job."""
        rows = [(kind, store, dim, *measurement) for measurement in measurements]
        schema = f"{_LOG_KEY_SCHEMA}, quantity bigint, time_in_sec double"
        self.append(create_literal_df(self._folder.spark, rows, schema))

    def lines(self) -> DataFrame:
        """Read all log lines as text, excluding the CSV headers."""
        schema = f"line_text string, {_LOG_KEY_SCHEMA}"
        if self._folder.names("kind=*"):
            text_df = self._folder.spark.read.schema(schema).text(self._folder.path)
        else:
            text_df = create_literal_df(self._folder.spark, [], schema)
        return text_df.filter(col("line_text") != _HEADER).select(*LOG_KEY, "line_text")
