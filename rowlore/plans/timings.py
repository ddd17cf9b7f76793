"""Reports on the timing files written by load and search benchmarks.

Each job reads the ``timing_lines`` table or, if ``files`` is given, a folder of raw CSV files,
such as the ``timings`` folder that ``backfill_all_collections`` writes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from rowlore.operators import timings
from rowlore.operators.ranking import split_by_position
from rowlore.plans.registry import job
from rowlore.session import run_concurrently
from rowlore.sources.files import Folder
from rowlore.sources.inputs import InputsLike, read_table
from rowlore.sources.reports import write_report
from rowlore.sources.timing_files import TimingLogs, read_lines

COMPARED_STORES = ("alder", "birch", "cedar")


def _read_timing_lines(
    spark: SparkSession, data: InputsLike, files: str | None
) -> DataFrame:
    return (
        read_lines(spark, files) if files else read_table(spark, data, "timing_lines")
    )


def _quarantine(folder: Folder, lines: DataFrame) -> None:
    write_report(folder / "malformed_lines", timings.find_malformed_lines(lines))


def _build_mean_report(
    folder: Folder, lines: DataFrame, kind: str, quantity_column: str
) -> DataFrame:
    means = timings.compute_means(
        timings.parse_measurements(lines).filter(col("kind") == kind)
    )
    means = (
        means.drop("kind")
        .withColumnRenamed("quantity", quantity_column)
        .orderBy("store", "dim", quantity_column)
    )
    report, _ = run_concurrently(
        folder.spark,
        lambda: write_report(folder / f"{kind}_means", means, file_format="csv"),
        lambda: _quarantine(folder, lines),
    )
    return report


@job
def csv_scan(
    spark: SparkSession,
    data: InputsLike,
    out: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Read all timing files into one typed table, parsing the store and dimension from each file name.

    Headers and blank lines are skipped. Malformed lines are quarantined with their file and line number.
    """
    lines = _read_timing_lines(spark, data, files)
    _quarantine(Folder.for_job(spark, out), lines)
    return timings.parse_measurements(lines)


@job
def csv_append(
    spark: SparkSession,
    data: InputsLike,
    out: str | None = None,
    files: str | None = None,
    batches: int = 2,
) -> DataFrame:
    """Append the measurements to one normalized CSV log per kind, store and dimension, and count each line's occurrences."""
    logs = TimingLogs(Folder.for_job(spark, out) / "timings")
    for batch in split_by_position(
        _read_timing_lines(spark, data, files), "line_no", batches
    ):
        logs.append(timings.parse_measurements(batch))
    return (
        logs.lines()
        .groupBy(*timings.LOG_KEY, "line_text")
        .agg(count("*").alias("copies"))
    )


@job
def ingest_time_mean(
    spark: SparkSession,
    data: InputsLike,
    out: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Write a sorted CSV report of the mean load time per store, dimension and record count."""
    return _build_mean_report(
        Folder.for_job(spark, out),
        _read_timing_lines(spark, data, files),
        "ingest",
        "records",
    )


@job
def query_time_mean(
    spark: SparkSession,
    data: InputsLike,
    out: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Write a sorted CSV report of the mean search time per store, dimension and neighbour count."""
    return _build_mean_report(
        Folder.for_job(spark, out),
        _read_timing_lines(spark, data, files),
        "query",
        "neighbors",
    )


@job
def timing_compare(
    spark: SparkSession,
    data: InputsLike,
    out: str | None = None,
    files: str | None = None,
    stores: Sequence[str] = COMPARED_STORES,
) -> DataFrame:
    """Pivot the mean times by store and write the comparison partitioned by kind and dimension."""
    comparison = timings.compare_stores(
        timings.parse_measurements(_read_timing_lines(spark, data, files)), stores
    )
    sorted_comparison = comparison.sortWithinPartitions("kind", "dim", "quantity")
    return write_report(
        Folder.for_job(spark, out) / "comparison",
        sorted_comparison,
        ["kind", "dim"],
        "csv",
    )
