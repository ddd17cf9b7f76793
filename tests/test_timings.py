"""Tests for timing files and the reports generated from them. All timings are synthetic."""

from decimal import Decimal
from pathlib import Path

from rowlore.operators import timings as operators
from rowlore.plans import search, timings
from rowlore.sources.literals import create_literal_df
from rowlore.sources.reports import read_report
from rowlore.sources.timing_files import TimingLogs
from tests.support import assert_same_rows, collect_sorted_tuples


def write_file(path: Path, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def read_lines_by_glob(directory: str, pattern: str = "**/*.csv") -> list[str]:
    return [
        line
        for file in sorted(Path(directory).glob(pattern))
        for line in file.read_text().splitlines()
    ]


def test_csv_scan_adds_line_numbers_and_quarantines_malformed_lines(
    spark, tmp_path, out, folder
):
    input_dir = tmp_path / "runs"
    dirty_csv = (
        'records,time_in_sec\r\n\r\n15, "4.5"\r\n15;4\r\nrecords,time_in_sec\r\n7,1'
    )
    write_file(input_dir / "1" / "alder-384.csv", dirty_csv)
    write_file(input_dir / "2" / "birch-query-time-768.csv", "10,0.02\n")
    write_file(input_dir / "2" / "birch-768.csv.bak", "10,9\n")
    timings_df = timings.csv_scan(spark, "", out, str(input_dir))
    assert collect_sorted_tuples(timings_df.drop("file_path")) == [
        (1, "query", "birch", 768, 10, Decimal("0.02")),
        (3, "ingest", "alder", 384, 15, Decimal("4.50")),
        (6, "ingest", "alder", 384, 7, Decimal("1.00")),
    ]
    malformed_df = read_report(folder / "malformed_lines")
    ((file_path, line_no, line_text),) = collect_sorted_tuples(
        malformed_df, "file_path", "line_no", "line_text"
    )
    assert file_path.endswith("1/alder-384.csv") and (line_no, line_text) == (
        4,
        "15;4\r",
    )


def test_csv_scan_preserves_line_numbers_across_file_splits(spark, tmp_path, configure):
    configure(
        {"spark.sql.files.maxPartitionBytes": 500, "spark.sql.files.openCostInBytes": 0}
    )
    write_file(
        tmp_path / "alder-384.csv",
        "".join(f"{line_no},1.00\n" for line_no in range(1, 501)),
    )
    timings_df = timings.csv_scan(spark, "", files=str(tmp_path))
    assert collect_sorted_tuples(timings_df, "line_no", "quantity") == [
        (line_no, line_no) for line_no in range(1, 501)
    ]


def test_compute_means_rounds_half_even_without_double_rounding(spark):
    # The third mean exceeds the 0.245 midpoint by too little to show at six decimal places.
    groups = [
        (1, "0.24", "0.25", 1, 1),
        (2, "0.25", "0.26", 1, 1),
        (3, "0.24", "0.25", 100_000, 100_001),
    ]
    timings_df = create_literal_df(
        spark, groups, "quantity int, low string, high string, lows int, highs int"
    ).selectExpr(
        "'ingest' AS kind",
        "'alder' AS store",
        "384 AS dim",
        "quantity",
        "explode(CAST(array_repeat(low, lows) || array_repeat(high, highs) AS array<decimal(12,2)>)) AS time_in_sec",
    )
    means = collect_sorted_tuples(
        operators.compute_means(timings_df), "quantity", "mean_sec"
    )
    assert [str(mean) for _, mean in means] == ["0.24", "0.26", "0.25"]


def test_report_csv_has_header_and_is_sorted_by_key(spark, sample_shop, out):
    report_rows = collect_sorted_tuples(
        timings.query_time_mean(spark, sample_shop, out)
    )
    header = "store,dim,neighbors,measurements,mean_sec"
    assert read_lines_by_glob(f"{out}/query_means") == [
        header,
        *(",".join(map(str, row)) for row in report_rows),
    ]


def test_timing_compare_partitions_output_by_kind_and_dimension(
    spark, sample_shop, out
):
    timings.timing_compare(spark, sample_shop, out)
    assert len(list(Path(out).glob("comparison/kind=*/dim=*"))) == 4


def test_csv_append_preserves_existing_lines_and_writes_valid_report_input(
    spark, odd_shop, out
):
    expected = (
        timings.csv_append(spark, odd_shop, out)
        .selectExpr("* EXCEPT (copies)", "2 * copies")
        .toArrow()
    )
    assert_same_rows(timings.csv_append(spark, odd_shop, out), expected)
    assert_same_rows(
        timings.timing_compare(spark, "", files=f"{out}/timings"),
        timings.timing_compare(spark, odd_shop),
    )


def test_seconds_are_logged_in_fixed_point_with_two_decimals(folder):
    logs = TimingLogs(folder)
    logs.record("query", "spark", 384, [(10, 0.5), (45_000, 12_345_678.909)])
    assert collect_sorted_tuples(logs.lines(), "line_text") == [
        ("10,0.50",),
        ("45000,12345678.91",),
    ]


def test_each_knn_sweep_appends_one_line_per_neighbor_count(spark, odd_shop, out):
    for _ in range(2):
        search.knn_sweep(spark, odd_shop, out, "Which stock?", [3, 1])
    line_prefixes = [
        line[:4] for line in read_lines_by_glob(f"{out}/sweep_log") if line[0].isdigit()
    ]
    assert sorted(line_prefixes) == ["1,1,"] * 2 + ["3,3,"] * 2
