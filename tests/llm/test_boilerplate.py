"""Tests for boilerplate removal, checked against exact distinct site counts."""

import pytest
from pyspark.sql.functions import hll_sketch_agg, hll_sketch_estimate

from rowlore.llm import boilerplate, jobs, jobs_sql
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    documents,
    with_clashing_columns,
)
from tests.support import assert_matches_sql, get_executed_plan, collect_sorted_tuples

PAGES = [
    (1, "Accept cookies\nFirst story\n\nHouse line\n", None, "a"),
    (2, "  Accept cookies\r\nHouse line\n\nAccept cookies", None, "a"),
    (2, "  Accept cookies\r\nHouse line\n\nAccept cookies", None, "a"),
    (2, "Another text\nunder one id\nAccept cookies", None, "b"),
    (3, "Accept cookies", None, "c"),
    (4, "accept cookies\n\nHouse line", None, "b"),
    (5, None, None, "c"),
    (6, "", None, "c"),
    (None, "House line\n\nAccept cookies", None, None),
]


def test_removes_only_lines_meeting_distinct_site_threshold(spark, either_size):
    cleaned_df = boilerplate.remove_boilerplate(
        with_clashing_columns(documents(spark, PAGES)), 3
    )
    assert collect_sorted_tuples(
        cleaned_df, "doc_id", "text", "n_lines", "n_removed"
    ) == [
        (1, "First story\n\nHouse line\n", 5, 1),
        (2, "Another text\nunder one id", 3, 1),
        *(2 * [(2, "House line\n", 4, 2)]),
        (3, "", 1, 1),
        (4, "accept cookies\n\nHouse line", 3, 0),
        (5, None, 0, 0),
        (6, "", 0, 0),
        (None, "House line\n", 3, 1),
    ]
    assert_clashing_columns_preserved(cleaned_df)


def test_keep_first_preserves_repeated_lines_in_first_document(spark):
    duplicates_df = documents(
        spark, [(doc_id, "Title\nBody", None, f"site {doc_id}") for doc_id in (7, 4, 9)]
    )
    cleaned_df = boilerplate.remove_boilerplate(duplicates_df, 3, keep_first=True)
    assert collect_sorted_tuples(cleaned_df, "doc_id", "text") == [
        (4, "Title\nBody"),
        (7, ""),
        (9, ""),
    ]


@pytest.mark.parametrize("sketch_bits", [4, 8])
def test_threshold_is_exact_despite_hll_estimation_error(spark, sketch_bits):
    lines_df = spark.range(1, 700, 3).selectExpr(
        "id AS line_hash", "explode(sequence(1, id)) AS line_no"
    )
    lines_df = lines_df.selectExpr(
        "*", "line_no AS key", "concat(line_hash, ' ', line_no) AS site"
    )
    estimates_df = lines_df.groupBy("line_hash").agg(
        hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias("n")
    )
    assert not estimates_df.filter("(n >= 301) <> (line_hash >= 301)").isEmpty()
    boilerplate_df = boilerplate.find_boilerplate_lines(lines_df, 301, sketch_bits)
    assert collect_sorted_tuples(boilerplate_df, "line_hash") == [
        (site_count,) for site_count in range(301, 700, 3)
    ]


def test_removes_boilerplate_throughout_long_document(spark):
    unique_lines = [f"line {i}" for i in range(100_000)]
    rows = [(1, "\nfooter\n".join(unique_lines), None, "a"), (2, "footer", None, "b")]
    cleaned_df = boilerplate.remove_boilerplate(documents(spark, rows), 2)
    assert collect_sorted_tuples(cleaned_df, "doc_id", "text") == [
        (1, "\n".join(unique_lines)),
        (2, ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert boilerplate.remove_boilerplate(documents(spark, [])).isEmpty()


def test_job_matches_sql_without_shuffling_text(spark, sample_corpus):
    cleaned_df = jobs.texts_without_boilerplate(spark, sample_corpus)
    assert_matches_sql(cleaned_df, jobs_sql.TEXTS_WITHOUT_BOILERPLATE, sample_corpus)
    assert not cleaned_df.filter(
        "n_removed > 0"
    ).isEmpty() and "hashpartitioning" not in get_executed_plan(cleaned_df)
