"""Test URL filter verdicts against exact set membership. All URLs are synthetic."""

import pytest
from pyspark.sql.functions import col, expr

from rowlore import settings
from rowlore.llm.url_filter import (
    ALLOW,
    BLOCK,
    Blocklist,
    Rule,
    canonical_url,
    classify_urls,
)
from rowlore.sources.literals import create_literal_df
from tests.llm.corpora import assert_clashing_columns_preserved, with_clashing_columns
from tests.support import get_executed_plan, collect_sorted_tuples

URL_NORMALIZATION_CASES = {
    "HTTPS://reader@WWW.Example.ORG.:443/a/B//?y=2&utm_source=feed&&x=1#top": "example.org/a/B?x=1&y=2",
    " http://example.org:80?gclid=1\n": "example.org",
    "example.org:8080/a?next=http://example.com/": "example.org:8080/a?next=http://example.com/",
    "http://É.example.org/?utm=1": "É.example.org?utm=1",
    "http://#": None,
    "": None,
    None: None,
}

RULES = [
    Rule(ALLOW, "org"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "com", "/de/"),
    Rule(ALLOW, "com", "/de/"),
]
LISTED_URLS = [
    "example.net/listed",
    "example.net/listed",
    "http://example.org/listed",
    None,
    "",
]
EXPECTED_VERDICTS = {
    "http://Blog.Example.org/es/1?a#b": (
        "blog.example.org",
        "/es/1",
        "example.org/es/",
        BLOCK,
    ),
    "http://notexample.org/es/1": ("notexample.org", "/es/1", "org/", ALLOW),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
    "http://example.org?to=/es/": ("example.org", "", None, ALLOW),
    "http://example.org/listed": ("example.org", "/listed", "org/", ALLOW),
    "x://com/de/://org/": ("com", "/de/://org/", "com/de/", BLOCK),
    "https://www.example.net/listed/#top": ("www.example.net", "/listed/", None, BLOCK),
    f"https://example.net{'/' * 200_000}x": (
        "example.net",
        f"{'/' * 200_000}x",
        None,
        ALLOW,
    ),
    "example.org/es/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


def make_pages_df(spark, urls):
    return create_literal_df(spark, enumerate(urls), "page_id bigint, url string")


def make_numbered_pages_df(spark, count: int):
    return spark.range(count).selectExpr(
        "id AS page_id", "concat('http://example.net/', id) AS url"
    )


def test_canonical_url_normalizes_variants(spark):
    normalized_df = make_pages_df(spark, URL_NORMALIZATION_CASES).select(
        "page_id", canonical_url(col("url"))
    )
    assert collect_sorted_tuples(normalized_df) == list(
        enumerate(URL_NORMALIZATION_CASES.values())
    )


def test_applies_longest_matching_rule_and_falls_back_to_blocklist(spark):
    classified_df = classify_urls(
        with_clashing_columns(make_pages_df(spark, EXPECTED_VERDICTS)),
        Blocklist.of(make_pages_df(spark, LISTED_URLS)),
        RULES,
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            classified_df, "page_id", "host", "path", "rule", "verdict"
        )
    ] == list(EXPECTED_VERDICTS.values())
    assert_clashing_columns_preserved(classified_df)
    assert "Python" not in get_executed_plan(classified_df)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    pages_df = make_numbered_pages_df(spark, 60_000).withColumn(
        "canonical", canonical_url(col("url"))
    )
    candidates_df = (
        Blocklist.of(pages_df.filter("page_id < 10000"))
        .probe(pages_df)
        .filter("possible")
    )
    assert (
        candidates_df.filter("page_id < 10000").count() == 10_000
        and candidates_df.count() < 10_000 + 150
    )


def test_verdicts_stay_exact_with_saturated_bloom_filter_and_hot_key(
    spark, as_if_huge, configure
):
    configure({settings.HOT_KEY_ROWS.key: 200})
    pages_df = make_numbered_pages_df(spark, 3000)
    blocklist = Blocklist.of(pages_df.filter("page_id % 2 = 0"))
    skewed_df = pages_df.withColumn(
        "url", expr("IF(page_id % 3 = 0, 'http://example.net/0', url)")
    )
    classified_df = classify_urls(skewed_df, blocklist)
    expected = [
        (page_id, BLOCK if page_id % 2 == 0 or page_id % 3 == 0 else ALLOW)
        for page_id in range(3000)
    ]
    assert (
        blocklist.block_count == 1
        and collect_sorted_tuples(classified_df, "page_id", "verdict") == expected
    )
    assert "ShuffledHashJoin" in get_executed_plan(classified_df)


def test_handles_empty_inputs_and_preserves_duplicate_pages(spark):
    duplicates_df = make_pages_df(spark, LISTED_URLS[:1]).union(
        make_pages_df(spark, LISTED_URLS[:1])
    )
    assert collect_sorted_tuples(
        classify_urls(duplicates_df, Blocklist.of(make_pages_df(spark, []))), "verdict"
    ) == [(ALLOW,), (ALLOW,)]
    assert classify_urls(
        make_pages_df(spark, []), Blocklist.of(duplicates_df), RULES
    ).isEmpty()


def test_rule_rejects_unknown_verdict():
    with pytest.raises(ValueError):
        Rule("maybe", "org")
