"""Tests for URL parsing, rules and the blocklist, using synthetic URLs and hand-computed expected results."""

import re

import pytest
from pyspark.sql.functions import concat, lit

from scorebook.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    filter_urls,
    bloom_filter_candidates,
)
from tests.llm.support import get_executed_plan, with_conflicting_columns
from tests.support import create_df, values


def make_urls_df(spark, *urls):
    return create_df(spark, [(url,) for url in urls], "url string")


def make_numbered_urls_df(spark, start, stop, column_name="url"):
    return spark.range(start, stop).select(
        concat(lit("http://a.test/"), "id").alias(column_name)
    )


def test_extracts_host_path_and_canonical_url(spark):
    long_path = "/" + "x/" * 100_000 + "y"
    expected = {
        None: ("", "", None),
        "a.test/x": ("", "", None),
        "HTTP://WWW.A.test:80/X//?b=2&utm_source=f&a=1#top": (
            "www.a.test:80",
            "/X//",
            "a.test/X?a=1&b=2",
        ),
        "https://me@a.test.?next=http://b.test/": (
            "me@a.test.",
            "",
            "a.test?next=http://b.test/",
        ),
        "x://Ü.test#/a": ("Ü.test", "", "Ü.test"),
        "file:///a\nb": ("", "/a\nb", None),
        f"http://a.test{long_path}": ("a.test", long_path, f"a.test{long_path}"),
    }
    result = filter_urls(make_urls_df(spark, *expected), make_urls_df(spark)).collect()
    assert {
        row.url: (row.host, row.path, row.canonical_url) for row in result
    } == expected
    assert {(row.listed, row.rule, row.verdict) for row in result} == {
        (False, None, ALLOW)
    }


def test_longest_matching_rule_takes_precedence_and_overrides_blocklist(spark):
    rules = [
        UrlRule(ALLOW, "test"),
        UrlRule(BLOCK, "a.test", "/en/"),
        UrlRule(ALLOW, "www.a.test", "/en/"),
    ]
    rules += [UrlRule(ALLOW, "tie.invalid"), UrlRule(BLOCK, "tie.invalid")]
    expected = {
        "http://m.a.test/en/1": ("a.test/en/", BLOCK),
        "http://x.www.a.test/en/1": ("www.a.test/en/", ALLOW),
        "http://nota.test/en/1": ("test/", ALLOW),
        "http://a.test/EN/1": ("test/", ALLOW),
        "http://a.test": (None, ALLOW),
        "http://tie.invalid/": ("tie.invalid/", BLOCK),
        "https://www.b.invalid/1/#top": (None, BLOCK),
    }
    blocklist = make_urls_df(
        spark, "http://b.invalid/1", "http://b.invalid/1", "http://nota.test/en/1", None
    )
    result = filter_urls(
        with_conflicting_columns(
            make_urls_df(spark, *expected, *expected), "listed", "verdict", "block"
        ),
        blocklist,
        rules,
    )
    assert values(result, "url", "rule", "verdict") == sorted(
        (url, *outcome) for url, outcome in [*expected.items()] * 2
    )
    assert set(values(result, "block")) == {"mine"} and not re.search(
        "Python|Arrow", get_executed_plan(result)
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    entries = make_numbered_urls_df(spark, 0, 5000, "canonical_url")
    assert bloom_filter_candidates(entries, entries, bits_per_url=16).count() == 5000
    assert (
        bloom_filter_candidates(
            make_numbered_urls_df(spark, 5000, 55_000, "canonical_url"),
            entries,
            bits_per_url=16,
        ).count()
        < 150
    )


def test_join_removes_false_positives_from_saturated_bloom_filter(
    spark, without_broadcasts
):
    result = filter_urls(
        make_numbered_urls_df(spark, 0, 6000),
        make_numbered_urls_df(spark, 1000, 3000),
        bits_per_url=1,
    )
    assert values(result.filter("verdict = 'block'"), "url") == values(
        make_numbered_urls_df(spark, 1000, 3000)
    )


def test_empty_input_returns_no_rows_and_invalid_rule_raises(spark):
    assert filter_urls(
        make_urls_df(spark), make_urls_df(spark, "http://a.test")
    ).isEmpty()
    with pytest.raises(ValueError):
        filter_urls(
            make_urls_df(spark), make_urls_df(spark), [UrlRule("maybe", "test")]
        )
