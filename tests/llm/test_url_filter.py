"""Test URL parsing, canonicalization and rules, and check the filter against exact set membership."""

import re

import pytest
from pyspark.sql.functions import col

from ledgerloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    flag_listed_urls,
)
from ledgerloom.llm.urls import canonical_url, url_host, url_path
from tests.llm.support import with_conflicting_columns
from tests.support import create_df, get_physical_plan, rows_of


def make_pages(spark, urls):
    return create_df(spark, enumerate(urls), "page_id long, url string")


def test_extracts_host_path_and_canonical_url(spark):
    cases = {
        "HTTPS://WWW.Site.test:443/A/b/?utm_source=x&z=1&a=2#top": (
            "www.site.test:443",
            "/A/b/",
            "site.test/A/b?a=2&z=1",
        ),
        "http://me@m.site.test.//a/./x/../index.html?ref=y": (
            "me@m.site.test.",
            "//a/./x/../index.html",
            "site.test/a",
        ),
        "http://site.test:8080/%7Euser%2fx%": (
            "site.test:8080",
            "/%7Euser%2fx%",
            "site.test:8080/~user%2Fx%",
        ),
        "http://É.test?next=http://other.test/": (
            "É.test",
            "",
            "É.test?next=http://other.test/",
        ),
        "http://m.test#/path": ("m.test", "", "m.test"),
        "file:///etc\n/x": ("", "/etc\n/x", None),
        "site.test/no-scheme": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    url_columns = (
        extract(col("url")) for extract in (url_host, url_path, canonical_url)
    )
    assert [
        row[1:] for row in rows_of(make_pages(spark, cases), "page_id", *url_columns)
    ] == list(cases.values())


@pytest.mark.parametrize(
    ("max_blocks", "false_hits"), [(1 << 19, range(30)), (8, range(1000, 9001))]
)
def test_exact_join_removes_all_false_positives(spark, max_blocks, false_hits):
    urls = [f"https://site.test/{i}" for i in range(10_000)]
    blocklist = make_pages(
        spark, [f"http://www.site.test/{i}/" for i in range(0, 10_000, 10)]
    )
    flagged = flag_listed_urls(
        make_pages(spark, urls), blocklist, max_blocks=max_blocks
    )
    assert rows_of(flagged, "row.page_id", "listed") == [
        (i, i % 10 == 0) for i in range(10_000)
    ]
    assert flagged.where("suspected AND NOT listed").count() in false_hits
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(flagged))


def test_longest_matching_rule_applies_and_overrides_blocklist(spark):
    rules = [UrlRule(ALLOW, "org", "/"), UrlRule(BLOCK, "example.org", "/en/1")]
    cases = {
        "http://a.Example.org/en/17": ("example.org/en/1", BLOCK),
        "http://example.org/en/2": ("org/", ALLOW),
        "http://notexample.org/en/1": ("org/", ALLOW),
        "http://example.org/EN/1": ("org/", ALLOW),
        "http://example.org": (None, BLOCK),
        "http://example.borg/": (None, ALLOW),
    }
    blocklist = make_pages(spark, ["https://example.org/en/2", "https://example.org/"])
    classified = classify_urls(make_pages(spark, cases), blocklist, rules)
    assert [
        row[1:] for row in rows_of(classified, "page_id", "rule", "verdict")
    ] == list(cases.values())


def test_handles_edge_case_rows_and_empty_input(spark):
    long_url = "http://a.test/" + "x" * 200_000
    rows = [(None, long_url), *[(1, "http://b.test/")] * 2, (2, None), (3, "")]
    pages = with_conflicting_columns(create_df(spark, rows, "page_id long, url string"))
    expected = [(None, BLOCK), (1, BLOCK), (1, BLOCK), (2, ALLOW), (3, ALLOW)]
    assert rows_of(classify_urls(pages, pages), "page_id", "verdict") == expected
    assert (
        rows_of(classify_urls(pages, make_pages(spark, [])), "verdict")
        == [(ALLOW,)] * 5
    )
    assert classify_urls(make_pages(spark, []), pages).isEmpty()
