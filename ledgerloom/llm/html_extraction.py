"""Extract the main text of HTML pages using per-host consensus.

Scoring a page in isolation is unreliable: its article may be shorter than an adjacent teaser. Since
pages on a host share templates, each page votes for the path of its most article-like container.
Spark aggregates the votes by host, and a second pass extracts the text at the selected paths.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, explode, expr, sort_array

from ledgerloom.llm.batches import make_text_udf
from ledgerloom.llm.corpus import prepare_lookup_table, sanitize_utf8
from ledgerloom.llm.html_page import Page
from ledgerloom.llm.urls import url_host
from ledgerloom.operators.joins import lookup_join


def select_host_paths(pages: DataFrame, min_votes: int = 2) -> DataFrame:
    """Return each ``host`` and its ``paths`` with at least ``min_votes`` votes, best first.

    Paths are ranked by vote share among the pages that have text at that path. The article of a
    rare template therefore outranks a teaser at a common template's path, and a container that is
    on every page but rarely outscores the article ranks last. Ties are broken by vote count, then
    alphabetically. Pages with no host or no text don't vote.
    """
    page_vote = make_text_udf(_collect_path_votes, "best string, filled array<string>")(
        sanitize_utf8("html")
    )
    sort_key = expr("struct(-votes / pages AS share, -votes AS votes, path)")
    return (
        pages.select(url_host(col("url")).alias("host"), page_vote.alias("ballot"))
        .filter("host != ''")
        .select("host", "ballot.best", explode("ballot.filled").alias("path"))
        .groupBy("host", "path")
        .agg(expr("count_if(path = best) AS votes"), count("*").alias("pages"))
        .filter(col("votes") >= min_votes)
        .groupBy("host")
        .agg(sort_array(collect_list(sort_key))["path"].alias("paths"))
    )


def extract_main_text(
    pages: DataFrame, host_paths: DataFrame | None = None
) -> DataFrame:
    """Extract the main text of each page.

    Output columns are ``page_id``, ``url``, ``text``, ``n_chars``, ``path`` and ``by_consensus``.
    The text is the full article, excluding menus, headers, footers, sidebars, notices, ads, forms,
    scripts, styles and reader comments. Character references are decoded, and whitespace and block
    boundaries are collapsed to a single space.

    ``host_paths`` defaults to ``select_host_paths(pages)``. A page with no host, or no text at any
    of its host's paths, falls back to its own best container. Null or empty HTML and
    boilerplate-only pages produce empty text. Duplicate rows each vote and each produce an output
    row, and other columns are ignored.
    """
    host_paths = select_host_paths(pages) if host_paths is None else host_paths
    host = url_host(col("url")).alias("host")
    pages_with_host = pages.select("page_id", "url", sanitize_utf8("html"), host)
    extract_udf = make_text_udf(_extract_articles, "text string, path string")
    return (
        lookup_join(
            pages_with_host,
            prepare_lookup_table(host_paths.select("host", "paths")),
            ["host"],
            "left",
        )
        .select("page_id", "url", "paths", extract_udf("html", "paths").alias("found"))
        .selectExpr(
            "page_id",
            "url",
            "found.text",
            "bigint(length(found.text)) AS n_chars",
            "found.path",
            "coalesce(array_contains(paths, found.path), false) AS by_consensus",
        )
    )


def _collect_path_votes(pages: pa.Array) -> list[tuple[str | None, list[str]]]:
    parsed = (Page(html or "") for html in pages.to_pylist())
    return [(page.best_path(), list(page.filled_paths())) for page in parsed]


def _extract_articles(pages: pa.Array, paths: pa.Array) -> list[tuple[str, str | None]]:
    rows = zip(pages.to_pylist(), paths.to_pylist(), strict=True)
    return [Page(html or "").extract(host_paths or ()) for html, host_paths in rows]
