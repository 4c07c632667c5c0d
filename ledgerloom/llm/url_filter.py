"""Classify URLs against a few rules and a blocklist of any size, using only Spark built-ins.

A blocked Bloom filter built from the blocklist is broadcast to rule out nearly all unlisted URLs
without a shuffle. Only possible matches are shuffled for an exact hash join with the blocklist.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    struct,
    when,
)

from ledgerloom.llm.bloom import BITS_PER_KEY, MAX_BLOCKS, flag_possible_matches
from ledgerloom.llm.corpus import store_with_metrics
from ledgerloom.llm.urls import canonical_url, url_host, url_path
from ledgerloom.operators.joins import lookup_join

ALLOW, BLOCK = "allow", "block"


class UrlRule(NamedTuple):
    """An allow or block rule for paths starting with ``path`` on a host and its subdomains."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def flag_listed_urls(
    rows: DataFrame,
    listed_urls: DataFrame,
    bits_per_url: int = BITS_PER_KEY,
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Return each ``row`` struct with its ``canonical`` URL and ``suspected`` and ``listed`` flags.

    Both inputs need a ``url`` column. The Bloom filter is capped at ``max_blocks`` 64-byte blocks
    to bound the broadcast size. An oversized blocklist only sends more candidates to the exact join.
    """
    canonical = canonical_url(col("url")).alias("canonical")
    blocklist, metrics = store_with_metrics(listed_urls.select(canonical).distinct())
    blocklist = blocklist.dropna()
    # Wrap the canonical URL in explode() so it is evaluated once, not inlined into every filter.
    urls = rows.select(
        struct("*").alias("row"), explode(array(canonical)).alias("canonical")
    )
    flagged = flag_possible_matches(
        urls, blocklist, ["canonical"], metrics["rows"], bits_per_url, max_blocks
    )
    lookup = blocklist.withColumn("listed", lit(True)).hint("shuffle_hash")
    candidates = lookup_join(flagged.filter("suspected"), lookup, ["canonical"], "left")
    non_candidates = flagged.filter("NOT suspected")
    return candidates.unionByName(non_candidates, allowMissingColumns=True).fillna(
        {"listed": False}
    )


def classify_urls(
    pages: DataFrame,
    listed_urls: DataFrame,
    rules: Sequence[UrlRule] = (),
    **bloom_options: int,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and blocklist status per row.

    The longest matching rule takes precedence, with ties broken by rule order. If no rule matches,
    ``rule`` is null and the page is blocked if its canonical URL matches that of a listed ``url``.

    A URL that is null or lacks ``://`` has an empty host and path, is never listed, and is allowed.
    Such URLs and duplicates in the blocklist have no effect. Duplicate pages each get a result.
    Other columns are ignored.
    """
    if unknown := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {sorted(unknown)}")
    dotted_host = concat(lit("."), "host")
    rule_matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    no_rule = lit(None).cast("struct<name: string, verdict: string>")
    blocklist_verdict = when(col("listed"), BLOCK).otherwise(ALLOW)
    return (
        flag_listed_urls(pages.select("page_id", "url"), listed_urls, **bloom_options)
        .withColumns(
            {"host": url_host(col("row.url")), "path": url_path(col("row.url"))}
        )
        .withColumn("rule", coalesce(*rule_matches, no_rule))
        .select(
            "row.page_id",
            "host",
            "path",
            col("rule.name").alias("rule"),
            coalesce("rule.verdict", blocklist_verdict).alias("verdict"),
            "canonical",
            "listed",
        )
    )
