"""Parse and canonicalize URLs with built-in Spark expressions."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    left,
    lit,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    substr,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_HOST_STRIP_PATTERN = r"(?s)^(.*@)?((www|m)\.(?=.*\..))?|\.?(:80|:443|:)?\z"

# Tracking query parameters, which do not affect which page is served.
_TRACKING_PARAM_PATTERN = (
    r"(?i)^(utm_\w+|fbclid|gclid|mc_cid|mc_eid|msclkid|ref|sessionid)(=|\z)"
)

# Percent-encoded unreserved characters (letters, digits, '-', '.', '_', '~') are safe to decode.
_UNRESERVED_ESCAPE_PATTERN = "(?i)^%(2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII.

    Return an empty string if the URL is null or has no ``://``.
    """
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """Extract the path, up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, credentials, default port, leading ``www.`` or ``m.``, fragment, tracking
    parameters, index file and empty path segments. Also resolves dot segments, sorts the remaining
    query parameters and normalizes percent-encoding.
    """
    host = regexp_replace(url_host(url), _HOST_STRIP_PATTERN, "")
    path = regexp_replace(
        _normalize_percent_encoding(url_path(url)), r"/index\.(html?|php)\z", ""
    )
    resolved_path = aggregate(
        F.filter(split(path, "/"), lambda segment: ~segment.isin("", ".")),
        lit(""),
        lambda acc, segment: when(
            segment == "..", regexp_replace(acc, r"/[^/]*\z", "")
        ).otherwise(concat(acc, lit("/"), segment)),
    )
    params = F.filter(
        split(_normalize_percent_encoding(_extract_url_part(url, 3)), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    canonical = concat(
        host, resolved_path, lit("?"), array_join(sort_array(params), "&")
    )
    return when(host != "", regexp_replace(canonical, r"^([^?]*)\?\z", "$1"))


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(
        coalesce(url.cast("string"), lit("")), _URL_PARTS_PATTERN, group
    )


def _normalize_percent_encoding(text: Column) -> Column:
    def normalize_escape(part: Column) -> Column:
        escape = left(part, lit(3))
        rest = substr(part, lit(4))
        unescaped = unhex(substring(part, 2, 2)).cast("string")
        return (
            when(part.rlike(_UNRESERVED_ESCAPE_PATTERN), concat(unescaped, rest))
            .when(part.rlike(r"^%\p{XDigit}{2}"), concat(upper(escape), rest))
            .otherwise(part)
        )

    return array_join(transform(split(text, "(?=%)"), normalize_escape), "")
