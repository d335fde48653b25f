"""Host and domain extraction from URLs, with lenient and strict parsing modes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    try_parse_url,
    try_url_decode,
    when,
)

LENIENT, STRICT = "lenient", "strict"

# Require two hex digits after every percent sign. The JVM's decoder alone would accept "%+1".
_VALID_PERCENT_ENCODING = r"^(?>[^%]*)(?:%\p{XDigit}\p{XDigit}[^%]*)*+\z"

_SCHEME_AND_USER = r"^\s*(?i:(?:url:)?(?:https?|ftp|file))://(?:(?>[^/?#@]*)@)?"
_WWW = r"(?:www\.)?+"
_CAPTURED_HOST = r"((?<!\.)\[[^\]/?#@]*\]|(?>[^/?#:@]*))"
_PORT_AND_END = r"(?::[0-9]*)?(?:[/?#]|\z)"


def strip_www(host: Column) -> Column:
    """Remove one leading lowercase ``www.`` from a host."""
    return regexp_replace(host, r"^www\.", "")


def decoded_host(url: Column) -> Column:
    """Extract the host from a URL that may be fully percent-encoded, preserving case.

    The URL is decoded once. Returns an empty string for null, an invalid escape, an unknown scheme
    or a malformed authority.
    """
    return _extract_from_decoded_url(
        url, _SCHEME_AND_USER + _CAPTURED_HOST + _PORT_AND_END
    )


def decoded_domain(url: Column) -> Column:
    """Leniently extract the host without ``www.``; used for log lines and dictionary lookups."""
    return _extract_from_decoded_url(
        url, _SCHEME_AND_USER + _WWW + _CAPTURED_HOST + _PORT_AND_END
    )


def strict_domain(url: Column) -> Column:
    """Extract the lowercase domain used for features; null unless the text is a valid URI."""
    return strip_www(lower(try_parse_url(url, lit("HOST"))))


def domain_or_null(url: Column, parse_mode: str) -> Column:
    """Extract the domain in ``lenient`` or ``strict`` mode; null if none is found."""
    if parse_mode == STRICT:
        return strict_domain(url)
    if parse_mode == LENIENT:
        return nullif(decoded_domain(url), lit(""))
    raise ValueError(
        f"unknown reading {parse_mode!r} of URLs; use {LENIENT} or {STRICT}"
    )


def _extract_from_decoded_url(url: Column, pattern: str) -> Column:
    decoded = when(
        ~url.contains("%") | url.rlike(_VALID_PERCENT_ENCODING), try_url_decode(url)
    )
    return coalesce(regexp_extract(decoded, pattern, 1), lit(""))
