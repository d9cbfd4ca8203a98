"""Column expressions for URLs, user agents and IP addresses."""

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    translate,
    try_url_decode,
)

UNKNOWN = "unknown"

# User agent substrings that identify automated clients.
BOT_KEYWORDS = ("bot", "crawler", "spider")


def is_present(name: str) -> Column:
    """Return whether a string column is neither null nor empty. Values aren't trimmed, and the result is never null."""
    return col(name).isNotNull() & (col(name) != "")


def is_known_address(name: str = "ip_address") -> Column:
    """Return whether an IP address is present and is not the :data:`UNKNOWN` placeholder."""
    return is_present(name) & (col(name) != UNKNOWN)


def absolute_url(site_url: str, path: Column | str) -> Column:
    return concat(lit(site_url), path)


def canonical_url(url: Column | str) -> Column:
    """Normalize a URL.

    Lowercase the host and strip surrounding whitespace, the query, fragment, HTTP(S) scheme and trailing slashes.
    """
    page_url = regexp_extract(btrim(url, lit(" \t\r\n")), r"\A[^?#]*", 0)
    origin_pattern = r"\A(?i)https?://([^/]*)"
    host = translate(
        regexp_extract(page_url, origin_pattern, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    return regexp_replace(
        concat(host, regexp_replace(page_url, origin_pattern, "")), r"(?<!/)/++\z", ""
    )


def extract_query_parameter(url: Column | str, name: str) -> Column:
    """Extract the first value of a query parameter, URL-decoded where possible, or null if it is missing or empty.

    Unlike ``parse_url``, this also handles the many URLs that browsers send but that aren't strictly valid.
    """
    value = regexp_extract(
        url, rf"\A[^?#]*+\?(?:[^#]*?&)??{re.escape(name)}=([^&#]*)", 1
    )
    return nullif(coalesce(try_url_decode(value), value), lit(""))


def browser(user_agent: Column | str) -> Column:
    """Extract ``Browser`` from a user agent of the form ``Browser/version (Device; System)``."""
    return _extract_or_unknown(user_agent, r"\A([^/]*+)/")


def device(user_agent: Column | str) -> Column:
    """Extract ``Device`` from a user agent of the form ``Browser/version (Device; System)``."""
    return _extract_or_unknown(user_agent, r"\A[^(]*+\(([^;)]*+)[;)]")


def names_a_bot(name: str = "user_agent") -> Column:
    """Return whether a user agent contains any of :data:`BOT_KEYWORDS`, ignoring ASCII case; false for null."""
    return coalesce(col(name).rlike("(?i)" + "|".join(BOT_KEYWORDS)), lit(False))


def _extract_or_unknown(text: Column | str, pattern: str) -> Column:
    return coalesce(nullif(regexp_extract(text, pattern, 1), lit("")), lit(UNKNOWN))
