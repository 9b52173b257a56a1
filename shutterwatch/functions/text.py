"""Text normalization for names, phone numbers, postcodes and URLs.

Whitespace means Unicode whitespace throughout; Spark's ``trim`` only strips U+0020.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Removed in this order, from anywhere in a URL, when extracting its domain.
URL_PREFIXES = ("https://", "http://", "www.")

SEARCH_BASE_URL = "https://search.example/?q="


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def empty_to_null(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def first_non_empty(*texts: Column) -> Column:
    """Return the first non-null, non-empty string, or null if there is none."""
    return F.coalesce(*[F.when(text != "", text) for text in texts])


def has_content(text: Column) -> Column:
    """Check whether the text contains a non-whitespace character. Null input returns null."""
    return text.rlike(r"(?U)\S")


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def normalize(text: Column | str) -> Column:
    """Lowercase the text, then collapse and trim whitespace. Null becomes an empty string."""
    return F.trim(F.regexp_replace(F.lower(null_to_empty(text)), r"(?U)\s+", " "))


def postcode_prefix(postcode: Column | str, length: int = 3) -> Column:
    """Return the first ``length`` ASCII alphanumeric characters of a postcode, lowercased."""
    return F.substring(
        F.regexp_replace(F.lower(null_to_empty(postcode)), "[^0-9a-z]", ""), 1, length
    )


def phone_digits(phone: Column | str) -> Column:
    """Extract the Unicode decimal digits from a phone number."""
    return F.regexp_replace(null_to_empty(phone), r"\P{Nd}+", "")


def web_domain(website: Column | str) -> Column:
    """Extract the lowercased host from a URL with or without a scheme, keeping any port or fragment attached to it."""
    url = F.lower(null_to_empty(website))
    for prefix in URL_PREFIXES:
        url = F.replace(url, F.lit(prefix), F.lit(""))
    return F.substring_index(F.substring_index(url, "/", 1), "?", 1)


def request_url(website: Column) -> Column:
    """Return the request URL for a website, prepending ``https://`` if the scheme is missing."""
    return F.when(website.startswith("http"), website).otherwise(
        F.concat(F.lit("https://"), website)
    )


def build_search_url(
    name: Column | str, address: Column | str, base_url: str = SEARCH_BASE_URL
) -> Column:
    """Build a web search URL for looking up a place manually."""
    return F.concat(
        F.lit(base_url),
        F.url_encode(F.concat(null_to_empty(name), F.lit(" "), null_to_empty(address))),
    )


def file_key(text: Column | str, length: int = 100) -> Column:
    """Build a response cache file name, replacing everything except letters, numbers, ``_`` and ``-`` with ``_``."""
    return F.substring(F.regexp_replace(text, r"[^\p{L}\p{N}_\-]", "_"), 1, length)
