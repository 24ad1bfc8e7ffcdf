"""Canonical URL keys.

Requests name the same resource in many spellings: upper-case hosts, blanks
around the text, an explicit default port, trailing slashes. The url key
removes exactly those differences so that equal resources share one key for
deduplication and caching, and leaves everything else (path and query case,
percent escapes, non-ASCII letters) untouched.

Rules, applied to the URL as stored:

1. Trim leading and trailing spaces, tabs, CR and LF.
2. The text must start with ``http://`` or ``https://`` in any case, followed
   by a host: a non-empty run without white space, up to the first ``/``,
   ``?``, ``#`` or the end. Anything else has no key (null).
3. Lower-case the scheme and host; drop ``:443`` after an https host and
   ``:80`` after an http host.
4. Remove every ``/`` at the end of the path (the part before ``?`` or ``#``).

Built from JVM-side expressions only, so it stays inside whole-stage code
generation and costs no Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scheme and host at the start of a valid URL (anchored, so a non-URL fails fast).
_HEAD = r"^([hH][tT][tT][pP][sS]?://[^/?#\s]+)"
# Everything after the scheme and host.
_REST = r"(?s)^[hH][tT][tT][pP][sS]?://[^/?#\s]+(.*)"
# A default port at the end of a lower-cased scheme and host.
_DEFAULT_PORT = r"^(https://.*):443$|^(http://.*):80$"


def url_key(url: Column | str) -> Column:
    """Canonical key of a URL column; null when the URL is null or invalid.

    Each piece (scheme and host, path, query and fragment) is extracted by
    one anchored regular expression and referenced once, so the expression
    tree stays linear in the URL's length. An invalid URL has an empty head,
    which ``nullif`` turns into null and ``concat`` carries to the result.
    """
    col = F.col(url) if isinstance(url, str) else url
    trimmed = _trim_blanks(col)
    head = F.regexp_replace(F.lower(F.regexp_extract(trimmed, _HEAD, 1)), _DEFAULT_PORT, "$1$2")
    rest = F.regexp_extract(trimmed, _REST, 1)
    path = _rtrim_slashes(F.regexp_extract(rest, r"(?s)^([^?#]*)", 1))
    tail = F.regexp_extract(rest, r"(?s)^[^?#]*(.*)", 1)
    return F.concat(F.nullif(head, F.lit("")), path, tail)


def url_is_valid(url: Column | str) -> Column:
    """Whether a URL has a key: one anchored match on its trimmed text.

    Filter with this rather than on the key itself: a filter on the key is
    pushed below the projection that computes it and would evaluate it twice.
    """
    col = F.col(url) if isinstance(url, str) else url
    return F.coalesce(_trim_blanks(col).rlike(_HEAD), F.lit(False))


def _trim_blanks(col: Column) -> Column:
    """Remove leading and trailing spaces, tabs, CR and LF (no regex)."""
    return F.btrim(col, F.lit(" \t\r\n"))


def _rtrim_slashes(col: Column) -> Column:
    """Remove every '/' at the end."""
    return F.rtrim(col, F.lit("/"))


def with_url_key(df, url_col: str = "url", name: str = "url_key"):
    """Add the canonical key of ``url_col`` as column ``name``."""
    return df.withColumn(name, url_key(url_col))
