"""Music-site links found in a raw message."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from tunetap.config import DEFAULT_HOST
from tunetap.functions.sql import quote


def _literal(text: str) -> str:
    """Java-regex literal: every character that is not a letter or digit is backslash-escaped."""
    return "".join(c if c.isalnum() else "\\" + c for c in text)


def link_pattern(host: str = DEFAULT_HOST) -> str:
    """Java regex for one link candidate: the host, whose dots match any character but a line
    break, then the shortest run up to the next double quote (captured without the quote)."""
    return "(" + ".".join(_literal(p) for p in host.split(".")) + '.*?)"'


def link_candidates_sql(message: str, host: str = DEFAULT_HOST) -> str:
    """SQL text of :func:`link_candidates` over the SQL expression ``message``."""
    found = f"regexp_extract_all({message}, {quote(link_pattern(host))}, 1)"
    return f"transform({found}, x -> replace(x, {quote(chr(92))}, ''))"


def longest_sql(texts: str) -> str:
    """SQL text of the longest string, in code points, of the SQL array expression ``texts``; the first wins a tie."""
    return (
        f"aggregate({texts}, CAST(NULL AS STRING), "
        "(acc, x) -> CASE WHEN acc IS NULL OR length(x) > length(acc) THEN x ELSE acc END)"
    )


def longest_link_sql(candidates: str) -> str:
    """SQL text of :func:`longest_link` over the SQL array expression ``candidates``."""
    return f"concat('https://', {longest_sql(candidates)})"


def has_link(message: Column, host: str = DEFAULT_HOST) -> Column:
    """True when the message holds at least one link candidate: the same pattern, stopping at
    the first match.  Filtering on it keeps a link-extracting projection from being copied into
    the filter."""
    return F.coalesce(message.rlike(link_pattern(host)), F.lit(False))


def link_candidates(message: Column, host: str = DEFAULT_HOST) -> Column:
    """Every link candidate in ``message``, left to right, with all backslashes deleted.

    The scan runs over the whole raw message, so links in any field count.  ``\\/`` becomes ``/``
    and ``\\u2026`` becomes ``u2026``.  A null message gives null; no match gives an empty array.
    """
    found = F.regexp_extract_all(message, F.lit(link_pattern(host)), F.lit(1))
    return F.transform(found, lambda x: F.replace(x, F.lit("\\"), F.lit("")))


def longest_link(candidates: Column) -> Column:
    """``https://`` plus the longest candidate in code points; the first one wins a tie.

    Null when there is no candidate.
    """
    best = F.aggregate(
        candidates,
        F.lit(None).cast("string"),
        lambda acc, x: F.when(acc.isNull() | (F.length(x) > F.length(acc)), x).otherwise(acc),
    )
    return F.concat(F.lit("https://"), best)


def link_host(url: Column) -> Column:
    """Lower-cased host of an ``https://`` link: the characters up to the first ``/``, ``?``,
    ``#`` or the end.  Null for links with another scheme."""
    return F.when(
        url.startswith("https://"),
        F.lower(F.regexp_extract(url, r"\Ahttps://([^/?#]*)", 1)),
    )
