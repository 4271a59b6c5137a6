"""Names and addresses as the extractor builds them from page cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names printed for an opponent nobody knows; all become the single 'Unknown' athlete.
UNKNOWN_OPPONENT_SPELLINGS = ("n/a", "na")
UNKNOWN_NAME = "Unknown"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by a space, then each double space replaced once.

    Replacement runs left to right without overlap, so three spaces become two; nothing
    is trimmed. This keeps names byte-identical to those already stored.
    """
    joined = F.concat(_col(first), F.lit(" "), _col(last))
    return F.replace(joined, F.lit("  "), F.lit(" "))


def absolute_url(base_url: str, href: Column | str) -> Column:
    """``base_url + href`` by plain concatenation; null when there is no link."""
    return F.concat(F.lit(base_url), _col(href))


def normalize_opponent(name: Column | str) -> Column:
    """``'n/a'`` or ``'na'`` in any case becomes ``'Unknown'``; other names stay as printed."""
    n = _col(name)
    return F.when(F.lower(n).isin(list(UNKNOWN_OPPONENT_SPELLINGS)), F.lit(UNKNOWN_NAME)).otherwise(n)
