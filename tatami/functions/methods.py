"""How a match ended: which recorded methods count as a finish."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Methods that end a match without a finish: the dashboards' fixed list of decision,
# points, advantage, penalty and disqualification labels.
NON_FINISH_METHODS = (
    "N/A",
    "Points",
    "DQ",
    "Referee Decision",
    "Adv",
    "Pen",
    "---",
    "Advantages",
)

# Method prefixes that also mark a decision: printed point scores and overtime decisions.
NON_FINISH_PREFIXES = ("Pts:", "EBI")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finish(
    method: Column | str,
    non_finish_methods: Sequence[str] = NON_FINISH_METHODS,
    non_finish_prefixes: Sequence[str] = NON_FINISH_PREFIXES,
) -> Column:
    """True when ``method`` is a finishing method, false for decisions, null for null.

    The test is exact: case-sensitive and untrimmed, so ``'pts: 10 x 0'``, ``'armbar'``,
    ``'Armbar '`` and ``''`` all count as finishes.
    """
    m = _col(method)
    decision = m.isin(list(non_finish_methods))
    for prefix in non_finish_prefixes:
        decision = decision | m.startswith(prefix)
    return ~decision


def is_recorded_finish(method: Column | str, **lists) -> Column:
    """Finishing method that is actually recorded: a null method is not a finish."""
    return F.coalesce(is_finish(method, **lists), F.lit(False))


def finish_or_unrecorded(method: Column | str, **lists) -> Column:
    """Finishing method, where a missing (null) method also counts as a finish."""
    return F.coalesce(is_finish(method, **lists), F.lit(True))
