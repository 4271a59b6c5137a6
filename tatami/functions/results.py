"""Match results as printed on the record pages: 'W', 'L', 'D' and the odd 'NC'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_win(result: Column | str, method: Column | str | None = None, target: str | None = None) -> Column:
    """Exactly ``'W'`` (case and spaces matter), and with ``target`` a win by exactly that
    method. Never null."""
    win = F.coalesce(_col(result) == F.lit("W"), F.lit(False))
    if target is None:
        return win
    return win & F.coalesce(_col(method if method is not None else "method") == F.lit(target), F.lit(False))


def is_method_win(result: Column | str, method: Column | str, target: str) -> Column:
    """A win whose method equals ``target`` exactly. Never null."""
    return is_win(result, method, target)


def invert_result(result: Column | str) -> Column:
    """The opponent's result: ``'W'`` and ``'L'`` swap, every other value becomes ``'D'``."""
    r = _col(result)
    return (
        F.when(r == F.lit("W"), F.lit("L"))
        .when(r == F.lit("L"), F.lit("W"))
        .otherwise(F.lit("D"))
    )
