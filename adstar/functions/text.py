"""Text helpers: trimming, ASCII-only case folding and label defaults."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def trim_ws(col: Column) -> Column:
    """Strip leading and trailing white space, tabs and line breaks included
    (``trim`` alone only removes spaces)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def fold_ascii(col: Column) -> Column:
    """Lower-case A-Z only, leaving every other letter as it is. This is how SQL
    ``LIKE`` compares text in the reporting queries."""
    return F.translate(col, _UPPER, _LOWER)


def contains_any_ascii_ci(col: Column, words: Iterable[str]) -> Column:
    """True when ``col`` contains any of ``words``, ignoring the case of A-Z only."""
    folded = fold_ascii(col)
    cond = None
    for w in words:
        term = folded.contains(w.translate(str.maketrans(_UPPER, _LOWER)))
        cond = term if cond is None else (cond | term)
    return F.coalesce(cond, F.lit(False))


def blank_to_null(col: Column) -> Column:
    """Empty text becomes null."""
    return F.when(col != "", col)
