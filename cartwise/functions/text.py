"""Text renderings of the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _num(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def leaderboard_line(rank: Column, key: Column, cnt: Column, style: str = "compact") -> Column:
    """``rank:id,<TAB>cnt`` with ranks from 1 (compact) or ``r: id,<TAB>cnt``
    with r = rank - 1 (spaced).  A NULL id prints as empty text."""
    if style == "compact":
        return F.concat(_num(rank), F.lit(":"), _num(key), F.lit(",\t"), _num(cnt))
    if style == "spaced":
        return F.concat(_num(rank - F.lit(1)), F.lit(": "), _num(key), F.lit(",\t"), _num(cnt))
    raise ValueError(f"unknown leaderboard style {style!r}")


def histogram_line(code: Column, cnt: Column) -> Column:
    """``('code', n)``; a NULL code prints as ``''``."""
    return F.concat(F.lit("('"), _num(code), F.lit("', "), _num(cnt), F.lit(")"))
