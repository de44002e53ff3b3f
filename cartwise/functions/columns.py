"""Column expressions over the log's codes.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and can be pushed towards the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwise import schemas

# Days per month of the season's year (not a leap year: 0229 is not a day).
DAYS_IN_MONTH = {5: 31, 6: 30, 7: 31, 8: 31, 9: 30, 10: 31, 11: 30, 12: 31}
# Calendar year used to place MMDD codes on a timeline (any non-leap year).
SEASON_YEAR = 2001


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_day_filter(c: str | Column = "time_stamp") -> Column:
    """Filter form of the valid-day test: NULL for a NULL code (which a filter drops).

    Its leading range test on the code is a plain comparison that Spark
    pushes into the scan, so on a day-partitioned table it prunes folders.
    """
    code = col_of(c)
    month = F.floor(code / 100)
    dom = code % 100
    last = F.lit(0)
    for m, days in DAYS_IN_MONTH.items():
        last = F.when(month == m, F.lit(days)).otherwise(last)
    return (code >= schemas.SEASON_START) & (code <= schemas.SEASON_END) & (dom >= 1) & (dom <= last)


def is_valid_day(c: str | Column = "time_stamp") -> Column:
    """True when the code is a real MMDD day from 0511 to 1112; NULL is false."""
    return F.coalesce(valid_day_filter(c), F.lit(False))


def day_number(c: str | Column = "time_stamp") -> Column:
    """Days since 1 January of the season for a valid code, else NULL."""
    code = col_of(c)
    date = F.make_date(F.lit(SEASON_YEAR), F.floor(code / 100).cast("int"), (code % 100).cast("int"))
    return F.when(is_valid_day(code), F.dayofyear(date) - 1)


def is_engagement(c: str | Column = "action_type", rule: str = "known") -> Column:
    """Engagement test on the action code.

    ``known`` keeps the codes 1, 2 and 3 only; ``non_click`` keeps anything
    but 0, so NULL and undefined codes count too.
    """
    action = col_of(c)
    if rule == "known":
        # A plain IN (NULL for a NULL action, which a filter drops) so that
        # the predicate reaches the Parquet scan.
        return action.isin(*schemas.ENGAGEMENT)
    if rule == "non_click":
        return ~action.eqNullSafe(F.lit(schemas.CLICK))
    raise ValueError(f"unknown engagement rule {rule!r}")


def is_young(c: str | Column = "age_range", ages: tuple[int, ...] = schemas.YOUNG_AGES) -> Column:
    """Profile age in the young buckets; unknown (0), NULL and others are not.

    NULL for a NULL age, which a filter drops; kept a plain IN so that it is
    pushed into the scan.
    """
    return col_of(c).isin(*ages)


def is_young_text(c: str | Column = "age_range", ages: tuple[int, ...] = schemas.YOUNG_AGES) -> Column:
    """Young test on an age stored as text: only the exact text of a young code."""
    return col_of(c).isin(*[str(a) for a in ages])


def int_from_text(c: str | Column, type_name: str = "int") -> Column:
    """The integer written by the text, or NULL when it is not an integer."""
    text = col_of(c)
    return F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast(type_name))


def action_count(code: int, c: str | Column = "action_type") -> Column:
    """Number of rows with the given action code (0 when none)."""
    return F.count_if(col_of(c) == F.lit(code))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))
