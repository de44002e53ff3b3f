"""Expressions over the packed per-pair log.

A packed row holds a pair's actions as ``#``-separated entries, each
``item_id:cat_id:brand_id:MMDD:action_type``.  The entries are handled with
Spark's higher-order array functions, so a row is parsed inside the JVM in
one pass with no explode and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwise import schemas

ENTRY_SEP = "#"
FIELD_SEP = ":"
ENTRY_FIELDS = 5


def entries(c: str | Column = "activity_log") -> Column:
    """The non-empty entries of a packed list, in list order."""
    col = F.col(c) if isinstance(c, str) else c
    return F.filter(F.split(F.coalesce(col, F.lit("")), ENTRY_SEP, -1), lambda e: e != F.lit(""))


def entry_fields(entry: Column) -> Column:
    return F.split(entry, FIELD_SEP, -1)


def entry_action_char(entry: Column) -> Column:
    """The entry's last character, where its action code is written."""
    return F.substring(entry, -1, 1)


def entry_is_complete(entry: Column) -> Column:
    return F.size(entry_fields(entry)) == F.lit(ENTRY_FIELDS)


def entry_day(entry: Column) -> Column:
    """The entry's fourth field as an integer day code (NULL if malformed)."""
    return F.try_element_at(entry_fields(entry), F.lit(4)).try_cast("int")


def counts_per_entry(day: int) -> callable:
    """Entry predicate: an engagement entry whose own day is ``day``."""
    actions = [str(a) for a in schemas.ENGAGEMENT]

    def predicate(entry: Column) -> Column:
        return (entry_action_char(entry).isin(*actions) & entry_is_complete(entry)
                & F.coalesce(entry_day(entry) == F.lit(day), F.lit(False)))
    return predicate


def counts_as_coded(day: int, row_day: Column) -> callable:
    """Entry predicate of the as-coded packed report.

    Purchases and favourites count on every day; an add-to-cart counts only
    when the row's field before the list (its label column) equals the day.
    """
    def predicate(entry: Column) -> Column:
        action = entry_action_char(entry)
        return (action.isin("2", "3")
                | ((action == F.lit("1")) & F.coalesce(row_day == F.lit(day), F.lit(False))))
    return predicate


def count_matching_entries(predicate, c: str | Column = "activity_log") -> Column:
    """Number of non-empty entries of the row that satisfy ``predicate``."""
    return F.size(F.filter(entries(c), predicate)).cast("bigint")


def unpack_activity(c: str | Column = "activity_log") -> Column:
    """The packed list as an array of typed entries, in list order, empty entries skipped.

    Each entry becomes (item_id, cat_id, brand_id, time_stamp, action_type):
    the action from the entry's last character, the other fields from a
    complete five-field entry (NULL where empty or malformed).
    """
    def parse(entry: Column) -> Column:
        fields = entry_fields(entry)
        complete = F.size(fields) == F.lit(ENTRY_FIELDS)

        def field(i: int, type_name: str) -> Column:
            return F.when(complete, F.try_element_at(fields, F.lit(i)).try_cast(type_name))

        action = entry_action_char(entry)
        return F.struct(
            F.try_element_at(fields, F.lit(1)).try_cast("bigint").alias("item_id"),
            field(2, "bigint").alias("cat_id"),
            field(3, "bigint").alias("brand_id"),
            field(4, "int").alias("time_stamp"),
            F.when(action.rlike("^[0-9]$"), action.cast("int")).alias("action_type"))

    return F.transform(entries(c), parse)
