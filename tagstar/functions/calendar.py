"""Calendar parts and question status as column expressions.

Timestamps are ``timestamp_ntz``: the calendar date is the date as written,
so the session time zone can never move a row across midnight.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status labels, in the order the rules are tried: a closed question is
# "Closed" even when it was also deleted.
CLOSED = "Closed"
DELETED = "Deleted"
OPEN = "Open"


def date_of(ts: Column) -> Column:
    """Calendar date of a timestamp as written, null for null."""
    return F.to_date(ts)


def date_parts(date: Column) -> dict[str, Column]:
    """Day, weekday (Monday 0 .. Sunday 6), ISO week, month, quarter, year."""
    return {
        "day": F.dayofmonth(date).cast("int"),
        "weekday": F.weekday(date).cast("int"),
        "week": F.weekofyear(date).cast("int"),
        "month": F.month(date).cast("int"),
        "quarter": F.quarter(date).cast("int"),
        "year": F.year(date).cast("int"),
    }


def question_status(closed_ts: Column | None = None, deletion_ts: Column | None = None) -> Column:
    """Closed if a close time is present, else Deleted if a deletion time is, else Open."""
    closed_ts = F.col("closed_ts") if closed_ts is None else closed_ts
    deletion_ts = F.col("deletion_ts") if deletion_ts is None else deletion_ts
    return (F.when(closed_ts.isNotNull(), F.lit(CLOSED))
            .when(deletion_ts.isNotNull(), F.lit(DELETED))
            .otherwise(F.lit(OPEN)))


def hours_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in hours as a double (seconds / 3600).

    ``timestamp_diff`` works on the zone-less values, so a daylight-saving
    change in the session zone cannot add or drop an hour.
    """
    return F.timestamp_diff("MICROSECOND", earlier, later) / 3.6e9
