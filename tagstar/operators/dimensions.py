"""Dimension builders: dates observed in facts, and keyed distinct values.

``date_dimension`` stacks several timestamp columns with one ``unpivot``
(one scan), reduces them to distinct dates *before* deriving the date parts,
and never fills gaps.  ``key_dimension`` numbers distinct values densely in
order of first appearance; ``attach_key`` swaps a value for its key with a
null-safe equi-join that keeps every fact row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstar.functions.calendar import date_parts
from tagstar.operators.keys import DEFAULT_BUCKET_WIDTH, dense_keys, position_bucket

DATE_COLUMNS = ["date", "day", "weekday", "week", "month", "quarter", "year"]


def observed_dates(df: DataFrame, ts_cols: Sequence[str]) -> DataFrame:
    """Distinct non-null calendar dates of ``ts_cols``, one column ``date``."""
    stacked = df.select(*ts_cols).unpivot([], list(ts_cols), "role", "ts")
    return (stacked.select(F.to_date("ts").alias("date"))
            .where(F.col("date").isNotNull())
            .distinct())


def with_date_parts(dates: DataFrame) -> DataFrame:
    """Add day, weekday, ISO week, month, quarter and year to a ``date`` column."""
    parts = date_parts(F.col("date"))
    return dates.select("date", *[c.alias(n) for n, c in parts.items()])


def date_dimension(df: DataFrame, ts_cols: Sequence[str]) -> DataFrame:
    """One row per calendar date observed in any of ``ts_cols``, with its parts, in date order.

    The sort runs on the distinct dates only (at most one row per calendar
    day), so it costs nothing next to the scan.
    """
    return with_date_parts(observed_dates(df, ts_cols)).orderBy("date")


def key_dimension(df: DataFrame, value_col: str, pos_col: str, key_col: str,
                  bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Distinct values of ``value_col`` keyed densely from 0 by first ``pos_col``.

    Values compare exactly; null is one value and gets a key.  Positions must
    be unique, which bounds every bucket to ``bucket_width`` values.
    """
    firsts = df.groupBy(value_col).agg(F.min(pos_col).alias("_first"))
    keyed = dense_keys(firsts, [F.col("_first"), F.col(value_col)],
                       position_bucket(F.col("_first"), bucket_width), key=key_col)
    return keyed.select(key_col, value_col)


def attach_key(facts: DataFrame, dim: DataFrame, value_col: str, key_col: str) -> DataFrame:
    """Replace ``value_col`` of ``facts`` by ``key_col`` of ``dim``, null matching null.

    An inner null-safe equi-join: every fact row whose value is in ``dim``
    is kept once, repeats included.  Spark broadcasts ``dim`` when its
    measured size is under the broadcast threshold and otherwise plans a
    sort-merge join, whose hot keys adaptive execution splits.
    """
    d = dim.select(F.col(key_col), F.col(value_col).alias("_dim_value"))
    joined = facts.join(d, facts[value_col].eqNullSafe(d["_dim_value"]), "inner")
    return joined.drop(value_col, "_dim_value")
