"""Data-quality checks.

Each check returns a small report DataFrame with a ``passed`` column, and
``require`` raises when any row failed, so a pipeline can evaluate all its
checks before it publishes anything.  Counting is distributed; only the few
report rows reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstar.functions.fingerprint import row_text


class CheckFailed(ValueError):
    """A data-quality check did not pass."""


def row_count_report(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of a source against its derived copy: ``data_name, rows_before, rows_after, passed``."""
    b = before.agg(F.count(F.lit(1))).scalar()
    a = after.agg(F.count(F.lit(1))).scalar()
    counts = before.sparkSession.range(1).select(
        F.lit(name).alias("data_name"), b.alias("rows_before"), a.alias("rows_after"))
    return counts.withColumn("passed", F.col("rows_before") == F.col("rows_after"))


def uniqueness_report(table_name: str, df: DataFrame, column: str) -> DataFrame:
    """Rows against distinct values of ``column``, null counted as one value.

    ``count(distinct struct(c))`` counts a null value once, unlike
    ``count(distinct c)``.
    """
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(F.struct(F.col(column))).alias("distinct_count"),
    ).select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
             "row_count", "distinct_count",
             (F.col("row_count") == F.col("distinct_count")).alias("passed"))


def require(report: DataFrame, what: str = "check") -> list:
    """Collect a (small) report and raise ``CheckFailed`` if a row did not pass."""
    rows = report.collect()
    bad = [r.asDict() for r in rows if not r["passed"]]
    if bad:
        raise CheckFailed(f"{what} failed: {bad}")
    return rows


def orphan_keys(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Distinct child keys with no parent, and how many child rows carry each."""
    missing = child.select(F.col(child_key).alias("_k")).join(
        parent.select(F.col(parent_key).alias("_k")), "_k", "left_anti")
    return missing.groupBy("_k").agg(F.count(F.lit(1)).alias("pair_rows"))


def repeated_rows(df: DataFrame, cols: Sequence[str], pos_col: str) -> DataFrame:
    """Value combinations of ``cols`` occurring more than once (null equals null)."""
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences"),
                                  F.min(pos_col).alias("first_src_pos"))
            .where(F.col("occurrences") > 1))


def hash_collisions(table_name: str, hashed: DataFrame, cols: Sequence[str],
                    hash_col: str = "hash_key") -> DataFrame:
    """Hash values shared by two or more distinct contents of ``cols``.

    Contents are compared by their exact encoding (the text the hash is
    computed from), which tells null from empty text.  A first aggregate
    keeps only the smallest and largest content per hash (constant-size
    partial buffers); only hashes where they differ are revisited to count
    their distinct contents exactly.
    """
    enc = hashed.select(hash_col, row_text(hashed, cols).alias("_content"))
    suspects = (enc.groupBy(hash_col)
                .agg(F.min("_content").alias("_lo"), F.max("_content").alias("_hi"))
                .where(F.col("_lo") != F.col("_hi")).select(hash_col))
    shared = enc.join(suspects, hash_col, "left_semi").distinct()
    return (shared.groupBy(hash_col).agg(F.count(F.lit(1)).alias("distinct_contents"))
            .select(F.lit(table_name).alias("table_name"), F.col(hash_col).alias("hash_key"),
                    "distinct_contents"))

