"""Numeric profiles of tables.

Every integer column of every profiled table is stacked into one long
frame of column numbers and values, so one grouped
aggregate computes count, mean, sample standard deviation, min and max for
all columns at once, and ``exact_percentiles`` adds exact quartiles without
holding any column in one buffer.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagstar.operators.quantiles import exact_percentiles

STATS = ["mean", "std", "min", "p25", "p50", "p75", "max"]


def stack_columns(table_name: str, df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(table_name, column_name, value)`` rows for the listed columns."""
    longs = df.select(*[F.col(c).cast("long").alias(c) for c in cols])
    return (longs.unpivot([], list(cols), "column_name", "value")
            .select(F.lit(table_name).alias("table_name"), "column_name", "value"))


def profile(tables: Mapping[str, tuple[DataFrame, Sequence[str]]], exact: bool = True,
            accuracy: int = 10000) -> DataFrame:
    """One row per (table, column): count, mean, std, min, quartiles, max.

    ``tables`` maps a table name to ``(df, columns)``.  With ``exact=False``
    the quartiles come from ``percentile_approx`` alone.
    """
    keys = ["table_name", "column_name"]
    columns = [(i, name, c) for i, (name, c) in enumerate((name, c) for name, (_, cols) in tables.items() for c in cols)]
    stacked = None
    for name, (df, _) in tables.items():
        # a value carries the number of its column, which is cheaper to group by than two names
        part = df.select(F.inline(F.array(*(F.struct(F.lit(i).alias("place"), F.col(c).cast("long").alias("value"))
                                            for i, table, c in columns if table == name))))
        stacked = part if stacked is None else stacked.unionByName(part)
    # every (table, column) appears even when it holds no value
    catalog = stacked.sparkSession.createDataFrame(columns, "place int, table_name string, column_name string")
    moments = stacked.groupBy("place").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").cast("double").alias("min"),
        F.max("value").cast("double").alias("max"))
    if exact:
        # one group per profiled column: few by construction
        quart = exact_percentiles(stacked, ["place"], "value", [0.25, 0.5, 0.75],
                                  ["p25", "p50", "p75"], few_groups=True).drop("n")
    else:
        quart = stacked.groupBy("place").agg(F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"))
        quart = quart.select("place", *[F.col("_q")[i].cast("double").alias(n)
                                      for i, n in enumerate(["p25", "p50", "p75"])])
    out = catalog.join(moments, "place", "left").join(quart, "place", "left")
    return out.select(*keys, F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                      *[F.col(s).cast("double").alias(s) for s in STATS])


def six_decimals(x: float | None) -> str | None:
    """Fixed six-decimal text, rounded half to even on the exact binary value."""
    if x is None or pd.isna(x):
        return None
    return format(float(x), ".6f")


@F.pandas_udf(T.StringType())
def six_decimal_text(values: pd.Series) -> pd.Series:
    """Vectorised ``six_decimals`` over an Arrow batch."""
    return values.map(six_decimals, na_action="ignore").astype(object)


def format_profile(prof: DataFrame) -> DataFrame:
    """Profile rows as text: integer counts and six-decimal statistics, nulls kept null."""
    return prof.select("table_name", "column_name",
                       F.col("count").cast("long").cast("string").alias("count"),
                       *[six_decimal_text(F.col(s)).alias(s) for s in STATS])


def approx_quartiles(tables: Mapping[str, tuple[DataFrame, Sequence[str]]],
                     accuracy: int = 1000) -> DataFrame:
    """Exact counts and sketch quartiles per (table, column), one aggregate per stack.

    A column without values has count 0 and null quartiles.
    """
    parts = [stack_columns(name, df, cols) for name, (df, cols) in tables.items()]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    keys = ["table_name", "column_name"]
    agg = stacked.groupBy(*keys).agg(
        F.count("value").alias("count"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    spark = stacked.sparkSession
    listed = spark.createDataFrame([(name, c) for name, (_, cols) in tables.items() for c in cols],
                                   "table_name string, column_name string")
    return listed.join(agg, keys, "left").select(*keys, F.coalesce("count", F.lit(0)).alias("count"), *[F.col("_q")[i].cast("double").alias(n)
                                        for i, n in enumerate(["p25", "p50", "p75"])])
