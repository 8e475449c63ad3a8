"""Comparison of each day's extract with the day before, column by column.

An export can go wrong without a malformed line: a column falls empty, or its
values shift.  The share of nulls shows the first, the largest distance
between the cumulative distributions (Kolmogorov-Smirnov) the second.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Neighbouring integers summed up in one task; the sums before them come from one row per range.
RANGE_BITS = 16


def column_drift(lines: DataFrame, numeric: Sequence[str], others: Sequence[str]) -> DataFrame:
    """Per ``batch_date`` and column: share of nulls there and on the date before, and ``distance``.

    ``distance`` is 0 for equal distributions and 1 when all values of one
    date lie above all of the other's; it is given for the integer columns
    ``numeric`` where both dates have values.
    """
    columns = [*numeric, *others]
    filled = lines.groupBy("batch_date").agg(F.count("*").alias("line_count"), *(F.count(c).alias(c) for c in columns))
    dates = Window.partitionBy("column_name").orderBy("batch_date")
    null_share = (F.col("line_count") - F.col("filled")) / F.col("line_count")
    daily = (filled.unpivot(["batch_date", "line_count"], columns, "column_name", "filled")
             .withColumn("null_share", null_share)
             .select("*", F.lag("null_share").over(dates).alias("previous_null_share"),
                     F.lag("filled").over(dates).alias("previous_filled"),
                     F.lead("batch_date").over(dates).alias("next_date")))
    distances = _distances(lines, daily, numeric)
    return daily.join(distances, ["batch_date", "column_name"], "left").select(
        "batch_date", "column_name", "line_count", "null_share", "previous_null_share", "distance")


def _distances(lines: DataFrame, daily: DataFrame, numeric: Sequence[str]) -> DataFrame:
    values = (lines.select("batch_date", *(F.col(c).cast("long").alias(c) for c in numeric))
              .unpivot(["batch_date"], list(numeric), "column_name", "value").where("value is not null")
              .groupBy("batch_date", "column_name", "value").agg(F.count("*").alias("n")))
    # every value counts on its own date and, as the earlier side, on the next one
    none = F.lit(0).cast("long")
    sides = F.array(F.struct(F.col("batch_date").alias("day"), F.col("n").alias("now"), none.alias("before")),
                    F.struct(F.col("next_date").alias("day"), none.alias("now"), F.col("n").alias("before")))
    counts = (values.join(daily.select("batch_date", "column_name", "next_date"), ["batch_date", "column_name"])
              .select("column_name", "value", F.inline(sides)).where("day is not null")
              .withColumn("range", F.shiftright("value", RANGE_BITS))
              .groupBy("day", "column_name", "range", "value").agg(F.sum("now").alias("now"), F.sum("before").alias("before")))
    earlier = Window.partitionBy("day", "column_name").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (counts.groupBy("day", "column_name", "range").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
               .select("day", "column_name", "range", *(F.coalesce(F.sum(c).over(earlier), none).alias(f"{c}_offset")
                                                        for c in ("now", "before"))))
    so_far = Window.partitionBy("day", "column_name", "range").orderBy("value")
    sums = counts.select("day", "column_name", "range", *(F.sum(c).over(so_far).alias(c) for c in ("now", "before")))
    sizes = daily.where("filled > 0 and previous_filled > 0").select(
        F.col("batch_date").alias("day"), "column_name", "filled", "previous_filled")
    share = lambda side, size: (F.col(side) + F.col(f"{side}_offset")) / F.col(size)
    gap = F.abs(share("now", "filled") - share("before", "previous_filled"))
    return (sums.join(offsets, ["day", "column_name", "range"]).join(sizes, ["day", "column_name"])
            .groupBy(F.col("day").alias("batch_date"), "column_name").agg(F.max(gap).alias("distance")))
