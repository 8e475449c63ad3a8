"""Running totals over ordered groups of any size, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, group: str, bucket: str, order: list[Column | str], amount: Column,
                  name: str) -> DataFrame:
    """``df`` with ``name``: the sum of ``amount`` over all rows before this one in its ``group``.

    ``bucket`` must never decrease along ``order`` within a group; one task
    sorts one bucket, and the totals of the buckets before it are added.
    ``group`` and ``bucket`` hold no nulls.  ``df`` is read twice, so it
    should be cheap or already written.
    """
    held = df.groupBy(group, bucket).agg(F.sum(amount).alias("_held"))
    earlier = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = held.select(group, bucket, F.coalesce(F.sum("_held").over(earlier), F.lit(0)).alias("_offset"))
    before = Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (df.withColumn("_inner", F.coalesce(F.sum(amount).over(before), F.lit(0)))
            .join(offsets, [group, bucket])
            .withColumn(name, F.col("_offset") + F.col("_inner")).drop("_offset", "_inner"))
