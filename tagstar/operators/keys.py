"""Dense surrogate keys without a single-task window.

A global ``row_number()`` over an unpartitioned window moves every row into
one task.  ``dense_keys`` instead needs a coarse *bucket* column that never
decreases along the requested order (for example ``first_pos div 2^20``).
Rows are numbered inside each bucket by a window partitioned on the bucket,
and each bucket's offset is the running total of the sizes of the buckets
before it, computed over the small table of bucket sizes.  Every step is
deterministic, so a recomputed task after an executor loss assigns the same
keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 20


def position_bucket(pos: Column, width: int = DEFAULT_BUCKET_WIDTH) -> Column:
    """A bucket of ``width`` consecutive positions; bounds rows per bucket when positions are unique."""
    return F.floor(pos / F.lit(width)).cast("long")


def dense_keys(df: DataFrame, order: Sequence[Column | str], bucket: Column,
               key: str = "key", start: Column | int = 0) -> DataFrame:
    """Number the rows of ``df`` densely from ``start`` in ``order``.

    ``order`` must be a total order over the rows (ties are numbered in an
    unspecified order), and ``bucket`` must be non-decreasing along it.
    ``start`` may be a literal or a column (e.g. a scalar joined in).
    """
    b = df.withColumn("_bucket", bucket)
    sizes = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(*order)
    ranked = b.withColumn("_rn", F.row_number().over(within))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (ranked.join(offsets, "_bucket")
            .withColumn(key, (start_col + F.col("_offset") + F.col("_rn") - 1).cast("long"))
            .drop("_bucket", "_offset", "_rn"))
