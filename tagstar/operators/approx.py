"""Approximate aggregates with stated error bounds, for cheap dashboards.

* ``distinct_owners_by_month`` uses HyperLogLog++ (``approx_count_distinct``)
  with a 1% relative standard deviation.
* ``heavy_tags`` finds the heaviest tags in one pass with the frequent-items
  sketch of ``approx_top_k``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_owners_by_month(questions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact questions and estimated distinct non-null owners per creation month."""
    dated = questions.where(F.col("creation_ts").isNotNull())
    return (dated.groupBy(F.year("creation_ts").alias("year"), F.month("creation_ts").alias("month"))
            .agg(F.count(F.lit(1)).alias("question_count"),
                 F.approx_count_distinct("owner_user_id", rsd).cast("double").alias("approx_active_owners")))


def heavy_tags(pairs: DataFrame, share: float = 0.01, tracked: int = 20_000) -> DataFrame:
    """Tags holding at least ``share`` of all rows, with estimated row counts.

    The sketch errs by a few times ``1 / tracked`` of the rows, far less than
    the 5% of ``share`` by which the cut lies lower, so no such tag is missed.
    """
    sketch = pairs.agg(F.expr(f"approx_top_k(tag, {int(1.1 / share)}, {tracked})").alias("top"), F.count("*").alias("n"))
    return (sketch.select("n", F.explode("top").alias("top"))
            .where(F.col("top.item").isNotNull() & (F.col("top.count") >= 0.95 * share * F.col("n")))
            .select(F.col("top.item").alias("tag"), F.col("top.count").cast("double").alias("approx_rows")))
