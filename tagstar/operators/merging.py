"""Merging of tags: whole tag sets of re-tagged questions, and spellings of one tag."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagstar.operators.tags import canonical_tag


def merge_tag_sets(stored: DataFrame, records: DataFrame) -> DataFrame:
    """``question_id, tag, batch_date``: every question with its latest whole set of tags, each tag once.

    ``stored`` has these columns, with a null date for tags that no extract
    supplied; ``records`` are extract rows.  An extract names all tags of a
    question, so the tags of its latest date replace all others.  The rule
    needs only dates, so archives may come in any order and more than once,
    and a result may be stored and merged again.
    """
    columns = ["question_id", "tag", "batch_date"]
    named = stored.select(*columns).unionByName(records.select(*columns)).distinct()
    latest = F.max("batch_date").over(Window.partitionBy("question_id"))
    return named.withColumn("_latest", latest).where(F.col("batch_date").eqNullSafe(F.col("_latest"))).drop("_latest")


def surviving_spellings(tags: DataFrame, pairs: DataFrame) -> DataFrame:
    """``tag_id, tag, merged_tag_id, merged_tag`` for every row of the tag dimension ``tags``.

    Spellings are one tag when their canonical texts are equal.  The one with
    the most rows in ``pairs`` survives, then the smallest in binary order, so
    merging a merged dimension changes nothing.  Null keeps to itself.
    """
    used = pairs.groupBy(F.col("tag").alias("_tag")).agg(F.count("*").alias("_rows"))
    counted = (tags.select("tag_id", "tag").join(used, F.col("tag").eqNullSafe(F.col("_tag")), "left")
               .withColumn("canonical", canonical_tag("tag")))
    best = F.min(F.struct((-F.coalesce("_rows", F.lit(0))).alias("n"), "tag", "tag_id"))
    survivors = counted.groupBy("canonical").agg(best.alias("_best")).withColumnRenamed("canonical", "_canonical")
    return counted.join(survivors, F.col("canonical").eqNullSafe(F.col("_canonical"))).select(
        "tag_id", "tag", F.col("_best.tag_id").alias("merged_tag_id"), F.col("_best.tag").alias("merged_tag"))


def merged_bridge(bridge: DataFrame, spellings: DataFrame) -> DataFrame:
    """The question-tag bridge with merged tag ids, each pair once."""
    return (bridge.join(spellings.select("tag_id", "merged_tag_id"), "tag_id")
            .select("question_id", F.col("merged_tag_id").alias("tag_id")).distinct())
