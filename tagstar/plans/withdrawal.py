"""Taking a faulty daily delivery back out of the merged questions and tags.

A later delivery of the same question or tag set stays in force, so the state
without the delivery cannot be found by undoing it; it is merged anew from
the sources.  What changes is worked out only for the ids that the delivery
names.  The withdrawn date is recorded first: loads on the same location skip
it from then on, and a withdrawal that stopped halfway can be run again.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstar.operators.history import RECENCY, STATE_VALUES
from tagstar.operators.merging import merge_tag_sets
from tagstar.plans import incremental
from tagstar.sources import lake
from tagstar.sources.tables import read_if_present


def withdrawn_dates(spark: SparkSession, root: str) -> list[date]:
    """The extract dates taken back at ``root``."""
    found = read_if_present(spark, f"{root.rstrip('/')}/withdrawn", "batch_date date")
    return [] if found is None else [r.batch_date for r in found.distinct().collect()]


def without_withdrawn(deliveries: DataFrame, root: str) -> DataFrame:
    """``deliveries`` without the extract dates taken back at ``root``."""
    gone = withdrawn_dates(deliveries.sparkSession, root)
    return deliveries.where(~F.col("batch_date").isin(gone)) if gone else deliveries


def question_changes(questions: DataFrame, valid: DataFrame, day: date, ids: DataFrame) -> DataFrame:
    """For each of ``ids``: its values without the extract of ``day``, and ``question_change``."""
    base = questions.select("id", *(F.lit(None).alias(c) for c in RECENCY), *STATE_VALUES)
    states = base.unionByName(valid.select("id", *RECENCY, *STATE_VALUES)).join(ids, "id", "left_semi")
    stays = F.col("batch_date").isNull() | (F.col("batch_date") != F.lit(day))
    state = F.struct(*RECENCY, F.struct(*STATE_VALUES).alias("values"))
    both = states.groupBy("id").agg(F.max(state)["values"].alias("old"), F.max(F.when(stays, state))["values"].alias("new"))
    change = (F.when(F.col("old").eqNullSafe(F.col("new")), "none").when(F.col("new").isNull(), "removed")
              .otherwise("restored"))
    return both.select("id", change.alias("question_change"), *(f"new.{c}" for c in STATE_VALUES))


def tag_changes(stored: DataFrame, records: DataFrame, day: date, ids: DataFrame) -> DataFrame:
    """For each of ``ids`` whose tags the archives of ``day`` decide: tags only before and only after the withdrawal."""
    stored, records = (df.join(ids.withColumnRenamed("id", "question_id"), "question_id", "left_semi") for df in (stored, records))
    mark = lambda df, name: df.select(F.col("question_id").alias("id"), "tag", F.lit(name).alias("side"))
    sides = mark(merge_tag_sets(stored, records), "old").union(
        mark(merge_tag_sets(stored, records.where(F.col("batch_date") != F.lit(day))), "new"))
    one_sided = sides.groupBy("id", "tag").agg(F.min("side").alias("side"), F.count("*").alias("sides")).where("sides = 1")
    return one_sided.groupBy("id").agg(F.count_if(F.col("side") == "old").alias("tags_lost"),
                                       F.count_if(F.col("side") == "new").alias("tags_regained"))


def withdraw(spark: SparkSession, questions: DataFrame, stored_tags: DataFrame, valid: DataFrame, records: DataFrame,
             day: date, root: str) -> DataFrame:
    """Publish questions and tags at ``root`` as if ``day`` had never been delivered; return the ids that changed.

    ``valid`` and ``records`` are all typed extract lines and tag records
    delivered so far, ``stored_tags`` (``question_id, tag, batch_date``) the
    tags before any extract.  A date without deliveries changes nothing.
    """
    root = root.rstrip("/")
    is_day = F.col("batch_date") == F.lit(day)
    gone = [d for d in withdrawn_dates(spark, root) if d != day]
    if gone:
        valid, records = (df.where(~F.col("batch_date").isin(gone)) for df in (valid, records))
    spark.createDataFrame([(day,)], "batch_date date").write.mode("append").parquet(f"{root}/withdrawn")

    incremental.replace_snapshot(spark, questions, valid.where(~is_day), valid.select("batch_file").distinct(), root)
    merged = merge_tag_sets(stored_tags, records.where(~is_day))
    lake.publish({"question_tags": ("model", merged)}, root)

    ids = valid.where(is_day).select("id").union(records.where(is_day).select("question_id")).distinct()
    ids = lake.stage(ids, f"{lake.new_work_dir(root)}/ids")
    tags = tag_changes(stored_tags, records, day, ids)
    changed = (ids.join(question_changes(questions, valid, day, ids), "id", "left").join(tags, "id", "left")
               .fillna(0, ["tags_lost", "tags_regained"]).fillna("none", ["question_change"]))
    return (changed.where("question_change != 'none' or tags_lost + tags_regained > 0")
            .select("id", "question_change", *STATE_VALUES, "tags_lost", "tags_regained"))
