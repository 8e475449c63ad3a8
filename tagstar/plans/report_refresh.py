"""Keeping both published reports current by signed daily changes instead of recounts.

Only questions that an extract names are compared with their earlier state.
A question that changes takes its old figures out of one report row and puts
the new ones into another; a tag counts for a question from the day both are
known until the day a later set of tags leaves it out.  Every run publishes,
in one commit, the state it reached, both reports, the rows each day changed
and the dates it loaded, so a run that stops earlier leaves no trace.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagstar.operators.merging import merge_tag_sets
from tagstar.sources import lake

MONTHS, TAGS = "monthly_activity", "questions_per_tag"
ROW = ["report", "year", "month", "tag"]
FIGURES = ["question_count", "answer_count_non_null", "answer_total"]
STATE = ["creation_ts", "answer_count"]


def no_date() -> Column:
    """The date of what was known before any extract."""
    return F.lit(None).cast("date")


def _month_figures(rows: DataFrame, sign: Column) -> DataFrame:
    """What questions (``batch_date, creation_ts, answer_count``) add to the monthly report, or take from it."""
    answers = F.col("answer_count")
    return rows.groupBy("batch_date", F.lit(MONTHS).alias("report"), F.year("creation_ts").alias("year"),
                        F.month("creation_ts").alias("month"), F.lit(None).cast("string").alias("tag")).agg(
        F.sum(sign).alias("question_count"), F.sum(F.when(answers.isNotNull(), sign).otherwise(0)).alias("answer_count_non_null"),
        F.sum(F.coalesce(sign * answers, F.lit(0))).alias("answer_total"))


def _tag_figures(rows: DataFrame, sign: Column) -> DataFrame:
    """What question-tag pairs (``batch_date, tag``) add to the tag report, or take from it."""
    none = F.lit(None).cast("int")
    return rows.groupBy("batch_date", F.lit(TAGS).alias("report"), none.alias("year"), none.alias("month"), "tag").agg(
        F.sum(sign).alias("question_count"), F.lit(0).cast("long").alias("answer_count_non_null"),
        F.lit(0).cast("long").alias("answer_total"))


def base_figures(questions: DataFrame, tags: DataFrame) -> DataFrame:
    """Both reports counted in full, with a null ``batch_date``."""
    one = F.lit(1).cast("long")
    carried = tags.join(questions.select(F.col("id").alias("question_id")), "question_id", "left_semi")
    return _month_figures(questions.withColumn("batch_date", no_date()), one).unionByName(
        _tag_figures(carried.select("question_id", "tag").distinct().withColumn("batch_date", no_date()), one))


def question_deltas(questions: DataFrame, daily: DataFrame) -> DataFrame:
    """Signed changes of the monthly report by the states ``daily`` (``id, batch_date`` and values)."""
    before = questions.join(daily.select("id").distinct(), "id", "left_semi").withColumn("batch_date", no_date())
    order = Window.partitionBy("id").orderBy(F.col("batch_date").asc_nulls_first())
    states = before.unionByName(daily).withColumn("now", F.struct(*STATE)).withColumn("old", F.lag("now").over(order))
    signed = lambda state, sign: F.struct(F.lit(sign).cast("long").alias("sign"), F.col(state).alias("state"))
    changes = (states.where("batch_date is not null and not (now <=> old)")
               .select("batch_date", F.inline(F.array(signed("now", 1), signed("old", -1)))).where("state is not null"))
    return _month_figures(changes.select("batch_date", "sign", "state.*"), F.col("sign"))


def tag_deltas(questions: DataFrame, tags: DataFrame, daily: DataFrame, records: DataFrame) -> DataFrame:
    """Signed changes of the tag report by new questions and by the whole tag sets in ``records``."""
    first_seen = daily.groupBy(F.col("id").alias("question_id")).agg(F.min("batch_date").alias("since"))
    known = questions.select(F.col("id").alias("question_id"))
    new = first_seen.join(known, "question_id", "left_anti")
    touched = records.select("question_id").union(new.select("question_id")).distinct()
    exists = known.join(touched, "question_id", "left_semi").withColumn("since", no_date()).unionByName(new)
    sets = (tags.join(touched, "question_id", "left_semi").select("question_id", "tag", no_date().alias("starts"))
            .union(records.select("question_id", "tag", "batch_date")).distinct())
    # the next date with another set; base rows come first
    day = F.coalesce(F.unix_date("starts"), F.lit(-10_000_000))
    later = Window.partitionBy("question_id").orderBy(day).rangeBetween(1, Window.unboundedFollowing)
    spells = sets.withColumn("ends", F.min("starts").over(later)).join(exists, "question_id")
    one = F.lit(1).cast("long")
    events = spells.select("tag", F.inline(F.array(
        F.struct(F.greatest("starts", "since").alias("batch_date"), one.alias("sign")),
        F.struct(F.when(F.col("ends").isNotNull(), F.greatest("ends", "since")).alias("batch_date"), (-one).alias("sign")))))
    return _tag_figures(events.where("batch_date is not null"), F.col("sign"))


def changed_rows(figures: DataFrame) -> DataFrame:
    """Per day, the report rows whose figures differ from those before it, with the figures after it.

    ``figures`` holds signed changes, and the figures before them with a null date.
    """
    so_far = Window.partitionBy(*ROW).orderBy(F.col("batch_date").asc_nulls_first())
    after = figures.select("batch_date", *ROW, F.greatest(*(F.abs(f) for f in FIGURES)).alias("_moved"),
                           *(F.sum(f).over(so_far).alias(f) for f in FIGURES))
    return _shown(after.where("batch_date is not null and _moved > 0").drop("_moved"))


def _shown(rows: DataFrame) -> DataFrame:
    """Null answer totals where no answer count is known; no answer figures in the tag report."""
    months = F.col("report") == MONTHS
    total = F.when(months & (F.col("answer_count_non_null") > 0), F.col("answer_total"))
    return rows.withColumn("answer_total", total).withColumn(
        "answer_count_non_null", F.when(months, F.col("answer_count_non_null")))


def loaded_dates(spark: SparkSession, root: str) -> set[date]:
    """The extract dates that the reports at ``root`` hold."""
    found = lake.read_versions(spark, root, "loaded_dates")
    return set() if found is None else {r.batch_date for r in found.collect()}


def refresh(spark: SparkSession, questions: DataFrame, tags: DataFrame, valid: DataFrame, records: DataFrame,
            due: list[date], root: str) -> DataFrame:
    """Load the dates ``due`` into the reports at ``root``; return the rows that each day so far changed.

    ``valid`` are typed extract lines and ``records`` typed tag records of
    these dates.  ``questions`` and ``tags`` (``question_id, tag``) are the
    state to start from where ``root`` holds none yet.
    """
    if due:
        if lake.is_published(spark, root, MONTHS):
            questions, tags = (lake.read_current(spark, root, t) for t in ("questions", "question_tags"))
            figures = lake.read_current(spark, root, "figures")
        else:
            figures = base_figures(questions, tags)
        questions, tags = questions.select("id", *STATE), tags.select("question_id", "tag", no_date().alias("batch_date"))
        newest = F.max(F.struct("line_no", "batch_file", *STATE)).alias("_s")
        daily = valid.groupBy("id", "batch_date").agg(newest).select("id", "batch_date", *(f"_s.{c}" for c in STATE))
        run = lake.new_work_dir(root)
        figures = lake.stage(figures.unionByName(question_deltas(questions, daily))
                             .unionByName(tag_deltas(questions, tags, daily, records)), f"{run}/figures")
        totals = (figures.groupBy(*ROW).agg(*(F.sum(f).alias(f) for f in FIGURES)).where("question_count > 0")
                  .withColumn("batch_date", no_date()).select(*figures.columns))
        last = F.max(F.struct("batch_date", *STATE)).alias("_s")
        state = questions.withColumn("batch_date", no_date()).unionByName(daily).groupBy("id").agg(last)
        report = lambda name: _shown(totals.where(F.col("report") == name))
        lake.publish({
            "questions": ("state", state.select("id", *(f"_s.{c}" for c in STATE))),
            "question_tags": ("state", merge_tag_sets(tags, records).select("question_id", "tag")),
            "figures": ("state", totals),
            MONTHS: ("reports", report(MONTHS).select("year", "month", *FIGURES)),
            TAGS: ("reports", report(TAGS).select("tag", "question_count")),
            "changed_rows": ("reports", changed_rows(figures)),
            "loaded_dates": ("state", spark.createDataFrame([(d,) for d in due], "batch_date date"))}, root)
    return lake.read_versions(spark, root, "changed_rows").select("batch_date", *ROW, *FIGURES)
