"""Reports over the question star schema and the question snapshot.

All reports are grouped aggregates with partial (map-side) aggregation, so a
hot group costs one row per task before the shuffle.  Dimension joins are to
``dim_date``, whose size is bounded by the calendar, so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagstar.functions.calendar import date_of, question_status
from tagstar.operators.facts import DATE_ROLES, TIMESTAMP_ROLES


def _activity_measures():
    return [
        F.count("id").alias("question_count"),
        F.count("answer_count").alias("answer_count_non_null"),
        F.sum("answer_count").cast("long").alias("answer_total"),
    ]


def monthly_activity(fact: DataFrame, dates: DataFrame, role: str = "creation") -> DataFrame:
    """Per year and month of a date role: questions, non-null answer counts, answers.

    A left join keeps every question; an undated question lands in the
    null group.  ``dates`` is the date dimension (broadcast: at most one row
    per calendar day).
    """
    date_col = DATE_ROLES[role]
    d = F.broadcast(dates.select(F.col("date").alias("_d"), "year", "month"))
    joined = fact.select("id", "answer_count", date_col).join(d, F.col(date_col) == F.col("_d"), "left")
    return joined.groupBy("year", "month").agg(*_activity_measures())


def monthly_activity_by_role(questions: DataFrame) -> DataFrame:
    """The monthly report for each of the creation, closed and deletion roles.

    One scan: each question is expanded to its three role dates by an
    ``unpivot`` before a single grouped aggregate.
    """
    stacked = questions.select("id", "answer_count", *TIMESTAMP_ROLES.values()).unpivot(
        ["id", "answer_count"], list(TIMESTAMP_ROLES.values()), "_col", "_ts")
    role = F.regexp_replace("_col", "_ts$", "")
    dated = stacked.select(role.alias("role"), "id", "answer_count",
                           F.year("_ts").alias("year"), F.month("_ts").alias("month"))
    return dated.groupBy("role", "year", "month").agg(*_activity_measures())


def questions_per_tag(bridge: DataFrame, fact: DataFrame, tags: DataFrame) -> DataFrame:
    """Per tag of ``tags``: bridge rows whose question exists in ``fact``.

    A semi join drops orphan rows (sort-merge on the question id, which is
    not skewed); counting per tag is a partial aggregate, so a hot tag costs
    one row per task; tags whose rows are all orphans come back with 0.
    """
    present = bridge.select("question_id", "tag_id").join(
        fact.select(F.col("id").alias("question_id")), "question_id", "left_semi")
    counts = present.groupBy("tag_id").agg(F.count(F.lit(1)).alias("question_count"))
    return (tags.select("tag_id", "tag").join(counts, "tag_id", "left")
            .select("tag_id", "tag", F.coalesce("question_count", F.lit(0)).cast("long").alias("question_count")))


def status_by_month(questions: DataFrame) -> DataFrame:
    """Questions per creation year, month and status."""
    return (questions.select(F.year("creation_ts").alias("year"), F.month("creation_ts").alias("month"),
                             question_status().alias("status"))
            .groupBy("year", "month", "status").agg(F.count(F.lit(1)).alias("question_count")))


def activity_rollup(questions: DataFrame) -> DataFrame:
    """Questions and answers per year, quarter and month with subtotals and a grand total."""
    dated = questions.where(F.col("creation_ts").isNotNull()).select(
        F.year("creation_ts").alias("year"), F.quarter("creation_ts").alias("quarter"),
        F.month("creation_ts").alias("month"), "answer_count")
    rolled = dated.rollup("year", "quarter", "month").agg(
        F.count(F.lit(1)).alias("question_count"),
        F.sum("answer_count").cast("long").alias("answer_total"),
        F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, "month").when(F.col("_gid") == 1, "quarter")
             .when(F.col("_gid") == 3, "year").otherwise("total"))
    return rolled.select(level.alias("level"), "year", "quarter", "month", "question_count", "answer_total")


def weekday_hour_activity(questions: DataFrame) -> DataFrame:
    """Questions per weekday (Monday 0) and hour of creation."""
    ts = F.col("creation_ts")
    return (questions.where(ts.isNotNull())
            .select(F.weekday(ts).alias("weekday"), F.hour(ts).alias("hour"))
            .groupBy("weekday", "hour").agg(F.count(F.lit(1)).alias("question_count")))


def owner_monthly_active(questions: DataFrame) -> DataFrame:
    """Exact distinct owners and questions per creation month.

    Distinct owners are counted with a two-level aggregate: first on
    (month, owner), then per month, so no task holds a month's owner set.
    """
    dated = questions.where(F.col("creation_ts").isNotNull()).select(
        F.year("creation_ts").alias("year"), F.month("creation_ts").alias("month"), "owner_user_id")
    per_owner = dated.groupBy("year", "month", "owner_user_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_owner.groupBy("year", "month").agg(
        F.count("owner_user_id").alias("active_owners"),
        F.sum("_n").cast("long").alias("question_count"))


def owner_activity(questions: DataFrame) -> DataFrame:
    """Per non-null owner: questions, total score, closures, deletions, active period."""
    return (questions.where(F.col("owner_user_id").isNotNull())
            .groupBy("owner_user_id").agg(
                F.count(F.lit(1)).alias("question_count"),
                F.sum("score").cast("long").alias("total_score"),
                F.count("closed_ts").alias("closed_count"),
                F.count("deletion_ts").alias("deleted_count"),
                F.min("creation_ts").alias("first_creation_ts"),
                F.max("creation_ts").alias("last_creation_ts")))


def validate_questions(questions: DataFrame) -> DataFrame:
    """One row per (question, broken consistency rule)."""
    c, cl, d, a = (F.col(n) for n in ("creation_ts", "closed_ts", "deletion_ts", "answer_count"))
    rules = [
        F.when(c.isNull(), F.lit("creation_missing")),
        F.when(cl < c, F.lit("closed_before_creation")),
        F.when(d < c, F.lit("deleted_before_creation")),
        F.when(a < 0, F.lit("negative_answer_count")),
    ]
    broken = questions.select("id", F.explode(F.array(*rules)).alias("rule"))
    return broken.where(F.col("rule").isNotNull())


def closure_rate_by_year(questions: DataFrame) -> DataFrame:
    """Per non-null owner and creation year: questions, closures and the share closed."""
    return (questions.where(F.col("owner_user_id").isNotNull())
            .groupBy("owner_user_id", F.year("creation_ts").alias("year"))
            .agg(F.count(F.lit(1)).alias("question_count"), F.count("closed_ts").alias("closed_count"))
            .withColumn("closed_share", F.col("closed_count") / F.col("question_count")))


def open_by_day(questions: DataFrame) -> DataFrame:
    """Per date seen in any timestamp: questions created, closed, deleted, and open at its end.

    Each question adds one on its creation date and takes it back on the date
    it was first closed or deleted, if that is later, else at once.  The
    running total goes over one row per calendar date.
    """
    created, closed, deleted = (date_of(F.col(c)) for c in ("creation_ts", "closed_ts", "deletion_ts"))
    ended = F.when(created.isNotNull(), F.greatest(created, F.least(closed, deleted)))
    ended = F.when(closed.isNotNull() | deleted.isNotNull(), ended)
    kinds = {"created": created, "closed": closed, "deleted": deleted, "ended": ended}
    events = questions.select(F.inline(F.array(*[F.struct(d.alias("date"), F.lit(k).alias("kind")) for k, d in kinds.items()])))
    count = lambda kind: F.count(F.when(F.col("kind") == kind, 1))
    daily = events.where("date is not null").groupBy("date").agg(*[count(k).alias(f"{k}_count") for k in kinds])
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("date", "created_count", "closed_count", "deleted_count",
                        F.sum(F.col("created_count") - F.col("ended_count")).over(so_far).alias("open_count"))


def retention_by_cohort(questions: DataFrame) -> DataFrame:
    """Per month of an owner's first question and later month: how many of these owners ask again.

    Owners are reduced to one row per month before anything is ranked, so a
    busy owner weighs no more than the months covered.
    """
    active = (questions.where("owner_user_id is not null and creation_ts is not null")
              .select("owner_user_id", F.trunc(date_of(F.col("creation_ts")), "month").alias("month")).distinct())
    cohort = F.min("month").over(Window.partitionBy("owner_user_id"))
    later = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    counts = (active.withColumn("cohort_month", cohort).groupBy("cohort_month", later.cast("int").alias("months_later"))
              .agg(F.count(F.lit(1)).alias("active_owners")))
    size = F.max(F.when(F.col("months_later") == 0, F.col("active_owners"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).select(
        "cohort_month", "months_later", "cohort_size", "active_owners",
        (F.col("active_owners") / F.col("cohort_size")).alias("retained_share"))
