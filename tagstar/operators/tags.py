"""Tag analytics over questions and their question-tag pairs.

Most of these start from the *tag set* of each question: the distinct
(question, tag) pairs whose question exists, null tag left out, tags compared
exactly.  ``question_tag_set`` joins first and deduplicates second, so one
hash partitioning on the question id serves both the join and the
deduplication (one shuffle per side), and the hot tag never becomes a
shuffle key before a partial aggregate has collapsed it.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagstar.functions.calendar import question_status

# Pairs that one task joins and deduplicates, so that its memory does not grow with the tables.
PAIRS_PER_TASK = 1 << 19
# An owner of more questions than this is spread over several tasks.
MANY_QUESTIONS = 1 << 16

QUESTION_ATTRS = ["creation_ts", "closed_ts", "deletion_ts", "score", "answer_count", "owner_user_id"]


def pair_tasks(pairs: DataFrame) -> int:
    """How many tasks share the work on ``pairs``, so that each has about ``PAIRS_PER_TASK``."""
    return pairs.count() // PAIRS_PER_TASK + 1


def spread(df: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` to ``tasks`` tasks; left to Spark where it has a core for each."""
    return df.repartition(tasks, *keys) if tasks > df.sparkSession.sparkContext.defaultParallelism else df


def question_tag_set(questions: DataFrame, pairs: DataFrame,
                     attrs: Sequence[str] = ()) -> DataFrame:
    """Distinct (id, tag) of existing questions, non-null tags, plus question ``attrs``."""
    tasks = pair_tasks(pairs)
    q = spread(questions.select("id", *attrs), tasks, "id")
    p = spread(pairs.where(F.col("tag").isNotNull()).select("id", "tag"), tasks, "id")
    return p.join(q, "id", "inner").dropDuplicates(["id", "tag"])


def question_tag_lists(questions: DataFrame, pairs: DataFrame, attrs: Sequence[str] = ()) -> DataFrame:
    """One row per question: ``id``, ``attrs`` and its distinct non-null ``tags``, ascending; empty without any."""
    tasks = pair_tasks(pairs)
    lists = (spread(pairs.where(F.col("tag").isNotNull()).select("id", "tag"), tasks, "id")
             .groupBy("id").agg(F.sort_array(F.collect_set("tag")).alias("tags")))
    none = F.array().cast(lists.schema["tags"].dataType)
    return (spread(questions.select("id", *attrs), tasks, "id").join(lists, "id", "left")
            .withColumn("tags", F.coalesce("tags", none)))


def pairs_of_tags(lists: DataFrame) -> DataFrame:
    """``tag_a, tag_b, question_count``: how many ascending ``tags`` lists hold both tags, ``tag_a < tag_b``."""
    later = F.slice("tags", F.col("_at") + 2, F.size("tags"))
    return (lists.select("tags", F.posexplode("tags").alias("_at", "tag_a"))
            .select("tag_a", F.explode(later).alias("tag_b"))
            .groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("question_count")))


def tag_monthly_trend(questions: DataFrame, pairs: DataFrame) -> DataFrame:
    """Distinct questions per tag and creation month (undated questions left out)."""
    qt = question_tag_set(questions.where(F.col("creation_ts").isNotNull()), pairs, ["creation_ts"])
    used = qt.select("tag", F.year("creation_ts").alias("year"), F.month("creation_ts").alias("month"))
    return (spread(used, pair_tasks(pairs), "tag", "year", "month")  # most groups are small, so more pairs need more tasks
            .groupBy("tag", "year", "month").agg(F.count(F.lit(1)).alias("question_count")))


def tag_lifecycle(questions: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per tag: first and last month of use, and the (earliest) month with the most questions."""
    monthly = tag_monthly_trend(questions, pairs).withColumn("_month", F.make_date("year", "month", F.lit(1)))
    peak = F.min(F.struct((-F.col("question_count")).alias("n"), F.col("_month").alias("month")))
    return (monthly.groupBy("tag").agg(F.min("_month").alias("first_month"), F.max("_month").alias("last_month"),
                                       peak.alias("_peak"))
            .select("tag", "first_month", "last_month", F.col("_peak.month").alias("peak_month"),
                    (-F.col("_peak.n")).alias("peak_questions")))


def tag_moves(questions: DataFrame, pairs: DataFrame, many: int = MANY_QUESTIONS) -> DataFrame:
    """Which tags owners drop for which others from one question to their next, and how many owners do so.

    The questions of an owner meet in one task.  Only those of an owner of
    more than ``many`` questions are spread over as many tasks as days: the
    next question is found within each day, and across days from the first
    question of each.
    """
    sets = (pairs.where("tag is not null").groupBy("id").agg(F.array_sort(F.collect_set("tag")).alias("tags")))
    owned = (questions.where("owner_user_id is not null and creation_ts is not null")
             .select("id", "creation_ts", F.col("owner_user_id").alias("owner")))
    # at most one in ``many`` questions, so small at any size
    spread = F.broadcast(owned.groupBy("owner").count().where(F.col("count") > many).select("owner", F.lit(True).alias("_spread")))
    asked = (owned.join(spread, "owner", "left")
             .select("id", "creation_ts", "owner", F.when(F.col("_spread"), F.to_date("creation_ts")).alias("day"))
             .join(sets, "id", "left").withColumn("tags", F.coalesce("tags", F.array().cast("array<string>"))))
    within = Window.partitionBy("owner", "day").orderBy("creation_ts", "id")
    steps = asked.select("owner", "day", "tags", F.lead("tags").over(within).alias("next_tags"),
                         F.row_number().over(within).alias("place"))
    by_day = steps.where("day is not null")
    firsts = (by_day.where("place = 1").select("owner", "day", F.lead("tags").over(
        Window.partitionBy("owner").orderBy("day")).alias("later_tags")))
    last = by_day.where("next_tags is null").join(firsts, ["owner", "day"]).select("owner", "tags", F.col("later_tags").alias("next_tags"))
    moved = (steps.where("next_tags is not null").select("owner", "tags", "next_tags").unionByName(last)
             .select("owner", F.array_except("next_tags", "tags").alias("to"),
                     F.explode(F.array_except("tags", "next_tags")).alias("from_tag"))
             .where(F.size("to") > 0).repartition("owner", "from_tag")  # moved before they multiply by the tags turned to
             .select("owner", "from_tag", F.explode("to").alias("to_tag")))
    per_owner = moved.groupBy("from_tag", "to_tag", "owner").agg(F.count("*").alias("moves"))
    return per_owner.groupBy("from_tag", "to_tag").agg(F.sum("moves").alias("moves"), F.count("*").alias("owners"))


def tag_cooccurrence(questions: DataFrame, pairs: DataFrame) -> DataFrame:
    """Distinct questions carrying each unordered pair of distinct tags, ``tag_a < tag_b``.

    Each question lists the pairs of its own tags, where its tags have met.
    Counting per pair is a partial aggregate, so pairs with a hot tag are
    combined map-side.
    """
    return pairs_of_tags(question_tag_lists(questions, pairs))


def tag_question_counts(questions: DataFrame, pairs: DataFrame) -> DataFrame:
    """Distinct existing questions per non-null tag."""
    return question_tag_set(questions, pairs).groupBy("tag").agg(F.count(F.lit(1)).alias("questions"))


def similar_tags(questions: DataFrame, pairs: DataFrame, min_jaccard: float = 0.2,
                 min_both: int = 5) -> DataFrame:
    """Tag pairs whose question sets overlap by Jaccard similarity."""
    co = tag_cooccurrence(questions, pairs).where(F.col("question_count") >= min_both)
    sizes = tag_question_counts(questions, pairs)
    sa = sizes.select(F.col("tag").alias("tag_a"), F.col("questions").alias("_na"))
    sb = sizes.select(F.col("tag").alias("tag_b"), F.col("questions").alias("_nb"))
    j = co.join(sa, "tag_a").join(sb, "tag_b")
    jac = F.col("question_count") / (F.col("_na") + F.col("_nb") - F.col("question_count"))
    return (j.select("tag_a", "tag_b", F.col("question_count").alias("both"), jac.cast("double").alias("jaccard"))
            .where(F.col("jaccard") >= min_jaccard))


def top_tags_per_year(questions: DataFrame, pairs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most used tags per creation year, ties by tag ascending.

    The ``row_number() <= k`` filter lets Spark insert a per-partition group
    limit before the shuffle, so a year never ships all its tags to one task.
    """
    qt = question_tag_set(questions.where(F.col("creation_ts").isNotNull()), pairs, ["creation_ts"])
    counts = (qt.select(F.year("creation_ts").alias("year"), "tag")
              .groupBy("year", "tag").agg(F.count(F.lit(1)).alias("question_count")))
    w = Window.partitionBy("year").orderBy(F.col("question_count").desc(), F.col("tag"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("year", F.col("rank").cast("int").alias("rank"), "tag", "question_count"))


def owner_tag_affinity(questions: DataFrame, pairs: DataFrame, k: int = 3) -> DataFrame:
    """Each owner's ``k`` most used tags by distinct questions, ties by tag."""
    qt = question_tag_set(questions.where(F.col("owner_user_id").isNotNull()), pairs, ["owner_user_id"])
    # nearly every owner and tag is a group of its own, so tasks grow in number with the pairs, not in size
    tasks = pair_tasks(pairs)
    counts = (spread(qt.select("owner_user_id", "tag"), tasks, "owner_user_id", "tag")
              .groupBy("owner_user_id", "tag").agg(F.count(F.lit(1)).alias("question_count")))
    w = Window.partitionBy("owner_user_id").orderBy(F.col("question_count").desc(), F.col("tag"))
    return (spread(counts, tasks, "owner_user_id").withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("owner_user_id", F.col("rank").cast("int").alias("rank"), "tag", "question_count"))


def tag_health(questions: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per tag: distinct questions, mean score, shares closed, deleted and unanswered."""
    qt = question_tag_set(questions, pairs, ["score", "closed_ts", "deletion_ts", "answer_count"])
    n = F.count(F.lit(1))
    return qt.groupBy("tag").agg(
        n.alias("question_count"),
        F.avg("score").alias("mean_score"),
        (F.count("closed_ts") / n).alias("closed_share"),
        (F.count("deletion_ts") / n).alias("deleted_share"),
        F.try_divide(F.count(F.when(F.col("answer_count") == 0, 1)), F.count("answer_count"))
        .cast("double").alias("unanswered_share"))


def tags_per_question_histogram(questions: DataFrame, pairs: DataFrame) -> DataFrame:
    """How many questions carry 0, 1, 2, ... distinct tags (null tag counts as a tag)."""
    per_q = (pairs.select("id", "tag").dropDuplicates(["id", "tag"])
             .groupBy("id").agg(F.count(F.lit(1)).alias("_n")))
    counted = questions.select("id").join(per_q, "id", "left")
    return (counted.select(F.coalesce("_n", F.lit(0)).cast("int").alias("tag_count"))
            .groupBy("tag_count").agg(F.count(F.lit(1)).alias("question_count")))


def new_tags_by_month(questions: DataFrame, pairs: DataFrame) -> DataFrame:
    """Tags counted in the creation month of their first use on an existing question."""
    qt = question_tag_set(questions.where(F.col("creation_ts").isNotNull()), pairs, ["creation_ts"])
    first = qt.groupBy("tag").agg(F.min("creation_ts").alias("_first"))
    return (first.select(F.year("_first").alias("year"), F.month("_first").alias("month"))
            .groupBy("year", "month").agg(F.count(F.lit(1)).alias("new_tags")))


def questions_without_tags(questions: DataFrame, pairs: DataFrame) -> DataFrame:
    """Questions with no pair row at all (a null-tag row counts as a row)."""
    return (questions.join(pairs.select("id"), "id", "left_anti")
            .select("id", question_status().alias("status")))


def canonical_tag_text(tag: str | None) -> str | None:
    """NFC normalisation, then surrounding Unicode white space removed, then lower case."""
    if tag is None:
        return None
    return unicodedata.normalize("NFC", tag).strip().lower()


@F.pandas_udf(T.StringType())
def canonical_tag(tags: pd.Series) -> pd.Series:
    """Vectorised ``canonical_tag_text`` over an Arrow batch of tags."""
    return tags.map(canonical_tag_text, na_action="ignore")


def tag_spelling_variants(pairs: DataFrame) -> DataFrame:
    """Exact tags whose canonical form is shared with another exact tag.

    Rows are first reduced to one per distinct tag (partial aggregate), so
    the Python canonicaliser runs once per distinct tag, not per row.
    """
    per_tag = (pairs.where(F.col("tag").isNotNull()).groupBy("tag")
               .agg(F.count(F.lit(1)).alias("rows")))
    canon = per_tag.withColumn("canonical", canonical_tag("tag"))
    shared = (canon.groupBy("canonical").agg(F.count(F.lit(1)).alias("_spellings"))
              .where(F.col("_spellings") > 1).select("canonical"))
    return canon.join(shared, "canonical").select("tag", "canonical", "rows")
