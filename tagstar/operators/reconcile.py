"""Comparisons before and after a load: daily extracts with each other, tables row for row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = 4096


def reconcile_extracts(questions: DataFrame, feed: DataFrame, valid: DataFrame, archives: DataFrame,
                       records: DataFrame) -> DataFrame:
    """Per calendar date: files of both extracts, new questions, those without tags, and unknown ids.

    ``valid`` and ``records`` are the valid rows of ``feed`` and ``archives``.
    A question is new on the earliest date of its valid lines; a tag record is
    unknown when its question is neither stored nor delivered by that date.
    """
    known = questions.select(F.col("id").alias("question_id"))
    fresh = (valid.groupBy(F.col("id").alias("question_id")).agg(F.min("batch_date").alias("first_date"))
             .join(known, "question_id", "left_anti"))
    named = records.select("question_id", "batch_date").distinct()
    tagged = named.withColumnRenamed("batch_date", "first_date").withColumn("_tagged", F.lit(True))
    new = (fresh.join(tagged, ["question_id", "first_date"], "left").groupBy(F.col("first_date").alias("batch_date"))
           .agg(F.count("*").alias("new_questions"), F.count_if(F.col("_tagged").isNull()).alias("untagged_questions")))
    unknown = (named.join(known, "question_id", "left_anti").join(fresh, "question_id", "left")
               .where(F.col("first_date").isNull() | (F.col("first_date") > F.col("batch_date")))
               .groupBy("batch_date").agg(F.count("*").alias("unknown_questions")))
    question_files = feed.groupBy("batch_date").agg(F.count_distinct("batch_file").alias("question_files"))
    tag_files = archives.groupBy("batch_date").agg(F.count_distinct("path").alias("tag_files"))
    dates = feed.select("batch_date").union(archives.select("batch_date"))
    calendar = (dates.agg(F.min("batch_date").alias("low"), F.max("batch_date").alias("high")).where("low is not null")
                .select(F.explode(F.sequence("low", "high", F.expr("INTERVAL 1 DAY"))).alias("batch_date")))
    for counts in (question_files, tag_files, new, unknown):
        calendar = calendar.join(counts, "batch_date", "left")
    return calendar.select("batch_date", "question_files", "tag_files", "new_questions", "untagged_questions",
                           "unknown_questions").fillna(0)


def _comparable(field: T.StructField) -> Column:
    """A column as a headed CSV folder can hold it: no empty text, no fractions of a second."""
    column = F.col(field.name)
    if isinstance(field.dataType, T.StringType):
        column = F.nullif(column, F.lit(""))
    elif isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
        column = F.substring(column.cast("string"), 1, 19)
    return column.alias(field.name)


def _unequal_buckets(sides: DataFrame) -> DataFrame:
    """Buckets of ``sides`` whose rows differ: two 64-bit hashes of every row, summed by side in halves.

    The sums of equal rows cancel out.  Nulls are hashed as such.
    """
    content = [c for c in sides.columns if c not in ("_side", "_bucket")]
    whole = [*content, *(F.isnull(c) for c in content)]
    hashes = [F.xxhash64(*whole), F.xxhash64(F.lit("second"), *whole)]
    halves = [half for h in hashes for half in (h.bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(h, 32))]
    sums = [F.sum(F.col("_side") * half).alias(f"_s{i}") for i, half in enumerate([F.lit(1), *halves])]
    return sides.groupBy("_bucket").agg(*sums).where(" or ".join(f"_s{i} <> 0" for i in range(len(sums)))).select("_bucket")


def row_differences(expected: DataFrame, found: DataFrame) -> DataFrame:
    """``missing_rows, extra_rows`` of ``found``, equal rows matched one to one.

    Every expected row counts +1 and every found one -1 for its contents, so
    one grouped sum compares tables of any size, repeated rows included.  Only
    buckets of rows that differ are compared row for row, so equal tables are
    not shuffled.
    """
    columns = [_comparable(f) for f in expected.schema.fields]
    sides = expected.select(*columns, F.lit(1).alias("_side")).unionByName(found.select(*columns, F.lit(-1).alias("_side")))
    sides = sides.withColumn("_bucket", F.pmod(F.xxhash64(*expected.columns), F.lit(BUCKETS)))
    unequal = F.broadcast(_unequal_buckets(sides))
    surplus = sides.join(unequal, "_bucket", "left_semi").groupBy(*expected.columns).agg(F.sum("_side").alias("_surplus"))
    total = lambda sign: F.coalesce(F.sum(F.greatest(sign * F.col("_surplus"), F.lit(0))), F.lit(0)).cast("long")
    return surplus.agg(total(F.lit(1)).alias("missing_rows"), total(F.lit(-1)).alias("extra_rows"))
