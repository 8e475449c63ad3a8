"""The daily question change extracts: validation, typing and quarantine.

A feed row is one CSV line of an extract file, every field still text.
Lines delivered more than once (same file and line number) are one line.
Each field is trimmed of spaces, ``NA`` or empty text is null, integers are
an optional sign and ASCII digits with an optional ``.0``, timestamps are
``yyyy-MM-dd`` then ``T`` or a space then ``HH:mm:ss`` with an optional
``Z``, read as written.  A line is valid when every field is null or well
formed, the id is present and positive and the answer count is not
negative.  Invalid lines go to quarantine with the reasons and raw text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstar.functions.calendar import hours_between
from tagstar.functions.parse import clean_text, parse_integer, parse_timestamp

# Raw field -> (typed column, type) of a question extract line.
FEED_FIELDS = {
    "id": ("id", "bigint"),
    "creation_date": ("creation_ts", "timestamp"),
    "closed_date": ("closed_ts", "timestamp"),
    "deletion_date": ("deletion_ts", "timestamp"),
    "score": ("score", "int"),
    "owner_user_id": ("owner_user_id", "bigint"),
    "answer_count": ("answer_count", "int"),
}
LINE_KEY = ["batch_file", "line_no"]
TYPED_COLUMNS = ["batch_file", "line_no", "batch_date", "received_ts", "id", "creation_ts",
                 "closed_ts", "deletion_ts", "score", "owner_user_id", "answer_count"]
QUESTION_STATE = ["id", "creation_ts", "closed_ts", "deletion_ts", "score", "owner_user_id", "answer_count"]


def typed_lines(feed: DataFrame) -> DataFrame:
    """Every feed row with typed columns, ``valid`` and ``reason`` (null when valid).

    Row-wise only: no deduplication, so it also serves streaming reads.
    """
    cleaned = feed.withColumns({f"_c_{raw}": clean_text(F.col(raw)) for raw in FEED_FIELDS})
    typed = {}
    problems = []
    for raw, (name, kind) in FEED_FIELDS.items():
        text = F.col(f"_c_{raw}")
        typed[f"_t_{name}"] = (parse_timestamp(text) if kind == "timestamp" else parse_integer(text, kind))[0]
        # text that is there gives a value, or else it is malformed
        problems.append(F.when(text.isNotNull() & F.col(f"_t_{name}").isNull(), F.lit(f"{raw}: malformed")))
    problems.append(F.when(F.col("_c_id").isNull(), F.lit("id: missing")))
    problems.append(F.when(F.col("_t_id") <= 0, F.lit("id: not positive")))
    problems.append(F.when(F.col("_t_answer_count") < 0, F.lit("answer_count: negative")))
    # a step each, so that no field is read more than once
    checked = cleaned.withColumns(typed).withColumn("reason", F.nullif(F.concat_ws("; ", *problems), F.lit("")))
    return checked.withColumn("valid", F.col("reason").isNull()).drop(*(f"_c_{raw}" for raw in FEED_FIELDS))


def distinct_lines(feed: DataFrame) -> DataFrame:
    """One row per delivered line (repeats are identical copies)."""
    return feed.dropDuplicates(LINE_KEY)


def valid_rows(checked: DataFrame) -> DataFrame:
    """Typed valid lines of ``typed_lines`` output."""
    return checked.where("valid").select(
        "batch_file", "line_no", "batch_date", "received_ts",
        *[F.col(f"_t_{n}").alias(n) for n in QUESTION_STATE])


def quarantine_rows(checked: DataFrame) -> DataFrame:
    """Invalid lines with their key, raw fields and reason."""
    return checked.where(~F.col("valid")).select(
        "batch_file", "line_no", "batch_date", "received_ts",
        F.col("id").alias("raw_id"), *[F.col(c).alias(f"raw_{c}") for c in list(FEED_FIELDS)[1:]],
        "reason")


def ingest(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid typed lines, quarantined lines)``, each delivered line once."""
    checked = typed_lines(distinct_lines(feed))
    return valid_rows(checked), quarantine_rows(checked)


def feed_summary(feed: DataFrame) -> DataFrame:
    """Per extract file: rows delivered, distinct, valid and invalid lines, lateness.

    Two-level aggregation: first per line (copies collapse), then per file,
    so no task holds a file's set of line numbers.
    """
    checked = typed_lines(feed)
    per_line = checked.groupBy("batch_file", "line_no").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.first("batch_date").alias("batch_date"),
        F.min(F.col("valid").cast("int")).alias("_valid"),
        F.max("received_ts").alias("_received"))
    per_file = per_line.groupBy("batch_file").agg(
        F.first("batch_date").alias("batch_date"),
        F.sum("_copies").cast("long").alias("delivered_rows"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.sum("_valid").cast("long").alias("valid_lines"),
        F.max("_received").alias("_latest"))
    midnight_after = F.date_add("batch_date", 1).cast("timestamp_ntz")
    lateness = hours_between(F.col("_latest"), midnight_after)
    return per_file.select("batch_file", "batch_date", "delivered_rows", "distinct_lines", "valid_lines",
                           (F.col("distinct_lines") - F.col("valid_lines")).alias("invalid_lines"),
                           lateness.cast("double").alias("lateness_hours"))


def arrival_delays(feed: DataFrame) -> DataFrame:
    """Per extract file: lines, and the smallest, median and largest hours from the day's end to their arrival.

    ``median`` keeps one counter per distinct arrival time of a file, not one per line.
    """
    lines = feed.dropDuplicates(["batch_file", "line_no"])
    delay = hours_between(F.col("received_ts"), F.date_add("batch_date", 1).cast("timestamp_ntz"))
    return lines.groupBy("batch_file").agg(
        F.count(F.lit(1)).alias("line_count"), F.min(delay).alias("min_hours"),
        F.median(delay).alias("median_hours"), F.max(delay).alias("max_hours"))
