"""Headed CSV files of questions and question-tag pairs.

Every field is read as text (doubled quotes inside quoted fields, quoted
line breaks, no trimming), then null tokens are applied per column and the
text is typed with the same strict parsers as the change extracts: ``NA`` or
empty is a missing question value, while for tags only an empty field is
missing, so a tag spelled ``null`` or ``NA`` stays text.  Malformed values
do not raise; they come back in ``reason`` so callers can quarantine rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstar.functions.parse import clean_text, parse_integer, parse_timestamp

# Source header -> (column, type) of a question file.
QUESTION_HEADER = {
    "ID": ("id", "bigint"),
    "CreationDate": ("creation_ts", "timestamp"),
    "ClosedDate": ("closed_ts", "timestamp"),
    "DeletionDate": ("deletion_ts", "timestamp"),
    "Score": ("score", "int"),
    "OwnerUserId": ("owner_user_id", "bigint"),
    "AnswerCount": ("answer_count", "int"),
}

TEXT_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                "nullValue": None, "emptyValue": ""}


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Every column of a headed CSV as text; no null token is applied yet."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    reader = spark.read.schema(schema).option("enforceSchema", "false")  # a file with another header is refused
    for k, v in TEXT_OPTIONS.items():
        if v is not None:
            reader = reader.option(k, v)
    return reader.csv(path)


def questions_from_text(text: DataFrame) -> DataFrame:
    """Typed questions with ``reason`` (null when every field is well formed)."""
    typed, problems = {}, []
    for src, (name, kind) in QUESTION_HEADER.items():
        cleaned = clean_text(F.col(src))
        value, ok = parse_timestamp(cleaned) if kind == "timestamp" else parse_integer(cleaned, kind)
        typed[name] = value
        problems.append(F.when(~ok, F.lit(f"{src}: malformed")))
    problems.append(F.when(typed["id"].isNull(), F.lit("ID: missing")))
    reason = F.concat_ws("; ", *problems)
    return text.select(*[v.alias(k) for k, v in typed.items()], F.when(reason != "", reason).alias("reason"))


def read_questions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Questions from headed CSV files at ``path``: seven typed columns plus ``reason``."""
    return questions_from_text(read_csv_text(spark, path, list(QUESTION_HEADER)))


def tags_from_text(text: DataFrame, id_col: str = "ID", tag_col: str = "Tag") -> DataFrame:
    """``id, tag, reason`` from text pairs: only an empty tag field is null."""
    qid, ok = parse_integer(clean_text(F.col(id_col), ("",)), "bigint")
    tag = F.when(F.col(tag_col) != "", F.col(tag_col))
    reason = F.when(~ok | qid.isNull(), F.lit(f"{id_col}: malformed or missing"))
    return text.select(qid.alias("id"), tag.alias("tag"), reason.alias("reason"))
