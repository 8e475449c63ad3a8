"""Fact builders for the question star schema.

``fact_question`` is one narrow projection of the fingerprinted questions: no
shuffle.  ``fact_question_tag`` replaces the tag text of every source pair by
its key; repeats, orphans and null tags all stay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstar.functions.calendar import date_of, question_status
from tagstar.functions.fingerprint import with_row_hash
from tagstar.operators.dimensions import attach_key, date_dimension, key_dimension
from tagstar.sources.tables import QUESTION_COLUMNS

TIMESTAMP_ROLES = {"creation": "creation_ts", "closed": "closed_ts", "deletion": "deletion_ts"}
DATE_ROLES = {"creation": "creation_date", "closed": "closed_date", "deletion": "deletion_date"}

FACT_QUESTION_COLUMNS = [
    "id", "owner_user_id", "score", "answer_count", "status",
    "creation_ts", "creation_date", "closed_ts", "closed_date",
    "deletion_ts", "deletion_date", "hash_key",
]
TAG_PAIR_HASHED = ["id", "tag"]


def fingerprint_questions(questions: DataFrame) -> DataFrame:
    """Questions with ``hash_key`` over the seven source columns."""
    return with_row_hash(questions.select(*QUESTION_COLUMNS), QUESTION_COLUMNS)


def fingerprint_question_tags(pairs: DataFrame) -> DataFrame:
    """Question-tag rows with ``hash_key`` over id then tag (the position is not hashed)."""
    return with_row_hash(pairs.select("src_pos", "id", "tag"), TAG_PAIR_HASHED)


def fact_question(questions_hash: DataFrame, others: Sequence[str] = ()) -> DataFrame:
    """Every question with its dates, status and ``others``; the hash is carried, not recomputed."""
    dated = questions_hash.withColumns({
        "creation_date": date_of(F.col("creation_ts")),
        "closed_date": date_of(F.col("closed_ts")),
        "deletion_date": date_of(F.col("deletion_ts")),
        "status": question_status(),
    })
    return dated.select(*FACT_QUESTION_COLUMNS, *others)


def dim_date(questions: DataFrame) -> DataFrame:
    """Date dimension over the three question timestamps."""
    return date_dimension(questions, list(TIMESTAMP_ROLES.values()))


def dim_tag(pairs: DataFrame) -> DataFrame:
    """Tag dimension: distinct exact tags keyed by first source position."""
    return key_dimension(pairs, "tag", "src_pos", "tag_id")


def fact_question_tag(pairs_hash: DataFrame, tags: DataFrame) -> DataFrame:
    """Bridge rows: ``question_id``, ``tag_id``, ``hash_key``, one per source row."""
    keyed = attach_key(pairs_hash.select("id", "tag", "hash_key"), tags, "tag", "tag_id")
    return keyed.select(F.col("id").alias("question_id"), "tag_id", "hash_key")
