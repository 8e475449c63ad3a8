"""The daily full reload of the question star schema.

Data flow:

    questions -----> fingerprint -> stage --+                     +-> dim_date -> stage -+
                                            +-> row-count checks -+                      +-> uniqueness checks
    question_tags -> fingerprint -> stage --+                     +-> dim_tag --> stage -+          |
                                                                                                    v
              publish raw copies, dimensions and facts (computed in place) -> load the warehouse

The hashed sources and the dimensions are staged under a run folder first;
only when every row-count and uniqueness check has passed are the tables
published under the lake root (the facts computed straight into place) and
loaded into the warehouse, so a failed check publishes nothing.
Publishing writes a new version of every table and commits the run in the
lake's manifest, so rerunning the same inputs, also after a stop midway,
makes identical tables current and deletes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tagstar.operators import facts, quality
from tagstar.sources import lake

MODEL_TABLES = ["dim_date", "dim_tag", "fact_question", "fact_question_tag"]
RAW_TABLES = ["questions_hash", "question_tags_hash"]


@dataclass
class StarSchema:
    """The staged tables of one run."""
    questions_hash: DataFrame
    question_tags_hash: DataFrame
    dim_date: DataFrame
    dim_tag: DataFrame
    fact_question: DataFrame
    fact_question_tag: DataFrame

    def zones(self) -> dict[str, tuple[str, DataFrame]]:
        return {
            "questions_hash": ("raw", self.questions_hash),
            "question_tags_hash": ("raw", self.question_tags_hash),
            "dim_date": ("model", self.dim_date),
            "dim_tag": ("model", self.dim_tag),
            "fact_question": ("model", self.fact_question),
            "fact_question_tag": ("model", self.fact_question_tag),
        }


def stage_sources(questions: DataFrame, pairs: DataFrame, staging: str) -> tuple[DataFrame, DataFrame]:
    """Fingerprint and stage both sources; raise unless each copy has the source's row count."""
    qh = lake.stage(facts.fingerprint_questions(questions), f"{staging}/questions_hash")
    th = lake.stage(facts.fingerprint_question_tags(pairs), f"{staging}/question_tags_hash")
    counts = quality.row_count_report("questions", questions, qh).unionByName(
        quality.row_count_report("question_tags", pairs, th))
    quality.require(counts, "row-count check")
    return qh, th


def build_checked_model(questions: DataFrame, pairs: DataFrame, staging: str) -> StarSchema:
    """The model with staged sources and dimensions and facts derived lazily from them.

    Both checks run here (row counts on the staged copies, uniqueness on
    the staged dimensions), so writing the facts afterwards is safe; they
    are computed once, wherever they are written.
    """
    qh, th = stage_sources(questions, pairs, staging)
    tags = lake.stage(facts.dim_tag(th), f"{staging}/dim_tag")
    dates = lake.stage(facts.dim_date(qh), f"{staging}/dim_date")
    model = StarSchema(qh, th, dates, tags, facts.fact_question(qh), facts.fact_question_tag(th, tags))
    quality.require(uniqueness_checks(model), "uniqueness check")
    return model


def uniqueness_checks(model: StarSchema) -> DataFrame:
    return quality.uniqueness_report("dim_date", model.dim_date, "date").unionByName(
        quality.uniqueness_report("dim_tag", model.dim_tag, "tag"))


def build_star_schema(questions: DataFrame, pairs: DataFrame, root: str, staging: str,
                      database: str = "warehouse", load_mode: str = "overwrite") -> DataFrame:
    """Run the whole reload; return ``table_name, zone, row_count`` of the published tables.

    Only the hashed sources and the two (small) dimensions are staged: both
    checks run on them.  The facts are derived from the staged copies and
    written once, straight into the model zone, after every check passed.
    Raises ``quality.CheckFailed`` before publishing anything when a check
    fails.
    """
    model = build_checked_model(questions, pairs, staging)
    manifest = lake.publish(model.zones(), root)
    spark = questions.sparkSession
    lake.load_warehouse(spark, {t: lake.current_location(spark, root, t) for t in MODEL_TABLES},
                        database, f"{root.rstrip('/')}/warehouse", load_mode)
    return manifest
