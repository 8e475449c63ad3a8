"""Stages of a corpus pipeline: each takes ``(spark, docs, source_dir)`` and returns a DataFrame.

Filtering and mixing stages return the columns of ``docs``.  Rows without an
id cannot be matched to a decision and are left out by the stages that drop
copies; a row that repeats another one whole counts as its copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstar.llm.exact import exact_duplicates
from tagstar.llm.jobs import TOXIC_FROM, pack_tokens
from tagstar.llm.mixing import mix_sources
from tagstar.llm.simhash import simhash_duplicates
from tagstar.llm.toxicity import fit_toxicity, with_toxicity
from tagstar.sources.tables import read_source


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is in ``kept``, each once."""
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave out documents that the toxicity model rejects."""
    model = fit_toxicity(read_source(spark, source_dir, "documents"), read_source(spark, source_dir, "labels"))
    return with_toxicity(docs, model, "_toxicity").where(F.col("_toxicity") < TOXIC_FROM).drop("_toxicity")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return _only(docs, exact_duplicates(docs).where("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each SimHash group: the one with the smallest id."""
    return _only(docs, simhash_duplicates(docs).where("doc_id = component_id"))


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take each source by its weight, shard by shard in shuffled order; a document used twice appears twice."""
    order = ["shard", "shuffle_key"]
    return mix_sources(docs).repartitionByRange(*order).sortWithinPartitions(*order).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Tokenise the mix and place every piece in a training sequence."""
    return pack_tokens(docs)
