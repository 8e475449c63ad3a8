"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, source_dir)`` and returns a DataFrame; its
result is written as Parquet and read again as the next stage's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagstar.llm import stages
from tagstar.session import new_run_dir
from tagstar.sources.tables import read_source

STAGES = [
    ("drop toxic documents", stages.drop_toxic),
    ("drop exact copies", stages.drop_exact_copies),
    ("drop near-duplicates", stages.drop_near_duplicates),
    ("mix sources", stages.mix),
    ("pack sequences", stages.pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``source_dir``."""
    folder = new_run_dir(spark, "corpus")
    docs = read_source(spark, source_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
