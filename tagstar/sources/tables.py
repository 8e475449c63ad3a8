"""Source tables and their declared schemas.

Sources are read with declared schemas so that a type drift in a delivery
fails at read time instead of deep inside a job.  ``read_source`` reads
``<root>/<name>.parquet``; any Hadoop-compatible URI works as the root.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

QUESTIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("creation_ts", T.TimestampNTZType()),
    T.StructField("closed_ts", T.TimestampNTZType()),
    T.StructField("deletion_ts", T.TimestampNTZType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("owner_user_id", T.LongType()),
    T.StructField("answer_count", T.IntegerType()),
])

QUESTION_COLUMNS = [f.name for f in QUESTIONS.fields]

QUESTION_TAGS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("tag", T.StringType()),
    T.StructField("src_pos", T.LongType()),
])

QUESTION_FEED = T.StructType([
    T.StructField("batch_file", T.StringType()),
    T.StructField("batch_date", T.DateType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("received_ts", T.TimestampNTZType()),
    T.StructField("id", T.StringType()),
    T.StructField("creation_date", T.StringType()),
    T.StructField("closed_date", T.StringType()),
    T.StructField("deletion_date", T.StringType()),
    T.StructField("score", T.StringType()),
    T.StructField("owner_user_id", T.StringType()),
    T.StructField("answer_count", T.StringType()),
])

TAG_ARCHIVES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("batch_date", T.DateType()),
    T.StructField("received_ts", T.TimestampNTZType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

TAG_REGISTRY = T.StructType([
    T.StructField("tag_id", T.LongType()),
    T.StructField("tag", T.StringType()),
    T.StructField("registered_ts", T.TimestampNTZType()),
])

SCHEMAS = {
    "questions": QUESTIONS,
    "question_tags": QUESTION_TAGS,
    "question_feed": QUESTION_FEED,
    "tag_archives": TAG_ARCHIVES,
    "tag_registry": TAG_REGISTRY,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read source table ``name`` under ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def read_if_present(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet dataset at ``path``, or None where nothing was written yet; other errors are raised."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
