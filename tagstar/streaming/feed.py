"""The question change extracts as a stream.

Extract files land in a folder as Parquet parts of raw feed rows; Structured
Streaming picks them up in arrival order.  Each micro-batch is validated
with the same rules as the batch ingest and handed to ``foreachBatch``,
which appends to three tables under one root:

* ``valid_lines`` -- typed valid lines, partitioned by ``batch_date``;
* ``quarantine``  -- invalid lines with raw id text and the reasons;
* ``batch_counts`` -- per touched ``batch_date``, counts recomputed from
  ``valid_lines`` (only that date's partition), stamped with the epoch.

Offsets are kept in the query's checkpoint folder, so a restart resumes
after the last committed micro-batch.  A micro-batch replayed after a crash
may append its rows again; every reader deduplicates on the line key
(``batch_file, line_no``), so nothing is counted twice, and repeated
deliveries of a line count once.  No watermark drops rows: a batch that
arrives days late is still applied and counted.

The merged snapshot is the latest valid state per id (latest batch date,
then line number) laid over the starting snapshot, whatever the arrival
order, so late batches cannot overwrite newer states.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagstar.operators.history import latest_states, merge_latest
from tagstar.session import cut_lineage
from tagstar.sources import feed as feed_source
from tagstar.sources.tables import QUESTION_COLUMNS, QUESTION_FEED, read_if_present
from tagstar.streaming.batches import batch_limit


def read_feed_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """Raw feed rows of files landing under ``landing`` (one folder level of parts).

    A micro-batch takes ``BATCH_BYTES`` of files, however small they are, or
    ``files_per_trigger`` files.
    """
    return (spark.readStream.schema(QUESTION_FEED).options(**batch_limit(files_per_trigger))
            .parquet(f"{landing.rstrip('/')}/*"))


def appended_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every valid line appended so far; a replayed micro-batch leaves copies."""
    df = read_if_present(spark, f"{root}/valid_lines")
    if df is None:
        return spark.createDataFrame([], "batch_file string, line_no long, batch_date date, received_ts timestamp_ntz, "
                                         "id long, creation_ts timestamp_ntz, closed_ts timestamp_ntz, "
                                         "deletion_ts timestamp_ntz, score int, owner_user_id long, "
                                         "answer_count int, is_new boolean")
    return df


def valid_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every valid line appended so far, each line once."""
    # copies of a line share its date; with the date in the key, filters on it reach the partitions
    return appended_lines(spark, root).dropDuplicates([*feed_source.LINE_KEY, "batch_date"])


def count_lines(lines: DataFrame) -> DataFrame:
    """Per batch date: distinct valid lines, distinct ids, distinct new ids."""
    per_id = lines.groupBy("batch_date", "id").agg(F.count(F.lit(1)).alias("_lines"),
                                                   F.max(F.col("is_new").cast("int")).alias("_new"))
    return per_id.groupBy("batch_date").agg(
        F.sum("_lines").cast("long").alias("valid_lines"),
        F.count(F.lit(1)).alias("distinct_ids"),
        F.sum("_new").cast("long").alias("new_ids"))


class FeedSink:
    """``foreachBatch`` handler appending valid lines, quarantine and running counts."""

    def __init__(self, root: str, questions: DataFrame):
        self.root = root.rstrip("/")
        self.question_ids = questions.select(F.col("id").alias("_qid"))

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        # kept, so that each line is checked once for all that is written
        checked = cut_lineage(feed_source.typed_lines(batch.dropDuplicates(feed_source.LINE_KEY)))
        (feed_source.quarantine_rows(checked).withColumn("epoch", F.lit(epoch))
         .write.mode("append").parquet(f"{self.root}/quarantine"))
        valid = feed_source.valid_rows(checked)
        flagged = valid.join(self.question_ids, F.col("id") == F.col("_qid"), "left") \
            .withColumn("is_new", F.col("_qid").isNull()).drop("_qid")
        flagged.write.mode("append").partitionBy("batch_date").parquet(f"{self.root}/valid_lines")
        touched = [r.batch_date for r in valid.select("batch_date").distinct().collect()]
        lines = valid_lines(spark, self.root).where(F.col("batch_date").isin(touched))
        (count_lines(lines).withColumn("epoch", F.lit(epoch))
         .write.mode("append").parquet(f"{self.root}/batch_counts"))


def start_feed_ingest(spark: SparkSession, landing: str, questions: DataFrame, root: str,
                      checkpoint: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the feed stream; with ``available_now`` it stops once the landed files are done."""
    root = root.rstrip("/")
    stream = read_feed_stream(spark, landing)
    writer = (stream.writeStream.foreachBatch(FeedSink(root, questions))
              .option("checkpointLocation", checkpoint or f"{root}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def batch_counts(spark: SparkSession, root: str) -> DataFrame:
    """The latest running counts per batch date."""
    counts = read_if_present(spark, f"{root}/batch_counts")
    if counts is None:
        return spark.createDataFrame([], "batch_date date, valid_lines long, distinct_ids long, new_ids long")
    w = Window.partitionBy("batch_date").orderBy(F.col("epoch").desc())
    return (counts.withColumn("_r", F.row_number().over(w)).where("_r = 1")
            .select("batch_date", "valid_lines", "distinct_ids", "new_ids"))


def quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Invalid lines routed so far, each line once."""
    q = read_if_present(spark, f"{root}/quarantine")
    if q is None:
        return spark.createDataFrame([], "batch_file string, line_no long, raw_id string, reason string")
    return q.dropDuplicates(feed_source.LINE_KEY).select("batch_file", "line_no", "raw_id", "reason")


def merged_state(spark: SparkSession, root: str, questions: DataFrame) -> DataFrame:
    """The starting snapshot with the latest valid state of every streamed id applied.

    Copies of a line don't change which state is the latest, so they are not removed first.
    """
    return merge_latest(questions, latest_states(appended_lines(spark, root))).select(*QUESTION_COLUMNS)


def write_merged_state(spark: SparkSession, root: str, questions: DataFrame) -> DataFrame:
    """Materialise the merged snapshot as a new table version under ``root`` and return it."""
    path = f"{root.rstrip('/')}/merged_state/{uuid.uuid4().hex[:12]}"
    merged_state(spark, root, questions).write.parquet(path)
    return spark.read.parquet(path)
