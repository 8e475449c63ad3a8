"""Streams end where the batch jobs end, restarts neither lose nor repeat, increments commit once."""

from __future__ import annotations

import os
import time
import zipfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tagstar.operators import history, quality
from tagstar.plans import incremental
from tagstar.sources import feed as feed_source
from tagstar.sources.tables import read_source
from tagstar.streaming import feed as feed_stream


def land_feed(spark, feed, landing, arrivals, start=0):
    for i, ts in enumerate(arrivals, start):
        feed.where(F.col("received_ts") == F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")).coalesce(1).write.parquet(f"{landing}/arrival-{i:05d}")


def same_rows(a, b):
    """Equal as multisets of rows (collected; the frames here are small)."""
    cols = a.columns
    return Counter(map(tuple, a.select(*cols).collect())) == Counter(map(tuple, b.select(*cols).collect()))


def test_feed_stream_matches_batch_and_survives_restart(spark, sf001, tmp_path):
    feed = read_source(spark, sf001, "question_feed")
    questions = read_source(spark, sf001, "questions")
    arrivals = [r[0] for r in feed.select("received_ts").distinct().orderBy("received_ts").collect()]
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    half = len(arrivals) // 2
    land_feed(spark, feed, landing, arrivals[:half])
    feed_stream.start_feed_ingest(spark, landing, questions, out).awaitTermination()
    land_feed(spark, feed, landing, arrivals[half:], start=half)
    feed_stream.start_feed_ingest(spark, landing, questions, out).awaitTermination()

    valid, bad = feed_source.ingest(feed)
    assert same_rows(feed_stream.merged_state(spark, out, questions), history.upsert(questions, valid))
    assert same_rows(feed_stream.quarantine(spark, out).select("batch_file", "line_no"),
                     bad.select("batch_file", "line_no"))
    counts = {r["batch_date"]: tuple(r)[1:] for r in feed_stream.batch_counts(spark, out).collect()}
    q_ids = questions.select("id")
    want = (valid.groupBy("batch_date").agg(F.count(F.lit(1)), F.count_distinct("id")).collect())
    new = {r[0]: r[1] for r in valid.join(q_ids, "id", "left_anti").groupBy("batch_date")
           .agg(F.count_distinct("id")).collect()}
    assert counts == {r[0]: (r[1], r[2], new.get(r[0], 0)) for r in want}


def test_replayed_micro_batch_counts_once(spark, sf001, tmp_path):
    feed = read_source(spark, sf001, "question_feed").where("batch_date <= '2021-01-03'")
    questions = read_source(spark, sf001, "questions")
    out = str(tmp_path / "out")
    sink = feed_stream.FeedSink(out, questions)
    sink(feed, 0)
    sink(feed, 0)  # the same epoch delivered again after a crash
    valid, _ = feed_source.ingest(feed)
    assert feed_stream.valid_lines(spark, out).count() == valid.count()
    total = feed_stream.batch_counts(spark, out).agg(F.sum("valid_lines")).first()[0]
    assert total == valid.count()


def test_each_line_of_a_micro_batch_is_read_once(spark, tmp_path):
    # made-up extract lines, every fifth without an id
    lines = spark.range(30).selectExpr(
        "'day' AS batch_file", "date'2021-01-02' AS batch_date", "id AS line_no", "timestamp_ntz'2021-01-03 01:00:00' AS received_ts",
        "if(id % 5 = 0, 'NA', string(id)) AS id", *(f"string(null) AS {c}" for c in list(feed_source.FEED_FIELDS)[1:]))
    read = spark.sparkContext.accumulator(0)

    def seen(text):
        read.add(1)
        return text

    sink = feed_stream.FeedSink(str(tmp_path / "out"), spark.createDataFrame([(3,)], "id long"))
    sink(lines.withColumn("id", F.udf(seen, "string")("id")), 0)
    assert read.value == 30
    assert (feed_stream.valid_lines(spark, sink.root).count(), feed_stream.quarantine(spark, sink.root).count()) == (24, 6)


def _inputs(spark, src):
    names = ["questions", "question_tags", "question_feed", "tag_archives", "tag_registry"]
    return incremental.Inputs(*[read_source(spark, src, n) for n in names])


@pytest.fixture(scope="module")
def odd_inputs(spark, data_dir):
    return _inputs(spark, f"{data_dir}/odd")


@pytest.fixture(scope="module")
def sf_inputs(spark, sf001):
    return _inputs(spark, sf001)


def test_incremental_load_refuses_a_registry_with_repeated_tags(spark, odd_inputs, tmp_path):
    # the odd copy's registry lists the null tag many times: the uniqueness
    # check fails and nothing is committed
    root = str(tmp_path / "state")
    with pytest.raises(quality.CheckFailed):
        incremental.incremental_load(spark, odd_inputs, root)
    assert incremental.read_ledger(spark, root).count() == 0


def test_apply_feed_skips_applied_batches(spark, odd_inputs, tmp_path):
    root = str(tmp_path / "snap")
    early = odd_inputs.question_feed.where("batch_date <= '2021-01-10'")
    incremental.apply_feed(spark, odd_inputs.questions, early, root)
    final = incremental.apply_feed(spark, odd_inputs.questions, odd_inputs.question_feed, root)
    again = incremental.apply_feed(spark, odd_inputs.questions, odd_inputs.question_feed, root)
    valid, _ = feed_source.ingest(odd_inputs.question_feed)
    want = history.upsert(odd_inputs.questions, valid)
    assert same_rows(final, want) and same_rows(again, want)
    applied = incremental.read_ledger(spark, root).where("kind = 'feed'")
    assert applied.count() == applied.select("name").distinct().count()
