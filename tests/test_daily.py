"""Daily loads on one location, tag merges, reconciliation and the CSV read-back."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tagstar.jobs import model as model_jobs
from tagstar.operators import history, merging
from tagstar.operators.reconcile import reconcile_extracts, row_differences
from tagstar.operators.tags import canonical_tag_text
from tagstar.plans import daily, incremental
from tagstar.sources import feed as feed_source
from tagstar.sources import lake
from tagstar.sources.tables import QUESTION_FEED, QUESTIONS, read_source
from tagstar.streaming import feed as feed_stream

DAY = lambda n: dt.date(2021, 1, n)


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_files_of_one_date_are_ordered_by_name(spark, tmp_path):
    # made-up lines: the later file has the smaller values
    lines = [(f, DAY(4), 1, dt.datetime(2021, 1, received), "5", None, None, None, score, "1", "0")
             for f, received, score in (("a.csv", 9, "9"), ("b.csv", 5, "2"))]
    feed = spark.createDataFrame(lines, QUESTION_FEED)
    questions = spark.createDataFrame([], QUESTIONS)
    valid, _ = feed_source.ingest(feed)
    assert history.upsert(questions, valid).first().score == 2
    assert [r.score for r in history.question_history(questions, valid).collect()] == [2]
    for first, second in (("a.csv", "b.csv"), ("b.csv", "a.csv")):
        root = str(tmp_path / first)
        incremental.apply_feed(spark, questions, feed.where(F.col("batch_file") == first), root)
        assert incremental.apply_feed(spark, questions, feed.where(F.col("batch_file").isin(first, second)), root).first().score == 2
    feed.write.parquet(str(tmp_path / "landing/one"))
    feed_stream.start_feed_ingest(spark, str(tmp_path / "landing"), questions, str(tmp_path / "out")).awaitTermination()
    assert feed_stream.merged_state(spark, str(tmp_path / "out"), questions).first().score == 2
    one_day = feed_stream.valid_lines(spark, str(tmp_path / "out")).where(F.col("batch_date").isin([DAY(4)]))
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [batch_date" in plan or "PartitionFilters: [isnotnull(batch_date" in plan


@pytest.fixture(scope="module")
def small(spark, data_dir):
    return f"{data_dir}/sf0.001"


def test_a_date_before_the_last_load_is_refused(spark, small, tmp_path):
    questions, pairs, lines, archives = (read_source(spark, small, t) for t in
                                         ("questions", "question_tags", "question_feed", "tag_archives"))
    late = F.col("batch_date") != DAY(2)
    daily.load_days(spark, questions, pairs, lines.where(late), archives.where(late), str(tmp_path), until=DAY(4))
    with pytest.raises(ValueError, match="2021-01-02"):
        daily.load_days(spark, questions, pairs, lines, archives, str(tmp_path))


def test_merged_tag_sets(spark):
    draw = random.Random(5)
    stored = [(i, draw.choice(["a", "A", None, "b"]), None) for i in range(30) for _ in range(3)]
    records = [(draw.randint(0, 40), draw.choice(["a", "c", None, "b "]), DAY(draw.randint(1, 4))) for _ in range(150)]
    schema = "question_id long, tag string, batch_date date"
    latest = defaultdict(lambda: dt.date.min)
    for question, _, day in records:
        latest[question] = max(latest[question], day)
    expected = {r for r in records if r[2] == latest[r[0]]} | {r for r in stored if r[0] not in latest}
    base, new = spark.createDataFrame(stored, schema), spark.createDataFrame(records, schema)
    assert rows(merging.merge_tag_sets(base, new)) == Counter(expected)
    parts = [new.where(F.col("batch_date").isin(DAY(a), DAY(b))) for a, b in ((3, 4), (1, 2), (4, 1))]
    for part in parts:
        base = merging.merge_tag_sets(base, part)
    assert rows(base) == Counter(expected)


def test_surviving_spellings(spark, odd):
    pairs = read_source(spark, odd, "question_tags")
    used = Counter(r.tag for r in pairs.collect())
    ids = {tag: i for i, tag in enumerate(sorted(used, key=lambda t: (t is not None, t)))}
    tags = spark.createDataFrame([(i, t) for t, i in ids.items()], "tag_id long, tag string")
    groups = defaultdict(list)
    for tag in used:
        groups[canonical_tag_text(tag)].append(tag)
    best = {form: min(group, key=lambda t: (-used[t], (t or "").encode())) for form, group in groups.items()}
    spellings = merging.surviving_spellings(tags, pairs)
    found = {r.tag: (r.tag_id, r.merged_tag_id, r.merged_tag) for r in spellings.collect()}
    assert found == {t: (ids[t], ids[best[canonical_tag_text(t)]], best[canonical_tag_text(t)]) for t in used}
    merged = spellings.where("tag_id = merged_tag_id").select("tag_id", "tag")
    renamed = pairs.join(spellings, pairs.tag.eqNullSafe(spellings.tag)).select(F.col("merged_tag").alias("tag"))
    assert merging.surviving_spellings(merged, renamed).where("tag_id != merged_tag_id").count() == 0


def test_reconciliation(spark):
    draw = random.Random(8)
    day = lambda: DAY(draw.choice([2, 3, 4, 7, 8]))
    known = set(range(20))
    lines = [(f"f{draw.randint(0, 9)}", day(), draw.randint(0, 60)) for _ in range(80)]
    records = [(f"z{draw.randint(0, 9)}", day(), draw.randint(0, 70)) for _ in range(80)]
    feed = spark.createDataFrame(lines, "batch_file string, batch_date date, id long")
    archives = spark.createDataFrame(records, "path string, batch_date date, question_id long")
    questions = spark.createDataFrame([(i,) for i in known], "id long")
    first = {i: min(d for _, d, j in lines if j == i) for _, _, i in lines}
    expected = []
    for n in range(2, 9):
        new = {i for i, d in first.items() if d == DAY(n) and i not in known}
        named = {i for _, d, i in records if d == DAY(n)}
        unknown = {i for i in named - known if first.get(i, dt.date.max) > DAY(n)}
        files = [len({f for f, d, _ in side if d == DAY(n)}) for side in (lines, records)]
        expected.append((DAY(n), *files, len(new), len(new - named), len(unknown)))
    assert rows(reconcile_extracts(questions, feed, feed, archives, archives)) == Counter(expected)


def test_csv_read_back(spark, small, tmp_path):
    root = str(tmp_path / "export")
    model_jobs.export_model_csv(spark, small, root)
    assert {tuple(r)[2:] for r in model_jobs.load_model_from_csv(spark, small, root).collect()} == {(0, 0, True)}

    tags = spark.createDataFrame([(1, ' a "b",\r\n', dt.datetime(2021, 3, 14, 2, 30, 0, 5)), (2, "null", None), (2, "null", None), (3, "", None)],
                                 "tag_id long, tag string, seen timestamp_ntz")
    path = str(tmp_path / "tags")
    lake.write_table(tags.select("seen", "tag", "tag_id"), path, "csv")
    found = lake.read_csv_table(spark, path, tags.schema)
    assert tuple(row_differences(tags, found).first()) == (0, 0)
    assert tuple(row_differences(tags, found.dropDuplicates()).first()) == (1, 0)
    assert tuple(row_differences(tags.where("tag_id > 1"), found).first()) == (0, 1)
    with pytest.raises(ValueError, match="registered"):
        lake.read_csv_table(spark, path, tags.withColumn("registered", F.lit(1)).schema)


def test_only_differing_rows_are_compared_one_by_one(spark):
    rows = spark.createDataFrame([(1, None, "a"), (1, None, "a"), (2, "a", "b"), (3, None, None)], "id long, x string, y string")
    moved = spark.createDataFrame([(1, "a", None), (1, None, "a"), (2, "a", "b"), (3, None, None)], rows.schema)
    assert tuple(row_differences(rows, rows).first()) == (0, 0)
    assert tuple(row_differences(rows, moved).first()) == (1, 1)
    assert "LeftSemi" in row_differences(rows, moved)._jdf.queryExecution().toString()
