"""Publishing jobs end to end on the smallest tables."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tagstar.jobs import feed, model
from tagstar.operators import facts
from tagstar.sources.tables import read_source


def test_publish_fact_by_year_reads_back_whole(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    parts = {r["creation_year"]: r["row_count"] for r in model.publish_fact_by_year(spark, src).collect()}
    q = read_source(spark, src, "questions")
    assert sum(parts.values()) == q.count()
    want = Counter(r[0] for r in q.select(F.year("creation_ts")).collect())
    assert parts == dict(want)


def test_export_counts_match_model(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    counts = {r["table_name"]: r["row_count"] for r in model.export_model_csv(spark, src).collect()}
    q, p = read_source(spark, src, "questions"), read_source(spark, src, "question_tags")
    assert counts == {"dim_date": facts.dim_date(q).count(), "dim_tag": facts.dim_tag(p).count(),
                      "fact_question": q.count(), "fact_question_tag": p.count()}


def test_warehouse_overwrite_is_idempotent_and_append_adds(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    first = {r[0]: r[1] for r in model.load_warehouse(spark, src).collect()}
    again = {r[0]: r[1] for r in model.load_warehouse(spark, src).collect()}
    assert first == again
    added = {r[0]: r[1] for r in model.load_warehouse(spark, src, mode="append").collect()}
    assert added == {t: 2 * n for t, n in first.items()}


def _source_until(spark, src, folder, table, until, *others):
    """A source folder at ``folder`` whose ``table`` holds what had arrived by ``until``."""
    for name in others:
        read_source(spark, src, name).write.parquet(f"{folder}/{name}.parquet")
    read_source(spark, src, table).where(F.col("received_ts") <= until).write.parquet(f"{folder}/{table}.parquet")
    return folder


def test_history_of_two_runs_equals_one_full_run(spark, data_dir, tmp_path):
    src, root = f"{data_dir}/sf0.001", str(tmp_path / "history")
    early = _source_until(spark, src, str(tmp_path / "early"), "question_feed", "2021-01-12", "questions")
    first = feed.scd2_question_history(spark, early, root)
    assert 0 < first.where("version > 1").count()
    rows = lambda df: Counter(map(tuple, df.collect()))
    whole = rows(feed.scd2_question_history(spark, src))
    assert rows(feed.scd2_question_history(spark, src, root)) == whole
    stored = spark.read.parquet(f"{root}/question_history").count()
    assert rows(feed.scd2_question_history(spark, src, root)) == whole
    assert spark.read.parquet(f"{root}/question_history").count() == stored


def test_new_dates_are_appended_once(spark, data_dir, tmp_path):
    src, root = f"{data_dir}/sf0.001", str(tmp_path)
    first = feed.extend_dim_date(spark, src, root).count()
    assert feed.extend_dim_date(spark, src, root).count() == first > 0
    assert spark.read.parquet(f"{root}/dim_date").count() == first


def test_tag_deltas_of_two_runs_keep_ids_and_archives_apart(spark, data_dir, tmp_path):
    src, root = f"{data_dir}/sf0.001", str(tmp_path / "bridge")
    early = _source_until(spark, src, str(tmp_path / "early"), "tag_archives", "2021-01-12", "tag_registry", "question_tags")
    first = set(map(tuple, feed.append_tag_deltas(spark, early, root).collect()))
    both = feed.append_tag_deltas(spark, src, root).collect()
    assert 0 < len(first) < len(both) == feed.ingest_tag_archives(spark, src).count()
    assert first <= set(map(tuple, both))
    assert feed.append_tag_deltas(spark, src, root).count() == len(both)
    tags = spark.read.parquet(f"{root}/new_tags")
    assert tags.count() == tags.select("tag_id").distinct().count() == tags.select("tag").distinct().count()


def test_append_tag_deltas_rows_once_per_record(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    deltas = feed.append_tag_deltas(spark, src)
    records = feed.ingest_tag_archives(spark, src)
    assert deltas.count() == records.count()
    assert deltas.select("path", "record_no").distinct().count() == deltas.count()
