"""Feed validation, archive decoding, merging and history against brute-force Python."""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tagstar.operators import history
from tagstar.operators.registry import extend_registry
from tagstar.sources import feed as feed_source
from tagstar.sources.tables import QUESTION_FEED, read_source

INT = re.compile(r"^[+-]?[0-9]+(\.0)?$")
TS = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}Z?$")
BOUNDS = {"int": 2 ** 31, "bigint": 2 ** 63}


def _clean(v):
    if v is None:
        return None
    t = v.strip(" ")
    return None if t in ("NA", "") else t


def _int(v, kind):
    if v is None:
        return True, None
    if not INT.match(v):
        return False, None
    n = int(v[:-2] if v.endswith(".0") else v)
    if not -BOUNDS[kind] <= n < BOUNDS[kind]:
        return False, None
    return True, n


def _ts(v):
    if v is None:
        return True, None
    if not TS.match(v):
        return False, None
    try:
        return True, dt.datetime.strptime(v.rstrip("Z").replace("T", " "), "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return False, None


def brute_force_valid(rows):
    """Valid typed feed lines by the documented rules, written out in plain Python."""
    out = {}
    for r in rows:
        key = (r["batch_file"], r["line_no"])
        if key in out:
            continue
        ok_id, id_ = _int(_clean(r["id"]), "bigint")
        fields = [(_ts(_clean(r[c]))) for c in ("creation_date", "closed_date", "deletion_date")]
        ok_s, score = _int(_clean(r["score"]), "int")
        ok_o, owner = _int(_clean(r["owner_user_id"]), "bigint")
        ok_a, answers = _int(_clean(r["answer_count"]), "int")
        good = (ok_id and id_ is not None and id_ > 0 and all(f[0] for f in fields) and ok_s and ok_o and ok_a
                and (answers is None or answers >= 0))
        out[key] = (id_, *[f[1] for f in fields], score, owner, answers) if good else None
    return {k: v for k, v in out.items() if v is not None}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feed_validation_matches_brute_force(spark, data_dir, folder):
    feed = read_source(spark, f"{data_dir}/{folder}", "question_feed")
    want = brute_force_valid([r.asDict() for r in feed.collect()])
    valid, quarantined = feed_source.ingest(feed)
    got = {(r["batch_file"], r["line_no"]): (r["id"], r["creation_ts"], r["closed_ts"], r["deletion_ts"],
                                             r["score"], r["owner_user_id"], r["answer_count"])
           for r in valid.collect()}
    assert got == want
    distinct = feed.select("batch_file", "line_no").distinct().count()
    assert quarantined.count() + len(got) == distinct


def test_feed_edge_values(spark):
    # made-up extract lines exercising the text rules
    rows = [
        ("f", 1, " 12 ", "2021-01-04T10:22:13Z", "NA", "", "8.0", "-1", "0"),
        ("f", 2, "0", "2021-01-04 10:22:13", None, None, "1", "2", "3"),
        ("f", 3, "7", "2021-02-30T00:00:00Z", None, None, "1", "2", "3"),
        ("f", 4, "8", "2021-01-04T24:00:00", None, None, "1", "2", "3"),
        ("f", 5, "9", None, None, None, "1e3", "2", "3"),
        ("f", 6, "10", None, None, None, "1,024", "2", "3"),
        ("f", 7, "11", None, None, None, "٣", "2", "3"),
        ("f", 8, "1234567890123456789012345", None, None, None, "1", "2", "3"),
        ("f", 9, "13", None, None, None, "1", "2", "-1"),
        ("f", 10, "14", None, None, None, "3000000000", "2", "3"),
        ("f", 11, "+15", "2021-01-04", None, None, "1", "abc", "3"),
        ("f", 12, "NA", None, None, None, "1", "2", "3"),
    ]
    df = spark.createDataFrame(
        [(b, dt.date(2021, 1, 4), n, dt.datetime(2021, 1, 5), *rest) for b, n, *rest in rows],
        QUESTION_FEED)
    valid, bad = feed_source.ingest(df)
    ok = {r["line_no"]: r for r in valid.collect()}
    assert set(ok) == {1}
    assert ok[1]["id"] == 12 and ok[1]["score"] == 8 and ok[1]["owner_user_id"] == -1
    assert ok[1]["creation_ts"] == dt.datetime(2021, 1, 4, 10, 22, 13) and ok[1]["closed_ts"] is None
    reasons = {r["line_no"]: r["reason"] for r in bad.collect()}
    assert "id: not positive" in reasons[2]
    assert "answer_count: negative" in reasons[9]
    assert "id: missing" in reasons[12]


def _zip(member: bytes) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("part.csv", member)
    return buf.getvalue()


def _brute_latest(valid_rows):
    best = {}
    for r in valid_rows:
        k = (r["batch_date"], r["line_no"])
        if r["id"] not in best or k > best[r["id"]][0]:
            best[r["id"]] = (k, r)
    return {i: v[1] for i, v in best.items()}


def test_upsert_matches_brute_force(spark, sf001):
    q = read_source(spark, sf001, "questions")
    valid, _ = feed_source.ingest(read_source(spark, sf001, "question_feed"))
    latest = _brute_latest([r.asDict() for r in valid.collect()])
    merged = {r["id"]: r for r in history.upsert(q, valid).collect()}
    snap = {r["id"]: r for r in q.collect()}
    assert set(merged) == set(snap) | set(latest)
    cols = ["creation_ts", "closed_ts", "deletion_ts", "score", "owner_user_id", "answer_count"]
    for i, row in merged.items():
        src = latest.get(i) or snap[i].asDict()
        assert tuple(row[c] for c in cols) == tuple(src[c] for c in cols)


def test_history_versions(spark, sf001):
    q = read_source(spark, sf001, "questions")
    valid, _ = feed_source.ingest(read_source(spark, sf001, "question_feed"))
    hist = history.question_history(q, valid).toPandas()
    assert not hist.duplicated(["id", "version"]).any()
    g = hist.sort_values(["id", "version"]).groupby("id")
    assert (g["version"].apply(lambda s: list(s) == list(range(1, len(s) + 1)))).all()
    assert (g["is_current"].sum() == 1).all()
    # consecutive versions differ in content
    prev = g["hash_key"].shift()
    assert (hist.sort_values(["id", "version"])["hash_key"] != prev).all()
    # the current version equals the merged snapshot
    cur = hist[hist.is_current].set_index("id")
    merged = history.upsert(q, valid).toPandas().set_index("id")
    assert len(cur) == len(merged)
    assert (cur.loc[merged.index, "score"].fillna(-999).astype(int) ==
            merged["score"].fillna(-999).astype(int)).all()


def test_state_as_of_after_last_batch_equals_upsert(spark, sf001):
    q = read_source(spark, sf001, "questions")
    valid, _ = feed_source.ingest(read_source(spark, sf001, "question_feed"))
    a = history.state_as_of(q, valid, "2030-01-01").drop("status")
    b = history.upsert(q, valid)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_registry_extension_keeps_ids_and_numbers_new_tags(spark):
    registry = spark.createDataFrame([(0, "a", dt.datetime(2020, 1, 1)), (2, None, dt.datetime(2020, 1, 1))],
                                     "tag_id long, tag string, registered_ts timestamp_ntz")
    pairs = spark.createDataFrame([(1, "c", 5), (1, "a", 1), (2, "b", 9), (3, None, 2)],
                                  "id long, tag string, src_pos long")
    recs = spark.createDataFrame([("p2", dt.date(2021, 1, 2), 1, 5, "e"), ("p1", dt.date(2021, 1, 2), 3, 5, "d"),
                                  ("p0", dt.date(2021, 1, 1), 2, 5, "b"), ("p0", dt.date(2021, 1, 1), 9, 5, "f")],
                                 "path string, batch_date date, record_no long, question_id long, tag string")
    out = sorted(map(tuple, extend_registry(registry, pairs, recs).collect()), key=lambda r: r[0])
    assert out == [(0, "a", False), (2, None, False), (3, "c", True), (4, "b", True), (5, "f", True),
                   (6, "d", True), (7, "e", True)]


def test_feed_summary_counts(spark, sf001):
    feed = read_source(spark, sf001, "question_feed")
    summary = feed_source.feed_summary(feed).toPandas().set_index("batch_file")
    raw = feed.toPandas()
    per = raw.groupby("batch_file").agg(rows=("line_no", "size"), lines=("line_no", "nunique"))
    assert (summary.delivered_rows == per.rows[summary.index]).all()
    assert (summary.distinct_lines == per.lines[summary.index]).all()
    valid, _ = feed_source.ingest(feed)
    v = valid.groupBy("batch_file").count().toPandas().set_index("batch_file")["count"]
    assert (summary.valid_lines == v.reindex(summary.index).fillna(0)).all()
    latest = raw.groupby("batch_file").received_ts.max()
    midnight = pd.to_datetime(raw.groupby("batch_file").batch_date.first()) + pd.Timedelta(days=1)
    hours = (latest - midnight).dt.total_seconds() / 3600
    assert ((summary.lateness_hours - hours[summary.index]).abs() < 1e-9).all()


def test_change_detection(spark, sf001):
    q = read_source(spark, sf001, "questions")
    valid, _ = feed_source.ingest(read_source(spark, sf001, "question_feed"))
    ch = history.detect_changes(q, valid)
    counts = {r[0]: r[1] for r in ch.groupBy("change").count().collect()}
    new_ids = valid.select("id").distinct().join(q.select("id"), "id", "left_anti").count()
    assert counts.get("inserted", 0) == new_ids
    assert ch.where(F.col("change") == "unchanged").where(F.col("old_hash") != F.col("new_hash")).count() == 0
