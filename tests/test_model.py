"""Star-schema builders on hand-made rows, hashes, keys and checks."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from tagstar.functions.fingerprint import row_text, with_row_hash
from tagstar.operators import facts, quality, reports
from tagstar.operators.dimensions import key_dimension
from tagstar.operators.keys import dense_keys, position_bucket
from tagstar.plans import star_schema
from tagstar.sources import lake
from tagstar.sources.tables import QUESTION_TAGS, QUESTIONS

T = dt.datetime

# Made-up questions covering a leap day, midnight, quarter and ISO-year
# boundaries, every status, a question both closed and deleted, and an
# undated question.
EDGE_QUESTIONS = [
    (1, T(2020, 2, 29, 10), None, None, 5, 10, 2),
    (2, T(2020, 2, 29, 23, 59, 59), T(2020, 3, 1), None, -3, 11, 0),
    (3, T(2020, 3, 31, 12), None, T(2020, 4, 1, 8), 0, None, None),
    (4, T(2020, 12, 31, 23, 30), T(2021, 1, 3, 9), T(2021, 1, 4, 9), 10, 10, 3),
    (5, None, None, None, 1, 12, 1),
]
# Made-up pairs: non-alphabetical first appearance, the text 'null', a
# missing tag, a repeated pair and an orphan.
EDGE_PAIRS = [(1, "python", 1), (1, "c#", 2), (2, "python", 3), (2, "null", 4), (3, None, 5),
              (4, "c#", 6), (4, "c#", 7), (99, "orphan", 8)]


@pytest.fixture(scope="module")
def edge(spark):
    return (spark.createDataFrame(EDGE_QUESTIONS, QUESTIONS),
            spark.createDataFrame(EDGE_PAIRS, QUESTION_TAGS))


def md5_60(text: str) -> int:
    return int(hashlib.md5(text.encode("utf-8")).hexdigest()[:15], 16)


def test_row_encoding_and_hash_of_documented_row(spark):
    df = spark.createDataFrame([(1, None, "c++")], "a long, b long, c string")
    row = with_row_hash(df.withColumn("_t", row_text(df, ["a", "b", "c"])), ["a", "b", "c"]).first()
    assert row["_t"] == "1:1N3:c++"
    assert row["hash_key"] == 21902014983581148 == md5_60("1:1N3:c++")


def test_hash_tells_apart_shifted_and_null_fields(spark):
    df = spark.createDataFrame(
        [(None, "1"), ("1", None), ("ab", "c"), ("a", "bc"), (None, ""), ("", ""), ("N", "")],
        "a string, b string")
    hashes = [r[0] for r in with_row_hash(df, ["a", "b"]).select("hash_key").collect()]
    assert len(set(hashes)) == len(hashes)


def test_question_hash_matches_python_encoding(spark, edge):
    q, _ = edge
    got = {r["id"]: r["hash_key"] for r in facts.fingerprint_questions(q).collect()}

    def enc(v):
        if v is None:
            return "N"
        s = v.strftime("%Y-%m-%d %H:%M:%S.%f") if isinstance(v, dt.datetime) else str(v)
        return f"{len(s)}:{s}"
    for row in EDGE_QUESTIONS:
        assert got[row[0]] == md5_60("".join(enc(v) for v in row))


def test_fact_question_status_and_dates(edge):
    q, _ = edge
    fact = facts.fact_question(facts.fingerprint_questions(q))
    status = {r["id"]: r["status"] for r in fact.collect()}
    assert status == {1: "Open", 2: "Closed", 3: "Deleted", 4: "Closed", 5: "Open"}
    row2 = fact.where("id = 2").first()
    assert row2["creation_date"] == dt.date(2020, 2, 29) and row2["closed_date"] == dt.date(2020, 3, 1)


def test_dim_date_parts(edge):
    q, _ = edge
    rows = {r["date"]: tuple(r)[1:] for r in facts.dim_date(q).collect()}
    assert rows == {
        dt.date(2020, 2, 29): (29, 5, 9, 2, 1, 2020),
        dt.date(2020, 3, 1): (1, 6, 9, 3, 1, 2020),
        dt.date(2020, 3, 31): (31, 1, 14, 3, 1, 2020),
        dt.date(2020, 4, 1): (1, 2, 14, 4, 2, 2020),
        dt.date(2020, 12, 31): (31, 3, 53, 12, 4, 2020),
        dt.date(2021, 1, 3): (3, 6, 53, 1, 1, 2021),
        dt.date(2021, 1, 4): (4, 0, 1, 1, 1, 2021),
    }


def test_dim_tag_bridge_and_tag_report(edge):
    q, p = edge
    tags = facts.dim_tag(p)
    assert sorted((r["tag_id"], r["tag"]) for r in tags.collect()) == [
        (0, "python"), (1, "c#"), (2, "null"), (3, None), (4, "orphan")]
    bridge = facts.fact_question_tag(facts.fingerprint_question_tags(p), tags)
    assert bridge.count() == len(EDGE_PAIRS)
    back = bridge.join(tags, "tag_id").select(F.col("question_id").alias("id"), "tag")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(((i, t) for i, t, _ in EDGE_PAIRS), key=str)
    report = {r["tag"]: r["question_count"] for r in reports.questions_per_tag(bridge, q, tags).collect()}
    assert report == {"python": 2, "c#": 3, "null": 1, None: 1, "orphan": 0}


def test_monthly_report_keeps_undated_group(edge):
    q, _ = edge
    fact = facts.fact_question(facts.fingerprint_questions(q))
    rows = {(r[0], r[1]): tuple(r)[2:] for r in reports.monthly_activity(fact, facts.dim_date(q)).collect()}
    assert rows == {(2020, 2): (2, 2, 2), (2020, 3): (1, 0, None), (2020, 12): (1, 1, 3), (None, None): (1, 1, 1)}


def test_repeated_pairs_hash_equally(edge):
    _, p = edge
    h = facts.fingerprint_question_tags(p).where("src_pos in (6, 7)").select("hash_key").distinct().count()
    assert h == 1


def test_dense_keys_stable_under_repartitioning_and_small_buckets(spark):
    rows = [(f"t{i % 37}", i * 3) for i in range(500)]
    df = spark.createDataFrame(rows, "tag string, src_pos long")
    one = {r["tag"]: r["tag_id"] for r in key_dimension(df, "tag", "src_pos", "tag_id", bucket_width=7).collect()}
    many = {r["tag"]: r["tag_id"]
            for r in key_dimension(df.repartition(13), "tag", "src_pos", "tag_id", bucket_width=1 << 20).collect()}
    assert one == many
    assert sorted(one.values()) == list(range(37))
    assert one["t0"] == 0 and one["t36"] == 36


def test_dense_keys_with_column_start(spark):
    df = spark.createDataFrame([(i,) for i in range(10)], "p long")
    out = dense_keys(df, [F.col("p")], position_bucket(F.col("p"), 3), key="k", start=F.lit(100))
    assert sorted(r["k"] for r in out.collect()) == list(range(100, 110))


def test_uniqueness_counts_null_as_a_value(spark):
    def passed(values):
        df = spark.createDataFrame([(v,) for v in values], "c string")
        return quality.uniqueness_report("t", df, "c").first()["passed"]
    assert passed(["a", None]) is True
    assert passed(["a", "a"]) is False
    assert passed([None, None]) is False


def test_row_count_check_fails_on_missing_row(edge):
    q, _ = edge
    qh = facts.fingerprint_questions(q)
    assert quality.row_count_report("questions", q, qh).first()["passed"] is True
    with pytest.raises(quality.CheckFailed):
        quality.require(quality.row_count_report("questions", q, qh.where("id <> 3")))


def test_star_schema_publishes_nothing_when_a_check_fails(spark, edge, tmp_path, monkeypatch):
    q, p = edge
    good = facts.dim_tag

    def repeated_tag(pairs):
        # a faulty dimension builder: one tag keyed twice
        d = good(pairs)
        return d.unionByName(d.where("tag_id = 0").withColumn("tag_id", F.lit(99).cast("long")))
    monkeypatch.setattr(facts, "dim_tag", repeated_tag)
    root = tmp_path / "lake"
    with pytest.raises(quality.CheckFailed):
        star_schema.build_star_schema(q, p, str(root), str(tmp_path / "staging"), database="t_wh_fail")
    assert not root.exists()
    assert not spark.catalog.tableExists("t_wh_fail.fact_question")


def test_star_schema_rerun_gives_same_tables(spark, edge, tmp_path):
    q, p = edge
    root = str(tmp_path / "lake")
    m1 = star_schema.build_star_schema(q, p, root, str(tmp_path / "s1"), database="t_wh1")
    first = {t: sorted(map(str, lake.read_current(spark, root, t).collect())) for t in star_schema.MODEL_TABLES}
    first_locations = {t: lake.current_location(spark, root, t) for t in star_schema.MODEL_TABLES}
    m2 = star_schema.build_star_schema(q, p, root, str(tmp_path / "s2"), database="t_wh1")
    second = {t: sorted(map(str, lake.read_current(spark, root, t).collect())) for t in star_schema.MODEL_TABLES}
    assert first == second
    # the rerun made new versions current and left the earlier ones in place
    for t, loc in first_locations.items():
        assert lake.current_location(spark, root, t) != loc
        assert spark.read.parquet(loc).count() == lake.read_current(spark, root, t).count()
    assert sorted(map(tuple, m1.collect())) == sorted(map(tuple, m2.collect()))
    counts = {r["table_name"]: r["row_count"] for r in m1.collect()}
    assert counts["fact_question_tag"] == len(EDGE_PAIRS) and counts["dim_tag"] == 5
    assert spark.table("t_wh1.fact_question").count() == len(EDGE_QUESTIONS)
