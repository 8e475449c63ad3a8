"""Headed CSV files, archive decoding, strict parsing and ordered dimensions."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from tagstar.functions.fingerprint import row_text
from tagstar.functions.parse import parse_integer
from tagstar.jobs.feed import upsert_questions_from_feed
from tagstar.operators import facts
from tagstar.sources import csv_text
from tagstar.sources.csv_text import read_csv_text
from tagstar.sources.tables import read_source


def test_questions_csv_per_column_null_tokens_and_quoting(spark, tmp_path):
    # made-up question rows: NA and empty as missing, an 8.0 score, a bad date
    (tmp_path / "q.csv").write_text(
        "ID,CreationDate,ClosedDate,DeletionDate,Score,OwnerUserId,AnswerCount\n"
        "1,2020-02-29T10:00:00Z,NA,NA,5,10,2\n"
        "2,2020-02-29T23:59:59Z,2020-03-01T00:00:00Z,,8.0,NA,0\n"
        "3,2020-02-30T00:00:00Z,NA,NA,1,12,1\n")
    rows = {r["id"]: r for r in csv_text.read_questions_csv(spark, str(tmp_path / "q.csv")).collect()}
    assert rows[1]["creation_ts"] == dt.datetime(2020, 2, 29, 10) and rows[1]["closed_ts"] is None
    assert rows[2]["score"] == 8 and rows[2]["owner_user_id"] is None and rows[2]["reason"] is None
    assert rows[3]["reason"] == "CreationDate: malformed"


def test_tag_csv_keeps_null_text_and_quoted_fields(spark, tmp_path):
    # made-up pairs: the text null, an empty tag, a quoted comma and line break
    (tmp_path / "t.csv").write_text('ID,Tag\n1,null\n2,\n3,"a,b"\n4,"two\nlines"\n5, c#\n')
    text = csv_text.read_csv_text(spark, str(tmp_path / "t.csv"), ["ID", "Tag"])
    got = sorted((r["id"], r["tag"]) for r in csv_text.tags_from_text(text).collect())
    assert got == [(1, "null"), (2, None), (3, "a,b"), (4, "two\nlines"), (5, " c#")]


def test_dim_date_comes_back_in_date_order(spark, sf001):
    dates = [r["date"] for r in facts.dim_date(read_source(spark, sf001, "questions")).collect()]
    assert dates == sorted(dates)


def test_hash_does_not_depend_on_the_session_zone(spark):
    hour = spark.sql("select timestamp_ntz'2020-03-08 02:30:00' a union all select timestamp_ntz'2020-03-08 03:30:00.5'")
    before, found = spark.conf.get("spark.sql.session.timeZone"), set()
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            found.add(tuple(r[0] for r in hour.select(row_text(hour, ["a"])).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found == {("26:2020-03-08 02:30:00.000000", "26:2020-03-08 03:30:00.500000")}


def test_line_break_after_a_number_is_malformed(spark):
    value, ok = parse_integer(F.col("t"))
    rows = spark.createDataFrame([("8",), ("8\n",)], "t string").select(value, ok).collect()
    assert [tuple(r) for r in rows] == [(8, True), (None, False)]


def test_csv_with_another_header_is_refused(spark, tmp_path):
    (tmp_path / "tags.csv").write_text("Tag,ID\nred,1\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_csv_text(spark, str(tmp_path), ["ID", "Tag"]).collect()


def test_upsert_continues_on_its_root(spark, sf001, tmp_path):
    first = sorted(upsert_questions_from_feed(spark, sf001, str(tmp_path)).collect(), key=lambda r: r.id)
    applied = spark.read.parquet(f"{tmp_path}/ledger").where("kind != 'table'").count()
    assert sorted(upsert_questions_from_feed(spark, sf001, str(tmp_path)).collect(), key=lambda r: r.id) == first
    assert spark.read.parquet(f"{tmp_path}/ledger").where("kind != 'table'").count() == applied
