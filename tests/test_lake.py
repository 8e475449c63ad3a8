"""Sinks and sources: CSV and Parquet round trips, partitioned publishing, warehouse loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tagstar.sources import lake


def test_csv_round_trip_keeps_quotes_spaces_and_nulls(spark, tmp_path):
    # made-up tag texts with separators, quotes, line breaks and padding
    rows = [(0, "c#"), (1, ' lead and trail '), (2, 'a,b'), (3, 'say "hi"'), (4, "two\nlines"),
            (5, None), (6, ""), (7, "null")]
    df = spark.createDataFrame(rows, "tag_id long, tag string")
    path = str(tmp_path / "dim_tag")
    lake.write_table(df, path, fmt="csv")
    back = {r["tag_id"]: r["tag"] for r in lake.read_csv_table(spark, path, df.schema).collect()}
    want = dict(rows)
    want[6] = None  # empty text reads back as null
    assert back == want
    header = open(next((tmp_path / "dim_tag").glob("part-*.csv"))).readline().strip()
    assert header == "tag_id,tag"


def test_csv_dates_and_timestamps_are_plain_text(spark, tmp_path):
    df = spark.createDataFrame([(dt.date(2020, 2, 29), dt.datetime(2020, 2, 29, 23, 59, 59))],
                               "d date, ts timestamp_ntz")
    path = str(tmp_path / "t")
    lake.write_table(df.coalesce(1), path, fmt="csv")
    lines = open(next((tmp_path / "t").glob("part-*.csv"))).read().splitlines()
    assert lines == ["d,ts", "2020-02-29,2020-02-29 23:59:59"]
    assert lake.read_csv_table(spark, path, df.schema).collect() == df.collect()


def test_partitioned_publish_reads_back_whole(spark, tmp_path):
    df = spark.createDataFrame([(1, 2020), (2, 2021), (3, None)], "id long, y int")
    path = str(tmp_path / "fact")
    lake.write_table(df, path, partition_by=["y"])
    back = spark.read.parquet(path)
    assert sorted(map(tuple, back.select("id", "y").collect()), key=str) == sorted(
        [(1, 2020), (2, 2021), (3, None)], key=str)
    assert back.where("y = 2020").count() == 1


def test_warehouse_overwrite_and_append(spark, tmp_path):
    src = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    loc = str(tmp_path / "wh")
    assert lake.load_table(src, "default.t_load", f"{loc}/t", "overwrite") == 2
    assert lake.load_table(src, "default.t_load", f"{loc}/t", "overwrite") == 2
    # columns matched by name, whatever their order
    assert lake.load_table(src.select("v", "k"), "default.t_load", f"{loc}/t", "append") == 4
    assert spark.table("default.t_load").where(F.col("v") == "a").count() == 2


def test_csv_files_stay_small(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(lake, "CSV_ROWS_PER_FILE", 10)
    df = spark.range(95).coalesce(1)
    lake.write_table(df, str(tmp_path / "t"), "csv")
    assert len(list((tmp_path / "t").glob("*.csv"))) == 10
    assert lake.read_csv_table(spark, str(tmp_path / "t"), df.schema).distinct().count() == 95
