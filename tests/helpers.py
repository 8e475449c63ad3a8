"""Comparison helpers: a Spark result against DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

SOURCE_TABLES = ["questions", "question_tags", "question_feed", "tag_archives", "tag_registry",
                 "orders", "lineitem", "part"]


def duck(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.sql(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
        return _norm(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def rows_of(pdf: pd.DataFrame, cols) -> list[tuple]:
    out = []
    for rec in pdf[list(cols)].itertuples(index=False):
        out.append(tuple(_norm(v) if not (v is pd.NaT) else None for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9):
    cols = spark_df.columns
    got = sorted(rows_of(spark_df.toPandas(), cols), key=_key)
    want = sorted(rows_of(expected, cols), key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, (float, int)):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-6), (g, w)
            elif hasattr(a, "isoformat") and hasattr(b, "isoformat"):
                width = 10 if type(a) is dt.date or type(b) is dt.date else 26
                assert str(a)[:width] == str(b)[:width], (g, w)
            else:
                assert a == b, (g, w)
