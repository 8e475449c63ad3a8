"""Analytics without a single SQL statement: brute force, exact recomputation and tolerances."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from tagstar.jobs import analytics, model
from tagstar.operators import approx, profile, sampling, tags
from tagstar.functions.calendar import question_status
from tagstar.sources.tables import read_source


def test_profile_matches_pandas(spark, sf001):
    q = read_source(spark, sf001, "questions")
    cols = ["id", "score", "owner_user_id", "answer_count"]
    prof = {r["column_name"]: r for r in profile.profile({"questions": (q, cols)}).collect()}
    pdf = q.select(*cols).toPandas()
    for c in cols:
        s = pdf[c].dropna().astype("float64")
        r = prof[c]
        assert r["count"] == len(s)
        assert math.isclose(r["mean"], s.mean(), rel_tol=1e-9)
        assert math.isclose(r["std"], s.std(ddof=1), rel_tol=1e-9)
        for name, qq in (("p25", .25), ("p50", .5), ("p75", .75)):
            assert math.isclose(r[name], s.quantile(qq), rel_tol=1e-12), (c, name)
        assert r["min"] == s.min() and r["max"] == s.max()


def test_profile_of_empty_and_single_columns(spark):
    df = spark.createDataFrame([(None, 4), (None, None)], "a long, b long")
    rows = {r["column_name"]: r for r in profile.profile({"t": (df, ["a", "b"])}).collect()}
    assert rows["a"]["count"] == 0 and rows["a"]["mean"] is None and rows["a"]["p50"] is None
    assert rows["b"]["count"] == 1 and rows["b"]["std"] is None and rows["b"]["p25"] == 4.0


def test_six_decimal_text_rounds_half_even_on_binary_value(spark):
    df = spark.createDataFrame([("t", "c", 1, 0.0078125, 2.5, -1.25, None, 1e17, 2 / 3, 0.0)],
                               "table_name string, column_name string, count long, mean double, std double, "
                               "min double, p25 double, p50 double, p75 double, max double")
    r = profile.format_profile(df).first()
    assert (r["mean"], r["std"], r["min"], r["p25"]) == ("0.007812", "2.500000", "-1.250000", None)
    assert r["p50"] == "100000000000000000.000000" and r["p75"] == "0.666667" and r["count"] == "1"


def test_approx_profile_quartiles_within_rank_error(spark, sf001):
    q = read_source(spark, sf001, "questions")
    out = {r["column_name"]: r for r in model.approx_profile_quartiles(spark, sf001).collect()
           if r["table_name"] == "questions"}
    for c in ["id", "score", "owner_user_id", "answer_count"]:
        s = np.sort(q.select(c).toPandas()[c].dropna().to_numpy())
        n = len(s)
        assert out[c]["count"] == n
        for name, qq in (("p25", .25), ("p50", .5), ("p75", .75)):
            v = out[c][name]
            lo, hi = np.searchsorted(s, v, "left"), np.searchsorted(s, v, "right") - 1
            target = qq * (n - 1)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (c, name)


def test_heavy_tags_within_stated_error(spark, sf001):
    p = read_source(spark, sf001, "question_tags")
    counts = Counter(r[0] for r in p.select("tag").collect())
    n = sum(counts.values())
    got = {r["tag"]: r["approx_rows"] for r in approx.heavy_tags(p.repartition(6), 0.01).collect()}
    heavy = {t for t, c in counts.items() if t is not None and c >= 0.01 * n}
    assert heavy <= set(got)
    for t, est in got.items():
        assert counts[t] >= 0.009 * n
        assert abs(est - counts[t]) <= 0.001 * n


def test_distinct_owner_estimates_within_five_percent(spark, sf001):
    q = read_source(spark, sf001, "questions")
    est = {(r[0], r[1]): r["approx_active_owners"] for r in approx.distinct_owners_by_month(q).collect()}
    exact = {(r[0], r[1]): r["active_owners"] for r in analytics.owner_monthly_active(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.05 * v


def test_sample_sizes_per_status(spark, sf001):
    q = read_source(spark, sf001, "questions")
    s1 = analytics.sample_questions_by_status(spark, sf001)
    s2 = sampling.sample_by_status(q.repartition(5), 0.01, 42)
    assert sorted(r["id"] for r in s1.collect()) == sorted(r["id"] for r in s2.collect())
    m = {r[0]: r[1] for r in q.select(question_status().alias("s")).groupBy("s").count().collect()}
    got = {r[0]: r[1] for r in s1.groupBy("status").count().collect()}
    for status, size in m.items():
        mu = 0.01 * size
        assert abs(got.get(status, 0) - mu) <= 4 * math.sqrt(mu * 0.99) + 1


def test_spelling_variants_match_python(spark, sf001):
    p = read_source(spark, sf001, "question_tags")
    rows = Counter(r[0] for r in p.select("tag").collect() if r[0] is not None)
    canon = {t: unicodedata.normalize("NFC", t).strip().lower() for t in rows}
    groups = defaultdict(set)
    for t, c in canon.items():
        groups[c].add(t)
    want = {(t, canon[t], rows[t]) for t in rows if len(groups[canon[t]]) > 1}
    got = {tuple(r) for r in tags.tag_spelling_variants(p).collect()}
    assert got == want and want


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_components_match_union_find(spark, sf001):
    got = {r["tag"]: (r["component"], r["size"]) for r in analytics.tag_cooccurrence_components(spark, sf001).collect()}
    co = analytics.tag_cooccurrence(spark, sf001).where("question_count >= 5").collect()
    want = _components([(r["tag_a"], r["tag_b"]) for r in co])
    sizes = Counter(want.values())
    assert got == {t: (c, sizes[c]) for t, c in want.items()}


def test_moves_of_owners_spread_over_days_are_the_same(spark):
    # made-up questions: three owners, two questions a day each, one or two tags a question
    q = spark.range(60).selectExpr("id", "id % 3 AS owner_user_id", "timestamp_ntz'2021-01-01 00:00:00' + make_dt_interval(0, int(4 * id)) AS creation_ts")
    p = spark.range(120).selectExpr("id div 2 AS id", "concat('t', id * id % 7) AS tag")
    together, spread = (sorted(map(tuple, tags.tag_moves(q, p, many=many).collect())) for many in (60, 1))
    assert together == spread != []


@pytest.mark.parametrize("job, keys", [(tags.owner_tag_affinity, ["owner_user_id", "tag"]), (tags.tag_monthly_trend, ["tag", "year", "month"])])
def test_tag_groups_take_more_tasks_for_more_pairs(spark, capsys, monkeypatch, job, keys):
    monkeypatch.setattr(tags, "PAIRS_PER_TASK", 2)
    q = spark.range(20).selectExpr("id", "id % 3 AS owner_user_id", "timestamp_ntz'2021-01-01 00:00:00' AS creation_ts")
    p = spark.range(60).selectExpr("id % 20 AS id", "concat('t', id % 7) AS tag")
    job(q, p).explain()
    assert re.search("hashpartitioning\\(" + ", ".join(rf"{k}#\d+L?" for k in keys) + ", 31\\)", capsys.readouterr().out)


def test_closure_model_beats_chance(spark, sf001):
    pred = analytics.predict_question_closure(spark, sf001).toPandas()
    q = read_source(spark, sf001, "questions").select("id", "closed_ts", "creation_ts").toPandas()
    q = q[q.creation_ts.notna() & (q.id % 10 == 0)]
    assert set(pred.id) == set(q.id)
    assert pred.p_closed.between(0, 1).all()
    j = pred.merge(q, on="id")
    y = j.closed_ts.notna()
    r = j.p_closed.rank()
    auc = (r[y].sum() - y.sum() * (y.sum() + 1) / 2) / (y.sum() * (~y).sum())
    assert auc >= 0.60
    again = analytics.predict_question_closure(spark, sf001).toPandas()
    pd.testing.assert_frame_equal(pred.sort_values("id").reset_index(drop=True),
                                  again.sort_values("id").reset_index(drop=True))


@pytest.mark.parametrize("folder", ["odd"])
def test_hash_collision_check_is_empty(spark, data_dir, folder):
    assert model.hash_collision_check(spark, f"{data_dir}/{folder}").count() == 0


def test_tag_rank_within_tolerance_of_fixed_point(spark, sf001):
    got = analytics.tag_rank(spark, sf001).toPandas().set_index("tag")["rank"]
    co = analytics.tag_cooccurrence(spark, sf001).toPandas()
    e = pd.concat([co.rename(columns={"tag_a": "u", "tag_b": "v"}),
                   co.rename(columns={"tag_b": "u", "tag_a": "v"})])[["u", "v", "question_count"]]
    e["p"] = e.question_count / e.groupby("u").question_count.transform("sum")
    nodes = pd.Index(sorted(set(e.u)))
    r = pd.Series(1.0 / len(nodes), index=nodes)
    for _ in range(400):
        flow = (e.p * r.reindex(e.u).to_numpy()).groupby(e.v.to_numpy()).sum()
        r = 0.15 / len(nodes) + 0.85 * flow.reindex(nodes, fill_value=0.0)
    assert set(got.index) == set(nodes)
    rel = ((got.reindex(nodes) - r).abs() / r).max()
    assert rel < 1e-6, rel
