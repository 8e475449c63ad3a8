"""Physical plans: pruned scans, no row-at-a-time Python, no single-task steps over fact rows."""

from __future__ import annotations

import re

import pytest

from tagstar.jobs import analytics
from tagstar.operators import facts, reports, tags
from tagstar.sources.tables import read_source


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sources(spark, sf001):
    return read_source(spark, sf001, "questions"), read_source(spark, sf001, "question_tags")


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_of(analytics.status_by_month(spark, sf001))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas == ["struct<creation_ts:timestamp_ntz,closed_ts:timestamp_ntz,deletion_ts:timestamp_ntz>"]


def test_filters_reach_the_scan(sources):
    q, p = sources
    plan = plan_of(tags.tag_monthly_trend(q, p))
    assert "PushedFilters: [IsNotNull(tag), IsNotNull(id)]" in plan
    assert "IsNotNull(creation_ts)" in plan


def test_no_row_at_a_time_python(spark, sf001, sources):
    q, p = sources
    jobs = [tags.tag_spelling_variants(p), tags.tag_health(q, p), facts.fingerprint_questions(q),
            analytics.lifecycle_lags_by_year(spark, sf001)]
    for df in jobs:
        assert "BatchEvalPython" not in plan_of(df)
    # the one vectorised Python step runs once per distinct tag, after the aggregate
    plan = plan_of(tags.tag_spelling_variants(p))
    assert "ArrowEvalPython" in plan
    assert plan.index("ArrowEvalPython") < plan.rindex("HashAggregate")


def test_top_k_is_limited_before_the_shuffle(sources):
    q, p = sources
    plan = plan_of(tags.top_tags_per_year(q, p))
    assert "WindowGroupLimit" in plan and ", Partial" in plan


def test_no_single_partition_exchange_over_fact_rows(sources):
    q, p = sources
    fact = facts.fact_question(facts.fingerprint_questions(q))
    for df in [tags.tag_cooccurrence(q, p), tags.tag_health(q, p), reports.status_by_month(q),
               reports.monthly_activity(fact, facts.dim_date(q)), tags.owner_tag_affinity(q, p)]:
        assert "SinglePartition" not in plan_of(df)


def test_dense_keys_single_partition_step_sees_only_bucket_sizes(sources):
    _, p = sources
    plan = plan_of(facts.dim_tag(p))
    # the only single-partition exchange carries the per-bucket counts
    for m in re.finditer(r"Exchange SinglePartition", plan):
        below = plan[m.end():m.end() + 600]
        assert "_bucket" in below and "count" in below


def test_tag_sets_take_more_tasks_for_more_pairs(spark, monkeypatch):
    monkeypatch.setattr(tags, "PAIRS_PER_TASK", 10)
    q = spark.range(300).selectExpr("id", "id % 7 AS owner_user_id", "timestamp_ntz'2020-01-02 00:00:00' AS creation_ts")
    p = spark.range(900).selectExpr("id % 300 AS id", "string(id % 5) AS tag")
    for df in [tags.tag_monthly_trend(q, p), tags.tag_lifecycle(q, p), tags.owner_tag_affinity(q, p)]:
        assert re.search(r"hashpartitioning\(id#\d+L, 91\)", plan_of(df))
