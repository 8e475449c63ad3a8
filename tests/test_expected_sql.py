"""Each job against expected-result SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tagstar.jobs import analytics, feed, model
from tests.helpers import assert_same_rows, duck

CASES = [
    (analytics.status_by_month, analytics.STATUS_BY_MONTH_SQL),
    (analytics.activity_rollup, analytics.ACTIVITY_ROLLUP_SQL),
    (analytics.weekday_hour_activity, analytics.WEEKDAY_HOUR_ACTIVITY_SQL),
    (analytics.owner_monthly_active, analytics.OWNER_MONTHLY_ACTIVE_SQL),
    (analytics.owner_activity, analytics.OWNER_ACTIVITY_SQL),
    (analytics.monthly_activity_by_role, analytics.MONTHLY_ACTIVITY_BY_ROLE_SQL),
    (analytics.validate_questions, analytics.VALIDATE_QUESTIONS_SQL),
    (analytics.lifecycle_lags_by_year, analytics.LIFECYCLE_LAGS_BY_YEAR_SQL),
    (analytics.score_quartiles_by_year, analytics.SCORE_QUARTILES_BY_YEAR_SQL),
    (analytics.find_orphan_tag_rows, analytics.FIND_ORPHAN_TAG_ROWS_SQL),
    (analytics.duplicate_tag_pairs, analytics.DUPLICATE_TAG_PAIRS_SQL),
    (analytics.questions_without_tags, analytics.QUESTIONS_WITHOUT_TAGS_SQL),
    (analytics.tag_monthly_trend, analytics.TAG_MONTHLY_TREND_SQL),
    (analytics.tag_cooccurrence, analytics.TAG_COOCCURRENCE_SQL),
    (analytics.similar_tags, analytics.SIMILAR_TAGS_SQL),
    (analytics.top_tags_per_year, analytics.TOP_TAGS_PER_YEAR_SQL),
    (analytics.owner_tag_affinity, analytics.OWNER_TAG_AFFINITY_SQL),
    (analytics.tag_health, analytics.TAG_HEALTH_SQL),
    (analytics.tags_per_question_histogram, analytics.TAGS_PER_QUESTION_HISTOGRAM_SQL),
    (analytics.new_tags_by_month, analytics.NEW_TAGS_BY_MONTH_SQL),
    (model.build_dim_date, model.DIM_DATE_SQL),
    (model.build_dim_tag, model.DIM_TAG_SQL),
    (model.report_monthly_activity, model.MONTHLY_ACTIVITY_SQL),
    (model.report_questions_per_tag, model.QUESTIONS_PER_TAG_SQL),
    (model.check_row_count, model.ROW_COUNT_CHECK_SQL),
    (model.first_n_question_tags, model.FIRST_N_QUESTION_TAGS_SQL),
    (model.fingerprint_questions, model.FINGERPRINT_QUESTIONS_SQL),
    (model.fingerprint_question_tags, model.FINGERPRINT_QUESTION_TAGS_SQL),
    (model.build_fact_question, model.FACT_QUESTION_SQL),
    (model.build_fact_question_tag, model.FACT_QUESTION_TAG_SQL),
    (model.check_unique_keys, model.UNIQUE_KEYS_CHECK_SQL),
    (feed.ingest_question_feed, feed.INGEST_QUESTION_FEED_SQL),
    (feed.daily_feed_summary, feed.DAILY_FEED_SUMMARY_SQL),
    (feed.upsert_questions_from_feed, feed.UPSERT_QUESTIONS_SQL),
    (feed.question_state_as_of, feed.QUESTION_STATE_AS_OF_SQL),
    (feed.extend_dim_date, feed.EXTEND_DIM_DATE_SQL),
    (feed.detect_question_changes, feed.DETECT_QUESTION_CHANGES_SQL),
    (model.build_star_schema, model.STAR_SCHEMA_COUNTS_SQL),
    (model.export_model_csv, model.MODEL_TABLE_COUNTS_SQL),
    (model.load_warehouse, model.MODEL_TABLE_COUNTS_SQL),
    (model.publish_fact_by_year, model.FACT_BY_YEAR_COUNTS_SQL),
    (model.hash_collision_check, model.HASH_COLLISIONS_SQL),
    (feed.scd2_question_history, feed.SCD2_QUESTION_HISTORY_SQL),
    (analytics.tag_lifecycle, analytics.TAG_LIFECYCLE_SQL),
    (analytics.owner_closure_rate_by_year, analytics.OWNER_CLOSURE_RATE_BY_YEAR_SQL),
    (analytics.open_questions_by_day, analytics.OPEN_QUESTIONS_BY_DAY_SQL),
    (analytics.owner_retention_by_cohort, analytics.OWNER_RETENTION_BY_COHORT_SQL),
    (feed.feed_latency_by_file, feed.FEED_LATENCY_BY_FILE_SQL),
    (analytics.tag_moves, analytics.TAG_MOVES_SQL),
    (feed.build_fact_question_event, feed.FACT_QUESTION_EVENT_SQL),
    (feed.feed_drift_by_day, feed.FEED_DRIFT_SQL),
    (analytics.tag_spelling_variants, analytics.TAG_SPELLING_VARIANTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_expected_sql(spark, data_dir, folder, job, sql):
    src = f"{data_dir}/{folder}"
    assert_same_rows(job(spark, src), duck(sql, src))
