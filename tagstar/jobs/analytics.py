"""Analytical jobs over the question snapshot and its question-tag pairs.

Each job takes a SparkSession and the folder holding the source tables and
returns a DataFrame; none writes anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstar.functions.calendar import hours_between
from tagstar.operators import approx, graph, learn, quality, reports, sampling, tags
from tagstar.operators.quantiles import exact_percentiles
from tagstar.session import new_run_dir
from tagstar.sources import lake
from tagstar.sources.tables import read_source


def _q(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "questions")


def _p(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "question_tags")


def tag_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Technology migration: the tags people turn to in their next question, and how many do."""
    return tags.tag_moves(_q(spark, source_dir), _p(spark, source_dir))


def status_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Questions per creation month and status."""
    return reports.status_by_month(_q(spark, source_dir))


def activity_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Questions and answers per year, quarter and month with subtotals."""
    return reports.activity_rollup(_q(spark, source_dir))


def weekday_hour_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Questions per weekday and hour of creation."""
    return reports.weekday_hour_activity(_q(spark, source_dir))


def owner_monthly_active(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact distinct owners and questions per creation month."""
    return reports.owner_monthly_active(_q(spark, source_dir))


def owner_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per owner: questions, score, closures, deletions and active period."""
    return reports.owner_activity(_q(spark, source_dir))


def monthly_activity_by_role(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly activity report for the creation, closed and deletion dates."""
    return reports.monthly_activity_by_role(_q(spark, source_dir))


def validate_questions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Questions breaking a consistency rule, one row per rule broken."""
    return reports.validate_questions(_q(spark, source_dir))


def lifecycle_lags_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Close and delete lags in hours per creation year: count, exact median and p90."""
    q = _q(spark, source_dir)
    lags = q.select(F.year("creation_ts").alias("year"), F.explode(F.array(
        F.struct(F.lit("close").alias("kind"), hours_between(F.col("closed_ts"), F.col("creation_ts")).alias("lag")),
        F.struct(F.lit("delete").alias("kind"), hours_between(F.col("deletion_ts"), F.col("creation_ts")).alias("lag")),
    )).alias("_l")).select("year", "_l.kind", "_l.lag").where(F.col("lag") >= 0)
    # groups are (creation year, kind): few by construction
    pct = exact_percentiles(lags, ["year", "kind"], "lag", [0.5, 0.9], ["p50_hours", "p90_hours"],
                            few_groups=True)
    return pct.select("year", "kind", F.col("n").alias("lag_count"), "p50_hours", "p90_hours")


def score_quartiles_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score count, mean and exact quartiles per creation year."""
    q = _q(spark, source_dir).where(F.col("creation_ts").isNotNull() & F.col("score").isNotNull())
    scored = q.select(F.year("creation_ts").alias("year"), "score")
    mean = scored.groupBy("year").agg(F.avg("score").alias("mean"))
    pct = exact_percentiles(scored, ["year"], "score", [0.25, 0.5, 0.75], ["p25", "p50", "p75"],
                            few_groups=True)
    return pct.join(mean, "year").select("year", F.col("n").alias("count"), "mean", "p25", "p50", "p75")


def find_orphan_tag_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Question ids of the tag source with no question, and their row counts."""
    orphans = quality.orphan_keys(_p(spark, source_dir), "id", _q(spark, source_dir), "id")
    return orphans.select(F.col("_k").alias("question_id"), "pair_rows")


def duplicate_tag_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Question-tag pairs occurring more than once, with their first position."""
    return quality.repeated_rows(_p(spark, source_dir), ["id", "tag"], "src_pos")


def questions_without_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Questions with no row in the tag source, with their status."""
    return tags.questions_without_tags(_q(spark, source_dir), _p(spark, source_dir))


def owner_closure_rate_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per owner and creation year: questions, closures and closure share."""
    return reports.closure_rate_by_year(_q(spark, source_dir))


def open_questions_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """The moderation backlog: questions open at the end of each day."""
    return reports.open_by_day(_q(spark, source_dir))


def owner_retention_by_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many owners ask again in each month after that of their first question."""
    return reports.retention_by_cohort(_q(spark, source_dir))


def tag_lifecycle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per tag: first, last and busiest month of use."""
    return tags.tag_lifecycle(_q(spark, source_dir), _p(spark, source_dir))


def tag_monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct questions per tag and creation month."""
    return tags.tag_monthly_trend(_q(spark, source_dir), _p(spark, source_dir))


def tag_cooccurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Questions carrying each unordered pair of distinct tags."""
    return tags.tag_cooccurrence(_q(spark, source_dir), _p(spark, source_dir))


def similar_tags(spark: SparkSession, source_dir: str, min_jaccard: float = 0.2,
                 min_both: int = 5) -> DataFrame:
    """Tag pairs with overlapping question sets (Jaccard similarity)."""
    return tags.similar_tags(_q(spark, source_dir), _p(spark, source_dir), min_jaccard, min_both)


def top_tags_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most used tags of each creation year."""
    return tags.top_tags_per_year(_q(spark, source_dir), _p(spark, source_dir), 10)


def owner_tag_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each owner's three most used tags."""
    return tags.owner_tag_affinity(_q(spark, source_dir), _p(spark, source_dir), 3)


def tag_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per tag: questions, mean score, shares closed, deleted and unanswered."""
    return tags.tag_health(_q(spark, source_dir), _p(spark, source_dir))


def tags_per_question_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distribution of distinct tags per question."""
    return tags.tags_per_question_histogram(_q(spark, source_dir), _p(spark, source_dir))


def new_tags_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tags used for the first time, per creation month."""
    return tags.new_tags_by_month(_q(spark, source_dir), _p(spark, source_dir))


def tag_cooccurrence_components(spark: SparkSession, source_dir: str, min_support: int = 5) -> DataFrame:
    """Tags grouped into connected communities of frequent co-occurrence."""
    co = tags.tag_cooccurrence(_q(spark, source_dir), _p(spark, source_dir))
    links = co.where(F.col("question_count") >= min_support).select(
        F.col("tag_a").alias("src"), F.col("tag_b").alias("dst"))
    comp = graph.connected_components(links)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("node").alias("tag"), "component", "size")


def tag_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """PageRank of every tag on the co-occurrence graph weighted by shared questions."""
    co = tags.tag_cooccurrence(_q(spark, source_dir), _p(spark, source_dir))
    edges = co.select(F.col("tag_a").alias("src"), F.col("tag_b").alias("dst"),
                      F.col("question_count").alias("weight"))
    # a 1e-7 change over ten rounds leaves well under 1e-7 relative error
    return graph.pagerank(edges, tol=1e-7).select(F.col("node").alias("tag"), "rank")


def tag_spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tag spellings that differ only by case, surrounding space or Unicode form."""
    return tags.tag_spelling_variants(_p(spark, source_dir))


def approx_distinct_owners_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch estimate of distinct owners per creation month, exact question counts."""
    return approx.distinct_owners_by_month(_q(spark, source_dir))


def approx_top_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Heavy tags (at least 1% of rows) and their estimated row counts, in one pass."""
    return approx.heavy_tags(_p(spark, source_dir), 0.01)


def sample_questions_by_status(spark: SparkSession, source_dir: str, fraction: float = 0.01,
                               seed: int = 42) -> DataFrame:
    """About ``fraction`` of the questions of each status, independently drawn."""
    return sampling.sample_by_status(_q(spark, source_dir), fraction, seed)


def predict_question_closure(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    """Closure probability of each held-out question (id mod 10 = 0), from a model trained on the rest.

    The fitted pipeline, with its parameters, is saved in a new run folder.
    """
    q, p = _q(spark, source_dir), _p(spark, source_dir)
    held_out = F.col("id") % 10 == 0
    feats = learn.closure_features(q, p, ~held_out)
    root = new_run_dir(spark, "predict_question_closure")
    feats = lake.stage(feats, f"{root}/features")
    model = learn.train_closure_model(feats, seed)
    model.write().save(f"{root}/model")
    return learn.predict_closure(model, feats)


def suggest_tags_for_question(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """Up to five suggested new tags per question, from its tags and its owner's history."""
    return learn.suggest_tags(_q(spark, source_dir), _p(spark, source_dir), n)


# Expected-result SQL (DuckDB dialect) stating what each job above returns, over
# tables registered as views under their source names.  Tests compare the
# jobs with these.

STATUS_BY_MONTH_SQL = """
SELECT CAST(year(creation_ts) AS INTEGER) AS year, CAST(month(creation_ts) AS INTEGER) AS month,
  CASE WHEN closed_ts IS NOT NULL THEN 'Closed' WHEN deletion_ts IS NOT NULL THEN 'Deleted' ELSE 'Open' END AS status,
  COUNT(*) AS question_count
FROM questions GROUP BY ALL
"""

ACTIVITY_ROLLUP_SQL = """
WITH q AS (SELECT CAST(year(creation_ts) AS INTEGER) AS y, CAST(quarter(creation_ts) AS INTEGER) AS qu,
                  CAST(month(creation_ts) AS INTEGER) AS m, answer_count
           FROM questions WHERE creation_ts IS NOT NULL)
SELECT 'month' AS level, y AS year, qu AS quarter, m AS month, COUNT(*) AS question_count,
       CAST(SUM(answer_count) AS BIGINT) AS answer_total FROM q GROUP BY y, qu, m
UNION ALL
SELECT 'quarter', y, qu, NULL, COUNT(*), CAST(SUM(answer_count) AS BIGINT) FROM q GROUP BY y, qu
UNION ALL
SELECT 'year', y, NULL, NULL, COUNT(*), CAST(SUM(answer_count) AS BIGINT) FROM q GROUP BY y
UNION ALL
SELECT 'total', NULL, NULL, NULL, COUNT(*), CAST(SUM(answer_count) AS BIGINT) FROM q
"""

WEEKDAY_HOUR_ACTIVITY_SQL = """
SELECT CAST(isodow(creation_ts) - 1 AS INTEGER) AS weekday, CAST(hour(creation_ts) AS INTEGER) AS hour,
  COUNT(*) AS question_count
FROM questions WHERE creation_ts IS NOT NULL GROUP BY ALL
"""

OWNER_MONTHLY_ACTIVE_SQL = """
SELECT CAST(year(creation_ts) AS INTEGER) AS year, CAST(month(creation_ts) AS INTEGER) AS month,
  COUNT(DISTINCT owner_user_id) AS active_owners, COUNT(*) AS question_count
FROM questions WHERE creation_ts IS NOT NULL GROUP BY ALL
"""

OWNER_ACTIVITY_SQL = """
SELECT owner_user_id, COUNT(*) AS question_count, CAST(SUM(score) AS BIGINT) AS total_score,
  COUNT(closed_ts) AS closed_count, COUNT(deletion_ts) AS deleted_count,
  MIN(creation_ts) AS first_creation_ts, MAX(creation_ts) AS last_creation_ts
FROM questions WHERE owner_user_id IS NOT NULL GROUP BY owner_user_id
"""

MONTHLY_ACTIVITY_BY_ROLE_SQL = """
WITH r AS (
  SELECT 'creation' AS role, creation_ts AS ts, id, answer_count FROM questions
  UNION ALL SELECT 'closed', closed_ts, id, answer_count FROM questions
  UNION ALL SELECT 'deletion', deletion_ts, id, answer_count FROM questions)
SELECT role, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
  COUNT(id) AS question_count, COUNT(answer_count) AS answer_count_non_null,
  CAST(SUM(answer_count) AS BIGINT) AS answer_total
FROM r GROUP BY ALL
"""

VALIDATE_QUESTIONS_SQL = """
SELECT id, 'creation_missing' AS rule FROM questions WHERE creation_ts IS NULL
UNION ALL SELECT id, 'closed_before_creation' FROM questions WHERE closed_ts < creation_ts
UNION ALL SELECT id, 'deleted_before_creation' FROM questions WHERE deletion_ts < creation_ts
UNION ALL SELECT id, 'negative_answer_count' FROM questions WHERE answer_count < 0
"""

LIFECYCLE_LAGS_BY_YEAR_SQL = """
WITH l AS (
  SELECT CAST(year(creation_ts) AS INTEGER) AS year, 'close' AS kind,
         epoch_us(closed_ts) / 3.6e9 - epoch_us(creation_ts) / 3.6e9 AS lag FROM questions
  UNION ALL
  SELECT CAST(year(creation_ts) AS INTEGER), 'delete',
         epoch_us(deletion_ts) / 3.6e9 - epoch_us(creation_ts) / 3.6e9 FROM questions)
SELECT year, kind, COUNT(*) AS lag_count, quantile_cont(lag, 0.5) AS p50_hours,
  quantile_cont(lag, 0.9) AS p90_hours
FROM l WHERE lag >= 0 GROUP BY ALL
"""

SCORE_QUARTILES_BY_YEAR_SQL = """
SELECT CAST(year(creation_ts) AS INTEGER) AS year, COUNT(*) AS count, AVG(score) AS mean,
  quantile_cont(score, 0.25) AS p25, quantile_cont(score, 0.5) AS p50, quantile_cont(score, 0.75) AS p75
FROM questions WHERE creation_ts IS NOT NULL AND score IS NOT NULL GROUP BY ALL
"""

FIND_ORPHAN_TAG_ROWS_SQL = """
SELECT id AS question_id, COUNT(*) AS pair_rows FROM question_tags
WHERE id NOT IN (SELECT id FROM questions) GROUP BY id
"""

DUPLICATE_TAG_PAIRS_SQL = """
SELECT id, tag, COUNT(*) AS occurrences, MIN(src_pos) AS first_src_pos
FROM question_tags GROUP BY id, tag HAVING COUNT(*) > 1
"""

QUESTIONS_WITHOUT_TAGS_SQL = """
SELECT id, CASE WHEN closed_ts IS NOT NULL THEN 'Closed' WHEN deletion_ts IS NOT NULL THEN 'Deleted'
  ELSE 'Open' END AS status
FROM questions WHERE id NOT IN (SELECT id FROM question_tags)
"""

# The tag set of existing questions, shared by the tag reports below.
_TAG_SET = """
qt AS (SELECT DISTINCT p.id, p.tag FROM question_tags p JOIN questions q ON p.id = q.id
       WHERE p.tag IS NOT NULL)
"""

TAG_LIFECYCLE_SQL = f"""
WITH {_TAG_SET},
m AS (SELECT qt.tag, CAST(date_trunc('month', q.creation_ts) AS DATE) AS month, COUNT(*) AS n
      FROM qt JOIN questions q ON qt.id = q.id WHERE q.creation_ts IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY tag ORDER BY n DESC, month) AS place FROM m)
SELECT tag, MIN(month) AS first_month, MAX(month) AS last_month, MAX(month) FILTER (WHERE place = 1) AS peak_month,
  MAX(n) AS peak_questions
FROM r GROUP BY tag
"""

OWNER_CLOSURE_RATE_BY_YEAR_SQL = """
SELECT owner_user_id, CAST(year(creation_ts) AS INTEGER) AS year, COUNT(*) AS question_count,
  COUNT(closed_ts) AS closed_count, COUNT(closed_ts) / COUNT(*) AS closed_share
FROM questions WHERE owner_user_id IS NOT NULL GROUP BY ALL
"""

OPEN_QUESTIONS_BY_DAY_SQL = """
WITH q AS (SELECT CAST(creation_ts AS DATE) AS c, CAST(closed_ts AS DATE) AS x, CAST(deletion_ts AS DATE) AS d FROM questions),
days AS (SELECT c AS date FROM q UNION SELECT x FROM q UNION SELECT d FROM q),
created AS (SELECT c AS date, COUNT(*) AS n FROM q GROUP BY c),
closed AS (SELECT x AS date, COUNT(*) AS n FROM q GROUP BY x),
deleted AS (SELECT d AS date, COUNT(*) AS n FROM q GROUP BY d),
spells AS (SELECT c, LEAST(x, d) AS e, COUNT(*) AS n FROM q WHERE c IS NOT NULL GROUP BY ALL)
SELECT date, COALESCE(created.n, 0) AS created_count, COALESCE(closed.n, 0) AS closed_count,
  COALESCE(deleted.n, 0) AS deleted_count,
  CAST((SELECT COALESCE(SUM(n), 0) FROM spells WHERE c <= date AND (e IS NULL OR e > date)) AS BIGINT) AS open_count
FROM days LEFT JOIN created USING (date) LEFT JOIN closed USING (date) LEFT JOIN deleted USING (date)
WHERE date IS NOT NULL
"""

OWNER_RETENTION_BY_COHORT_SQL = """
WITH q AS (SELECT DISTINCT owner_user_id AS o, CAST(date_trunc('month', creation_ts) AS DATE) AS m
           FROM questions WHERE owner_user_id IS NOT NULL AND creation_ts IS NOT NULL),
f AS (SELECT o, MIN(m) AS cohort_month FROM q GROUP BY o),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM f GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INTEGER) AS months_later, cohort_size,
  COUNT(*) AS active_owners, COUNT(*) / cohort_size AS retained_share
FROM q JOIN f USING (o) JOIN s USING (cohort_month) GROUP BY cohort_month, m, cohort_size
"""

TAG_MOVES_SQL = """
WITH s AS (SELECT id, lead(id) OVER (PARTITION BY owner_user_id ORDER BY creation_ts, id) AS next_id, owner_user_id
           FROM questions WHERE owner_user_id IS NOT NULL AND creation_ts IS NOT NULL),
t AS (SELECT DISTINCT id, tag FROM question_tags WHERE tag IS NOT NULL)
SELECT a.tag AS from_tag, b.tag AS to_tag, COUNT(*) AS moves, COUNT(DISTINCT owner_user_id) AS owners
FROM s JOIN t a ON a.id = s.id JOIN t b ON b.id = s.next_id
WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.id = s.next_id AND t.tag = a.tag)
  AND NOT EXISTS (SELECT 1 FROM t WHERE t.id = s.id AND t.tag = b.tag)
GROUP BY ALL
"""

TAG_MONTHLY_TREND_SQL = f"""
WITH {_TAG_SET}
SELECT qt.tag, CAST(year(q.creation_ts) AS INTEGER) AS year, CAST(month(q.creation_ts) AS INTEGER) AS month,
  COUNT(*) AS question_count
FROM qt JOIN questions q ON qt.id = q.id WHERE q.creation_ts IS NOT NULL GROUP BY ALL
"""

TAG_COOCCURRENCE_SQL = f"""
WITH {_TAG_SET}
SELECT a.tag AS tag_a, b.tag AS tag_b, COUNT(*) AS question_count
FROM qt a JOIN qt b ON a.id = b.id AND a.tag < b.tag GROUP BY ALL
"""

SIMILAR_TAGS_SQL = f"""
WITH {_TAG_SET},
n AS (SELECT tag, COUNT(*) AS c FROM qt GROUP BY tag),
co AS (SELECT a.tag AS tag_a, b.tag AS tag_b, COUNT(*) AS both_count
       FROM qt a JOIN qt b ON a.id = b.id AND a.tag < b.tag GROUP BY ALL)
SELECT tag_a, tag_b, both_count AS both, both_count / (na.c + nb.c - both_count) AS jaccard
FROM co JOIN n na ON na.tag = co.tag_a JOIN n nb ON nb.tag = co.tag_b
WHERE both_count >= 5 AND both_count / (na.c + nb.c - both_count) >= 0.2
"""

TOP_TAGS_PER_YEAR_SQL = f"""
WITH {_TAG_SET},
c AS (SELECT CAST(year(q.creation_ts) AS INTEGER) AS year, qt.tag, COUNT(*) AS question_count
      FROM qt JOIN questions q ON qt.id = q.id WHERE q.creation_ts IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY question_count DESC, tag) AS INTEGER) AS rank
      FROM c)
SELECT year, rank, tag, question_count FROM r WHERE rank <= 10
"""

OWNER_TAG_AFFINITY_SQL = f"""
WITH {_TAG_SET},
c AS (SELECT q.owner_user_id, qt.tag, COUNT(*) AS question_count
      FROM qt JOIN questions q ON qt.id = q.id WHERE q.owner_user_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY owner_user_id ORDER BY question_count DESC, tag)
      AS INTEGER) AS rank FROM c)
SELECT owner_user_id, rank, tag, question_count FROM r WHERE rank <= 3
"""

TAG_HEALTH_SQL = f"""
WITH {_TAG_SET}
SELECT qt.tag, COUNT(*) AS question_count, AVG(q.score) AS mean_score,
  COUNT(q.closed_ts) / COUNT(*) AS closed_share, COUNT(q.deletion_ts) / COUNT(*) AS deleted_share,
  CASE WHEN COUNT(q.answer_count) > 0
       THEN COUNT(*) FILTER (WHERE q.answer_count = 0) / COUNT(q.answer_count) END AS unanswered_share
FROM qt JOIN questions q ON qt.id = q.id GROUP BY qt.tag
"""

TAGS_PER_QUESTION_HISTOGRAM_SQL = """
WITH d AS (SELECT DISTINCT id, tag FROM question_tags),
n AS (SELECT q.id, COUNT(d.id) AS c FROM questions q LEFT JOIN d ON d.id = q.id GROUP BY q.id)
SELECT CAST(c AS INTEGER) AS tag_count, COUNT(*) AS question_count FROM n GROUP BY c
"""

NEW_TAGS_BY_MONTH_SQL = f"""
WITH {_TAG_SET},
f AS (SELECT qt.tag, MIN(q.creation_ts) AS first_ts FROM qt JOIN questions q ON qt.id = q.id
      WHERE q.creation_ts IS NOT NULL GROUP BY qt.tag)
SELECT CAST(year(first_ts) AS INTEGER) AS year, CAST(month(first_ts) AS INTEGER) AS month,
  COUNT(*) AS new_tags
FROM f GROUP BY ALL
"""


# Unicode white space removed around a tag before comparing spellings
# (tab, line feed, vertical tab, form feed, carriage return, file/group/
# record/unit separators, space, next line, no-break space, ogham space,
# en quad to hair space, line and paragraph separators, narrow no-break
# space, medium mathematical space, ideographic space).
_TAG_WHITE_SPACE_CODES = [0x9, 0xA, 0xB, 0xC, 0xD, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680,
                          *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_TAG_WHITE_SPACE_SQL = " || ".join(f"chr({c})" for c in _TAG_WHITE_SPACE_CODES)

TAG_SPELLING_VARIANTS_SQL = f"""
WITH t AS (SELECT tag, COUNT(*) AS rows FROM question_tags WHERE tag IS NOT NULL GROUP BY tag),
c AS (SELECT tag, lower(trim(nfc_normalize(tag), {_TAG_WHITE_SPACE_SQL})) AS canonical, rows FROM t)
SELECT tag, canonical, rows FROM c
WHERE canonical IN (SELECT canonical FROM c GROUP BY canonical HAVING COUNT(*) > 1)
"""
