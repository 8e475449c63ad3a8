"""Jobs that build, check, profile and publish the question star schema.

Each job takes a SparkSession and the folder holding the source tables
(``questions.parquet``, ``question_tags.parquet`` ...) and returns a
DataFrame.  Jobs that write tables write them under ``root``, where a later
run replaces them for readers, or else into a new run folder under the
session's shared checkpoint folder, and return what was written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagstar.operators import facts, merging, profile, quality, reports
from tagstar.operators.keys import dense_keys, position_bucket
from tagstar.operators.reconcile import row_differences
from tagstar.plans import star_schema
from tagstar.session import new_run_dir
from tagstar.sources import lake
from tagstar.sources.tables import QUESTION_COLUMNS, read_source


def _sources(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_source(spark, source_dir, "questions"), read_source(spark, source_dir, "question_tags")


def _write_model_table(spark: SparkSession, job: str, name: str, df: DataFrame) -> DataFrame:
    root = new_run_dir(spark, job)
    return lake.stage(df, lake.zone_path(root, "model", name))


def fingerprint_questions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Questions with a content hash of all seven columns, written as questions_hash."""
    q = read_source(spark, source_dir, "questions")
    root = new_run_dir(spark, "fingerprint_questions")
    return lake.stage(facts.fingerprint_questions(q), lake.zone_path(root, "raw", "questions_hash"))


def fingerprint_question_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Question-tag rows with a content hash of id and tag, written as question_tags_hash."""
    p = read_source(spark, source_dir, "question_tags")
    root = new_run_dir(spark, "fingerprint_question_tags")
    return lake.stage(facts.fingerprint_question_tags(p), lake.zone_path(root, "raw", "question_tags_hash"))


def build_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date dimension over the three question timestamps, written as dim_date."""
    q = read_source(spark, source_dir, "questions")
    return _write_model_table(spark, "build_dim_date", "dim_date", facts.dim_date(q))


def build_fact_question(spark: SparkSession, source_dir: str) -> DataFrame:
    """Question fact with dates, status and hash, written as fact_question."""
    q = read_source(spark, source_dir, "questions")
    fact = facts.fact_question(facts.fingerprint_questions(q))
    return _write_model_table(spark, "build_fact_question", "fact_question", fact)


def build_dim_tag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tag dimension keyed by first appearance, written as dim_tag."""
    p = read_source(spark, source_dir, "question_tags")
    return _write_model_table(spark, "build_dim_tag", "dim_tag", facts.dim_tag(p))


def build_fact_question_tag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Question-tag bridge keyed by dim_tag, written as fact_question_tag."""
    p = read_source(spark, source_dir, "question_tags")
    root = new_run_dir(spark, "build_fact_question_tag")
    tags = lake.stage(facts.dim_tag(p), lake.zone_path(root, "model", "dim_tag"))
    bridge = facts.fact_question_tag(facts.fingerprint_question_tags(p), tags)
    return lake.stage(bridge, lake.zone_path(root, "model", "fact_question_tag"))


def report_monthly_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Questions, answer counts and answers per creation year and month."""
    q = read_source(spark, source_dir, "questions")
    fact = facts.fact_question(facts.fingerprint_questions(q))
    return reports.monthly_activity(fact, facts.dim_date(q), "creation")


def report_questions_per_tag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bridge rows with an existing question, per dim_tag entry."""
    q, p = _sources(spark, source_dir)
    root = new_run_dir(spark, "report_questions_per_tag")
    tags = lake.stage(facts.dim_tag(p), lake.zone_path(root, "model", "dim_tag"))
    bridge = facts.fact_question_tag(facts.fingerprint_question_tags(p), tags)
    return reports.questions_per_tag(bridge, q, tags)


def check_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source rows against their fingerprinted copies; raises when a count differs."""
    q, p = _sources(spark, source_dir)
    root = new_run_dir(spark, "check_row_count")
    qh = lake.stage(facts.fingerprint_questions(q), lake.zone_path(root, "raw", "questions_hash"))
    th = lake.stage(facts.fingerprint_question_tags(p), lake.zone_path(root, "raw", "question_tags_hash"))
    report = quality.row_count_report("questions", q, qh).unionByName(
        quality.row_count_report("question_tags", p, th))
    rows = quality.require(report, "row-count check")
    return spark.createDataFrame(rows, report.schema)


def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Uniqueness of dim_date.date and dim_tag.tag (null is a value); raises on a repeat."""
    q, p = _sources(spark, source_dir)
    root = new_run_dir(spark, "check_unique_keys")
    dd = lake.stage(facts.dim_date(q), lake.zone_path(root, "model", "dim_date"))
    dt = lake.stage(facts.dim_tag(p), lake.zone_path(root, "model", "dim_tag"))
    report = quality.uniqueness_report("dim_date", dd, "date").unionByName(
        quality.uniqueness_report("dim_tag", dt, "tag"))
    rows = quality.require(report, "uniqueness check")
    return spark.createDataFrame(rows, report.schema)


def _staged_model(spark: SparkSession, source_dir: str, job: str) -> tuple[str, star_schema.StarSchema]:
    q, p = _sources(spark, source_dir)
    root = new_run_dir(spark, job)
    return root, star_schema.build_checked_model(q, p, f"{root}/staging")


PROFILED = {
    "questions": ["id", "score", "owner_user_id", "answer_count"],
    "question_tags": ["id"],
    "dim_date": ["day", "weekday", "week", "month", "quarter", "year"],
    "dim_tag": ["tag_id"],
    "fact_question": ["id", "owner_user_id", "score", "answer_count", "hash_key"],
    "fact_question_tag": ["question_id", "tag_id", "hash_key"],
}


def _profile_inputs(spark: SparkSession, source_dir: str, job: str) -> dict:
    work, m = _staged_model(spark, source_dir, job)
    # the staged hashed copies hold exactly the source rows (the row-count
    # check has passed) in written, splittable parts; the profile reads each
    # table several times, so the tag join is written once as well
    frames = {"questions": m.questions_hash, "question_tags": m.question_tags_hash,
              "dim_date": m.dim_date, "dim_tag": m.dim_tag,
              "fact_question": m.fact_question,
              "fact_question_tag": lake.stage(m.fact_question_tag, f"{work}/staging/fact_question_tag")}
    return {name: (frames[name], cols) for name, cols in PROFILED.items()}


def profile_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, std, min, exact quartiles and max of every integer column of six tables."""
    return profile.profile(_profile_inputs(spark, source_dir, "profile_tables"))


def format_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """The profile rendered as integer and six-decimal text."""
    return profile.format_profile(profile.profile(_profile_inputs(spark, source_dir, "format_profile")))


def approx_profile_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact counts and sketch quartiles of the numeric source columns."""
    q, p = _sources(spark, source_dir)
    return profile.approx_quartiles({"questions": (q, PROFILED["questions"]),
                                     "question_tags": (p, PROFILED["question_tags"])})


def build_star_schema(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The daily full reload: stage, check, publish raw and model zones, load the warehouse."""
    q, p = _sources(spark, source_dir)
    work = new_run_dir(spark, "build_star_schema")
    return star_schema.build_star_schema(q, p, root or f"{work}/lake", f"{work}/staging",
                                         database="tagstar_warehouse")


def export_model_csv(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The four model tables as headed CSV folders; returns rows written per table."""
    work, m = _staged_model(spark, source_dir, "export_model_csv")
    tables = {t: ("csv", getattr(m, t)) for t in star_schema.MODEL_TABLES}
    manifest = lake.publish(tables, root or f"{work}/export", fmt="csv")
    return manifest.select("table_name", "row_count")


def load_model_from_csv(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Read the CSV export at ``root`` into typed tables and compare them with the model row for row.

    Without ``root`` a new export is written first.  The tables read are kept
    as Parquet beside the staged model.
    """
    work, m = _staged_model(spark, source_dir, "load_model_from_csv")
    tables = {t: getattr(m, t) for t in star_schema.MODEL_TABLES}
    if root is None:
        root = f"{work}/export"
        lake.publish({t: ("csv", df) for t, df in tables.items()}, root, fmt="csv")
    reports = []
    for table, expected in tables.items():
        found = lake.stage(lake.read_csv_table(spark, lake.current_location(spark, root, table), expected.schema),
                           f"{work}/loaded/{table}")
        rows = found.agg(F.lit(table).alias("table_name"), F.count("*").alias("csv_rows"))
        reports.append(rows.crossJoin(row_differences(expected, found)))
    report = reduce(DataFrame.unionByName, reports)
    return report.withColumn("matches", (F.col("missing_rows") == 0) & (F.col("extra_rows") == 0))


def merge_tag_variants(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Which spelling each tag is merged into; publishes the merged dimension and bridge."""
    p = read_source(spark, source_dir, "question_tags")
    work = new_run_dir(spark, "merge_tag_variants")
    tags = lake.stage(facts.dim_tag(p), f"{work}/dim_tag")
    spellings = lake.stage(merging.surviving_spellings(tags, p), f"{work}/spellings")
    bridge = facts.fact_question_tag(facts.fingerprint_question_tags(p), tags)
    lake.publish({"dim_tag": ("model", spellings.where("tag_id = merged_tag_id").select("tag_id", "tag")),
                  "fact_question_tag": ("model", merging.merged_bridge(bridge, spellings))}, root or f"{work}/lake")
    return spellings


def load_warehouse(spark: SparkSession, source_dir: str, mode: str = "overwrite") -> DataFrame:
    """Publish the model tables, then load them into warehouse tables by column name."""
    root, m = _staged_model(spark, source_dir, "load_warehouse")
    lake_root = f"{root}/lake"
    lake.publish({t: ("model", getattr(m, t)) for t in star_schema.MODEL_TABLES}, lake_root)
    published = {t: lake.current_location(spark, lake_root, t) for t in star_schema.MODEL_TABLES}
    return lake.load_warehouse(spark, published, "tagstar_warehouse", f"{root}/warehouse", mode)


def publish_fact_by_year(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """fact_question written in one folder per creation year; rows per partition."""
    q = read_source(spark, source_dir, "questions")
    fact = facts.fact_question(facts.fingerprint_questions(q)).withColumn(
        "creation_year", F.year("creation_ts"))
    root = root or new_run_dir(spark, "publish_fact_by_year")
    # range partitioning on (year, id) gives each task a contiguous slice of
    # one or two years: balanced files, and few files per year folder
    ranged = fact.repartitionByRange("creation_year", "id")
    lake.publish({"fact_question": ("model", ranged)}, root, partition_by=["creation_year"])
    return lake.read_current(spark, root, "fact_question").groupBy("creation_year").agg(F.count(F.lit(1)).alias("row_count"))


def first_n_question_tags(spark: SparkSession, source_dir: str, n: int = 1_000_000) -> DataFrame:
    """The first ``n`` question-tag rows in source-file order (a development cap).

    Buckets of positions are counted first; only those that begin before row
    ``n`` are read again, and each is numbered in its own task.
    """
    p = read_source(spark, source_dir, "question_tags")
    bucket = position_bucket(F.col("src_pos"))
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    needed = (p.groupBy(bucket.alias("bucket")).agg(F.count("*").alias("size"))
              .withColumn("before", F.coalesce(F.sum("size").over(earlier), F.lit(0))).where(F.col("before") < n))
    first = p.join(needed.select("bucket"), bucket == F.col("bucket"), "left_semi")
    return dense_keys(first, ["src_pos"], bucket, "place").where(F.col("place") < n).select("src_pos", "id", "tag")


def hash_collision_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hash values shared by different contents, per source table."""
    q, p = _sources(spark, source_dir)
    return quality.hash_collisions("questions", facts.fingerprint_questions(q), QUESTION_COLUMNS).unionByName(
        quality.hash_collisions("question_tags", facts.fingerprint_question_tags(p), facts.TAG_PAIR_HASHED))


# Expected-result SQL (DuckDB dialect) stating what the jobs above return, over
# tables registered as views under their source names.  Tests compare the
# jobs with these.

DIM_DATE_SQL = """
WITH d AS (
  SELECT CAST(creation_ts AS DATE) AS date FROM questions
  UNION SELECT CAST(closed_ts AS DATE) FROM questions
  UNION SELECT CAST(deletion_ts AS DATE) FROM questions)
SELECT date, CAST(day(date) AS INTEGER) AS day, CAST(isodow(date) - 1 AS INTEGER) AS weekday,
  CAST(weekofyear(date) AS INTEGER) AS week, CAST(month(date) AS INTEGER) AS month,
  CAST(quarter(date) AS INTEGER) AS quarter, CAST(year(date) AS INTEGER) AS year
FROM d WHERE date IS NOT NULL
"""

DIM_TAG_SQL = """
SELECT CAST(row_number() OVER (ORDER BY MIN(src_pos)) - 1 AS BIGINT) AS tag_id, tag
FROM question_tags GROUP BY tag
"""

MONTHLY_ACTIVITY_SQL = """
SELECT CAST(year(creation_ts) AS INTEGER) AS year, CAST(month(creation_ts) AS INTEGER) AS month,
  COUNT(id) AS question_count, COUNT(answer_count) AS answer_count_non_null,
  CAST(SUM(answer_count) AS BIGINT) AS answer_total
FROM questions GROUP BY ALL
"""

QUESTIONS_PER_TAG_SQL = """
WITH t AS (SELECT CAST(row_number() OVER (ORDER BY MIN(src_pos)) - 1 AS BIGINT) AS tag_id, tag
           FROM question_tags GROUP BY tag)
SELECT t.tag_id, t.tag, COUNT(q.id) AS question_count
FROM question_tags p JOIN t ON p.tag IS NOT DISTINCT FROM t.tag
LEFT JOIN questions q ON q.id = p.id
GROUP BY t.tag_id, t.tag
"""

ROW_COUNT_CHECK_SQL = """
SELECT 'questions' AS data_name, (SELECT COUNT(*) FROM questions) AS rows_before,
  (SELECT COUNT(*) FROM questions) AS rows_after, true AS passed
UNION ALL
SELECT 'question_tags', (SELECT COUNT(*) FROM question_tags), (SELECT COUNT(*) FROM question_tags), true
"""

FIRST_N_QUESTION_TAGS_SQL = """
SELECT src_pos, id, tag FROM question_tags ORDER BY src_pos LIMIT 1000000
"""


def sql_field_code(col: str, kind: str) -> str:
    """DuckDB text of the fingerprint encoding of one column (``N`` or ``<len>:<text>``)."""
    text = f"strftime({col}, '%Y-%m-%d %H:%M:%S.%f')" if kind == "ts" else f"CAST({col} AS VARCHAR)"
    return f"CASE WHEN {col} IS NULL THEN 'N' ELSE CAST(length({text}) AS VARCHAR) || ':' || {text} END"


def sql_row_hash(fields: list[tuple[str, str]]) -> str:
    body = " || ".join(sql_field_code(c, k) for c, k in fields)
    return f"CAST('0x' || substr(md5({body}), 1, 15) AS BIGINT)"


QUESTION_HASH_FIELDS = [("id", "int"), ("creation_ts", "ts"), ("closed_ts", "ts"), ("deletion_ts", "ts"),
                    ("score", "int"), ("owner_user_id", "int"), ("answer_count", "int")]

FINGERPRINT_QUESTIONS_SQL = f"""
SELECT id, creation_ts, closed_ts, deletion_ts, score, owner_user_id, answer_count,
  {sql_row_hash(QUESTION_HASH_FIELDS)} AS hash_key
FROM questions
"""

FINGERPRINT_QUESTION_TAGS_SQL = f"""
SELECT src_pos, id, tag, {sql_row_hash([("id", "int"), ("tag", "text")])} AS hash_key FROM question_tags
"""

FACT_QUESTION_SQL = f"""
SELECT id, owner_user_id, score, answer_count,
  CASE WHEN closed_ts IS NOT NULL THEN 'Closed' WHEN deletion_ts IS NOT NULL THEN 'Deleted' ELSE 'Open' END
    AS status,
  creation_ts, CAST(creation_ts AS DATE) AS creation_date, closed_ts, CAST(closed_ts AS DATE) AS closed_date,
  deletion_ts, CAST(deletion_ts AS DATE) AS deletion_date, {sql_row_hash(QUESTION_HASH_FIELDS)} AS hash_key
FROM questions
"""

FACT_QUESTION_TAG_SQL = f"""
WITH t AS (SELECT CAST(row_number() OVER (ORDER BY MIN(src_pos)) - 1 AS BIGINT) AS tag_id, tag
           FROM question_tags GROUP BY tag)
SELECT p.id AS question_id, t.tag_id, {sql_row_hash([("p.id", "int"), ("p.tag", "text")])} AS hash_key
FROM question_tags p JOIN t ON p.tag IS NOT DISTINCT FROM t.tag
"""

UNIQUE_KEYS_CHECK_SQL = """
WITH d AS (SELECT DISTINCT CAST(x AS DATE) AS date FROM (
             SELECT creation_ts AS x FROM questions UNION ALL SELECT closed_ts FROM questions
             UNION ALL SELECT deletion_ts FROM questions) WHERE x IS NOT NULL),
t AS (SELECT DISTINCT tag FROM question_tags)
SELECT 'dim_date' AS table_name, 'date' AS column_name, (SELECT COUNT(*) FROM d) AS row_count,
  (SELECT COUNT(*) FROM d) AS distinct_count, true AS passed
UNION ALL
SELECT 'dim_tag', 'tag', (SELECT COUNT(*) FROM t), (SELECT COUNT(*) FROM t), true
"""

_MODEL_COUNTS = """
WITH d AS (SELECT DISTINCT CAST(x AS DATE) AS date FROM (
             SELECT creation_ts AS x FROM questions UNION ALL SELECT closed_ts FROM questions
             UNION ALL SELECT deletion_ts FROM questions) WHERE x IS NOT NULL)
SELECT 'dim_date' AS table_name, 'model' AS zone, (SELECT COUNT(*) FROM d) AS row_count
UNION ALL SELECT 'dim_tag', 'model', (SELECT COUNT(DISTINCT struct_pack(tag)) FROM question_tags)
UNION ALL SELECT 'fact_question', 'model', (SELECT COUNT(*) FROM questions)
UNION ALL SELECT 'fact_question_tag', 'model', (SELECT COUNT(*) FROM question_tags)
"""

STAR_SCHEMA_COUNTS_SQL = f"""
{_MODEL_COUNTS}
UNION ALL SELECT 'questions_hash', 'raw', (SELECT COUNT(*) FROM questions)
UNION ALL SELECT 'question_tags_hash', 'raw', (SELECT COUNT(*) FROM question_tags)
"""

MODEL_TABLE_COUNTS_SQL = f"""
SELECT table_name, row_count FROM ({_MODEL_COUNTS})
"""

FACT_BY_YEAR_COUNTS_SQL = """
SELECT CAST(year(creation_ts) AS INTEGER) AS creation_year, COUNT(*) AS row_count FROM questions GROUP BY 1
"""

HASH_COLLISIONS_SQL = f"""
WITH c AS (
  SELECT 'questions' AS table_name, {sql_row_hash(QUESTION_HASH_FIELDS)} AS hash_key,
    {" || ".join(sql_field_code(c, k) for c, k in QUESTION_HASH_FIELDS)} AS content FROM questions
  UNION ALL
  SELECT 'question_tags', {sql_row_hash([("id", "int"), ("tag", "text")])},
    {sql_field_code("id", "int")} || {sql_field_code("tag", "text")} FROM question_tags)
SELECT table_name, hash_key, COUNT(DISTINCT content) AS distinct_contents FROM c
GROUP BY table_name, hash_key HAVING COUNT(DISTINCT content) > 1
"""
