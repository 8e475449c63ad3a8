"""Jobs over the daily change extracts: validation, merging, history, registry, incremental load.

Each job takes a SparkSession and the folder holding the source tables and
returns a DataFrame.  Jobs that keep state or write tables do so under
``root``, where a later run continues, or else in a new run folder under the
session's shared checkpoint folder.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstar.jobs import model
from tagstar.operators import facts, history, merging
from tagstar.operators.dimensions import observed_dates, with_date_parts
from tagstar.operators.drift import column_drift
from tagstar.operators.reconcile import reconcile_extracts
from tagstar.operators.registry import extend_registry, tag_deltas
from tagstar.plans import daily, incremental, report_refresh, withdrawal
from tagstar.session import new_run_dir
from tagstar.sources import archives as archive_source
from tagstar.sources import feed as feed_source
from tagstar.sources import lake
from tagstar.sources.tables import read_if_present, read_source

DEFAULT_AS_OF = "2021-01-14"
DEFAULT_WITHDRAWN = date(2021, 1, 14)


def _read(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    return [read_source(spark, source_dir, n) for n in names]


def _valid_feed(spark: SparkSession, source_dir: str, job: str) -> DataFrame:
    """Valid typed feed lines, staged once in a run folder; quarantine written beside them."""
    (feed,) = _read(spark, source_dir, "question_feed")
    root = new_run_dir(spark, job)
    checked = lake.stage(feed_source.typed_lines(feed_source.distinct_lines(feed)), f"{root}/feed_checked")
    lake.write_table(feed_source.quarantine_rows(checked), f"{root}/quarantine/feed")
    return feed_source.valid_rows(checked)


def _undated_tags(pairs: DataFrame) -> DataFrame:
    """The tag source in the form of merged tag sets, older than any extract."""
    return pairs.select(F.col("id").alias("question_id"), "tag", F.lit(None).cast("date").alias("batch_date"))


def _archive_records(spark: SparkSession, source_dir: str, job: str) -> tuple[str, DataFrame]:
    """Valid typed archive records, decoded once and staged; quarantines written beside them."""
    (archives,) = _read(spark, source_dir, "tag_archives")
    root = new_run_dir(spark, job)
    decoded = lake.stage(archive_source.decode_archives(archives), f"{root}/archives_decoded")
    typed = archive_source.typed_records(decoded)
    lake.write_table(typed.where(~F.col("valid")).select("path", "record_no", "raw"),
                     f"{root}/quarantine/records")
    lake.write_table(decoded.where(F.col("archive_error").isNotNull()).select(
        "path", F.col("archive_error").alias("reason")), f"{root}/quarantine/archives")
    records = typed.where("valid").select("path", "batch_date", "record_no", "question_id", "tag")
    return root, lake.stage(records, f"{root}/tag_records")


def ingest_question_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid question extract lines, typed, each delivered line once."""
    valid = _valid_feed(spark, source_dir, "ingest_question_feed")
    return valid.select(*feed_source.TYPED_COLUMNS)


def daily_feed_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per extract file: delivered, repeated, valid and rejected lines, lateness in hours."""
    (feed,) = _read(spark, source_dir, "question_feed")
    return feed_source.feed_summary(feed)


def feed_latency_by_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per extract file: how many hours after its day the lines arrived."""
    (feed,) = _read(spark, source_dir, "question_feed")
    return feed_source.arrival_delays(feed)


def upsert_questions_from_feed(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The question snapshot with every valid extract applied, as a new table version.

    A later run on the same ``root`` continues there and skips applied
    extracts; without one, the run starts afresh in a new folder.
    """
    q, feed = _read(spark, source_dir, "questions", "question_feed")
    root = root or new_run_dir(spark, "upsert_questions_from_feed")
    return incremental.apply_feed(spark, q, withdrawal.without_withdrawn(feed, root), root)


def detect_question_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each question of the feed: inserted, updated or unchanged by content hash."""
    (q,) = _read(spark, source_dir, "questions")
    return history.detect_changes(q, _valid_feed(spark, source_dir, "detect_question_changes"))


def question_state_as_of(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every question's state as of an extract date, with its status."""
    (q,) = _read(spark, source_dir, "questions")
    return history.state_as_of(q, _valid_feed(spark, source_dir, "question_state_as_of"), as_of)


def scd2_question_history(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Every distinct version of each question with validity dates.

    The history table at ``root`` holds states and only grows; version numbers
    and end dates are worked out on reading, so late batches fall into place.
    """
    (q,) = _read(spark, source_dir, "questions")
    valid = _valid_feed(spark, source_dir, "scd2_question_history")
    states = history.question_states(q, valid)
    path = f"{root or new_run_dir(spark, 'scd2_question_history')}/question_history"
    stored = read_if_present(spark, path)
    lake.write_table(states if stored is None else history.new_states(stored, states), path, mode="append")
    return history.state_versions(spark.read.parquet(path))


def extend_dim_date(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Date dimension rows for dates that appear only in the merged snapshot.

    They are appended to the table ``dim_date`` at ``root``, each date once.
    """
    (q,) = _read(spark, source_dir, "questions")
    merged = history.upsert(q, _valid_feed(spark, source_dir, "extend_dim_date"))
    roles = list(facts.TIMESTAMP_ROLES.values())
    fresh = observed_dates(merged, roles).join(observed_dates(q, roles), "date", "left_anti")
    root = root or new_run_dir(spark, "extend_dim_date")
    rows = lake.stage(with_date_parts(fresh), f"{new_run_dir(spark, 'new_dates')}/rows")
    stored = read_if_present(spark, f"{root}/dim_date")
    lake.write_table(rows if stored is None else rows.join(stored, "date", "left_anti"), f"{root}/dim_date", mode="append")
    return rows


def ingest_tag_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed question-tag records of the landed archives; bad ones quarantined."""
    _, records = _archive_records(spark, source_dir, "ingest_tag_archives")
    return records


def extend_tag_registry(spark: SparkSession, source_dir: str) -> DataFrame:
    """The tag registry plus new tags, existing ids unchanged, written as a new version."""
    registry, pairs = _read(spark, source_dir, "tag_registry", "question_tags")
    root, records = _archive_records(spark, source_dir, "extend_tag_registry")
    extended = extend_registry(registry, pairs, records)
    return lake.stage(extended, f"{root}/tag_registry")


def append_tag_deltas(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Bridge rows of the archive records keyed by the extended registry, appended once per archive.

    ``root`` holds the bridge ``fact_question_tag`` and ``new_tags``, the tags
    registered by earlier runs, which keep their ids.  New tags are written
    first, so a run stopped in between is completed by the next one.
    """
    registry, pairs = _read(spark, source_dir, "tag_registry", "question_tags")
    work, records = _archive_records(spark, source_dir, "append_tag_deltas")
    root = root or work
    registered = read_if_present(spark, f"{root}/new_tags")
    if registered is not None:
        registry = registry.select("tag_id", "tag").unionByName(registered)
    extended = lake.stage(extend_registry(registry, pairs, records), f"{work}/tag_registry")
    lake.write_table(extended.where("is_new").select("tag_id", "tag"), f"{root}/new_tags", mode="append")
    deltas, target = tag_deltas(records, extended), f"{root}/fact_question_tag"
    stored = read_if_present(spark, target)
    if stored is not None:
        deltas = deltas.join(stored.select("path").distinct(), "path", "left_anti")
    lake.write_table(deltas, target, mode="append")
    return spark.read.parquet(target)


def incremental_star_schema_load(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Apply all extracts to the star schema incrementally; rows per model table.

    A later run on the same ``root`` continues there and skips applied extracts.
    """
    q, p, feed, archives, registry = _read(spark, source_dir, "questions", "question_tags",
                                           "question_feed", "tag_archives", "tag_registry")
    inputs = incremental.Inputs(q, p, feed, archives, registry)
    return incremental.incremental_load(spark, inputs, root or new_run_dir(spark, "incremental_star_schema_load"))


def merge_question_tags(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Every question with its current set of tags, published as a new table version.

    On a ``root`` with an earlier version the merge continues from there.
    """
    pairs = read_source(spark, source_dir, "question_tags")
    work, records = _archive_records(spark, source_dir, "merge_question_tags")
    root = root or f"{work}/lake"
    stored = _undated_tags(pairs)
    if lake.is_published(spark, root, "question_tags"):
        stored = lake.read_current(spark, root, "question_tags")
    records = withdrawal.without_withdrawn(records, root)
    lake.publish({"question_tags": ("model", merging.merge_tag_sets(stored, records))}, root)
    return lake.read_current(spark, root, "question_tags")


def reconcile_daily_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day: did both extracts arrive, and do they cover the same questions?"""
    questions, lines, archives = _read(spark, source_dir, "questions", "question_feed", "tag_archives")
    valid = _valid_feed(spark, source_dir, "reconcile_daily_extracts")
    _, records = _archive_records(spark, source_dir, "reconcile_daily_extracts")
    return reconcile_extracts(questions, lines, valid, archives, records)


def backfill_daily_loads(spark: SparkSession, source_dir: str, root: str | None = None,
                         until: date | None = None) -> DataFrame:
    """Bring the star schema at ``root`` up to date day by day; what each day added and changed."""
    sources = _read(spark, source_dir, "questions", "question_tags", "question_feed", "tag_archives")
    return daily.load_days(spark, *sources, root or new_run_dir(spark, "backfill_daily_loads"), until)


def build_fact_question_event(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """When each question was created, closed, reopened, deleted and restored, published as ``fact_question_event``."""
    (q,) = _read(spark, source_dir, "questions")
    versions = history.question_history(q, _valid_feed(spark, source_dir, "build_fact_question_event"))
    root = root or new_run_dir(spark, "fact_question_event")
    lake.publish({"fact_question_event": ("model", history.question_events(versions))}, root)
    return lake.read_current(spark, root, "fact_question_event")


def feed_drift_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each column of a day's question extract has moved from the day before."""
    valid = _valid_feed(spark, source_dir, "feed_drift_by_day")
    return column_drift(valid, ["score", "owner_user_id", "answer_count"], list(facts.TIMESTAMP_ROLES.values()))


def withdraw_batch(spark: SparkSession, source_dir: str, batch_date: date = DEFAULT_WITHDRAWN,
                   root: str | None = None) -> DataFrame:
    """Take the delivery of ``batch_date`` back out of the merged questions and tags; the ids that change.

    ``upsert_questions_from_feed`` and ``merge_question_tags`` on the same
    ``root`` continue without it.
    """
    questions, pairs = _read(spark, source_dir, "questions", "question_tags")
    valid = _valid_feed(spark, source_dir, "withdraw_batch")
    work, records = _archive_records(spark, source_dir, "withdraw_batch")
    return withdrawal.withdraw(spark, questions, _undated_tags(pairs), valid, records, batch_date, root or f"{work}/lake")


def refresh_reports_daily(spark: SparkSession, source_dir: str, root: str | None = None,
                          until: date | None = None) -> DataFrame:
    """Bring both published reports at ``root`` up to date; the report rows that each day changed.

    Loaded dates are skipped.  A new date before the last loaded one is refused.
    """
    questions, pairs, feed, archives = _read(spark, source_dir, "questions", "question_tags", "question_feed", "tag_archives")
    root = root or new_run_dir(spark, "refresh_reports_daily")
    due = daily.due_dates(feed, archives, report_refresh.loaded_dates(spark, root), until)
    valid = _valid_feed(spark, source_dir, "refresh_reports_daily").where(F.col("batch_date").isin(due))
    _, records = _archive_records(spark, source_dir, "refresh_reports_daily")
    return report_refresh.refresh(spark, questions, _undated_tags(pairs), valid,
                                  records.where(F.col("batch_date").isin(due)), due, root)


# Expected-result SQL (DuckDB dialect) stating what the jobs above return,
# over tables registered as views under their source names.  Tests compare
# the jobs with these.

_QUESTION_HASH = model.sql_row_hash(model.QUESTION_HASH_FIELDS)
_INT = r"[+-]?[0-9]+(\.0)?"
_TS = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}Z?"


def _sql_clean(col: str) -> str:
    return f"CASE WHEN trim({col}, ' ') IN ('NA', '') THEN NULL ELSE trim({col}, ' ') END"


def _sql_int(col: str, kind: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '{_INT}') "
            f"THEN TRY_CAST(regexp_replace({col}, '\\.0$', '') AS {kind}) END")


def _sql_ts(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '{_TS}') "
            f"THEN TRY_CAST(replace(regexp_replace({col}, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END")


_FEED_TYPES = [("id", "id", "BIGINT"), ("creation_date", "creation_ts", "ts"), ("closed_date", "closed_ts", "ts"),
               ("deletion_date", "deletion_ts", "ts"), ("score", "score", "INTEGER"),
               ("owner_user_id", "owner_user_id", "BIGINT"), ("answer_count", "answer_count", "INTEGER")]

# Every delivered line once, with cleaned text (_t) and typed values, and
# whether the line is valid.
_CHECKED_FEED = (
    "lines AS (SELECT DISTINCT ON (batch_file, line_no) * FROM question_feed),\n"
    "cleaned AS (SELECT batch_file, line_no, batch_date, received_ts, "
    + ", ".join(f"{_sql_clean(raw)} AS {name}_t" for raw, name, _ in _FEED_TYPES) + " FROM lines),\n"
    "typed AS (SELECT *, "
    + ", ".join((f"{_sql_ts(name + '_t')}" if kind == "ts" else f"{_sql_int(name + '_t', kind)}") + f" AS {name}"
                for _, name, kind in _FEED_TYPES) + " FROM cleaned),\n"
    "checked AS (SELECT *, (id IS NOT NULL AND id > 0 AND "
    + " AND ".join(f"({name}_t IS NULL OR {name} IS NOT NULL)" for _, name, _ in _FEED_TYPES)
    + " AND (answer_count IS NULL OR answer_count >= 0)) AS valid FROM typed)"
)

INGEST_QUESTION_FEED_SQL = f"""
WITH {_CHECKED_FEED}
SELECT batch_file, line_no, batch_date, received_ts, id, creation_ts, closed_ts, deletion_ts, score,
  owner_user_id, answer_count
FROM checked WHERE valid
"""

FEED_LATENCY_BY_FILE_SQL = """
WITH d AS (SELECT DISTINCT ON (batch_file, line_no) batch_file,
             (epoch_us(received_ts) - epoch_us(CAST(batch_date + INTERVAL 1 DAY AS TIMESTAMP))) / 3.6e9 AS hours
           FROM question_feed)
SELECT batch_file, COUNT(*) AS line_count, MIN(hours) AS min_hours, MEDIAN(hours) AS median_hours, MAX(hours) AS max_hours
FROM d GROUP BY batch_file
"""

DAILY_FEED_SUMMARY_SQL = f"""
WITH {_CHECKED_FEED},
raw AS (SELECT batch_file, COUNT(*) AS delivered_rows, MAX(received_ts) AS latest, MIN(batch_date) AS batch_date
        FROM question_feed GROUP BY batch_file),
d AS (SELECT batch_file, COUNT(*) AS distinct_lines, COUNT(*) FILTER (WHERE valid) AS valid_lines
      FROM checked GROUP BY batch_file)
SELECT raw.batch_file, raw.batch_date, delivered_rows, distinct_lines, valid_lines,
  distinct_lines - valid_lines AS invalid_lines,
  (epoch_us(latest) - epoch_us(CAST(raw.batch_date + INTERVAL 1 DAY AS TIMESTAMP))) / 3.6e9 AS lateness_hours
FROM raw JOIN d USING (batch_file)
"""

_LATEST = """
latest AS (SELECT id, arg_max(struct_pack(creation_ts, closed_ts, deletion_ts, score, owner_user_id,
                                          answer_count), struct_pack(batch_date, line_no, batch_file)) AS s
           FROM checked WHERE valid {cond} GROUP BY id)
"""

_MERGED = """
SELECT id, s.creation_ts AS creation_ts, s.closed_ts AS closed_ts, s.deletion_ts AS deletion_ts,
  s.score AS score, s.owner_user_id AS owner_user_id, s.answer_count AS answer_count FROM latest
UNION ALL
SELECT id, creation_ts, closed_ts, deletion_ts, score, owner_user_id, answer_count FROM questions
WHERE id NOT IN (SELECT id FROM latest)
"""

UPSERT_QUESTIONS_SQL = f"""
WITH {_CHECKED_FEED}, {_LATEST.format(cond="")}
{_MERGED}
"""

QUESTION_STATE_AS_OF_SQL = f"""
WITH {_CHECKED_FEED}, {_LATEST.format(cond="AND batch_date <= DATE '" + DEFAULT_AS_OF + "'")},
m AS ({_MERGED})
SELECT *, CASE WHEN closed_ts IS NOT NULL THEN 'Closed' WHEN deletion_ts IS NOT NULL THEN 'Deleted'
  ELSE 'Open' END AS status
FROM m
"""

EXTEND_DIM_DATE_SQL = f"""
WITH {_CHECKED_FEED}, {_LATEST.format(cond="")},
m AS ({_MERGED}),
new_dates AS (
  SELECT CAST(x AS DATE) AS date FROM (SELECT creation_ts AS x FROM m UNION ALL SELECT closed_ts FROM m
                                       UNION ALL SELECT deletion_ts FROM m) WHERE x IS NOT NULL
  EXCEPT
  SELECT CAST(x AS DATE) FROM (SELECT creation_ts AS x FROM questions UNION ALL SELECT closed_ts FROM questions
                               UNION ALL SELECT deletion_ts FROM questions) WHERE x IS NOT NULL)
SELECT date, CAST(day(date) AS INTEGER) AS day, CAST(isodow(date) - 1 AS INTEGER) AS weekday,
  CAST(weekofyear(date) AS INTEGER) AS week, CAST(month(date) AS INTEGER) AS month,
  CAST(quarter(date) AS INTEGER) AS quarter, CAST(year(date) AS INTEGER) AS year
FROM new_dates
"""

DETECT_QUESTION_CHANGES_SQL = f"""
WITH {_CHECKED_FEED}, {_LATEST.format(cond="")},
new_state AS (SELECT id, s.creation_ts AS creation_ts, s.closed_ts AS closed_ts, s.deletion_ts AS deletion_ts,
                s.score AS score, s.owner_user_id AS owner_user_id, s.answer_count AS answer_count FROM latest),
n AS (SELECT id, {_QUESTION_HASH} AS new_hash FROM new_state),
o AS (SELECT id, {_QUESTION_HASH} AS old_hash FROM questions)
SELECT n.id, CASE WHEN o.old_hash IS NULL THEN 'inserted' WHEN o.old_hash <> n.new_hash THEN 'updated'
  ELSE 'unchanged' END AS change, o.old_hash, n.new_hash
FROM n LEFT JOIN o ON n.id = o.id
"""

SCD2_QUESTION_HISTORY_SQL = f"""
WITH {_CHECKED_FEED},
per_day AS (SELECT id, batch_date AS valid_from,
                   arg_max(struct_pack(creation_ts, closed_ts, deletion_ts, score, owner_user_id, answer_count),
                           struct_pack(line_no, batch_file)) AS s
            FROM checked WHERE valid GROUP BY id, batch_date),
states AS (
  SELECT id, CAST(NULL AS DATE) AS valid_from, creation_ts, closed_ts, deletion_ts, score, owner_user_id,
    answer_count FROM questions
  UNION ALL
  SELECT id, valid_from, s.creation_ts, s.closed_ts, s.deletion_ts, s.score, s.owner_user_id, s.answer_count
  FROM per_day),
hashed AS (SELECT *, {_QUESTION_HASH} AS hash_key FROM states),
marked AS (SELECT *, lag(hash_key) OVER (PARTITION BY id ORDER BY valid_from NULLS FIRST) AS prev FROM hashed),
kept AS (SELECT * FROM marked WHERE prev IS NULL OR prev <> hash_key)
SELECT id, creation_ts, closed_ts, deletion_ts, score, owner_user_id, answer_count,
  CAST(row_number() OVER w AS INTEGER) AS version, valid_from, lead(valid_from) OVER w AS valid_to,
  lead(valid_from) OVER w IS NULL AS is_current, hash_key
FROM kept WINDOW w AS (PARTITION BY id ORDER BY valid_from NULLS FIRST)
"""

FACT_QUESTION_EVENT_SQL = f"""
WITH v AS ({SCD2_QUESTION_HISTORY_SQL}),
b AS (SELECT *, lag(creation_ts) OVER w AS c0, lag(closed_ts) OVER w AS x0, lag(deletion_ts) OVER w AS d0
      FROM v WINDOW w AS (PARTITION BY id ORDER BY version))
SELECT id, version, 'created' AS event, creation_ts AS event_ts, valid_from AS known_from FROM b
WHERE c0 IS NULL AND creation_ts IS NOT NULL
UNION ALL SELECT id, version, 'closed', closed_ts, valid_from FROM b
WHERE closed_ts IS NOT NULL AND closed_ts IS DISTINCT FROM x0
UNION ALL SELECT id, version, 'reopened', NULL, valid_from FROM b WHERE closed_ts IS NULL AND x0 IS NOT NULL
UNION ALL SELECT id, version, 'deleted', deletion_ts, valid_from FROM b
WHERE deletion_ts IS NOT NULL AND deletion_ts IS DISTINCT FROM d0
UNION ALL SELECT id, version, 'restored', NULL, valid_from FROM b WHERE deletion_ts IS NULL AND d0 IS NOT NULL
"""

FEED_DRIFT_SQL = f"""
WITH {_CHECKED_FEED},
v AS (SELECT * FROM checked WHERE valid),
days AS (SELECT batch_date, lag(batch_date) OVER (ORDER BY batch_date) AS before FROM (SELECT DISTINCT batch_date FROM v)),
x AS (""" + " UNION ALL ".join(
    f"SELECT batch_date, '{c}' AS column_name, {c if kind != 'ts' else f'epoch({c})'} AS value, {kind == 'ts'} AS is_time FROM v"
    for _, c, kind in _FEED_TYPES if c != "id") + """),
shares AS (SELECT batch_date, column_name, COUNT(*) AS line_count, AVG(CAST(value IS NULL AS INTEGER)) AS null_share
           FROM x GROUP BY ALL),
f AS (SELECT batch_date, column_name, value, MAX(cume) AS cume
      FROM (SELECT *, cume_dist() OVER (PARTITION BY batch_date, column_name ORDER BY value) AS cume
            FROM x WHERE value IS NOT NULL AND NOT is_time) GROUP BY ALL),
points AS (SELECT d.batch_date, d.before, f.column_name, f.value FROM days d JOIN f ON f.batch_date IN (d.batch_date, d.before)),
steps AS (SELECT p.batch_date, p.column_name, a.cume AS now, b.cume AS old
          FROM points p ASOF LEFT JOIN f a ON a.batch_date = p.batch_date AND a.column_name = p.column_name AND a.value <= p.value
          ASOF LEFT JOIN f b ON b.batch_date = p.before AND b.column_name = p.column_name AND b.value <= p.value),
gaps AS (SELECT batch_date, column_name, MAX(abs(coalesce(now, 0) - coalesce(old, 0))) AS distance
         FROM steps GROUP BY ALL HAVING COUNT(now) > 0 AND COUNT(old) > 0)
SELECT s.batch_date, s.column_name, s.line_count, s.null_share, p.null_share AS previous_null_share, g.distance
FROM shares s JOIN days d USING (batch_date)
LEFT JOIN shares p ON p.batch_date = d.before AND p.column_name = s.column_name
LEFT JOIN gaps g ON g.batch_date = s.batch_date AND g.column_name = s.column_name
"""

FEED_BATCH_COUNTS_SQL = f"""
WITH {_CHECKED_FEED}
SELECT c.batch_date, COUNT(*) AS valid_lines, COUNT(DISTINCT c.id) AS distinct_ids,
  COUNT(DISTINCT c.id) FILTER (WHERE q.id IS NULL) AS new_ids
FROM checked c LEFT JOIN (SELECT DISTINCT id FROM questions) q ON q.id = c.id
WHERE c.valid GROUP BY c.batch_date
"""
