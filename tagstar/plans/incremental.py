"""The daily incremental load of the question star schema.

State lives under one root folder:

* ``<table>/<version>-<run>/`` -- each model table, one folder per committed
  or attempted version; nothing is ever overwritten or deleted;
* ``ledger/`` -- an append-only Parquet table of ``version, kind, name,
  location``: the table folders of each committed version and the extract
  files and archives it applied.

A run reads the latest committed version (or starts from the full snapshot,
its pairs and the published tag registry), applies only extract files and
archives not yet in the ledger, writes every table into new folders, checks
them, and commits by appending to the ledger.  A run stopped before the
commit leaves no trace in the ledger, so the restart redoes it; a committed
batch is never applied twice.

Question states carry the date, line and file they came from, and
a merge keeps the later of the current and the incoming state, so a late
batch never overwrites a newer one whatever the order of application.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstar.operators import facts, quality
from tagstar.operators.dimensions import attach_key, observed_dates, with_date_parts
from tagstar.operators.history import RECENCY, STATE_VALUES, latest_states
from tagstar.operators.registry import extend_registry, key_lookup, tag_deltas
from tagstar.sources import archives as archive_source
from tagstar.sources import feed as feed_source
from tagstar.sources import lake
from tagstar.sources.tables import QUESTION_COLUMNS, read_if_present

LEDGER_SCHEMA = "version int, kind string, name string, location string"


@dataclass
class Inputs:
    questions: DataFrame
    question_tags: DataFrame
    question_feed: DataFrame
    tag_archives: DataFrame
    tag_registry: DataFrame


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    found = read_if_present(spark, f"{root}/ledger", LEDGER_SCHEMA)
    return spark.createDataFrame([], LEDGER_SCHEMA) if found is None else found


def _merge_states(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Per id, the state with the later (batch_date, line_no, batch_file); base rows have nulls and lose."""
    cols = [*RECENCY, *STATE_VALUES]
    both = current.select("id", *cols).unionByName(incoming.select("id", *cols))
    best = both.groupBy("id").agg(F.max(F.struct(*cols)).alias("_s"))
    return best.select("id", *[f"_s.{c}" for c in cols])


def _base_snapshot(questions: DataFrame) -> DataFrame:
    return questions.select("id", F.lit(None).cast("date").alias("batch_date"),
                            F.lit(None).cast("long").alias("line_no"), F.lit(None).cast("string").alias("batch_file"),
                            *STATE_VALUES)


def incremental_load(spark: SparkSession, inputs: Inputs, root: str) -> DataFrame:
    """Apply unapplied extracts, commit a new version; return ``table_name, row_count``."""
    root = root.rstrip("/")
    ledger = read_ledger(spark, root)
    done = ledger.select("version").agg(F.max("version")).first()[0]
    version = 1 if done is None else done + 1
    run = f"v{version:06d}-{uuid.uuid4().hex[:8]}"
    work = f"{root}/work/{run}"

    locations = {r["name"]: r["location"] for r in
                 ledger.where((F.col("kind") == "table") & (F.col("version") == done)).collect()} if done else {}
    applied = ledger.where(F.col("kind").isin("feed", "archive")).select(F.col("name").alias("_applied"))

    # extracts not applied yet
    new_feed = inputs.question_feed.join(applied, F.col("batch_file") == F.col("_applied"), "left_anti")
    new_archives = inputs.tag_archives.join(applied, F.col("path") == F.col("_applied"), "left_anti")

    checked = feed_source.typed_lines(feed_source.distinct_lines(new_feed))
    checked = lake.stage(checked, f"{work}/feed_checked")
    valid = feed_source.valid_rows(checked)
    lake.write_table(feed_source.quarantine_rows(checked), f"{root}/quarantine/feed/{run}")

    decoded = lake.stage(archive_source.decode_archives(new_archives), f"{work}/archives_decoded")
    typed = archive_source.typed_records(decoded)
    records = typed.where("valid").select("path", "batch_date", "record_no", "question_id", "tag")
    lake.write_table(typed.where(~F.col("valid")).select("path", "record_no", "raw"),
                     f"{root}/quarantine/records/{run}")
    lake.write_table(decoded.where(F.col("archive_error").isNotNull()).select("path", "archive_error"),
                     f"{root}/quarantine/archives/{run}")

    if locations:
        current = spark.read.parquet(locations["snapshot"])
        registry = spark.read.parquet(locations["dim_tag"]).select("tag_id", "tag")
        bridge = spark.read.parquet(locations["fact_question_tag"])
        pairs_for_registry = inputs.question_tags.limit(0)
    else:
        current = _base_snapshot(inputs.questions)
        registry = inputs.tag_registry.select("tag_id", "tag")
        bridge = None
        pairs_for_registry = inputs.question_tags

    snapshot = _merge_states(current, latest_states(valid))
    snapshot = lake.stage(snapshot, f"{root}/snapshot/{run}")

    extended = extend_registry(registry, pairs_for_registry,
                               records.select("tag", "batch_date", "path", "record_no"))
    extended = lake.stage(extended, f"{root}/dim_tag/{run}")
    deltas = tag_deltas(records, extended).select("question_id", "tag_id", "hash_key")
    if bridge is None:
        base = facts.fingerprint_question_tags(inputs.question_tags)
        bridge = attach_key(base.select("id", "tag", "hash_key"), key_lookup(extended), "tag", "tag_id") \
            .select(F.col("id").alias("question_id"), "tag_id", "hash_key")
    bridge = lake.stage(bridge.unionByName(deltas), f"{root}/fact_question_tag/{run}")

    questions = snapshot.select(*QUESTION_COLUMNS)
    fact = lake.stage(facts.fact_question(facts.fingerprint_questions(questions)), f"{root}/fact_question/{run}")
    dates = lake.stage(with_date_parts(observed_dates(questions, list(facts.TIMESTAMP_ROLES.values()))),
                       f"{root}/dim_date/{run}")

    # checks before the commit: nothing is published when one fails
    quality.require(quality.row_count_report("fact_question", snapshot, fact), "row-count check")
    quality.require(quality.uniqueness_report("dim_date", dates, "date").unionByName(
        quality.uniqueness_report("dim_tag", extended, "tag")).unionByName(
        quality.uniqueness_report("dim_tag", extended, "tag_id")),
        "uniqueness check")
    stable = registry.join(extended.select("tag_id", F.col("tag").alias("_t")), "tag_id", "left")
    moved = stable.where(~F.col("tag").eqNullSafe(F.col("_t"))).count()
    if moved:
        raise quality.CheckFailed(f"{moved} existing tag ids changed")

    tables = {"snapshot": f"{root}/snapshot/{run}", "dim_date": f"{root}/dim_date/{run}",
              "dim_tag": f"{root}/dim_tag/{run}", "fact_question": f"{root}/fact_question/{run}",
              "fact_question_tag": f"{root}/fact_question_tag/{run}"}
    commit = [(version, "table", name, loc) for name, loc in tables.items()]
    commit_df = spark.createDataFrame(commit, LEDGER_SCHEMA).unionByName(
        checked.select(F.lit(version), F.lit("feed"), "batch_file", F.lit(None).cast("string"))
        .toDF("version", "kind", "name", "location").distinct()).unionByName(
        decoded.select(F.lit(version), F.lit("archive"), "path", F.lit(None).cast("string"))
        .toDF("version", "kind", "name", "location").distinct())
    commit_df.coalesce(1).write.mode("append").parquet(f"{root}/ledger")

    counts = [(t, spark.read.parquet(tables[t]).count()) for t in ["dim_date", "dim_tag", "fact_question",
                                                                   "fact_question_tag"]]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def apply_feed(spark: SparkSession, questions: DataFrame, question_feed: DataFrame, root: str) -> DataFrame:
    """Merge unapplied extract files into the latest snapshot version; commit; return it.

    The same ledger discipline as ``incremental_load``, for the question
    snapshot alone: a new version folder per run, the ledger append last.
    """
    root = root.rstrip("/")
    ledger = read_ledger(spark, root)
    done = ledger.select("version").agg(F.max("version")).first()[0]
    version = 1 if done is None else done + 1
    run = f"v{version:06d}-{uuid.uuid4().hex[:8]}"
    if done is None:
        current = _base_snapshot(questions)
    else:
        loc = ledger.where((F.col("kind") == "table") & (F.col("version") == done) &
                           (F.col("name") == "snapshot")).first()["location"]
        current = spark.read.parquet(loc)
    applied = ledger.where(F.col("kind") == "feed").select(F.col("name").alias("_applied"))
    new_feed = question_feed.join(applied, F.col("batch_file") == F.col("_applied"), "left_anti")
    checked = lake.stage(feed_source.typed_lines(feed_source.distinct_lines(new_feed)),
                         f"{root}/work/{run}/feed_checked")
    lake.write_table(feed_source.quarantine_rows(checked), f"{root}/quarantine/feed/{run}")
    snapshot = _merge_states(current, latest_states(feed_source.valid_rows(checked)))
    return _commit_snapshot(spark, snapshot, checked.select("batch_file").distinct(), version, run, root)


def _commit_snapshot(spark: SparkSession, snapshot: DataFrame, files: DataFrame, version: int, run: str,
                     root: str) -> DataFrame:
    location = f"{root}/snapshot/{run}"
    snapshot = lake.stage(snapshot, location)
    commit_df = spark.createDataFrame([(version, "table", "snapshot", location)], LEDGER_SCHEMA).unionByName(
        files.select(F.lit(version), F.lit("feed"), "batch_file", F.lit(None).cast("string"))
        .toDF("version", "kind", "name", "location"))
    commit_df.coalesce(1).write.mode("append").parquet(f"{root}/ledger")
    return snapshot.select(*QUESTION_COLUMNS)


def replace_snapshot(spark: SparkSession, questions: DataFrame, valid: DataFrame, files: DataFrame, root: str) -> DataFrame:
    """Commit ``questions`` with the lines ``valid`` as the next snapshot version.

    ``apply_feed`` continues from it and takes ``files`` (``batch_file``) as applied.
    """
    done = read_ledger(spark, root).agg(F.max("version")).first()[0] or 0
    run = f"v{done + 1:06d}-{uuid.uuid4().hex[:8]}"
    return _commit_snapshot(spark, _merge_states(_base_snapshot(questions), latest_states(valid)), files, done + 1, run, root)
