"""Day-by-day loads of the star schema on one fixed location.

A model table is a base folder plus one folder of additions per call, and a
ledger says what belongs to it::

    <root>/<table>/<run>    rows with the date of the load that added them, null in the base
    <root>/loads            per load and table: rows added and changed, and the size after it

Nothing is rewritten to add a day.  All dates that are due are planned
together: each question's daily states are compared with the one before, new
tags and dates belong to the first day that uses them, and one write per table
holds the additions of all days.  The ledger is appended last and readers
follow only its runs, so a call that stops or fails a check publishes nothing.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagstar.functions.calendar import date_parts
from tagstar.functions.fingerprint import with_row_hash
from tagstar.operators import facts, quality
from tagstar.operators.dimensions import attach_key
from tagstar.operators.history import STATE_VALUES
from tagstar.operators.registry import extend_registry, key_lookup, pair_hash
from tagstar.plans.star_schema import MODEL_TABLES, build_checked_model
from tagstar.sources import archives as archive_source
from tagstar.sources import feed as feed_source
from tagstar.sources import lake
from tagstar.sources.tables import QUESTION_COLUMNS, read_if_present

LEDGER = "run string, batch_date date, table_name string, rows_added long, rows_changed long, row_count long"


def read_loads(spark: SparkSession, root: str) -> DataFrame:
    """The ledger at ``root``; rows without a date stand for the base build."""
    found = read_if_present(spark, f"{root}/loads", LEDGER)
    return spark.createDataFrame([], LEDGER) if found is None else found


def read_table(spark: SparkSession, root: str, table: str, as_of: date | None = None) -> DataFrame:
    """A model table as the latest load left it, or as the load of ``as_of`` did."""
    runs = [r.run for r in read_loads(spark, root).select("run").distinct().collect()]
    rows = spark.read.parquet(*(f"{root}/{table}/{run}" for run in runs))
    if as_of:
        rows = rows.where(F.col("batch_date").isNull() | (F.col("batch_date") <= F.lit(as_of)))
    columns = [c for c in rows.columns if c != "batch_date"]
    if table == "fact_question":  # a changed question has one more row per change
        latest = F.max(F.struct("batch_date", F.struct(*columns).alias("row"))).alias("_s")
        rows = rows.groupBy(F.col("id").alias("_id")).agg(latest).select("_s.row.*")
    return rows.select(*columns)


def _write_run(spark: SparkSession, root: str, run: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {t: lake.stage(df, f"{root}/{t}/{run}") for t, df in tables.items()}


def _commit(spark: SparkSession, root: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, LEDGER).coalesce(1).write.mode("append").parquet(f"{root}/loads")


def _build_base(spark: SparkSession, questions: DataFrame, pairs: DataFrame, root: str) -> None:
    run = f"base-{uuid.uuid4().hex[:12]}"
    model = build_checked_model(questions, pairs, f"{root}/work/{run}")
    undated = {t: getattr(model, t).withColumn("batch_date", F.lit(None).cast("date")) for t in MODEL_TABLES}
    written = _write_run(spark, root, run, undated)
    _commit(spark, root, [(run, None, t, None, None, df.count()) for t, df in written.items()])


def question_changes(current: DataFrame, valid: DataFrame) -> DataFrame:
    """Fact rows that each day adds or changes, with ``batch_date`` and ``is_new``.

    The state of a day is its most recent valid line; only questions that
    ``valid`` names are compared.
    """
    newest = F.max(F.struct("line_no", "batch_file", *STATE_VALUES)).alias("_s")
    daily = valid.groupBy("id", "batch_date").agg(newest).select("id", "batch_date", *(f"_s.{c}" for c in STATE_VALUES))
    before = current.join(daily.select("id").distinct(), "id", "left_semi").select(
        "id", F.lit(None).cast("date").alias("batch_date"), *STATE_VALUES)
    order = Window.partitionBy("id").orderBy(F.col("batch_date").asc_nulls_first())
    states = (with_row_hash(before.unionByName(daily), QUESTION_COLUMNS)
              .withColumn("_before", F.lag("hash_key").over(order)).withColumn("is_new", F.col("_before").isNull())
              .where("batch_date is not null and (is_new or _before != hash_key)"))
    return facts.fact_question(states, ["batch_date", "is_new"])


def _new_dates(changes: DataFrame, known: DataFrame) -> DataFrame:
    """Date dimension rows for the dates that changed facts use first."""
    used = changes.unpivot(["batch_date"], list(facts.DATE_ROLES.values()), "role", "date").where("date is not null")
    fresh = used.groupBy("date").agg(F.min("batch_date").alias("batch_date")).join(known, "date", "left_anti")
    return fresh.select("date", *(c.alias(n) for n, c in date_parts(F.col("date")).items()), "batch_date")


def due_dates(feed: DataFrame, archives: DataFrame, loaded: set[date], until: date | None = None) -> list[date]:
    """The delivered dates not in ``loaded``, ascending; one before the last loaded date is refused."""
    delivered = {r[0] for r in feed.select("batch_date").union(archives.select("batch_date")).distinct().collect()}
    due = sorted(d for d in delivered - loaded if until is None or d <= until)
    if due and loaded and due[0] < max(loaded):
        raise ValueError(f"{due[0]} was delivered after {max(loaded)} had been loaded")
    return due


def load_days(spark: SparkSession, questions: DataFrame, pairs: DataFrame, feed: DataFrame, archives: DataFrame,
              root: str, until: date | None = None) -> DataFrame:
    """Load every extract date not loaded yet, up to ``until``; return the figures of all loads at ``root``.

    The first call builds the base from ``questions`` and ``pairs``.  Dates
    load in ascending order: a delivery for a new date before the last loaded
    one is refused, since later loads already build on that date.
    """
    root = root.rstrip("/")
    if read_loads(spark, root).isEmpty():
        _build_base(spark, questions, pairs, root)
    ledger = read_loads(spark, root).collect()
    loaded = {r.batch_date for r in ledger} - {None}
    due = due_dates(feed, archives, loaded, until)
    if due:
        is_due = F.col("batch_date").isin(due)
        sizes = {t: max(((r.batch_date or date.min, r.row_count) for r in ledger if r.table_name == t))[1] for t in MODEL_TABLES}
        _load(spark, root, feed.where(is_due), archives.where(is_due), due, sizes)
    return read_loads(spark, root).where("batch_date is not null").drop("run")


def _load(spark: SparkSession, root: str, feed: DataFrame, archives: DataFrame, due: list[date],
          sizes: dict[str, int]) -> None:
    run = f"{due[0]}-{uuid.uuid4().hex[:12]}"
    checked = lake.stage(feed_source.typed_lines(feed_source.distinct_lines(feed)), f"{root}/work/{run}/lines")
    lake.write_table(feed_source.quarantine_rows(checked), f"{root}/quarantine/lines/{run}")
    decoded = lake.stage(archive_source.decode_archives(archives), f"{root}/work/{run}/archives")
    typed = archive_source.typed_records(decoded)
    lake.write_table(typed.where(~F.col("valid")).select("path", "record_no", "raw"), f"{root}/quarantine/records/{run}")
    lake.write_table(decoded.where("archive_error is not null").select("path", "archive_error"), f"{root}/quarantine/archives/{run}")
    records = typed.where("valid")

    tags, dates = read_table(spark, root, "dim_tag"), read_table(spark, root, "dim_date")
    no_pairs = spark.createDataFrame([], "tag string, src_pos long")
    extended = lake.stage(extend_registry(tags, no_pairs, records), f"{root}/work/{run}/tags")
    first_use = records.groupBy(F.col("tag").alias("_tag")).agg(F.min("batch_date").alias("batch_date"))
    new_tags = (extended.where("is_new").join(first_use, F.col("tag").eqNullSafe(F.col("_tag")))
                .select("tag_id", "tag", "batch_date"))
    hashed = records.select("question_id", "tag", "batch_date", pair_hash("question_id", "tag").alias("hash_key"))
    changes = lake.stage(question_changes(read_table(spark, root, "fact_question"), feed_source.valid_rows(checked)),
                         f"{root}/work/{run}/changes")
    written = _write_run(spark, root, run, {
        "fact_question": changes.drop("is_new"), "dim_tag": new_tags, "dim_date": _new_dates(changes, dates),
        "fact_question_tag": attach_key(hashed, key_lookup(extended), "tag", "tag_id")})

    quality.require(quality.row_count_report("fact_question_tag", records, written["fact_question_tag"]), "row-count check")
    all_dates = dates.select("date").unionByName(written["dim_date"].select("date"))
    all_tags = tags.select("tag_id", "tag").unionByName(written["dim_tag"].select("tag_id", "tag"))
    quality.require(quality.uniqueness_report("dim_date", all_dates, "date").unionByName(
        quality.uniqueness_report("dim_tag", all_tags, "tag")).unionByName(
        quality.uniqueness_report("dim_tag", all_tags, "tag_id")), "uniqueness check")

    added = {"fact_question": changes} | {t: written[t].withColumn("is_new", F.lit(True)) for t in MODEL_TABLES if t != "fact_question"}
    figures = {}
    for table, rows in added.items():
        for r in rows.groupBy("batch_date").agg(F.count_if("is_new"), F.count_if(~F.col("is_new"))).collect():
            figures[r[0], table] = r[1:]
    ledger = []
    for day in due:
        for table in MODEL_TABLES:
            new, changed = figures.get((day, table), (0, 0))
            sizes[table] += new
            ledger.append((run, day, table, new, changed, sizes[table]))
    _commit(spark, root, ledger)
