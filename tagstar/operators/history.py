"""Keeping the question snapshot current from validated change extracts.

The latest state of a question is its valid extract row with the latest
``batch_date``, then the highest ``line_no``, then the greatest ``batch_file``
in binary order (files of one date each count their lines from 1); arrival
time never decides, so
late batches apply in batch order and re-applying batches in any order gives
the same result.  ``latest_states`` picks it with one grouped ``max`` over a
struct whose leading fields are the ordering keys (a partial aggregate: one
row per question per task before the shuffle).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagstar.functions.calendar import question_status
from tagstar.functions.fingerprint import row_hash
from tagstar.sources.feed import QUESTION_STATE
from tagstar.sources.tables import QUESTION_COLUMNS

STATE_VALUES = [c for c in QUESTION_STATE if c != "id"]
RECENCY = ["batch_date", "line_no", "batch_file"]


def latest_states(valid: DataFrame, as_of: Column | str | None = None) -> DataFrame:
    """Per id, the winning valid feed row (optionally only batches on or before ``as_of``)."""
    rows = valid if as_of is None else valid.where(F.col("batch_date") <= F.lit(as_of).cast("date"))
    best = rows.groupBy("id").agg(F.max(F.struct(*RECENCY, *STATE_VALUES)).alias("_s"))
    return best.select("id", "_s.*")


def merge_latest(snapshot: DataFrame, latest: DataFrame) -> DataFrame:
    """Snapshot rows replaced by their latest feed state; new ids inserted.

    A full outer join on the id.  Every column of a question with a feed
    state comes from that state, nulls included (a reopened question loses
    its close time).
    """
    s = snapshot.select("id", *[F.col(c).alias(f"_s_{c}") for c in STATE_VALUES])
    f = latest.select("id", F.lit(True).alias("_fed"), *[F.col(c).alias(f"_f_{c}") for c in STATE_VALUES])
    j = s.join(f, "id", "full_outer")
    return j.select("id", *[F.when(F.col("_fed"), F.col(f"_f_{c}")).otherwise(F.col(f"_s_{c}")).alias(c)
                            for c in STATE_VALUES])


def upsert(snapshot: DataFrame, valid: DataFrame) -> DataFrame:
    """The merged snapshot: one row per id of the snapshot or of a valid feed row."""
    return merge_latest(snapshot, latest_states(valid)).select(*QUESTION_COLUMNS)


def state_as_of(snapshot: DataFrame, valid: DataFrame, as_of: str) -> DataFrame:
    """Every question's state as of the extract date ``as_of``, with its status."""
    merged = merge_latest(snapshot, latest_states(valid, as_of)).select(*QUESTION_COLUMNS)
    return merged.withColumn("status", question_status())


def detect_changes(snapshot: DataFrame, valid: DataFrame) -> DataFrame:
    """Per id of the feed: inserted, updated or unchanged, by content hash."""
    latest = latest_states(valid).select(*QUESTION_COLUMNS)
    new = latest.select("id", row_hash(latest, QUESTION_COLUMNS).alias("new_hash"))
    old = snapshot.select("id", row_hash(snapshot, QUESTION_COLUMNS).alias("old_hash"))
    j = new.join(old, "id", "left")
    change = (F.when(F.col("old_hash").isNull(), "inserted")
              .when(F.col("old_hash") != F.col("new_hash"), "updated").otherwise("unchanged"))
    return j.select("id", change.alias("change"), "old_hash", "new_hash")


def question_states(snapshot: DataFrame, valid: DataFrame) -> DataFrame:
    """The states a history is made of: snapshot rows, then per id and batch date the most recent row.

    ``valid_from``, ``line_no`` and ``batch_file`` are null for snapshot rows.
    """
    per_day = (valid.groupBy("id", "batch_date")
               .agg(F.max(F.struct("line_no", "batch_file", *STATE_VALUES)).alias("_s"))
               .select("id", F.col("batch_date").alias("valid_from"), "_s.*"))
    snap = snapshot.select("id", F.lit(None).cast("date").alias("valid_from"), F.lit(None).cast("long").alias("line_no"),
                           F.lit(None).cast("string").alias("batch_file"), *STATE_VALUES)
    states = snap.unionByName(per_day)
    return states.withColumn("hash_key", row_hash(states, QUESTION_COLUMNS))


def new_states(stored: DataFrame, states: DataFrame) -> DataFrame:
    """Rows of ``states`` not in ``stored``; a stored snapshot state of an id is never replaced."""
    known = stored.select(F.col("id").alias("_id"), F.col("valid_from").alias("_from"), F.col("line_no").alias("_line"),
                          F.col("batch_file").alias("_file"), F.col("hash_key").alias("_hash"))
    same = (F.col("valid_from").eqNullSafe(F.col("_from"))
            & (F.col("_from").isNull() | (F.col("line_no") == F.col("_line")) & (F.col("batch_file") == F.col("_file"))
               & (F.col("hash_key") == F.col("_hash"))))
    return states.join(known, (F.col("id") == F.col("_id")) & same, "left_anti")


def state_versions(states: DataFrame) -> DataFrame:
    """Every distinct consecutive version of each question, with validity dates.

    Of several states of one id and date the most recent wins, so states may
    be stored run by run, late batches included.  A state equal (by hash) to
    the one before it is dropped; comparing with the immediate predecessor is
    enough, since any dropped predecessor equals the last kept state.  Windows
    are partitioned by id, so each task holds only a few states per question.
    """
    values = ["line_no", "batch_file", *STATE_VALUES, "hash_key"]
    daily = (states.groupBy("id", "valid_from").agg(F.max(F.struct(*values)).alias("_s"))
             .select("id", "valid_from", "_s.*"))
    order = Window.partitionBy("id").orderBy(F.col("valid_from").asc_nulls_first())
    kept = (daily.withColumn("_prev", F.lag("hash_key").over(order))
            .where(F.col("_prev").isNull() | (F.col("_prev") != F.col("hash_key"))))
    versions = (kept.withColumn("version", F.row_number().over(order).cast("int"))
                .withColumn("valid_to", F.lead("valid_from").over(order)))
    return versions.select(*QUESTION_COLUMNS, "version", "valid_from", "valid_to",
                           F.col("valid_to").isNull().alias("is_current"), "hash_key")


def question_history(snapshot: DataFrame, valid: DataFrame) -> DataFrame:
    """The versions of each question over the snapshot and all its valid extract rows."""
    return state_versions(question_states(snapshot, valid))


def question_events(versions: DataFrame) -> DataFrame:
    """What each version of a question brings: ``created``, ``closed``, ``reopened``, ``deleted``, ``restored``.

    Each version is compared with the one before it, the first with nothing.
    ``event_ts`` is null for the way back, whose time nobody delivers.
    """
    order = Window.partitionBy("id").orderBy("version")
    times = ["creation_ts", "closed_ts", "deletion_ts"]
    compared = versions.select("id", "version", F.col("valid_from").alias("known_from"), *times,
                               *(F.lag(t).over(order).alias(f"old_{t}") for t in times))

    def event(name: str, happens: Column, ts: Column) -> Column:
        return F.when(happens, F.struct(F.lit(name).alias("event"), ts.alias("event_ts")))

    events = [event("created", F.col("old_creation_ts").isNull() & F.col("creation_ts").isNotNull(), F.col("creation_ts"))]
    for ts, there, back in (("closed_ts", "closed", "reopened"), ("deletion_ts", "deleted", "restored")):
        now, old = F.col(ts), F.col(f"old_{ts}")
        events += [event(there, now.isNotNull() & ~now.eqNullSafe(old), now),
                   event(back, now.isNull() & old.isNotNull(), F.lit(None).cast("timestamp_ntz"))]
    return (compared.select("id", "version", "known_from", F.explode(F.array_compact(F.array(*events))).alias("e"))
            .select("id", "version", "e.event", "e.event_ts", "known_from"))
