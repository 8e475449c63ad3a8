"""The published tag dimension, extended without renumbering.

Existing tags keep their ids.  New tags -- from the snapshot's pairs in
source order, then from the archive records by batch date, path and record
number -- get dense ids after the largest existing one, via ``dense_keys``
(no single-task window over the data).  Tags compare exactly; null is a tag.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagstar.functions.fingerprint import field_code, hash_text
from tagstar.operators.dimensions import attach_key
from tagstar.operators.keys import DEFAULT_BUCKET_WIDTH, dense_keys

# Buckets of archive records start above every position bucket.
_ARCHIVE_BUCKETS = 1 << 50


def _first_seen(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Per candidate tag: where it was first seen, as sortable fields."""
    from_pairs = pairs.groupBy("tag").agg(F.min("src_pos").alias("_pos")).select(
        "tag", F.lit(0).alias("_src"), "_pos", F.lit(None).cast("date").alias("_day"),
        F.lit(None).cast("string").alias("_path"), F.lit(None).cast("long").alias("_rec"))
    first_rec = records.groupBy("tag").agg(
        F.min(F.struct("batch_date", "path", "record_no")).alias("_f"))
    from_archives = first_rec.select(
        "tag", F.lit(1).alias("_src"), F.lit(None).cast("long").alias("_pos"),
        F.col("_f.batch_date").alias("_day"), F.col("_f.path").alias("_path"),
        F.col("_f.record_no").alias("_rec"))
    both = from_pairs.unionByName(from_archives)
    # a tag seen in both sources counts where the pairs saw it
    return both.groupBy("tag").agg(F.min(F.struct("_src", "_pos", "_day", "_path", "_rec")).alias("_w")).select(
        "tag", "_w._src", "_w._pos", "_w._day", "_w._path", "_w._rec")


def extend_registry(registry: DataFrame, pairs: DataFrame, records: DataFrame,
                    bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """``tag_id, tag, is_new``: the registry unchanged plus new tags numbered after it."""
    known = registry.select("tag_id", "tag")
    seen = _first_seen(pairs.select("tag", "src_pos"), records.select("tag", "batch_date", "path", "record_no"))
    new = seen.join(known.select(F.col("tag").alias("_known")), seen["tag"].eqNullSafe(F.col("_known")), "left_anti")
    bucket = F.when(F.col("_src") == 0, F.floor(F.col("_pos") / F.lit(bucket_width)).cast("long")).otherwise(
        F.lit(_ARCHIVE_BUCKETS) + F.datediff(F.col("_day"), F.lit("1970-01-01").cast("date")))
    start = known.agg(F.coalesce(F.max("tag_id") + 1, F.lit(0))).scalar()
    keyed = dense_keys(new, [F.col("_src"), F.col("_pos"), F.col("_day"), F.col("_path"), F.col("_rec"),
                             F.col("tag")], bucket, key="tag_id", start=start)
    return (known.select("tag_id", "tag", F.lit(False).alias("is_new"))
            .unionByName(keyed.select("tag_id", "tag", F.lit(True).alias("is_new"))))


def pair_hash(id_col: str, tag_col: str) -> Column:
    """The question-tag fingerprint over an id column then a tag column."""
    return hash_text(F.concat(field_code(F.col(id_col), T.LongType()), field_code(F.col(tag_col), T.StringType())))


def key_lookup(registry: DataFrame) -> DataFrame:
    """One key per tag: the smallest id, should a registry ever list a tag twice.

    Looking a tag up then yields exactly one key, so fact rows are never
    multiplied; the uniqueness check reports such a registry separately.
    """
    return registry.groupBy("tag").agg(F.min("tag_id").alias("tag_id"))


def tag_deltas(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Bridge rows of archive records keyed by ``registry``: path, record_no, question_id, tag_id, hash_key."""
    hashed = records.select("path", "record_no", "question_id", "tag",
                            pair_hash("question_id", "tag").alias("hash_key"))
    keyed = attach_key(hashed, key_lookup(registry), "tag", "tag_id")
    return keyed.select("path", "record_no", "question_id", "tag_id", "hash_key")

