"""Sharding by weighted rendezvous hashing.

Every shard bids for every record with a score drawn from the record's key
and the shard's number; the best bid wins.  A new shard can only win records
for itself, so growing from ``n`` to ``n + 1`` equal shards moves about one
record in ``n + 1`` and none between old shards.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagstar.llm.order import running_total


def rendezvous_shard(key: Column, weights: Mapping[int, float]) -> Column:
    """The shard that wins ``key``; a shard's share follows its weight.

    The bid is ``-ln(u) / weight`` with ``u`` uniform in (0, 1], the smallest
    wins, and equal bids go to the smaller shard.  Keys are compared as text;
    null is a key of its own.
    """
    text = F.coalesce(F.concat(F.lit("k"), key.cast("string")), F.lit("null"))
    bids = []
    for shard, weight in sorted(weights.items()):
        draw = F.shiftrightunsigned(F.xxhash64(F.lit(f"shard {shard}"), text), 11).cast("double")
        bids.append(F.struct((-F.log((draw + 1) / F.lit(2.0 ** 53)) / F.lit(float(weight))).alias("bid"),
                             F.lit(shard).alias("shard")))
    return F.array_min(F.array(*bids))["shard"]


def shard_records(df: DataFrame, key_col: str, weights: Mapping[int, float], shard_col: str = "shard") -> DataFrame:
    """``df`` with ``shard_col``, the rendezvous shard of ``key_col``.

    Rows that repeat a key share a shard.  An input column named ``shard_col``
    gives way.  No row moves: the shard is an expression over the row.
    """
    return df.withColumn(shard_col, rendezvous_shard(F.col(key_col), weights))


def number_slots(df: DataFrame, key_col: str, shard_col: str = "shard", slot_col: str = "slot") -> DataFrame:
    """``df`` with ``slot_col``: places from 0 without gaps in each shard, in order of a hash of the key.

    Rows that repeat a key take neighbouring places.  A shard is numbered in
    buckets of its hash order, so no task sorts a whole shard.
    """
    bucket = F.shiftright("_place", 54).cast("int")  # the leading 10 bits, signed: 1024 buckets in order
    placed = df.drop(slot_col).withColumn("_place", F.xxhash64(key_col)).withColumn("_bucket", bucket)
    return running_total(placed, shard_col, "_bucket", ["_place", F.col(key_col)], F.lit(1), slot_col).drop(
        "_bucket", "_place")


def write_shards(df: DataFrame, path: str, shard_col: str = "shard") -> None:
    """Write ``df`` as one folder per shard; each task may add a file to each shard."""
    df.write.partitionBy(shard_col).parquet(path)
