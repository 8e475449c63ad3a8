"""Mixing sources to target weights with a multivariate-hypergeometric splitting tree.

Every source lays its documents out in a hashed order and cuts the stretch
that it contributes into blocks of equal word count.  A binary tree over the
output shards splits the exact block quotas: each node draws how many blocks
of each source go to its left half, without replacement, so shards hold what
a full shuffle of all blocks would give them, while only counts are drawn.
A shard then takes its own, disjoint run of each source's hashed blocks and
shuffles them locally.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstar.llm.order import running_total
from tagstar.session import new_run_dir

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 16_384
MOST_BLOCKS = 500_000_000  # the draw of a tree node takes fewer than 10^9; larger corpora get larger blocks


def source_targets(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> list[float]:
    """Words to take from each source: ``share`` of all words, dealt by weight.

    No source gives more than ``most`` times its size; what lies above is
    dealt again among the others until no target is above its limit.
    """
    targets, left = [0.0] * len(sizes), share * sum(sizes)
    free = set(range(len(sizes)))
    while free:
        per_weight = left / sum(weights[i] for i in free)
        above = {i for i in free if per_weight * weights[i] > most * sizes[i]}
        for i in above or free:
            targets[i] = most * sizes[i] if above else per_weight * weights[i]
        left -= sum(targets[i] for i in above)
        free = free - above if above else set()
    return targets


def block_quotas(targets: Sequence[float], block_words: int = BLOCK_WORDS) -> tuple[int, list[int]]:
    """The block size, larger where there would be over ``MOST_BLOCKS``, and the blocks of each source."""
    block_words = max(block_words, math.ceil(sum(targets) / MOST_BLOCKS))
    return block_words, [math.ceil(t / block_words) for t in targets]


def split_quotas(quotas: Sequence[int], shards: int, seed: int) -> np.ndarray:
    """Blocks per shard and source; rows sum to near-equal shard sizes, columns to ``quotas``."""
    total, found = sum(quotas), np.zeros((shards, len(quotas)), np.int64)

    def split(quota: np.ndarray, low: int, high: int) -> None:
        if high - low == 1:
            found[low] = quota
            return
        middle = (low + high) // 2
        left_blocks = middle * total // shards - low * total // shards
        left = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(quota, left_blocks)
        split(left, low, middle)
        split(quota - left, middle, high)

    if total:
        split(np.array(quotas, np.int64), 0, shards)
    return found


def plan_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, shards: int = 8,
             block_words: int = BLOCK_WORDS, seed: int = 17) -> DataFrame:
    """Decide how often and where each document is used in the mix.

    Sources are taken in code-point order, null last, and get ``weights`` in
    turn.  One row per input row: ``doc_id``, ``source``, ``size`` (words; a
    null text has none), ``source_size``, ``target`` (words wanted from its
    source) and ``places``, an array of ``(copy, shard, shuffle_key)`` with one
    entry per use.  What a source gives differs from its target by at most half a
    document, and its documents are used equally often, or once more.
    Reruns decide alike.  ``block_words`` grows with corpora of over
    ``MOST_BLOCKS`` blocks.  Sources are assumed to number thousands at most:
    their totals, not their rows, are planned on the driver.
    """
    spark = docs.sparkSession
    path = f"{new_run_dir(spark, 'mix')}/sizes"
    (docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"),
                 F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
     .write.parquet(path))
    sized = spark.read.parquet(path)
    totals = sorted(((r.source, r.size) for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()),
                    key=lambda t: (t[0] is None, t[0] or ""))
    sizes = [size for _, size in totals]
    targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share, most)
    block_words, quotas = block_quotas(targets, block_words)
    ends = split_quotas(quotas, shards, seed).cumsum(axis=0)
    plan = spark.createDataFrame(
        [(name, i, size, target, ends[:, i].tolist()) for i, ((name, size), target) in enumerate(zip(totals, targets))],
        "name string, source_no int, source_size long, target double, shard_ends array<long>")
    placed = (sized.join(plan, sized["source"].eqNullSafe(plan["name"])).drop("name")
              .withColumn("_place", F.xxhash64(F.lit(seed), "doc_id"))
              .withColumn("_bucket", F.shiftright("_place", 54).cast("int")))
    placed = running_total(placed, "source_no", "_bucket", ["_place", "doc_id", "size"], F.col("size"), "_start")

    def use(copy):
        block = F.floor((copy * F.col("source_size") + F.col("_start")) / block_words)
        return F.struct(copy.alias("copy"), F.size(F.filter("shard_ends", lambda end: end <= block)).alias("shard"),
                        F.xxhash64(F.lit(seed + 1), copy, "doc_id").alias("shuffle_key"))

    copies = F.filter(F.sequence(F.lit(0), F.lit(int(np.ceil(most)) - 1)),
                      lambda c: c * F.col("source_size") + F.col("_start") + F.col("size") / 2 < F.col("target"))
    return placed.select("doc_id", "source", "size", "source_size", "target", F.transform(copies, use).alias("places"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The mixed corpus: rows of ``docs`` once per use, with ``copy``, ``shard`` and ``shuffle_key``.

    Options are those of :func:`plan_mix`.  Sorting a shard by ``shuffle_key``
    gives its local shuffle.  Rows that repeat an id are used alike; rows
    without an id are left out.  Input columns with the new names give way.
    """
    made = ["copy", "shard", "shuffle_key"]
    places = (plan_mix(docs, id_col, **options).where(F.size("places") > 0)
              .groupBy("doc_id").agg(F.max("places").alias("_places")).withColumnRenamed("doc_id", "_used"))
    return (docs.drop(*made).join(places, F.col(id_col) == F.col("_used")).drop("_used")
            .withColumn("_place", F.explode("_places")).select("*", *(F.col(f"_place.{c}").alias(c) for c in made))
            .drop("_places", "_place"))


def write_mix(mixed: DataFrame, path: str) -> None:
    """Write one folder per shard, each file in its shuffled order."""
    (mixed.repartition("shard").sortWithinPartitions("shard", "shuffle_key")
     .write.partitionBy("shard").parquet(path))
