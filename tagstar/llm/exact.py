"""Exact deduplication of texts by Grace hashing.

Documents are hashed and written once to spill files in the shared folder,
copies inside one Arrow batch already folded into one record.  Hash buckets
are split again and again, on narrow columns only, until the distinct texts
of each fit the memory limit.  Each bucket then streams through one hash
table that compares complete contents (Python's ``dict``: open addressing,
full key comparison), so two texts that share a hash are still told apart.
A text that fills a third of the corpus reaches its bucket once per batch
and is held once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstar.session import cut_lineage, new_run_dir

WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
BUCKET_BYTES = 32 << 20
SPLIT = 16
# what a text costs in the hash table beside its own bytes
TEXT_OVERHEAD = 350

SPILLED = ("row long, id long, digest string, first long, hash long, bytes long, content binary, "
           "copies long, best_points long, best_id long, best_row long")
PLACED = "first long, keep_id long, keep_row long, group_size long"


def _better(a: tuple, b: tuple) -> tuple:
    """The member that stays: most code points, then smallest id (null last), then first row."""
    return min(a, b, key=lambda m: (-m[0], m[1] is None, m[1] or 0, m[2]))


def _spill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One record per document; the first of each text in a batch carries the content and the batch's totals."""
    row = TaskContext.get().partitionId() << 33
    names = [f.split()[0] for f in SPILLED.split(", ")]
    types = [pa.string() if n == "digest" else pa.binary() if n == "content" else pa.int64() for n in names]
    for batch in batches:
        ids = batch.column("id").to_pylist()
        points = pc.fill_null(pc.utf8_length(batch.column("text")), 0).to_pylist()
        table: dict[bytes, list] = {}
        firsts = []
        for i, text in enumerate(batch.column("text").cast(pa.binary())):
            content = (text.as_py() or b"").translate(None, WHITE_SPACE)
            me = (points[i], ids[i], row + i)
            seen = table.get(content)
            if seen is None:
                seen = table[content] = [row + i, hashlib.sha256(content).digest(), 0, me]
            seen[2] += 1
            seen[3] = _better(seen[3], me)
            firsts.append(seen)
        held = {s[0]: (c, *s[2:]) for c, s in table.items()}
        for start in range(0, len(ids), 2000):
            out = []
            for i in range(start, min(start + 2000, len(ids))):
                first, digest = firsts[i][:2]
                content, copies, best = held[row + i] if first == row + i else (None, None, (None,) * 3)
                out.append((row + i, ids[i], digest.hex(), first, int.from_bytes(digest[:8], "little", signed=True),
                            len(content) if content is not None else None, content, copies, *best))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)
        row += len(ids)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups equal contents of each bucket; the input is sorted by bucket."""
    table: dict[bytes, list] = {}
    current = None

    def flush():
        rows = [(first, best[1], best[2], copies) for copies, best, firsts in table.values() for first in firsts]
        table.clear()
        for start in range(0, len(rows), 10_000):
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows[start:start + 10_000])],
                                             names=["first", "keep_id", "keep_row", "group_size"])

    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in
                   ("bucket", "first", "copies", "best_points", "best_id", "best_row")]
        for content, bucket, first, copies, *best in zip(batch.column("content"), *columns):
            if bucket != current:
                yield from flush()
                current = bucket
            content = content.as_py()
            group = table.get(content)
            if group is None:
                group = table[content] = [0, tuple(best), []]
            group[0] += copies
            group[1] = _better(group[1], tuple(best))
            group[2].append(first)
    yield from flush()


def _bucketed(contents: DataFrame, bucket_bytes: int) -> DataFrame:
    """``contents`` with ``bucket``: split until the table of a bucket's distinct texts fits ``bucket_bytes``."""
    sizes = cut_lineage(contents.groupBy("hash").agg((F.max("bytes") + TEXT_OVERHEAD).alias("bytes")))
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    first_level = F.pmod("hash", F.lit(max(1, 4 * total // bucket_bytes)))
    contents, sizes = contents.withColumn("bucket", first_level), sizes.withColumn("bucket", first_level)
    level = 0
    while True:
        heavy = cut_lineage(sizes.groupBy("bucket").agg(F.sum("bytes").alias("held"), F.count("*").alias("texts"))
                            .where((F.col("held") > bucket_bytes) & (F.col("texts") > 1))
                            .select("bucket", F.lit(True).alias("heavy")))
        if heavy.isEmpty():
            return contents
        part = F.pmod(F.xxhash64(F.lit(level), "hash"), F.lit(SPLIT))
        finer = F.xxhash64("bucket", F.lit(level), part)
        deeper = F.when(F.col("heavy"), finer).otherwise(F.col("bucket"))
        contents = contents.join(heavy, "bucket", "left").withColumn("bucket", deeper).drop("heavy")
        sizes = cut_lineage(sizes.join(heavy, "bucket", "left").withColumn("bucket", deeper).drop("heavy"))
        level += 1


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Group documents whose texts are equal once all ASCII white space is deleted.

    One row per input row: ``doc_id``, ``keep_id`` (the member that stays: most
    code points in its original text, then the smallest id), ``group_size``,
    ``kept`` and ``text_sha256`` of the normalised text.  Null texts count as
    empty, and empty texts are copies of each other.  Of rows that repeat both
    id and text exactly one is kept.  An empty table gives an empty result;
    other columns are ignored.
    """
    spark = docs.sparkSession
    spill = f"{new_run_dir(spark, 'exact-duplicates')}/spill"
    (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
     .mapInArrow(_spill, SPILLED).write.option("compression", "zstd").parquet(spill))
    spilled = spark.read.schema(SPILLED).parquet(spill)
    contents = spilled.where("content is not null").drop("row", "id", "digest")
    groups = (_bucketed(contents, bucket_bytes).repartition("bucket").sortWithinPartitions("bucket")
              .select("bucket", "first", "copies", "best_points", "best_id", "best_row", "content")
              .mapInArrow(_compare, PLACED))
    return (spilled.select("row", "id", "digest", "first").join(groups, "first")
            .select(F.col("id").alias("doc_id"), "keep_id", "group_size",
                    (F.col("row") == F.col("keep_row")).alias("kept"), F.col("digest").alias("text_sha256")))
