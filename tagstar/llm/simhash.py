"""Near-duplicate detection with SimHash fingerprints and multi-index hashing.

Each fingerprint is cut into segments.  Two fingerprints within ``r`` bits
agree, up to ``r // segments`` bits, in at least one segment, so every
fingerprint looks up the small Hamming ball around each of its segments in a
table of segments and verifies the complete distance of what it meets.  Only
distinct fingerprints are compared; copies join their fingerprint afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagstar.llm.components import component_names
from tagstar.session import new_run_dir

BITS = 64
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of ``text``: bit ``b`` is set if over half of all shingle hashes have it set."""
    words = text.lower().split()  # on bytes: A-Z only, ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate([len(w) + 1 for w in words]))
    starts = [0, *ends]
    if len(words) > shingle_words:
        ends = ends[shingle_words - 1:]
    else:
        ends = ends[-1:]
    digest = xxhash.xxh64_intdigest
    count, ones = len(ends), np.zeros(BITS, np.int64)
    for at in range(0, count, HASHES_AT_ONCE):
        hashes = np.array([digest(joined[a:b - 1], 42) for a, b in
                           zip(starts[at:at + HASHES_AT_ONCE], ends[at:at + HASHES_AT_ONCE])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``id, fingerprint`` (a signed 64-bit integer) per row; null and empty texts have fingerprint 0."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py() or b"", shingle_words) for t in batch.column("text").cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.int64())],
                                             names=["id", "fingerprint"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(compute, "id long, fingerprint long"))


def segment_balls(segments: int, distance: int) -> list[tuple[int, int, list[int]]]:
    """``(shift, width, masks)`` per segment that must be searched.

    With ``distance = q * segments + a``, it is enough to search the first
    ``a + 1`` segments within ``q`` bits and the others within ``q - 1``:
    a pair beyond all of these limits differs in more than ``distance`` bits.
    """
    q, a = divmod(distance, segments)
    edges = [BITS * i // segments for i in range(segments + 1)]
    found = []
    for i, (low, high) in enumerate(zip(edges, edges[1:])):
        radius = q if i <= a else q - 1
        masks = [sum(1 << b for b in flips) for k in range(radius + 1) for flips in combinations(range(high - low), k)]
        if masks:
            found.append((low, high - low, masks))
    return found


def fingerprint_links(distinct: DataFrame, distance: int, segments: int) -> DataFrame:
    """``src, dst``: nodes of ``distinct`` (``fingerprint, node``) whose fingerprints are within ``distance`` bits."""
    balls = segment_balls(segments, distance)

    def value(low: int, width: int) -> Column:
        return F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << width) - 1))

    def ball(low: int, width: int, masks: list[int]) -> Column:
        return F.transform(F.array(*(F.lit(m).cast("long") for m in masks)), lambda m: m.bitwiseXOR(value(low, width)))

    table = distinct.select("fingerprint", "node", F.posexplode(F.array(*(value(a, w) for a, w, _ in balls)))
                            .alias("segment", "value"))
    probes = (distinct.select(F.col("fingerprint").alias("own"), F.col("node").alias("dst"),
                              F.posexplode(F.array(*(ball(*b) for b in balls))).alias("segment", "ball"))
              .select("own", "dst", "segment", F.explode("ball").alias("value")))
    return (probes.join(table, ["segment", "value"])
            .where((F.col("fingerprint") < F.col("own"))
                   & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("own"))) <= distance))
            .select(F.col("node").alias("src"), "dst"))


def simhash_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4,
                       distance: int = 4, segments: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``distance`` bits.

    One row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id reachable over links.  Texts without a
    word (null, empty, white space) have fingerprint zero and are linked like
    any other.  Rows that repeat an id share its component; a null id takes
    part but never names a component, unless it stands alone.  An empty table
    gives an empty result; other columns are ignored.  More ``segments`` mean
    fewer look-ups but longer lists per segment value.
    """
    spark = docs.sparkSession
    path = f"{new_run_dir(spark, 'simhash')}/fingerprints"
    fingerprints(docs, id_col, text_col, shingle_words).write.parquet(path)
    marked = spark.read.schema("id long, fingerprint long").parquet(path)
    distinct = marked.groupBy("fingerprint").agg(F.min("id").alias("smallest"))
    nodes = distinct.select("fingerprint", F.col("fingerprint").alias("node"))
    groups = component_names(fingerprint_links(nodes, distance, segments))
    named = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "smallest", F.coalesce("component", "fingerprint").alias("component"))
    least = named.groupBy("component").agg(F.min("smallest").alias("component_id"))
    return (marked.join(named.join(least, "component").select("fingerprint", "component_id"), "fingerprint")
            .select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    "component_id"))
