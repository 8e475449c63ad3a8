"""Alignment of two tokenizers over a corpus: which of their tokens cover the same bytes.

All documents of a batch are merged in lockstep.  One state vector holds a
pointer into each document's A tokens and one into its B tokens; every step
emits the pair that each document points at, notes a cut where both tokens end,
and advances whichever ends first.  Finished documents leave the vector, and
long ones take part in several stretches, so steps stay few.

How often an id pair is linked is counted over the whole corpus.  A bounded
table of the most frequent pairs is broadcast to score the documents; all
other pairs meet their counts in a shuffled join.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstar.llm.tokens import OTHER_SPACE, WHITE_PAIR, ChunkMemory, Encoder
from tagstar.session import cut_lineage, new_run_dir

TEXTS_AT_ONCE = 500
STRETCH = 256
HELD_PAIRS = 1 << 19
UNLIKE = 0xFFFFFFFF  # stands for the ids of a chunk that its pieces do not spell


def token_bytes(tokenizer: Encoder) -> list[int]:
    """The byte length of each token of a byte-level tokenizer, where one character stands for one byte."""
    vocabulary = tokenizer.tokenizer.get_vocab()
    lengths = [0] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        lengths[i] = len(token)
    return lengths


class PieceTokens(ChunkMemory):
    """A sentencepiece tokenizer and the bytes of its pieces.

    None of its pieces holds a space behind another character, so chunks that
    begin with a space are encoded on their own.
    """

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        self.model = SentencePieceProcessor(model_file=model_file)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.spelled = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]

    def _learn(self, chunks: set[str]) -> dict[str, bytes]:
        """Ids of new ``chunks``, or ``UNLIKE`` where the pieces spell something else."""
        chunks, spelled = list(chunks), self.spelled.__getitem__
        found = self.model.encode(chunks, num_threads=1) if chunks else []
        return {c: array("I", ids if b"".join(map(spelled, ids)) == b" " + c.encode() else [UNLIKE]).tobytes()
                for c, ids in zip(chunks, found)}


@cache
def _tokenizers(a_file: str, b_file: str) -> tuple[Encoder, PieceTokens, np.ndarray, np.ndarray, np.ndarray]:
    """Both tokenizers, the byte lengths of their tokens, and ids as text; kept from task to task.

    A has no normalizer and a token for every byte, so its tokens always spell the text.
    """
    a, b = Encoder(a_file, plain=True), PieceTokens(b_file)
    lengths = [np.array(n, np.int64) for n in (token_bytes(a), [len(s) for s in b.spelled])]
    most = max(map(len, lengths))
    written = np.array([f"{i}{mark}" for i in range(most) for mark in ",|;"], "S")
    return a, b, *lengths, written


def lockstep(ends_a: np.ndarray, ends_b: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(a, b, cuts)``: all pairs of tokens whose bytes overlap, and the A tokens that end with a B token.

    ``ends_*`` are the ends of all tokens in the joined documents, ``first``
    the first A token of each document.
    """
    sizes = np.diff(np.append(first, len(ends_a)))
    parts = -(-sizes // STRETCH)
    within = np.arange(parts.sum()) - np.repeat(parts.cumsum() - parts, parts)
    a = np.repeat(first, parts) + within * STRETCH
    stop = np.append(a[1:], len(ends_a))
    b = np.searchsorted(ends_b, np.append(0, ends_a)[a], "right")
    found_a, found_b, cuts = [], [], []
    while len(a):
        found_a.append(a)
        found_b.append(b)
        end_a, end_b = ends_a[a], ends_b[b]
        cuts.append(a[end_a == end_b])
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    join = lambda parts: np.concatenate(parts) if parts else np.empty(0, np.int64)
    return join(found_a), join(found_b), join(cuts)


def _groups_text(a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray, cuts: np.ndarray,
                 written: np.ndarray) -> tuple[bytes, np.ndarray]:
    """All groups as ``a1,a2|b1;a3|b2,b3;`` and how long the text is up to each cut."""
    last_b = np.searchsorted(ends_b, ends_a[cuts])  # the B token that ends at each cut
    group_a, group_b = np.searchsorted(cuts, np.arange(len(a))), np.searchsorted(last_b, np.arange(len(b)))
    mark_a, mark_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    mark_a[cuts], mark_b[last_b] = 1, 2
    order = np.empty(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + np.append(0, last_b + 1)[group_a]] = 3 * a + mark_a
    order[np.arange(len(b)) + (cuts + 1)[group_b]] = 3 * b + mark_b
    text = written[order]
    sizes = np.char.str_len(text).cumsum()
    return text.tobytes().replace(b"\0", b""), sizes[cuts + last_b + 1]


COUNTED = "row long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"


def _align(texts: list[str], a_file: str, b_file: str) -> list[pa.Array]:
    """The columns of ``COUNTED`` but ``row`` for ``texts``."""
    a_tokens, b_tokens, lengths_a, lengths_b, written = _tokenizers(a_file, b_file)
    cut = [(OTHER_SPACE.split(t) if WHITE_PAIR.search(t) or t[0].isspace() or t[-1].isspace() else t.split(" ")) if t else []
           for t in texts]
    ids = [(np.frombuffer(x, "<u4"), np.frombuffer(y, "<u4")) for x, y in zip(a_tokens.encode([t and f" {t}" for t in texts]), b_tokens.encode_chunks(cut))]
    alike = np.array([len(x) > 0 and UNLIKE not in y for x, y in ids], bool)
    used = [i for i, ok in zip(ids, alike) if ok]
    counts = np.zeros((4, len(texts)), np.int64)  # A tokens, B tokens, groups, links
    digests = np.full(len(texts), "", object)
    pair_ends, pairs, times = np.zeros(len(texts) + 1, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    if used:
        a, b = (np.concatenate([u[k] for u in used]).astype(np.int64) for k in (0, 1))
        size_a, size_b = (np.array([len(u[k]) for u in used]) for k in (0, 1))
        ends_a, ends_b = lengths_a[a].cumsum(), lengths_b[b].cumsum()
        link_a, link_b, cuts = lockstep(ends_a, ends_b, size_a.cumsum() - size_a)
        cuts.sort()
        doc = np.repeat(np.flatnonzero(alike), size_a)  # of each A token
        counts[:2, alike] = size_a, size_b
        counts[2], counts[3] = (np.bincount(doc[x], minlength=len(texts)) for x in (cuts, link_a))
        text, places = _groups_text(a, b, ends_a, ends_b, cuts, written)
        ends = places[counts[2][alike].cumsum() - 1].tolist()
        digests[alike] = [hashlib.sha256(memoryview(text)[s:e - 1]).hexdigest() for s, e in zip([0, *ends], ends)]
        keys, times = np.unique((doc[link_a] * len(lengths_a) + a[link_a]) * len(lengths_b) + b[link_b], return_counts=True)
        per_doc = len(lengths_a) * len(lengths_b)
        pair_ends = np.searchsorted(keys, np.arange(len(texts) + 1) * per_doc)
        pairs = keys % per_doc
    lists = [pa.ListArray.from_arrays(pa.array(pair_ends, pa.int32()), pa.array(v, t))
             for v, t in ((pairs, pa.int64()), (times, pa.int32()))]
    return [*map(pa.array, counts), pa.array(digests, pa.string()), *lists]


def align_tokenizers(docs: DataFrame, a_file: str, b_file: str, text_col: str = "text",
                     held_pairs: int = HELD_PAIRS) -> DataFrame:
    """``docs`` without its text, with the alignment of tokenizers A and B on each text.

    ``a_file`` is a byte-level BPE file of the tokenizers library, ``b_file`` a
    sentencepiece model, which puts a space before the text; A reads the text
    with that space too.  Adds ``n_a`` and ``n_b`` (tokens), ``n_groups``
    (stretches between places where tokens of both end), ``n_links``
    (overlapping pairs of tokens), ``n_best`` (links to a B id that no other
    is linked to their A id in more documents), ``count_sum`` (over all links:
    how many documents hold their pair of ids linked) and ``groups_sha256``,
    of the groups as ``a1,a2|b1;a3|b2,b3``.  Null and empty texts, and texts
    that either tokenizer cannot spell back, have zeros and an empty digest.
    Each row is a document, repeated rows included; input columns with the new
    names give way.  At most ``held_pairs`` counts are broadcast.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "alignment")
    made = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    kept = [c for c in docs.columns if c not in (*made, text_col)]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                columns = _align([t or "" for t in part.column("text").to_pylist()], a_file, b_file)
                yield pa.RecordBatch.from_arrays([part.column("kept"), part.column("row"), *columns],
                                                 names=["kept", *(f.split()[0] for f in COUNTED.split(", "))])

    rows = docs.select(F.struct(*kept, F.lit(0).alias("_")).alias("kept"), F.monotonically_increasing_id().alias("row"),
                       F.col(text_col).alias("text"))
    schema = f"kept {rows.schema['kept'].dataType.simpleString()}, {COUNTED}"
    rows.mapInArrow(align, schema).write.option("compression", "zstd").parquet(f"{folder}/aligned")
    aligned = spark.read.schema(schema).parquet(f"{folder}/aligned")

    a_id = F.floor(F.col("pair") / F.lit(_b_size(b_file))).alias("a_id")
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("docs"))
    counts.select("pair", "docs", a_id).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    most = counts.groupBy("a_id").agg(F.max("docs").alias("most"))
    counts = cut_lineage(counts.join(most, "a_id").select("pair", "docs", (F.col("docs") == F.col("most")).alias("best")))

    # the least power of two that at most ``held_pairs`` counts reach
    sizes = {r.power: r.pairs for r in counts.groupBy(F.floor(F.log2("docs")).alias("power")).agg(F.count("*").alias("pairs")).collect()}
    power = max(sizes, default=0) + 1
    while power and sizes.get(power - 1, 0) + sum(n for p, n in sizes.items() if p >= power) <= held_pairs:
        power -= 1
    frequent = F.broadcast(counts.where(F.col("docs") >= F.lit(1 << power)))
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    rare = links.join(frequent, "pair", "left_anti").join(counts.where(F.col("docs") < F.lit(1 << power)), "pair")
    scored = (links.join(frequent, "pair").unionByName(rare).groupBy("row")
              .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                   F.sum(F.col("times") * F.col("docs")).alias("count_sum")))
    added = [F.coalesce(c, F.lit(0)).cast("long").alias(c) if c in ("n_best", "count_sum") else F.col(c) for c in made]
    return (aligned.drop("pairs", "times").join(scored, "row", "left")
            .select(*(F.col("kept").getField(c).alias(c) for c in kept), *added))


def _b_size(b_file: str) -> int:
    """Ids of tokenizer B; pairs are numbered ``a * size + b``."""
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=b_file).get_piece_size()
