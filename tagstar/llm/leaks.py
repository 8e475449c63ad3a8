"""Benchmark decontamination: test questions and answers found inside training texts.

The windows of consecutive words of all benchmark items form one Aho-Corasick
automaton over word numbers.  Each text is normalised and passes it once,
whatever the number of items; what is found is mapped back to places in the
original text.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstar.session import cut_lineage, new_run_dir

WINDOW_WORDS = 10
#: Windows per automaton, about 200 MB; larger benchmarks take several passes.
WINDOWS_AT_ONCE = 250_000

#: ASCII letters lower-cased, digits and non-ASCII characters as they are, all else blank.
PLAIN = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()

FOUND = {"n_words": pa.int64(),
         "leaks": pa.list_(pa.struct([(c, pa.int64()) for c in ("first_word", "end_word", "start", "end")])),
         "items": pa.list_(pa.string())}


def item_windows(benchmark: DataFrame, item_col: str, text_col: str, window: int) -> DataFrame:
    """``words, item``: every distinct window of each item; an item of fewer words is one window."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for item, text in zip(batch.column("item").to_pylist(), batch.column("text").cast(pa.binary())):
                words = (text.as_py() or b"").translate(PLAIN).split()
                found += {(b" ".join(words[i:i + window]), item) for i in range(max(1, len(words) - window + 1)) if words}
            yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in found], pa.binary()),
                                              pa.array([i for _, i in found], pa.string())], names=["words", "item"])

    return (benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text"))
            .mapInArrow(cut, "words binary, item string").distinct())


class Finder:
    """The automaton of some windows, over numbers of the words they use."""

    def __init__(self, windows: list[tuple[bytes, str | None]]):
        self.numbers: dict[bytes, int] = {}
        items: dict[tuple, set] = {}
        for words, item in windows:
            key = tuple(self.numbers.setdefault(w, len(self.numbers) + 1) for w in words.split())
            items.setdefault(key, set()).add(item)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for key, named in items.items():
            self.automaton.add_word(key, (len(key), named))
        self.automaton.make_automaton()

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Word ranges of all windows in ``words``, and the items they belong to."""
        if not self.numbers or not words:
            return [], set()
        ranges, items = [], set()
        for last, (length, named) in self.automaton.iter(tuple(map(self.numbers.get, words, repeat(0)))):
            ranges.append((last + 1 - length, last + 1))
            items |= named
        return ranges, items


_finders: dict[str, Finder] = {}


def _finder(windows: Broadcast, key: str) -> Finder:
    """The finder of this pass, built once per worker process."""
    if key not in _finders:
        _finders.clear()
        _finders[key] = Finder(windows.value)
    return _finders[key]


def _places(text: bytes, plain: bytes, count: int, ranges: list[tuple[int, int]]) -> list[dict]:
    """``ranges`` of words joined where they touch, with their places in ``text`` in characters."""
    change = np.zeros(count + 1, np.int64)
    first, end = np.array(ranges).T
    np.add.at(change, first, 1)
    np.add.at(change, end, -1)
    covered = np.diff(change.cumsum() > 0, prepend=False)
    turns = np.flatnonzero(covered).reshape(-1, 2)
    is_word = np.append(np.frombuffer(plain, np.uint8) != 0x20, False)
    edges = np.flatnonzero(np.diff(is_word, prepend=False)).reshape(-1, 2)
    characters = np.append(0, ((np.frombuffer(text, np.uint8) & 0xC0) != 0x80).cumsum())
    return [{"first_word": a, "end_word": b, "start": characters[edges[a, 0]], "end": characters[edges[b - 1, 1]]}
            for a, b in turns.tolist()]


def _pass(docs: DataFrame, text_col: str, windows: Broadcast, key: str) -> DataFrame:
    """``docs`` with what these windows find added to what earlier passes found."""
    kept = [c for c in docs.columns if c not in FOUND]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = _finder(windows, key)
        for batch in batches:
            counts, leaks, items = [], [], []
            before = zip(batch.column("leaks").to_pylist(), batch.column("items").to_pylist())
            for text, (leaks_before, items_before) in zip(batch.column(text_col).cast(pa.binary()), before):
                text = text.as_py() or b""
                plain = text.translate(PLAIN)
                words = plain.split()
                ranges, named = finder.scan(words)
                counts.append(len(words))
                if ranges:
                    ranges += [(x["first_word"], x["end_word"]) for x in leaks_before]
                    leaks_before = _places(text, plain, len(words), ranges)
                leaks.append(leaks_before)
                items.append(sorted({*items_before, *named} - {None}))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), *(pa.array(v, t) for v, t in zip((counts, leaks, items), FOUND.values()))],
                names=[*kept, *FOUND])

    return docs.mapInArrow(scan, docs.select(*kept, *FOUND).schema)


def find_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text", window: int = WINDOW_WORDS,
               windows_at_once: int = WINDOWS_AT_ONCE) -> DataFrame:
    """``docs`` with the benchmark passages that its texts hold.

    Adds ``n_words``; ``leaks``, the stretches covered by benchmark windows as
    ``(first_word, end_word, start, end)``, ends exclusive, ``start`` and
    ``end`` in characters of the original text; and ``items``, the ids of the
    items found, as sorted text.  Words are compared without case (A-Z) and
    punctuation.  An item of fewer than ``window`` words counts when all its
    words stand together.  Null and empty texts hold nothing, items without a
    word are ignored, and items without an id are found but not named.
    Repeated rows are treated alike, and input columns with the new names give
    way.  Each pass holds at most ``windows_at_once`` windows in memory.
    """
    spark = docs.sparkSession
    windows = cut_lineage(item_windows(benchmark, item_col, item_text_col, window))
    passes = max(1, -(-windows.count() // windows_at_once))
    run = uuid.uuid4().hex
    docs = docs.drop(*FOUND).withColumns({
        "n_words": F.lit(0).cast("long"), "items": F.array().cast("array<string>"),
        "leaks": F.array().cast("array<struct<first_word: long, end_word: long, start: long, end: long>>")})
    for number in range(passes):
        if number:  # keep one automaton in memory at a time
            path = f"{new_run_dir(spark, 'leaks')}/pass"
            docs.write.parquet(path)
            docs = spark.read.parquet(path)
        part = windows.where(F.pmod(F.xxhash64("words", "item"), F.lit(passes)) == number)
        held = spark.sparkContext.broadcast([(bytes(r.words), r.item) for r in part.collect()])
        docs = _pass(docs, text_col, held, f"{run}/{number}")
    return docs
