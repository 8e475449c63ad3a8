"""Text to token ids with a public BPE tokenizer file, for whole corpora.

BPE never merges across the pieces that a tokenizer's split pattern cuts, and
the supported patterns always cut before a lone space and between a letter or
digit and a closing mark.  A text is therefore the concatenation of its space-separated
chunks.  Each chunk new to a worker is encoded once, in bulk, and remembered;
the result equals encoding the whole text at once.  Texts that hold one of the
tokenizer's added tokens, such as an end mark, are encoded whole.
"""

from __future__ import annotations

import re
import string
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE_PAIR = re.compile(r"\s\s")
OTHER_SPACE = re.compile(r"(?<=\S) (?=\S)")
CLOSING_MARKS = string.punctuation.replace("'", "")  # an apostrophe may begin a piece of its own
LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-įı-ɏ]+")  # Latin letters that lower-case one to one and have no other form
REMEMBERED_CHUNKS = 500_000
TEXTS_AT_ONCE = 1000


def cut_chunks(text: str) -> list[str]:
    """``text`` cut at every lone space and before every lone line break, which stays with its chunk."""
    return OTHER_SPACE.split(text) if WHITE_PAIR.search(text) else text.replace("\n", " \n").split(" ")


def byte_spelling() -> dict[int, int]:
    """The character that byte-level vocabularies write for each byte.

    Printing Latin-1 characters stand for themselves, all other bytes for the
    characters from 256 on, in order.
    """
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in own]
    return {b: b for b in own} | {b: 256 + i for i, b in enumerate(others)}


class _Known(dict):
    """The remembered chunks; what it lacks is among the latest ones."""

    latest: dict[str, bytes] = {}

    def __missing__(self, chunk: str) -> bytes:
        return self.latest[chunk]


class ChunkMemory:
    """Remembers the token ids of chunks; a subclass encodes new ones in ``_learn``."""

    def __init__(self):
        self.known = _Known()

    def _learn(self, chunks: set[str]) -> dict[str, bytes]:
        """Ids of new ``chunks``, each with a space before it unless it begins with a line break."""
        raise NotImplementedError

    def encode_chunks(self, cut: list[list[str]]) -> list[bytes]:
        """The ids of each list of chunks, with the spaces between them and before the first."""
        self.known.latest = self._learn(set().union(*cut) - self.known.keys())
        if len(self.known) < REMEMBERED_CHUNKS:
            self.known |= self.known.latest
        return [b"".join(map(self.known.__getitem__, c)) for c in cut]


class Encoder(ChunkMemory):
    """Encodes texts to the bytes of their token ids: four per id, little-endian.

    With ``plain``, strings of added tokens inside a text are ordinary text.
    """

    def __init__(self, tokenizer_file: str, plain: bool = False):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = plain
        self.tokenizer.model._resize_cache(0)  # chunks are remembered here; a second memory only costs time
        added = [] if plain else [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        normalizer, cutter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.lowers = normalizer is not None and normalizer.normalize_str("A") == "a"
        self.before = cutter.pre_tokenize_str(" a")[0][0].removesuffix("a")  # how the space before a word is written
        if not self.before:
            added.append("[\x1c-\x1f]")  # white space to Python, marks to the tokenizer
        self.added = re.compile("|".join(added) or r"(?!)", re.IGNORECASE)  # a normalizer may lower the case
        self.spelling = byte_spelling() | {ord("\n"): "\n"}

    def _ids(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece, encoded on its own."""
        found = self.tokenizer.encode(pieces, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(found.ids, "<u4").tobytes()
        ends = (4 * np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(pieces) + 1))).tolist()
        return [ids[a:b] for a, b in zip(ends, ends[1:])]

    def _word_ids(self, words: list[str], before: str) -> dict[str, bytes]:
        """The ids of words of Latin letters, which every split pattern leaves whole: straight from the BPE model."""
        joined = "\n".join(words)
        spelled = (joined.lower() if self.lowers else joined).encode().decode("latin-1").translate(self.spelling)
        merge = self.tokenizer.model.tokenize
        return {w: array("I", [t.id for t in merge(before + s)]).tobytes() for w, s in zip(words, spelled.split("\n"))}

    def _learn(self, chunks: set[str]) -> dict[str, bytes]:
        after_break = {c for c in chunks if c[:1] == "\n"}
        found = self._learn_after(" ", chunks - after_break, self.known)
        if after_break:
            line_break = self._ids(["\n"])[0]
            found |= {"\n" + c: line_break + ids for c, ids in self._learn_after("", {c[1:] for c in after_break}, {}).items()}
        return found

    def _learn_after(self, space: str, chunks: set[str], known: dict[str, bytes]) -> dict[str, bytes]:
        """Ids of ``chunks`` that follow ``space``; ``known`` holds some of their words."""
        words = set(filter(LETTERS.fullmatch, chunks))
        stems = {c: s if (s := c.rstrip(CLOSING_MARKS))[-1:].lower().isalnum() else c for c in chunks - words}
        new = set(stems.values()) - known.keys() - words
        words.update(filter(LETTERS.fullmatch, new))
        others = list(new - words)
        marks = list({c[len(s):] for c, s in stems.items()} - {""})
        of_word = self._word_ids(list(words), self.before if space else "") if words else {}
        of_word |= dict(zip(others, self._ids([space + w for w in others]))) if others else {}
        of_mark = {"": b""} | (dict(zip(marks, self._ids(marks))) if marks else {})
        word = lambda s: of_word[s] if s in of_word else known[s]
        return of_word | {c: word(s) + of_mark[c[len(s):]] for c, s in stems.items()}

    def encode(self, texts: list[str]) -> list[bytes]:
        whole = {i: self.tokenizer.encode(t, add_special_tokens=False).ids for i, t in enumerate(texts) if self.added.search(t)}
        if self.before:
            cut = [[] if i in whole or not t else cut_chunks(t) for i, t in enumerate(texts)]
            heads = iter(self._ids([c[0] for c in cut if c]) if any(cut) else [])  # no space before these
            heads = [next(heads) if c else b"" for c in cut]
            found = [head + rest for head, rest in zip(heads, self.encode_chunks([c[1:] for c in cut]))]
        else:  # white space only separates
            found = self.encode_chunks([[] if i in whole else t.split() for i, t in enumerate(texts)])
        for i, ids in whole.items():
            found[i] = np.array(ids, "<u4").tobytes()
        return found


@cache
def encoder(tokenizer_file: str) -> Encoder:
    """One encoder per worker process, kept from task to task."""
    return Encoder(tokenizer_file)


def encode_texts(docs: DataFrame, text_col: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """``docs`` with ``text_col`` replaced by ``ids``: its token ids, then ``end_id``.

    ``ids`` is binary, four little-endian bytes per id, so its CRC, length and
    slices are plain SQL.  A null text counts as empty and becomes the end id
    alone.  Other columns are kept, except that an input column ``ids`` gives
    way.  The tokenizer file must be readable at that path on every executor.
    """
    kept = [c for c in docs.columns if c not in (text_col, "ids")]
    end = end_id.to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                texts = [t or "" for t in part.column(text_col).to_pylist()]
                ids = [i + end for i in encoder(tokenizer_file).encode(texts)]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in kept), pa.array(ids, pa.binary())], names=[*kept, "ids"])

    return docs.select(*kept, text_col).mapInArrow(encode, docs.select(*kept, F.lit(b"").alias("ids")).schema)
