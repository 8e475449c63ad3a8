"""Toxicity by words typical of toxic text, looked up by zstandard compression.

Two word lists are taken from labelled documents: words typical of toxic text
and frequent other words.  Each list, joined, is a raw zstandard dictionary.
Each window, a word between its spaces, is compressed with both.  A window
counts as hostile if the toxic dictionary covers it in one match and saves
clearly more than the ordinary one.  The least saving, and the step from a
document's hostile windows to a probability, are calibrated on the labelled
documents.  Inflected, misspelled or rare words, and text that is toxic only as
a phrase, are not recognised.  Windows are widened by repeating each byte four
times, so that a match outweighs the bytes its description costs.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABELLED_ROWS = 30_000
DICTIONARY_WORDS = 1500
MIN_LIFT = 20
MIN_SHARE = 0.01
REMEMBERED_WORDS = 500_000
SAVINGS = (4, 6, 8, 10)


def _widen(words: list[str]) -> bytes:
    """Words between a start and an end mark, so that only a whole word is a single match."""
    marked = "".join([f"\x02{w}\x03" for w in words]).encode("utf-8", "replace")
    return np.frombuffer(marked, np.uint8).repeat(4).tobytes()


def _compressor(words: list[str]) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(
        window_log=18, hash_log=17, chain_log=17, search_log=8, min_match=4, target_length=64,
        strategy=zstandard.STRATEGY_LAZY2, write_content_size=False, write_checksum=False, write_dict_id=False)
    content = zstandard.ZstdCompressionDict(_widen(words), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=parameters)


class Windows(dict):
    """Whether a word is hostile, worked out on first use."""

    def __init__(self, toxic: list[str], ordinary: list[str], saving: int):
        super().__init__()
        self.saving, self.toxic, self.ordinary = saving, _compressor(toxic), _compressor(ordinary)
        # what a window costs that the dictionary holds whole, with room for a long distance
        self.one_match = max((len(self.toxic.compress(_widen([w]))) for w in toxic), default=0)

    def __missing__(self, word: str) -> int:
        window = _widen([word.strip(string.punctuation)])
        length = len(self.toxic.compress(window))
        hostile = int(length <= self.one_match < len(window)
                      and len(self.ordinary.compress(window)) - length >= self.saving)
        if len(self) < REMEMBERED_WORDS and len(word) < 64:
            self[word] = hostile
        return hostile


@dataclass
class ToxicityModel:
    """Word lists of both dictionaries, the calibrated saving and the logistic step to a probability."""

    toxic: list[str]
    ordinary: list[str]
    saving: int = SAVINGS[0]
    weights: tuple[float, float, float] = (-4.0, 0.0, 0.0)

    def windows(self) -> Windows:
        return Windows(self.toxic, self.ordinary, self.saving)

    def score(self, hostile: int, words: int) -> float:
        z = float(np.dot(self.weights, _features(hostile, words)))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def _features(hostile, words):
    """Intercept, number and rate of hostile windows, both on a log scale."""
    rate = 1000 * np.asarray(hostile) / np.maximum(words, 1)
    return np.array([np.ones_like(rate), np.log1p(hostile), np.log1p(rate)])


def _fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Newton's method for ridge-penalised logistic regression; features come as rows."""
    w = np.zeros(len(features))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(w @ features, -30, 30)))
        hessian = (features * (p * (1 - p))) @ features.T + ridge * np.eye(len(w))
        w -= np.linalg.solve(hessian, features @ (p - labels) + ridge * w)
    return w


def _count(text: str | None, tables: list[Windows]) -> tuple[int, list[int]]:
    """The number of words in ``text`` and, for each table, of hostile windows."""
    words = (text or "").lower().split()
    return len(words), [sum(map(t.__getitem__, words)) for t in tables]


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", labelled_rows: int = LABELLED_ROWS) -> ToxicityModel:
    """Train on at most ``labelled_rows`` labelled documents, chosen by a hash of their id.

    A word is typical of toxic text if it is at least 20 times as frequent,
    by documents, as in ordinary text.  Labels other than 0 and 1 are
    ignored.  Without toxic examples the model finds nothing toxic.
    """
    chosen = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label"))
              .dropDuplicates(["_id"]).orderBy(F.xxhash64("_id"), "_id").limit(labelled_rows))
    sample = (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
              .join(F.broadcast(chosen), "_id").select("label", "text").where("text is not null")
              .dropDuplicates().cache())
    try:
        sizes = {r.label: r.n for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
        toxic_docs, ordinary_docs = sizes.get(1, 0), sizes.get(0, 0)
        if not toxic_docs:
            return ToxicityModel([], [])
        words = F.array_distinct(F.transform(F.split(F.lower("text"), r"[\x20\x09-\x0D]+"),
                                             lambda w: F.btrim(w, F.lit(string.punctuation))))
        counts = (sample.select("label", F.explode(words).alias("word")).where(F.length("word").between(2, 40))
                  .groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("ordinary")))
        lift = (F.col("toxic") / toxic_docs) / ((F.col("ordinary") + 0.5) / (ordinary_docs + 1))
        typical = (F.col("toxic") >= max(2, MIN_SHARE * toxic_docs)) & (lift >= MIN_LIFT)
        top = lambda rows, by: [r.word for r in rows.orderBy(F.desc(by), "word").limit(DICTIONARY_WORDS).collect()]
        model = ToxicityModel(top(counts.where(typical), "toxic"), top(counts.where(~typical), "ordinary"))

        @F.pandas_udf("array<long>")
        def measure(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            tables = [Windows(model.toxic, model.ordinary, saving) for saving in SAVINGS]
            for part in texts:
                yield pd.Series([[words, *hostile] for words, hostile in (_count(text, tables) for text in part)])

        rows = sample.select("label", measure("text").alias("counts")).collect()
    finally:
        sample.unpersist()
    label, counts = np.array([r.label for r in rows]), np.array([r.counts for r in rows])
    fits = []
    for i, saving in enumerate(SAVINGS):
        features = _features(counts[:, i + 1], counts[:, 0])
        weights = _fit_logistic(features, label)
        wrong = ((weights @ features >= 0) != label).mean()
        fits.append((wrong, saving, tuple(weights.tolist())))
    _, model.saving, model.weights = min(fits)
    return model


def with_toxicity(docs: DataFrame, model: ToxicityModel, score_col: str = "toxicity",
                  text_col: str = "text") -> DataFrame:
    """``docs`` with ``score_col``: the probability that the text is toxic.

    Whole texts are read.  Null and empty texts have no window and get the
    model's lowest score.  Repeated rows are scored alike; an input column
    named ``score_col`` gives way.
    """

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        windows = model.windows()
        for part in texts:
            yield pd.Series([model.score(hostile, words) for words, (hostile,) in
                             (_count(text, [windows]) for text in part)], dtype=float)

    return docs.withColumn(score_col, score(F.col(text_col)))
