"""Text quality as an ordinal cumulative-link regression on graded ratings.

One set of weights over hashed text features is shared by all grades; ordered
thresholds turn its sum into the probability of reaching each grade.  That
gives an expected grade, for weighting, and a tail probability, for selection.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15
RATED_ROWS = 10_000
ROUNDS = 150
STEP = 0.05
RIDGE = 1e-4


def text_features(text: str | None) -> np.ndarray:
    """Hashed byte trigrams on a log scale, scaled to length 1, and how varied the words are."""
    raw = np.frombuffer(f"  {text or ''} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    keys = (raw[:-2] * np.uint32(0x9E3779B1) ^ raw[1:-1] * np.uint32(0x85EBCA6B) ^ raw[2:] * np.uint32(0xC2B2AE35))
    found = np.log1p(np.bincount(keys * np.uint32(0x27D4EB2F) >> np.uint32(17), minlength=BUCKETS)).astype(np.float32)
    found /= np.linalg.norm(found)
    words = (text or "").split()
    varied = len(set(words)) / len(words) ** 0.9 if words else 0  # long texts repeat more words
    found[int(10 * min(varied, 1.5))] += 1
    return found


def _reach(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """The probability of each grade or a better one, from the second grade on."""
    return 1 / (1 + np.exp(np.clip(thresholds - scores[:, None], -30, 30)))


@dataclass
class GradeModel:
    """Shared feature weights and one threshold between each pair of neighbouring grades."""

    weights: np.ndarray
    thresholds: np.ndarray


def _fit(row: np.ndarray, feature: np.ndarray, value: np.ndarray, grade: np.ndarray, grades: int) -> GradeModel:
    """Maximum likelihood by Adam; features come as (row, feature, value) triples."""
    share = np.array([(grade >= k).mean() for k in range(1, grades)]).clip(1e-3, 1 - 1e-3)
    first = -np.log(share / (1 - share))
    # the first threshold, then logarithms of the gaps, so that the order holds
    state = np.concatenate([np.zeros(BUCKETS), first[:1], np.log(np.diff(first).clip(1e-2))])
    mean, square = np.zeros_like(state), np.zeros_like(state)
    cuts = lambda: np.cumsum(np.append(state[BUCKETS], np.exp(state[BUCKETS + 1:])))
    n, here = len(grade), np.arange(len(grade))
    for t in range(1, ROUNDS + 1):
        scores = np.bincount(row, state[feature] * value, n)
        reach = np.column_stack([np.ones(n), _reach(scores, cuts()), np.zeros(n)])
        slope = reach * (1 - reach)
        chance = (reach[here, grade] - reach[here, grade + 1]).clip(1e-9)
        up, down = slope[here, grade] / chance, slope[here, grade + 1] / chance
        by_cut = np.bincount(grade, up, grades + 1)[1:grades] - np.bincount(grade + 1, down, grades + 1)[1:grades]
        later = np.cumsum(by_cut[::-1])[::-1]
        gradient = np.concatenate([np.bincount(feature, value * (down - up)[row], BUCKETS), later[:1],
                                   later[1:] * np.exp(state[BUCKETS + 1:])]) / n
        gradient[:BUCKETS] += RIDGE * state[:BUCKETS]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        state -= STEP * (mean / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.99 ** t)) + 1e-8)
    return GradeModel(state[:BUCKETS].astype(np.float32), cuts())


def fit_grades(docs: DataFrame, ratings: DataFrame, grades: int, id_col: str = "doc_id", text_col: str = "text",
               rated_rows: int = RATED_ROWS) -> GradeModel:
    """Learn from at most ``rated_rows`` rated documents, chosen by a hash of their id.

    ``ratings`` holds ``id_col`` and ``grade`` from 0 to ``grades - 1``; other
    grades and nulls are ignored.  Without ratings every grade is as likely.
    """
    chosen = (ratings.where(F.col("grade").between(0, grades - 1) & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("_id"), F.col("grade").cast("int").alias("grade"))
              .dropDuplicates(["_id"]).orderBy(F.xxhash64("_id"), "_id").limit(rated_rows))

    @F.pandas_udf("feature array<int>, value array<float>")
    def features(texts: pd.Series) -> pd.DataFrame:
        dense = [text_features(t) for t in texts]
        used = [np.flatnonzero(d).astype(np.int32) for d in dense]
        return pd.DataFrame({"feature": used, "value": [d[u] for d, u in zip(dense, used)]})

    rated = (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "_id")
             .select("grade", features("text").alias("f")).select("grade", "f.*").toArrow())
    if not rated.num_rows:
        return GradeModel(np.zeros(BUCKETS, np.float32), -np.log(np.arange(grades - 1, 0, -1) / np.arange(1, grades)))
    lists = rated.column("feature").combine_chunks()
    row = np.repeat(np.arange(rated.num_rows), lists.value_lengths().to_numpy())
    value = rated.column("value").combine_chunks().flatten().to_numpy()
    return _fit(row, lists.flatten().to_numpy(), value, rated.column("grade").to_numpy().astype(np.int64), grades)


def with_grades(docs: DataFrame, model: GradeModel, at_least: int = 1, text_col: str = "text") -> DataFrame:
    """``docs`` with ``expected_grade`` and ``tail_probability``, that of grade ``at_least`` or better.

    Whole texts are read; null counts as empty.  Input columns with the new
    names give way.
    """

    @F.pandas_udf("expected_grade double, tail_probability double")
    def grade(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in parts:
            scores = np.array([text_features(t) @ model.weights for t in texts], float)
            reach = _reach(scores, model.thresholds)
            yield pd.DataFrame({"expected_grade": reach.sum(1), "tail_probability": reach[:, at_least - 1]})

    made = ["expected_grade", "tail_probability"]
    return docs.drop(*made).withColumn("_grade", grade(text_col)).select("*", "_grade.*").drop("_grade")
