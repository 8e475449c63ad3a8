"""Repeatable Bernoulli sampling.

Each row is kept when a 64-bit hash of its key and the seed, scaled to
[0, 1), falls below the fraction.  Unlike ``rand()``, the decision depends
only on the key, so it does not change when partitions are recomputed after
an executor loss or when the input is split differently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagstar.functions.calendar import question_status

_MANTISSA = (1 << 53) - 1


def unit_hash(key: Column, seed: int) -> Column:
    """A uniform value in [0, 1) derived from ``key`` and ``seed``."""
    return (F.xxhash64(key, F.lit(seed)).bitwiseAND(F.lit(_MANTISSA))) / float(1 << 53)


def bernoulli(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Rows of ``df`` kept independently with probability ``fraction``."""
    return df.where(unit_hash(F.col(key), seed) < fraction)


def sample_by_status(questions: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """About ``fraction`` of the questions of every status, with the status attached.

    Independent draws keep each status in proportion; the per-status sample
    size is binomial around ``fraction * m``.
    """
    return bernoulli(questions, "id", fraction, seed).withColumn("status", question_status())
