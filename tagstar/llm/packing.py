"""Sum-of-squares packing of token sequences.

Documents go into sequences of fixed capacity.  Longer ones are cut into full
pieces, which need no packing, and a tail.  Each tail is placed where the sum
of the squared counts of open sequences per residual gap becomes smallest,
which keeps a varied stock of gaps.  Tails are packed in groups of bounded
size, longest first; a group leaves at most a few sequences part-filled.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCS_PER_GROUP = 32_768


def sum_of_squares(lengths: Sequence[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """``(bin, offset)`` of each item, placed in the given order; lengths are 1 to ``capacity``."""
    count = np.zeros(capacity + 1, np.int64)  # open bins per gap; full bins are not counted
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, offsets, used = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for i, length in enumerate(lengths):
        # half the change of the sum, for each gap from ``length`` up to a new bin
        change = count[:capacity - length + 1] - count[length:] + 1.0
        change[1:][count[length + 1:] == 0] = np.inf
        change[0] = -count[length] + 0.5 if count[length] else np.inf
        change[-1] = count[capacity - length] + 0.5 if length < capacity else 0
        gap = int(change.argmin()) + length
        if gap == capacity:
            place, used = used, used + 1
        else:
            place = open_bins[gap].pop()
            count[gap] -= 1
        bins[i], offsets[i] = place, capacity - gap
        if gap > length:
            open_bins[gap - length].append(place)
            count[gap - length] += 1
    return bins, offsets


def pack_sequences(docs: DataFrame, length_col: str, capacity: int, docs_per_group: int = DOCS_PER_GROUP) -> DataFrame:
    """Place every document of ``length_col`` tokens into sequences of at most ``capacity``.

    Returns the rows of ``docs`` once per piece, with ``piece`` (from 0),
    ``start`` (tokens of the document before it), ``length``, ``sequence_id``
    and ``offset``; input columns of these names give way.  A document of null
    or zero length has no piece.  Rows are placed one by one, repeated rows
    included.  ``docs`` is read twice, so it should be cheap or already written.
    """
    made = ["piece", "start", "length", "sequence_id", "offset"]
    docs = docs.withColumn("_tokens", F.coalesce(F.col(length_col).cast("long"), F.lit(0))).drop(*made)
    groups = max(1, round(docs.count() / docs_per_group))
    dealt = docs.withColumn("_group", F.pmod(F.xxhash64(*docs.columns), F.lit(groups)).cast("int"))

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("_tokens", ascending=False, kind="stable").reset_index(drop=True)
        tails = rows["_tokens"] % capacity
        packed = np.flatnonzero(tails)
        packed = packed[np.argsort(-tails.to_numpy()[packed], kind="stable")]
        own, offset = np.full(len(rows), -1), np.zeros(len(rows), np.int64)
        own[packed], offset[packed] = sum_of_squares(tails.to_numpy()[packed].tolist(), capacity)
        full = rows["_tokens"].to_numpy() // capacity
        base = int(rows["_group"].iloc[0]) << 40 if len(rows) else 0
        first_full = base + (own.max(initial=-1) + 1) + np.cumsum(full) - full
        return rows.assign(_tail=base + own, _at=offset, _full=first_full)

    schema = dealt.select("*", *(F.lit(0).cast("long").alias(c) for c in ("_tail", "_at", "_full"))).schema
    placed = dealt.groupBy("_group").applyInPandas(place, schema)
    pieces = F.when(F.col("_tokens") > 0, F.sequence(F.lit(0), F.ceil(F.col("_tokens") / capacity).cast("int") - 1))
    is_full = F.col("start") + capacity <= F.col("_tokens")
    return (placed.withColumn("piece", F.explode(pieces))
            .withColumn("start", F.col("piece").cast("long") * capacity)
            .withColumn("length", F.least(F.lit(capacity).cast("long"), F.col("_tokens") - F.col("start")))
            .withColumn("sequence_id", F.when(is_full, F.col("_full") + F.col("piece")).otherwise(F.col("_tail")))
            .withColumn("offset", F.when(is_full, F.lit(0).cast("long")).otherwise(F.col("_at")))
            .drop("_tokens", "_group", "_tail", "_at", "_full"))
