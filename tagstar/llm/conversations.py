"""Repair of conversation structure by Knuth's lightest derivation.

A repaired conversation is an optional system turn, then user and assistant
in turn.  The items of the deduction are "the first ``i`` rows are repaired
and end in this role"; a rule joins such an item with one edit of the next row,
inserted turns included.  Its weight is ``(cost, audit)``, the summed cost and
the joined initials of the edits, which only ever grows along a rule.  An
agenda pops the lightest item first, so an item is final when popped and the
search ends with the goal.

Conversations may be of any length: sorted rows are cut into segments, each
derives the lightest repair between every pair of end states, and only these
few weights per segment meet again to choose the way through a conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from heapq import heappop, heappush
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstar.session import new_run_dir

SEGMENT_ROWS = 1000
NOT_BLANK = r"[^\x20\x09-\x0D]"
ROLES = {"u": "user", "a": "assistant"}

#: States: nothing yet, or the initial of the last role.  ``END`` is the finished conversation.
START, END = "-", "."
NEXT = {START: "u", "s": "u", "u": "a", "a": "u"}
CLOSING = {START: {END: (0, "")}, "a": {END: (0, "")}, "u": {END: (3, "I")}, "s": {END: (6, "II")}}


@cache
def row_edits(initial: str, fault: str) -> dict[str, dict[str, tuple[int, str]]]:
    """``state: {next state: (cost, audit)}`` for one row, with turns inserted before it.

    ``fault`` is ``b`` (blank) or ``d`` (duplicate), which must go, ``t``
    (truncated), which costs extra unless deleted, or ``-``.
    """
    found = {}
    for state in NEXT:
        ways, here = [], state
        for inserted in range(3):
            cost, audit = 3 * inserted, "I" * inserted
            ways.append((cost + 4, audit + "D", here))
            if fault not in "bd":
                cost += 3 * (fault == "t")
                if initial == NEXT[here] or (here, initial) == (START, "s"):
                    ways.append((cost, audit + "K", initial))
                ways.append((cost + 3, audit + "R", NEXT[here]))
            here = NEXT[here]
        found[state] = {after: (cost, audit) for cost, audit, after in sorted(ways, reverse=True)}
    return found


def lightest(rules: list[dict[str, dict[str, tuple[int, str]]]], start: str, goals: set[str]) -> dict[str, tuple[int, str]]:
    """The least ``(cost, audit)`` from ``start`` through all ``rules`` to each of ``goals`` that can be reached."""
    agenda, final, reached = [(0, "", 0, start)], set(), {}
    while agenda and len(reached) < len(goals):
        cost, audit, done, state = heappop(agenda)
        if (done, state) in final:
            continue
        final.add((done, state))
        if done == len(rules):
            reached[state] = (cost, audit)
            continue
        for after, (more, edits) in rules[done].get(state, {}).items():
            if (done + 1, after) not in final:
                heappush(agenda, (cost + more, audit + edits, done + 1, after))
    return reached


def _illegal(initials: str) -> int:
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


PATHS = pa.list_(pa.struct([("first", pa.string()), ("last", pa.string()), ("cost", pa.int64()), ("audit", pa.string()),
                            ("rank", pa.int64())]))
SEGMENT = ("at long, rows array<long>, initials string, turns long, low long, high long, blank long, duplicate long, "
           "truncated long, paths array<struct<first: string, last: string, cost: long, audit: string, rank: long>>")


def _segment(rows: list[tuple], starts: str, closed: bool) -> tuple:
    """One record of ``SEGMENT`` without ``at``; ``rows`` are ``(turn, row, initial, fault)``."""
    rules = [row_edits(r[2], r[3]) for r in rows] + [CLOSING] * closed
    found = [(s, t, *value) for s in starts for t, value in lightest(rules, s, {END} if closed else set(NEXT)).items()]
    ranks = {a: i for i, a in enumerate(sorted({f[3] for f in found}))}
    turns, faults = [r[0] for r in rows if r[0] is not None], [r[3] for r in rows]
    return ([r[1] for r in rows], "".join(r[2] for r in rows), len(set(turns)), min(turns, default=None),
            max(turns, default=None), *(faults.count(f) for f in "bdt"),
            [dict(zip(("first", "last", "cost", "audit", "rank"), (*f, ranks[f[3]]))) for f in found])


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments of sorted rows.  The first and the last conversation of a task may go on in another."""
    at, held, conv, starts, id_type = TaskContext.get().partitionId() << 33, [], None, "-sua", None
    out = []

    def record():
        types = [id_type, pa.int64(), pa.list_(pa.int64()), pa.string(), *[pa.int64()] * 6, PATHS]
        names = ["conv", *(f.split()[0] for f in SEGMENT.split(", ") if ":" not in f), "paths"]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)

    for batch in batches:
        id_type = batch.schema.field("conv").type
        for now, *row in zip(*(batch.column(c).to_pylist() for c in ("conv", "turn", "row", "initial", "fault"))):
            if held and (now != conv or len(held) == SEGMENT_ROWS):
                out.append((conv, at, *_segment(held, starts, now != conv)))
                at, starts, held = at + 1, START if now != conv else "-sua", []
            conv = now
            held.append(row)
        if len(out) > 1000:
            yield record()
            out = []
    if held:
        out.append((conv, at, *_segment(held, starts, False)))
        yield record()


CHOSEN = ("at long, first string, last string, tail string, gaps long, blank long, duplicate long, truncated long, illegal long, "
          "cost long")


def _choose(segments: list[dict]) -> list[tuple]:
    """``CHOSEN`` of one conversation: the way through its segments, and its totals in the first record.

    Audits of equal cost are compared by order: that of the way so far, then that of the segment's own.
    """
    best, back = {START: (0, 0)}, []
    closing = {"paths": [{"first": s, "last": t, "cost": c, "rank": len(a)} for s, way in CLOSING.items() for t, (c, a) in way.items()]}
    closed = any(p["last"] == END for p in segments[-1]["paths"])
    for segment in segments if closed else [*segments, closing]:
        ways: dict[str, tuple] = {}
        for p in segment["paths"]:
            if p["first"] in best:
                cost, order = best[p["first"]]
                way = (cost + p["cost"], (order, p["rank"]), p["first"])
                ways[p["last"]] = min(way, ways.get(p["last"], way))
        orders = {o: i for i, o in enumerate(sorted({w[1] for w in ways.values()}))}
        best = {state: (cost, orders[order]) for state, (cost, order, _) in ways.items()}
        back.append({state: way[2] for state, way in ways.items()})
    state, states = END, [END]
    for step in reversed(back):
        state = step[state]
        states.append(state)
    states.reverse()
    turned = [s for s in segments if s["turns"]]
    shared = sum(a["high"] == b["low"] for a, b in zip(turned, turned[1:]))
    gaps = turned[-1]["high"] - turned[0]["low"] + 1 - sum(s["turns"] for s in turned) + shared if turned else 0
    sums = [sum(s[c] for s in segments) for c in ("blank", "duplicate", "truncated")]
    illegal = sum(s["illegal"] for s in segments) + _illegal_joins(segments)
    totals = (gaps, *sums, illegal, best[END][0])
    tail = "" if closed else CLOSING[states[-2]][END][1]  # turns inserted after the last row
    return [(s["at"], a, b, tail if i == len(segments) - 1 else "", *(totals if i == 0 else [None] * 6))
            for i, (s, a, b) in enumerate(zip(segments, states, states[1:]))]


def _illegal_joins(segments: list[dict]) -> int:
    return sum(_illegal(a["ends"][-1] + b["ends"][0]) for a, b in zip(segments, segments[1:]))


def _choices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The chosen ways of all conversations; segments arrive sorted."""
    id_type = None

    def records():
        nonlocal id_type
        for batch in batches:
            id_type = batch.schema.field("conv").type
            yield from batch.to_pylist()

    types = lambda: [id_type, pa.int64(), *[pa.string()] * 3, *[pa.int64()] * 6]
    names, out = ["conv", *(f.split()[0] for f in CHOSEN.split(", "))], []
    for conv, segments in groupby(records(), key=lambda s: s["conv"]):
        out += [(conv, *c) for c in _choose(list(segments))]
        if len(out) > 5000:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types())], names=names)
            out = []
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types())], names=names)


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of the repaired segments: ``row`` is null for inserted turns, ``new_role`` for kept ones."""
    for batch in batches:
        out = []
        for s in batch.to_pylist():
            state, left, place = s["first"], iter(zip(s["rows"], s["initials"])), 0
            for edit in s["edits"]:
                row, initial = (None, None) if edit == "I" else next(left)
                if edit != "D":
                    state = initial if edit == "K" else NEXT[state]
                    out.append((s["conv"], s["at"], place, edit, row, None if edit == "K" else ROLES[state]))
                    place += 1
        types = [batch.schema.field("conv").type, pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array([o[i] for o in out], t) for i, t in enumerate(types)],
                                         names=["conv", "at", "place", "edit", "row", "new_role"])


class Repair(NamedTuple):
    """``turns``: the repaired rows; ``summary``: faults, cost and audit of each conversation."""

    turns: DataFrame
    summary: DataFrame


def repair_conversations(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> Repair:
    """Give every conversation a legal order of roles with the cheapest edits.

    Rows are taken by turn, null first, those of one turn in their given
    order.  A row is blank (no visible character), a duplicate (role and text
    stand earlier in the conversation) or truncated (no closing mark), whichever
    is first.  Edits: keep 0, give a new role 3, delete 4, which blank and
    duplicate rows need, insert an empty turn 3; a truncated row that stays
    adds 3.  Of equally cheap repairs the one with the least audit is taken.

    ``turns`` has ``conv_id``, ``at, place`` (their order gives that of the
    turns), ``edit``, ``turn`` (null where inserted), ``role`` and ``text``.
    ``summary`` has ``conv_id``, ``gaps`` in the turn numbers, ``blank``, ``duplicate``,
    ``truncated``, ``illegal`` (neighbouring roles out of order), ``cost`` and
    ``audit``, the initials of all edits.  Null role and text count as empty,
    a null id is a conversation of its own, and other columns are ignored.
    """
    spark, folder = rows.sparkSession, new_run_dir(rows.sparkSession, "conversations")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    given = saved(rows.select(
        F.col(id_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
        F.coalesce(text_col, F.lit("")).alias("text")).withColumn("row", F.monotonically_increasing_id()), "given")
    marked = given.select(
        "conv", "turn", "row", "role", F.md5("text").alias("digest"),
        F.when(~F.rlike("text", F.lit(NOT_BLANK)), "b").when(~F.rlike("text", F.lit(r"[.!?][\x20\x09-\x0D]*\z")), "t")
        .otherwise("-").alias("fault"))
    repeated = (marked.groupBy(F.col("conv").alias("_conv"), F.col("role").alias("_role"), F.col("digest").alias("_digest"))
                .agg(F.min(F.struct("turn", "row")).alias("earliest"), F.count("*").alias("n")).where("n > 1").drop("n"))
    same = F.col("conv").eqNullSafe(F.col("_conv")) & (F.col("role") == F.col("_role")) & (F.col("digest") == F.col("_digest"))
    initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("x")
    later = (F.col("fault") != "b") & (F.struct("turn", "row") > F.col("earliest"))
    narrow = marked.join(repeated, same, "left").select(
        "conv", "turn", "row", initial.alias("initial"), F.when(later, "d").otherwise(F.col("fault")).alias("fault"))
    order = ["conv", "turn", "row"]
    id_type = given.schema["conv"].dataType.simpleString()
    segments = saved(narrow.repartitionByRange(*order).sortWithinPartitions(*order)
                     .mapInArrow(_segments, f"conv {id_type}, {SEGMENT}"), "segments")

    pairs = F.transform(F.sequence(F.lit(1), F.length("initials") - 1), lambda i: F.substring("initials", i, F.lit(2)))
    illegal = F.when(F.length("initials") > 1, F.size(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au")))).otherwise(0)
    weights = F.transform("paths", lambda p: F.struct(p["first"].alias("first"), p["last"].alias("last"),
                                                      p["cost"].alias("cost"), p["rank"].alias("rank")))
    chosen = saved(
        segments.select("conv", "at", "turns", "low", "high", "blank", "duplicate", "truncated", illegal.alias("illegal"),
                        F.concat(F.substring("initials", 1, 1), F.substring("initials", -1, 1)).alias("ends"),
                        weights.alias("paths"))
        .repartition("conv").sortWithinPartitions("conv", "at").mapInArrow(_choices, f"conv {id_type}, {CHOSEN}"), "chosen")

    way = F.filter("paths", lambda p: (p["first"] == F.col("first")) & (p["last"] == F.col("last")))[0]["audit"]
    edited = segments.select("at", "rows", "initials", "paths").join(chosen, "at").withColumn("edits", F.concat(way, "tail"))
    turns = (edited.mapInArrow(_turns, f"conv {id_type}, at long, place long, edit string, row long, new_role string")
             .join(given.drop("conv"), "row", "left")
             .select(F.col("conv").alias("conv_id"), "at", "place", "edit", "turn",
                     F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")))
    audits = edited.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct("at", "edits"))).alias("parts")).select(
        F.col("conv").alias("_conv"), F.array_join("parts.edits", "").alias("audit"))
    summary = (chosen.where("cost is not null").join(audits, F.col("conv").eqNullSafe(F.col("_conv")))
               .select(F.col("conv").alias("conv_id"), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"))
    return Repair(turns, summary)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id, sha256``: the digest of each conversation's ``role:text`` lines, joined by line breaks.

    ``turns`` comes from :func:`repair_conversations`.  The lines of a
    conversation pass one digest in order and are not held.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, running, done, id_type = None, None, [], None

        def record():
            return pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], id_type), pa.array([d[1] for d in done])],
                                              names=["conv_id", "sha256"])

        for batch in batches:
            id_type = batch.schema.field("conv_id").type
            for now, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if running is None or now != conv:
                    if running:
                        done.append((conv, running.hexdigest()))
                    conv, running = now, hashlib.sha256()
                else:
                    running.update(b"\n")
                running.update(f"{role}:{text}".encode())
            if done:
                yield record()
                done = []
        if running:
            done.append((conv, running.hexdigest()))
            yield record()

    return (turns.select("conv_id", "at", "place", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "at", "place").select("conv_id", "role", "text")
            .mapInArrow(digest, f"conv_id {id_type}, sha256 string"))
