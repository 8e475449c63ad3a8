"""Conversation repair against a search over all edits; all turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from itertools import product

import pytest

from tagstar.llm import conversations
from tagstar.llm.conversations import CLOSING, END, START, conversation_digests, lightest, repair_conversations, row_edits


def all_repairs(rows):
    """Counts, cost, audit and lines of the cheapest repair: every state and edit, row by row, in plain steps."""
    seen, faults = set(), []
    for turn, role, text in rows:
        shown = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)
        faults.append("b" if not re.search(r"[^\x20\x09-\x0D]", text) else "d" if (role, text) in seen
                      else "t" if shown[-1] not in ".!?" else "-")
        seen.add((role, text))
    follows = lambda last: {"": "user", "s": "user", "u": "assistant", "a": "user"}[last]
    ways = {"": (0, "", ())}

    def insert(ways):
        for _ in range(3):
            for last, (cost, audit, lines) in list(ways.items()):
                role = follows(last)
                new = (cost + 3, audit + "I", (*lines, f"{role}:"))
                ways[role[0]] = min(new, ways.get(role[0], new))
        return ways

    # inserting before or after a row are both tried, so keep all ways of equal cost until the end
    for (turn, role, text), fault in zip(rows, faults):
        new = {}
        for last, (cost, audit, lines) in insert(dict(ways)).items():
            options = [(last, (cost + 4, audit + "D", lines))]
            if fault not in "bd":
                cost += 3 * (fault == "t")
                if role[:1] == follows(last)[0] or (last == "" and role[:1] == "s"):
                    options.append((role[0], (cost, audit + "K", (*lines, f"{role}:{text}"))))
                options.append((follows(last)[0], (cost + 3, audit + "R", (*lines, f"{follows(last)}:{text}"))))
            for state, way in options:
                new[state] = min(way, new.get(state, way))
        ways = new
    cost, audit, lines = min(way for state, way in insert(ways).items() if state in ("", "a"))
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (gaps, *(faults.count(f) for f in "bdt"), illegal, cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_lightest_of_every_edit_of_two_rows():
    inserts = [x for n in range(3) for x in product("ua", repeat=n)]
    legal = re.compile("(s?(ua)+)?")
    for (one, first), (two, second) in product(product("suax", "b-t"), repeat=2):
        found = []
        for before, between, after in product(inserts, repeat=3):
            for a, b in product(("D", "K", "Ru", "Ra"), repeat=2):
                if (first == "b" and a != "D") or (second == "b" and b != "D"):
                    continue
                role = lambda edit, own: {"D": "", "K": own}.get(edit, edit[-1])
                if legal.fullmatch("".join([*before, role(a, one), *between, role(b, two), *after])):
                    cost = sum({"D": 4, "K": 0}.get(e, 3) + 3 * (f == "t" and e != "D") for e, f in ((a, first), (b, second)))
                    audit = "I" * len(before) + a[0] + "I" * len(between) + b[0] + "I" * len(after)
                    found.append((cost + 3 * audit.count("I"), audit))
        rules = [row_edits(one, first), row_edits(two, second), CLOSING]
        assert lightest(rules, START, {END}) == {END: min(found)}


@pytest.mark.parametrize("segment_rows", [1000, 3])
def test_equals_search_over_all_edits(spark, monkeypatch, segment_rows):
    monkeypatch.setattr(conversations, "SEGMENT_ROWS", segment_rows)
    draw = random.Random(segment_rows)
    rows = [(c, draw.choice([None, *range(9)]), draw.choice(["user", "assistant", "system", "user", "assistant", "tool", None, ""]),
             draw.choice(["Yes.", "No! \n", "and", "é?", " \t", "", None, "a.b"]))
            for c in [*range(150), None] for _ in range(draw.randint(1, 12))]
    given = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumnRenamed("turn", "at")
    repair = repair_conversations(given.coalesce(1), turn_col="at")
    digests = {r.conv_id: r.sha256 for r in conversation_digests(repair.turns).collect()}
    found = {r.conv_id: (*r[1:], digests.get(r.conv_id, hashlib.sha256(b"").hexdigest())) for r in repair.summary.collect()}
    by_id = defaultdict(list)
    for c, turn, role, text in rows:
        by_id[c].append((turn, role or "", text or ""))
    assert found == {c: all_repairs(sorted(r, key=lambda x: (x[0] is not None, x[0] or 0))) for c, r in by_id.items()}


def test_long_conversation_and_empty_table(spark):
    turns = spark.range(5000).selectExpr("7L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role",
                                         "concat('Line ', id, '.') AS text").where("turn != 2500")
    row = repair_conversations(turns).summary.first()
    assert (row.gaps, row.illegal, row.cost, len(row.audit)) == (1, 1, 3, 5000)
    assert repair_conversations(turns.limit(0)).summary.count() == 0
