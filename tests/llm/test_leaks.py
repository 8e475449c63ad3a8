"""Benchmark passages in texts, against a plain search of every window at every place."""

from __future__ import annotations

import random
import re

import pytest

from tagstar.llm.leaks import find_leaks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain_search(text, items, window):
    """``(words, hit word numbers, item ids)`` found word by word."""
    words, hit, named = WORD.findall((text or "").translate(LOWER)), set(), set()
    for item, item_text in items:
        own = WORD.findall((item_text or "").translate(LOWER))
        size = min(window, len(own))
        for start in range(len(own) - size + 1) if own else ():
            for at in range(len(words) - size + 1):
                if words[at:at + size] == own[start:start + size]:
                    hit |= set(range(at, at + size))
                    named.add(item)
    return words, hit, sorted(str(i) for i in named if i is not None)


@pytest.mark.parametrize("at_once", [250_000, 7])
def test_equals_plain_search(spark, docs, at_once):
    draw = random.Random(3)
    word = lambda: draw.choice(["Ab", "b", "é1", "İx", "日本", "zz"])
    text = lambda n: "".join(word() + draw.choice([" ", ", ", "\n\n", "\x00", "_"]) for _ in range(n))
    items = [(i, text(draw.randint(0, 7))) for i in range(25)] + [(7, "b ab b b"), (None, "zz zz"), (30, None), (31, " ?! "), (10, "zz")]
    rows = [(i, text(draw.randint(0, 60))) for i in range(40)]
    rows += [(40, None), (41, ""), (42, "..."), (43, "𝔘 b" * 900), (3, rows[3][1]), (None, "AB, b. zz")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_leaks(docs(rows).withColumnRenamed("lang", "items"), benchmark, window=4, windows_at_once=at_once).collect()
    assert sorted((str(r.doc_id), r.text or "") for r in found) == sorted((str(i), t or "") for i, t in rows)
    for r in found:
        words, hit, named = plain_search(r.text, items, 4)
        assert (r.n_words, r["items"]) == (len(words), named)
        assert {w for k in r.leaks for w in range(k.first_word, k.end_word)} == hit
        for k in r.leaks:
            assert WORD.findall(r.text[k.start:k.end].translate(LOWER)) == words[k.first_word:k.end_word]


def test_empty_tables(spark, docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_leaks(docs([]), none).count() == 0
    row = find_leaks(docs([(1, "some text")]), none).first()
    assert (row.n_words, row.leaks, row["items"]) == (2, [], [])
