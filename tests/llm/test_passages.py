"""Repeated passages against a plain search over small made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tagstar.llm import passages

# made-up sentences; the short ones are too common to cut alone
SENTENCES = [f"{w} wrote down what the {w} had seen near river {n}." for n, w in enumerate(["Fox", "Owl", "Elk", "Bee"])]
SENTENCES += ["Yes.", "No.", "Well then."]


def plain_removal(rows, span=2, min_words=10):
    """``rows`` are ``(id, order, sentences)``, ``order`` standing for the place among texts of one id."""
    places = {}
    for doc, order, sentences in rows:
        for at in range(len(sentences) - span + 1):
            places.setdefault(tuple(sentences[at:at + span]), set()).add((doc, order, at))
    found = []
    for doc, order, sentences in rows:
        later = [at for at in range(len(sentences) - span + 1)
                 if min(places[tuple(sentences[at:at + span])]) != (doc, order, at)]
        cut, passage = set(), []
        for at in [*later, None]:
            if passage and (at is None or at - passage[-1] > 1):
                covered = range(passage[0], passage[-1] + span)
                if sum(len(sentences[i].split()) for i in covered) >= min_words:
                    cut |= set(covered)
                passage = []
            passage.append(at)
        found.append((doc, " ".join(s for i, s in enumerate(sentences) if i not in cut), len(cut)))
    return Counter(found)


@pytest.mark.parametrize("frequent", [2000, 20])
def test_repeats_like_a_plain_search(spark, monkeypatch, frequent):
    monkeypatch.setattr(passages, "FREQUENT", frequent)
    draw = random.Random(3)
    rows = [(i, 0, draw.choices(SENTENCES, k=draw.randint(1, 6))) for i in range(40)]
    docs = spark.createDataFrame([(i, " ".join(s)) for i, _, s in rows], "doc_id long, text string")
    got = Counter((r.doc_id, r.text.strip(), r.removed_sentences) for r in passages.remove_repeats(docs).collect())
    assert got == plain_removal(rows)
    assert sum(n for _, _, n in got) > 20


def test_texts_that_share_an_id(spark):
    fox, owl, elk, bee = SENTENCES[:4]
    texts = [(1, f"{fox} {owl}"), (1, f"{fox} {owl}"), (2, f"{elk} {bee} {fox}"), (2, f"{fox} {owl} {elk}"),
             (None, f"{fox} {owl}"), (3, None), (4, "")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = Counter((r.doc_id, r.text.strip()) for r in passages.remove_repeats(docs).collect())
    # only what stands first elsewhere is cut, and only from the text that repeats it
    assert found == Counter([(1, texts[0][1]), (1, texts[0][1]), (2, texts[2][1]), (2, elk), (None, texts[0][1]), (3, ""), (4, "")])
