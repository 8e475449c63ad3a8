"""Exact, SimHash, vector and passage deduplication against brute-force versions on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tagstar.llm.components import component_names
from tagstar.llm.exact import exact_duplicates
from tagstar.llm.passages import remove_repeats, sentences
from tagstar.llm.simhash import segment_balls, simhash_duplicates


def reachable(nodes, linked):
    """The smallest node reachable from each node."""
    name = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(name[a], name[b])
            if name[a] != low or name[b] != low:
                name[a] = name[b] = low
                changed = True
    return name


@pytest.mark.parametrize("links", [
    [(i, i + 1) for i in range(60)],
    [(a, b) for a in range(12) for b in range(a)] + [(5, 40), (41, 40), (7, 7), (99, 98)],
    [tuple(random.Random(4).sample(range(80), 2)) for _ in range(3)]])
def test_components(spark, links):
    found = {r.node: r.component for r in component_names(spark.createDataFrame(links, "src long, dst long")).collect()}
    proper = [(a, b) for a, b in links if a != b]
    assert found == reachable({n for link in proper for n in link}, proper)


def test_components_of_nothing(spark):
    assert component_names(spark.createDataFrame([], "src long, dst long")).count() == 0


TEXTS = [(1, "one two"), (2, " one\ttwo\n"), (3, "onetwo"), (4, None), (5, ""), (6, "  "), (7, "One two"),
         (8, "x" * 200_000), (9, "x" * 200_000 + "\n"), (10, "é a"), (11, "éa"), (12, "one two"), (12, "one two")]


@pytest.mark.parametrize("bucket_bytes", [32 << 20, 8])
def test_exact_duplicates(docs, bucket_bytes):
    found = exact_duplicates(docs(TEXTS), bucket_bytes=bucket_bytes).collect()
    plain = {i: re.sub(r"[\x20\x09-\x0D]", "", t or "") for i, t in TEXTS}
    size = {i: len(t or "") for i, t in TEXTS}
    assert len(found) == len(TEXTS)
    for r in found:
        group = [i for i, _ in TEXTS if plain[i] == plain[r.doc_id]]
        assert r.keep_id == min(group, key=lambda i: (-size[i], i))
        assert r.group_size == len(group)
        assert r.text_sha256 == hashlib.sha256(plain[r.doc_id].encode()).hexdigest()
    assert sum(r.kept for r in found) == len(set(plain.values()))


def simple_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    runs = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_duplicates(docs):
    rng = random.Random(1)
    rows = [(0, None), (1, ""), (2, "É a B"), (3, "É a b"), (4, " ")]
    for base in range(12):
        words = [rng.choice(["red", "Green", "blü", "x", "of"]) + str(rng.randrange(40)) for _ in range(150)]
        for copy in range(5):
            changed = list(words)
            for _ in range(copy):
                changed[rng.randrange(150)] = "new"
            rows.append((10 + base * 5 + copy, " ".join(changed)))
    prints = {i: simple_fingerprint(t) for i, t in rows}
    near = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    names = reachable(prints, near)
    for r in simhash_duplicates(docs(rows)).collect():
        assert r.fingerprint == f"{prints[r.doc_id]:016x}"
        assert r.component_id == names[r.doc_id]


@pytest.mark.parametrize("segments,distance", [(3, 4), (2, 4), (4, 3), (5, 4)])
def test_segment_balls_miss_no_pair(segments, distance):
    rng = random.Random(2)
    balls = segment_balls(segments, distance)
    for _ in range(2000):
        flips = sum(1 << b for b in rng.sample(range(64), rng.randint(0, distance)))
        assert any((flips >> low) & ((1 << width) - 1) in masks for low, width, masks in balls)


def test_remove_repeats(docs):
    passage = "The quick fox runs over the hill. It never looks back at all. Then the long night begins again. "
    rows = [(1, "A first start here. " + passage + "Own end."), (2, "Something else comes before. " + passage + "Other end."),
            (3, "Nothing to see. Here or there. Or anywhere."), (4, None), (5, ""), (6, "Yes. No. Ok."), (7, "Yes. No. Ok.")]
    found = {r.doc_id: r for r in remove_repeats(docs(rows)).collect()}
    assert found[1].text == rows[0][1] and found[1].removed_sentences == 0
    assert found[2].text == "Something else comes before. Other end."
    assert (found[2].removed_sentences, found[2].first_ids) == (3, [1])
    assert all(found[i].text == (t or "") for i, t in rows[2:])


def test_passages_of_short_lines_are_cut_whole(docs):
    lines = "".join(f"Item {i}.\n" for i in range(12))
    signs = "".join(f"{c}{c}。\n" for c in "春夏秋冬山川")
    rows = [(1, f"One start.\n{lines}One end."), (2, f"Two starts.\n{lines}Two ends."), (3, f"Yes.\n{signs}"),
            (4, f"No.\n{signs}Item 3.\nItem 4.\nIndeed.\nItem 6.\nItem 7.\nItem 8.\n")]
    found = {r.doc_id: r for r in remove_repeats(docs(rows)).collect()}
    assert (found[2].text, found[2].removed_sentences, found[2].first_ids) == ("Two starts.\nTwo ends.", 12, [1])
    assert found[4].text == "No.\nItem 3.\nItem 4.\nIndeed.\nItem 6.\nItem 7.\nItem 8.\n"
    assert (found[4].removed_sentences, found[4].first_ids) == (6, [3])
    assert [found[i].text for i in (1, 3)] == [rows[0][1], rows[2][1]]


def test_single_sentences_are_no_passage(docs):
    line = "This one line of many words stands in both of the texts between blank lines, and it may stay there."
    rows = [(1, f"One start.\n\n{line}\n\nOne end."), (2, f"Two starts.\n\n{line}\n\nTwo ends.")]
    assert {r.doc_id: r.text for r in remove_repeats(docs(rows)).collect()} == dict(rows)


def test_sentences_join_to_the_text(docs):
    texts = [(1, "\n\n A b.  C 3.5 d!\n\n\te?f\n"), (2, "no end"), (3, " "), (4, "..."), (5, "x" * 100_000 + ". y")]
    found = {r.doc_id: r.s for r in docs(texts).select("doc_id", sentences(F.col("text")).alias("s")).collect()}
    assert {i: "".join(s) for i, s in found.items()} == dict(texts)
    assert found[1][-3:] == ["C 3.5 d!\n\n\t", "e?f\n"][-3:] or len(found[1]) == 4
