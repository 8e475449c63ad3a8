"""The ready-made corpus jobs and the pipeline on a small source folder; all texts are made up for the test."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tagstar.llm import jobs

WORDS = "river stone lamp quiet amber field north paper glass harbor seven morning cloud table green walk".split()
INSULTS = "zorkface grubnit blathead snotwig".split()


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    """Texts with copies, near copies, insults, nulls and a very long one, with their labels."""
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    draw, rows, labels = random.Random(2), [], []
    for i in range(400):
        words = [draw.choice(WORDS) + str(draw.randint(0, 50)) for _ in range(draw.randint(20, 60))]
        toxic = i % 5 == 0
        if toxic:
            words[::4] = [draw.choice(INSULTS) for _ in words[::4]]
        rows.append((i, " ".join(words) + ".", f"s{i % 3}"))
        labels.append((i, 1, int(toxic)))
    long = " ".join(draw.choice(WORDS) + str(draw.randint(0, 50)) for _ in range(3000)) + "."
    rows += [(400, None, None), (401, "", "s0"), (402, "word " * 9000, "s1"), (403, " ".join(rows[1][1].split()) + "\n", "s2"),
             (404, long, "s0"), (405, None, "s1"), (406, long.replace(".", "!"), "s0")]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in rows],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, {i: (t, s) for i, t, s in rows}


def test_shard_job(spark, source):
    folder, texts = source
    found = {r.doc_id: r for r in jobs.shard_documents(spark, folder).collect()}
    assert found.keys() == texts.keys()
    for i, (text, _) in texts.items():
        raw = (text or "").encode()
        assert (found[i].size, found[i].text_crc32) == (len(raw) + 1, zlib.crc32(raw))
        assert found[i].grown_shard in (found[i].shard, 8)
    for shard in range(8):
        own = sorted(r.slot for r in found.values() if r.shard == shard)
        assert own == list(range(len(own)))


def test_mix_job(spark, source):
    folder, texts = source
    found = {r.doc_id: r for r in jobs.mix_plan(spark, folder).collect()}
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, (t, _) in texts.items()}
    assert {i: r.size for i, r in found.items()} == sizes
    for source_name in {s for _, s in texts.values()}:
        own = [r for i, r in found.items() if texts[i][1] == source_name]
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r.size for r in own)
        assert all(r.taken <= 2 * r.size and r.source_size == sum(x.size for x in own) for r in own)


def test_packing_job(spark, source):
    from tokenizers import Tokenizer

    folder, texts = source
    tokenizer = Tokenizer.from_file(jobs.tokenizer_file("word_bpe_49k.json"))
    pieces = jobs.pack_documents(spark, folder).collect()
    found = {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in pieces}
    expected = {}
    for i, (text, _) in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for piece, start in enumerate(range(0, len(ids), 4096)):
            part = ids[start:start + 4096]
            expected[i, piece] = (start, len(part), zlib.crc32(part.tobytes()))
    assert found == expected
    filled = Counter()
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 4096


def test_toxicity_job(spark, source):
    folder, texts = source
    for r in jobs.toxicity(spark, folder).collect():
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7)
        assert r.predicted == any(w in (texts[r.doc_id][0] or "") for w in INSULTS)


def test_pipeline_keeps_clean_texts_once(spark, source):
    folder, texts = source
    packed = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    clean = {i for i, (t, _) in texts.items() if not any(w in (t or "") for w in INSULTS)}
    assert packed <= clean
    assert not packed >= {1, 403} and not packed >= {404, 406}  # copies that differ in white space or one mark
    assert len(clean - packed) <= 5
