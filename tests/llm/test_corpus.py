"""Sharding, mixing, packing, token files and learned filters on small made-up rows."""

from __future__ import annotations

import os
import zlib
from collections import Counter

import numpy as np
import pytest

from tagstar.llm.mixing import block_quotas, mix_sources, plan_mix, source_targets, split_quotas
from tagstar.llm.packing import pack_sequences, sum_of_squares
from tagstar.llm.quality import fit_grades, with_grades
from tagstar.llm.shards import number_slots, shard_records
from tagstar.llm.stages import mix
from tagstar.llm.token_files import read_tokens, token_index, write_token_files
from tagstar.llm.tokens import Encoder
from tagstar.llm.toxicity import fit_toxicity, with_toxicity

ODD_TEXTS = [None, "", " ", "  a  b ", "Ends here. Next!? \n\n 'tis  it's\t　x", "İ. ΑΣ é. é.", "a​. b",
             "<|endoftext|> text", "Anth.\nTiea? mail1@example.com&&& (a'b' ''", "a\x1cb\x1f c\x85d\u2028e",
             " ".join(f"a{chr(c)} {chr(c)}{chr(c)}" for c in range(0xC0, 0x250)), "a b <|endoftext|>. c<|startoftext|>d  <|endoftext|>", "word " * 5000, "日本語 テスト。"]


@pytest.fixture
def tokenizers_dir():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def test_shards_grow_only_into_the_new_one(docs):
    rows = docs([(i, "t") for i in range(3000)] + [(None, None), (7, "t")])
    grown = shard_records(shard_records(rows, "doc_id", dict.fromkeys(range(8), 1.0)), "doc_id",
                          dict.fromkeys(range(9), 1.0), "grown")
    found = number_slots(grown, "doc_id").collect()
    assert all(r.grown in (r.shard, 8) for r in found)
    assert 200 < sum(r.grown == 8 for r in found) < 480
    for shard, size in Counter(r.shard for r in found).items():
        assert 280 < size < 480
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(size))


def test_shards_follow_weights(docs):
    found = Counter(r.shard for r in shard_records(docs([(i, "t") for i in range(4000)]), "doc_id", {0: 3, 1: 1}).collect())
    assert 2800 < found[0] < 3200


def test_targets_and_quotas():
    assert source_targets([100, 100, 100], [3, 1, 2], 1.5, 2) == [200, pytest.approx(250 / 3), pytest.approx(500 / 3)]
    assert source_targets([0, 10], [3, 1], 1.5, 2) == [0, 15]
    quotas = split_quotas([50, 0, 7, 300], 8, 1)
    assert quotas.sum(0).tolist() == [50, 0, 7, 300]
    assert set(quotas.sum(1)) <= {44, 45}


def test_quotas_of_a_very_large_corpus():
    targets = [6e13, 1e13, 3e13]
    block_words, quotas = block_quotas(targets)
    shares = split_quotas(quotas, 8, 1)
    assert shares.sum(0).tolist() == quotas and np.ptp(shares.sum(1)) <= 1
    assert all(0 <= q * block_words - t < block_words for q, t in zip(quotas, targets))


def test_mix(docs):
    rows = [(i, "w " * (i % 9), f"s{i % 3}" if i % 4 else None) for i in range(600)] + [(600, None, None)]
    plan = plan_mix(docs(rows), block_words=20).collect()
    assert len(plan) == len(rows)
    for source in {r.source for r in plan}:
        own = [r for r in plan if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.size * len(r.places) for r in own) - own[0].target) <= 8
        assert max(len(r.places) for r in own) <= 2
    again = {(r.doc_id, tuple(r.places)) for r in plan_mix(docs(rows), block_words=20).collect()}
    assert again == {(r.doc_id, tuple(r.places)) for r in plan}
    mixed = mix_sources(docs(rows), block_words=20)
    assert mixed.count() == sum(len(r.places) for r in plan)
    assert plan_mix(docs([])).count() == 0


def test_mix_stage_keeps_the_shuffled_order(docs, spark):
    rows = docs([(i, "w " * (1 + i % 9), f"s{i % 3}") for i in range(600)])
    ordered = sorted((r.shard, r.shuffle_key, r.doc_id) for r in mix_sources(rows).collect())
    assert [r.doc_id for r in mix(spark, rows, "").collect()] == [i for *_, i in ordered]


def test_sum_of_squares_places_everything():
    lengths = np.sort(np.random.default_rng(5).integers(1, 101, 3000))[::-1]
    bins, offsets = sum_of_squares(lengths.tolist(), 100)
    assert np.bincount(bins, lengths).max() <= 100
    assert bins.max() + 1 <= 1.05 * lengths.sum() / 100
    order = np.lexsort((offsets, bins))
    starts = np.r_[0, np.cumsum(lengths[order])][:-1]
    first = np.r_[True, np.diff(bins[order]) > 0]
    assert (offsets[order] == starts - np.maximum.accumulate(np.where(first, starts, 0))).all()


def test_pack_sequences(spark):
    rows = [(1, 25), (2, 10), (3, 3), (4, 7), (5, 0), (6, None), (7, 10), (7, 10), (8, 31)]
    found = pack_sequences(spark.createDataFrame(rows, "doc_id long, n long"), "n", 10).collect()
    assert sum(r.length for r in found) == sum(n or 0 for _, n in rows)
    assert len({r.sequence_id for r in found}) == 10
    for sequence in {r.sequence_id for r in found}:
        at = 0
        for r in sorted((r for r in found if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 10
    assert pack_sequences(spark.createDataFrame([], "doc_id long, n long"), "n", 10).count() == 0


@pytest.mark.parametrize("plain", [False, True])
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunked_encoding_equals_whole_encoding(tokenizers_dir, name, plain):
    from tokenizers import Tokenizer

    encoder = Encoder(f"{tokenizers_dir}/{name}", plain)
    texts = [t or "" for t in ODD_TEXTS]
    tokenizer = Tokenizer.from_file(f"{tokenizers_dir}/{name}")
    tokenizer.encode_special_tokens = plain
    whole = tokenizer.encode_batch(texts, add_special_tokens=False)
    for _ in range(2):
        assert encoder.encode(texts) == [np.array(w.ids, "<u4").tobytes() for w in whole]


def test_token_files(docs, spark, tokenizers_dir, tmp_path):
    from tokenizers import Tokenizer

    rows = [(100 - i, t) for i, t in enumerate(ODD_TEXTS * 3)]
    file = f"{tokenizers_dir}/byte_bpe_50k.json"
    write_token_files(docs(rows), f"{tmp_path}/tokens", file, end_id=0)
    tokenizer = Tokenizer.from_file(file)
    found, start = {r.doc_id: r for r in token_index(spark, f"{tmp_path}/tokens").collect()}, 0
    for i, text in sorted(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert (found[i].start, found[i].n_tokens) == (start, len(ids))
        assert found[i].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert read_tokens(spark, f"{tmp_path}/tokens").where("doc_id = 100").first().ids == [0]


def test_toxicity_on_made_up_insults(docs, spark):
    rng = np.random.default_rng(6)
    plain = [f"{a}{b}" for a in ("lamp", "tree", "river", "stone") for b in ("ing", "ed", "er", "s", "")]
    rows = [(i, " ".join([*rng.choice(plain, 60), *(["Blargwit!", "snorfle"] if i % 4 == 0 else [])])) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(0, 400, 3)] + [(1, None)], "doc_id long, toxic int")
    table = docs([*rows, (1000, None), (1001, ""), (1002, "stone " * 50_000)])
    found = with_toxicity(table, fit_toxicity(table, labels), "lang").collect()
    assert all((r.lang >= 0.7) == (r.doc_id < 400 and r.doc_id % 4 == 0) for r in found)
    blank = fit_toxicity(table, labels.where("toxic = 0"))
    assert with_toxicity(table, blank).where("toxicity >= 0.7").count() == 0


def test_grades_are_ordered(docs, spark):
    rng = np.random.default_rng(7)
    good, noise = ["calm water", "green field", "old harbour", "warm bread"], ["###", "%%%", "!!!", "$$$"]
    text = lambda grade: " ".join([*rng.choice(good, 10 + 10 * grade), *rng.choice(noise, 20 - 10 * grade)])
    rows = [(i, text(i % 3)) for i in range(300)]
    ratings = spark.createDataFrame([(i, i % 3) for i in range(200)] + [(201, None), (202, 9)], "doc_id long, grade int")
    table = docs([*rows, (900, None), (901, "")])
    found = with_grades(table, fit_grades(table, ratings, grades=3)).where("doc_id between 200 and 300").collect()
    assert np.mean([round(r.expected_grade) == r.doc_id % 3 for r in found]) > 0.9
    assert np.mean([(r.tail_probability >= 0.5) == (r.doc_id % 3 >= 1) for r in found]) > 0.9
    unrated = with_grades(table, fit_grades(table, ratings.limit(0), grades=3)).first()
    assert unrated.expected_grade == pytest.approx(1)
