"""Tokenizer alignment against plain loops over the tokens of whole texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest

from tagstar.llm.alignment import align_tokenizers

TEXTS = [None, "", " ", "a", " leading, trailing  ", "Two  spaces \n\n and\ttabs.", "naïve 日本語 𝔘nicode", "with ▁ mark",
         "<|endoftext|> </s> <0x41>", "The quick brown fox.", "The quick brown fox.", "The end", "a" * 700, "to be " * 900, "x y　z \x00"]


def expected(texts, a_file, b_file):
    """One tuple per text, token by token."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    a_model, b_model = Tokenizer.from_file(a_file), SentencePieceProcessor(model_file=b_file)
    a_model.encode_special_tokens = True
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in own)}
    assert decoders.ByteLevel().decode(["Ġ", "Ã©"]) == " é"
    found = []
    for text in texts:
        spaced = f" {text}"
        a = [(i, len(bytes(byte[c] for c in a_model.id_to_token(i)))) for i in a_model.encode(spaced, add_special_tokens=False).ids]
        pieces = [(i, b_model.id_to_piece(i)) for i in b_model.encode(text or "")]
        b = [(i, bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]
        if not text or b"".join(p for _, p in b) != spaced.encode():
            found.append(None)
            continue
        spans = []
        for tokens in (a, [(i, len(p)) for i, p in b]):
            at = 0
            spans.append([(i, at, at := at + n) for i, n in tokens])
        links = [(x, y) for x, s, e in spans[0] for y, t, f in spans[1] if max(s, t) < min(e, f)]
        cuts = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
        groups = ["|".join(",".join(str(i) for i, s, e in side if low <= s and e <= high) for side in spans)
                  for low, high in zip([0, *cuts], cuts)]
        found.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    docs = Counter(pair for f in found if f for pair in set(f[3]))
    most = {}
    for (a, _), n in docs.items():
        most[a] = max(n, most.get(a, 0))
    return [(*f[:3], len(f[3]), sum(docs[p] == most[p[0]] for p in f[3]), sum(docs[p] for p in f[3]), f[4]) if f else (*[0] * 6, "")
            for f in found]


@pytest.mark.parametrize("held_pairs", [1 << 19, 5, 0])
def test_equals_plain_loops(docs, held_pairs):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    files = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    rows = [(i % 13, t) for i, t in enumerate(TEXTS)]
    found = align_tokenizers(docs(rows).withColumnRenamed("lang", "n_a"), *files, held_pairs=held_pairs)
    assert found.columns[:3] == ["doc_id", "source", "n_chars"]
    got = sorted((r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in found.collect())
    assert got == sorted((i, *e) for (i, _), e in zip(rows, expected(TEXTS, *files)))
    if not held_pairs:
        assert align_tokenizers(docs([]), *files).count() == 0
