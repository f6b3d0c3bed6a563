"""Alignment of two tokenizers against a plain version, on texts made up for these tests."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np

from jobmart.llm import alignment

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
FILES = [f"{TOKENIZERS}/byte_bpe_50k.json", f"{TOKENIZERS}/piece_bpe_32k.model"]
TEXTS = ["The unbelievable cat sat.", "The cat's  hat <|endoftext|> 12345", None, "", " ", "▁ not a space", "\U0001f600\U0001f601 naïve café\n\n\tx",
         "the cat the cat the cat", "The cat", "The cat", "x" * 30_000, "�" * 50, "日本語のテキスト", "a\x00b", "<s> [INST] <0x41>", "word " * 3000]


def _plain(text: str | None) -> list[tuple[list[int], list[int]]]:
    """Groups of ids, found end by end."""
    import sentencepiece
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    if not text:
        return []
    whole = (" " + text).encode()
    # The byte-level alphabet: printable bytes stand for themselves, others follow from U+0100 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(x): x for x in shown} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in shown)}
    sides = []
    for ids, decode in ((a.encode(" " + text, add_special_tokens=False).ids, lambda i: bytes(letters[c] for c in a.id_to_token(i))),
                        (b.encode(text), lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())):
        parts = [decode(i) for i in ids]
        if b"".join(parts) != whole:
            return []
        sides.append(list(zip(ids, np.cumsum([len(p) for p in parts]).tolist())))
    groups, at = [], 0
    for end in sorted({e for _, e in sides[0]} & {e for _, e in sides[1]}):
        groups.append(tuple([i for i, e in side if at < e <= end] for side in sides))
        at = end
    return groups


def test_gallop_finds_every_place():
    rng = np.random.default_rng(0)
    for _ in range(200):
        a, b = (np.unique(rng.integers(0, 90, n)) for n in rng.integers(0, 50, 2))
        assert alignment.gallop(a, b).tolist() == np.searchsorted(b, a).tolist()
    assert alignment.gallop(np.array([5, 90_000]), np.arange(100_000)).tolist() == [5, 90_000]


def test_links_and_their_counts_match_a_plain_version(spark, monkeypatch):
    groups = [_plain(text) for text in TEXTS]
    held, best = Counter(), defaultdict(int)
    for found in groups:
        held.update({(a, b) for left, right in found for a in left for b in right})
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    want = {}
    for i, found in enumerate(groups):
        links = [(a, b) for left, right in found for a in left for b in right]
        written = ";".join(f"{','.join(map(str, left))}|{','.join(map(str, right))}" for left, right in found)
        want[i] = (sum(len(g[0]) for g in found), sum(len(g[1]) for g in found), len(found), len(links), sum(held[x] == best[x[0]] for x in links),
                   sum(held[x] for x in links), hashlib.sha256(written.encode()).hexdigest() if found else "")
    assert want[5][-1] == "" and want[6][2] > 5
    docs = spark.createDataFrame([(i, t, "kept", -1) for i, t in enumerate(TEXTS)], "doc_id long, text string, a string, docs int").repartition(3)
    for limit in (1_000_000, 3):  # with a low limit most pairs are shuffled
        monkeypatch.setattr(alignment, "BROADCAST_ROWS", limit)
        assert {r.doc_id: tuple(r)[1:] for r in alignment.link_counts(docs, *FILES).collect()} == want
    rows = alignment.token_groups(docs, *FILES).collect()
    for r in rows:
        cut = lambda ids, stops: [ids[i:j] for i, j in zip([0, *stops], stops)]
        assert list(zip(cut(r.a_ids, r.a_stops), cut(r.b_ids, r.b_stops))) == groups[r.doc_id]
    assert alignment.link_counts(docs.limit(0), *FILES).count() == 0
    repeated = spark.createDataFrame([(None, "The cat"), (None, "The cat"), (3, None)], "doc_id long, text string")
    assert sorted((r.n_links, r.count_sum) for r in alignment.link_counts(repeated, *FILES).collect()) == [(0, 0), (2, 4), (2, 4)]
