"""The similarity join against all pairs, on texts made up for these tests."""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np

from jobmart.llm import set_join

rng = np.random.default_rng(4)
WORDS = [f"w{i}" for i in range(900)]


def _changed(words: list[str], places: int) -> str:
    """The same words with some of them replaced."""
    out = list(words)
    for at in rng.choice(len(out), places, replace=False):
        out[at] = f"new{rng.integers(10**9)}"
    return " ".join(out)


NOTICE = list(rng.choice(WORDS, 120))
LETTER = list(rng.choice(WORDS, 200))
#: Near copies of a letter, many texts that share a notice and little else, short, empty, null and long ones, repeats.
TEXTS = ([_changed(LETTER, n % 9) for n in range(60)]
         + [" ".join(NOTICE + list(rng.choice(WORDS, n))) for n in rng.integers(8, 40, 60)]
         + ["a b c d e f", "a b c d e f g", "A b c d e f G", "a b c", "a  b c", "a b", "", " \n", None, "x" * 30_000,
            " ".join(rng.choice(WORDS, 20_000))]
         + [" ".join(rng.choice(WORDS, n)) for n in rng.integers(1, 60, 40)])


def _by_all_pairs(rows: list[tuple[int, str | None]], size: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + size]) for k in range(max(len(words) - size + 1, 1 if words else 0))}
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_groups_match_all_pairs(spark):
    rows = list(enumerate(TEXTS))
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, n int, key string").repartition(5)
    for size, percent in ((4, 85), (2, 60)):
        want = _by_all_pairs(rows, size, percent)
        assert len({g for _, g in want.values()}) < len(rows) - 20
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in set_join.similar_groups(docs, size, percent).collect()}
        assert got == want
    assert set_join.similar_groups(docs.limit(0)).count() == 0


def test_repeated_and_null_ids(spark):
    """A repeated id is one document, so it ties its texts' groups together."""
    one, other = " ".join(LETTER), " ".join(NOTICE)
    docs = spark.createDataFrame([(5, one), (5, other), (7, one), (9, other), (None, one), (None, None)], "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id) for r in set_join.similar_groups(docs).collect()), key=str)
    assert got == [(5, 5), (5, 5), (7, 5), (9, 5), (None, None), (None, None)]


def test_costly_prefixes_ask_for_more_matches():
    rare, common = np.zeros(100, int), np.full(100, 500)
    assert set_join.matches_to_ask(rare, 16) == 1
    assert set_join.matches_to_ask(common, 16) > 1
    assert set_join.matches_to_ask(np.array([9]), 1) == 1


def test_unlike_texts_are_told_apart_before_their_sets_are_made(spark, monkeypatch):
    """Texts that share a notice meet, but their sizes and maps already rule out a link."""
    proposed, made = [], []
    confirmed, full_sets = set_join.confirmed, set_join.full_sets
    monkeypatch.setattr(set_join, "confirmed", lambda pairs, *a, **kw: proposed.append(pairs.count()) or confirmed(pairs, *a, **kw))
    monkeypatch.setattr(set_join, "full_sets", lambda docs, size: made.append(docs.count()) or full_sets(docs, size))
    texts = [" ".join(NOTICE + [f"own{n}-{k}" for k in range(18)]) for n in range(60)] + [" ".join(LETTER), _changed(LETTER, 1)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = {r.doc_id: r.component_id for r in set_join.similar_groups(docs).collect()}
    assert groups == {i: min(i, 60) for i in range(62)}
    assert (proposed[0] < 15, sum(made)) == (True, 2), (proposed, made)
