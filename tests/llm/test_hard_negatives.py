"""Hard negatives against a full sort of all scores, on vectors made up for these tests."""

from __future__ import annotations

import numpy as np

from jobmart.llm import hard_negatives as hn

rng = np.random.default_rng(13)
CENTRES = rng.normal(size=(6, 20))
#: Clustered vectors with labels that partly disagree with the cluster; many equal ones.
VECTORS = np.concatenate([CENTRES[rng.integers(0, 6, 500)] + rng.normal(size=(500, 20)) * 0.4, np.repeat(CENTRES[:1], 150, axis=0)]) / 5
LABELS = [int(x) for x in rng.integers(0, 3, len(VECTORS))]


def _by_sorting(vectors: np.ndarray, labels: list[int], every: int) -> set[tuple[int, ...]]:
    whole, ids, labels = np.floor(vectors.astype(np.float32).astype(float) * 256), np.arange(len(vectors)), np.array(labels)
    found = set()
    for a in ids[::every]:
        scores = (whole @ whole[a]).astype(int)
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            found |= {(int(a), int(p), rank, int(n), int(scores[p]), int(scores[n])) for rank, n in enumerate(fits[:3], 1)}
    return found


def test_negatives_match_a_full_sort(spark, monkeypatch):
    rows = [(i, label, [float(x) for x in v], "x") for i, (label, v) in enumerate(zip(LABELS, VECTORS))]
    odd = [(9000, None, [1.0] * 20, ""), (9050, 1, None, ""), (9100, 1, [None] * 20, ""), (9150, 1, [float("nan")] * 20, ""),
           (9200, 1, [float("inf")] * 20, ""), (9250, 1, [], ""), (None, 1, [1.0] * 20, ""), (9300, 1, [1.0, 2.0], ""), rows[0], rows[7]]
    table = spark.createDataFrame(rows + odd, "vec_id long, label long, vector array<float>, score string").repartition(4)
    want = _by_sorting(VECTORS, LABELS, 10)
    assert len(want) > 500
    for block in (8192, 20):
        monkeypatch.setattr(hn, "ANCHORS_AT_A_TIME", block)
        got = [tuple(r) for r in hn.hard_negatives(table, "vec_id % 10 = 0").collect()]
        assert len(got) == len(want) and set(got) == want
    assert hn.hard_negatives(table.limit(0), "true").count() == 0


def test_bounds_hold_and_tighten():
    a, b = np.floor(VECTORS[:40] * 256), np.floor(VECTORS[40:200] * 256)
    scores, widths = a @ b.T, []
    for left, right in zip(hn.segment_summaries(a), hn.segment_summaries(b)):
        low, high = hn.score_bounds(left, right)
        assert (low <= scores).all() and (scores <= high).all()
        widths.append((high - low).mean())
    assert widths[1] < widths[0]
