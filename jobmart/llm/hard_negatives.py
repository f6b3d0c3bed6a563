"""Hard negatives: vectors of another label that an anchor finds almost as similar as its positives.

A vector is cut into segments, and the index stores each segment's mean and
deviation.  The part of an inner product that two segments add lies within their
means' product plus or minus their deviations' product, so summaries tell which
vectors may still matter to which anchors.  Where they may, halved segments tell it
more closely, and exact scores come last.

Anchors are searched a bounded block at a time, each against the whole index.
Every task keeps only the best rows of each anchor, first its positives, then the
negatives within the range of scores that each positive allows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.llm.tables import passing_steps, stored
from jobmart.operators.stats import top_k_per_group
from jobmart.session import ship_package

#: Components are stored as whole numbers of this fraction.
SCALE = 256
POSITIVES, NEGATIVES = 5, 3
#: Scores of negatives, in percent of the positive's.
LEAST_PERCENT, MOST_PERCENT = 50, 95
#: Segments per vector, from coarse to fine.
SEGMENTS = (4, 16)
#: Anchors that travel to all tasks at a time (about 5 MB of 64 components each).
ANCHORS_AT_A_TIME = 8192
#: Vectors compared with all anchors of a block at a time.
VECTORS_AT_A_TIME = 512


def segment_summaries(vectors: np.ndarray) -> list[np.ndarray]:
    """For each level of ``SEGMENTS``, the segments' means and deviations, scaled so that their products are parts of a score."""
    levels = []
    for count in SEGMENTS:
        parts = np.array_split(vectors, min(count, max(vectors.shape[1], 1)), axis=1)
        sizes = np.array([max(p.shape[1], 1) for p in parts])
        means = np.stack([p.sum(axis=1) for p in parts], axis=1) / sizes
        spread = np.stack([np.sqrt(((p - m[:, None]) ** 2).sum(axis=1)) for p, m in zip(parts, means.T)], axis=1)
        levels.append(np.concatenate([means * np.sqrt(sizes), spread], axis=1))
    return levels


def score_bounds(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score of each pair, from the summaries of one level."""
    half = left.shape[1] // 2
    middle, reach = left[:, :half] @ right[:, :half].T, left[:, half:] @ right[:, half:].T
    slack = 1 + 1e-5 * (np.abs(middle) + reach)  # stored summaries have seven digits
    return middle - reach - slack, middle + reach + slack


class Search:
    """The best rows so far of each anchor in each of its ranges of scores.

    ``least`` and ``most`` have one row per anchor and one column per range.
    ``same`` tells whether rows must have the anchor's label or any other.
    """

    def __init__(self, ids, labels, vectors, least, most, keep: int, same: bool):
        self.ids, self.labels, self.vectors, self.least, self.most = ids, labels, vectors, least, most
        self.same, self.levels = same, segment_summaries(vectors)
        self.scores = np.full((*least.shape, keep), -np.inf)
        self.found = np.full((*least.shape, keep), np.iinfo(np.int64).max)

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, levels: list[np.ndarray]) -> None:
        """Compare some rows with all anchors."""
        order = np.argsort(ids, kind="stable")
        for label in np.unique(self.labels):
            rows = np.flatnonzero(self.labels == label)
            columns = order[(labels[order] == label) == self.same]
            for mine, theirs in zip(self.levels, levels):
                if not len(rows) or not len(columns):
                    break
                # A row that would come behind all those kept is out of the question, a tie isn't.
                low, high = score_bounds(mine[rows], theirs[columns])
                floor = np.maximum(self.least[rows], self.scores[rows, :, -1]).min(axis=1)
                open_ = (high >= floor[:, None]) & (low <= self.most[rows].max(axis=1)[:, None])
                rows, columns = rows[open_.any(axis=1)], columns[open_.any(axis=0)]
            if len(rows) and len(columns):
                self._score(rows, ids[columns], vectors[columns])

    def _score(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        scores = self.vectors[rows] @ vectors.T
        if self.same:
            scores[self.ids[rows][:, None] == ids] = -np.inf
        keep = self.scores.shape[2]
        for r in range(self.least.shape[1]):
            fits = (scores >= np.maximum(self.least[rows, r], self.scores[rows, r, -1])[:, None]) & (scores <= self.most[rows, r][:, None])
            better = np.flatnonzero(fits.any(axis=1))
            if not len(better):
                continue
            # Ids ascend, so among equal scores the first columns win.
            best = np.where(fits[better], scores[better], -np.inf)
            picked = []
            for _ in range(min(keep, best.shape[1])):
                at = best.argmax(axis=1)
                top = best[np.arange(len(best)), at]
                picked.append((top, np.where(top > -np.inf, ids[at], np.iinfo(np.int64).max)))
                best[np.arange(len(best)), at] = -np.inf
            at = rows[better]
            both = np.concatenate([self.scores[at, r], np.stack([p[0] for p in picked], axis=1)], axis=1)
            names = np.concatenate([self.found[at, r], np.stack([p[1] for p in picked], axis=1)], axis=1)
            order = np.lexsort((names, -both), axis=1)[:, :keep]
            self.scores[at, r] = np.take_along_axis(both, order, axis=1)
            self.found[at, r] = np.take_along_axis(names, order, axis=1)

    def results(self) -> pa.RecordBatch:
        """One row for each anchor, range and row found."""
        anchor, span, place = np.nonzero(self.scores > -np.inf)
        return pa.RecordBatch.from_arrays(
            [pa.array(x.astype(np.int64)) for x in (self.ids[anchor], span, self.found[anchor, span, place], self.scores[anchor, span, place])],
            ["anchor_id", "span", "vec_id", "score"])


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)


def _summarised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch.column("vector").value_lengths().to_numpy(zero_copy_only=False)
        for length in np.unique(lengths):
            part = batch.take(pa.array(np.flatnonzero(lengths == length)))
            vectors = np.floor(_matrix(part.column("vector")) * SCALE)
            levels = [pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.float32())) for x in segment_summaries(vectors)]
            whole = pa.FixedSizeListArray.from_arrays(pa.array(vectors.ravel()), int(length)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([part.column("vec_id"), part.column("label"), pa.array([int(length)] * len(part), pa.int32()), whole, *levels],
                                             ["vec_id", "label", "size", "vector", *(f"segments_{n}" for n in SEGMENTS)])


def vector_index(rows: DataFrame) -> DataFrame:
    """The vectors that take part, in whole numbers, with their segment summaries.

    ``rows`` has ``vec_id``, ``label`` and ``vector``.  Rows without an id, a label or a
    vector, with no components, or with a null or non-finite one are left out.  Of rows that repeat an id
    the least label and vector counts.
    """
    ship_package(rows.sparkSession)
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = rows.filter("vec_id is not null and label is not null and size(vector) > 0").filter(~bad)
    once = usable.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("x")).select("vec_id", "x.label", "x.vector")
    levels = ", ".join(f"segments_{n} array<float>" for n in SEGMENTS)
    return once.mapInArrow(_summarised, f"vec_id long, label long, size int, vector array<double>, {levels}")


def _scan(anchors, keep: int, same: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best rows of a task for each anchor and range; vectors of unequal length have no score."""
    searches = {size: Search(*block, keep, same) for size, block in anchors.value.items()}
    for batch in batches:
        sizes = batch.column("size").to_numpy()
        for size, search in searches.items():
            part = batch.take(pa.array(np.flatnonzero(sizes == size)))
            for at in range(0, len(part), VECTORS_AT_A_TIME):
                cut = part.slice(at, VECTORS_AT_A_TIME)
                search.add(cut.column("vec_id").to_numpy(), cut.column("label").to_numpy(), _matrix(cut.column("vector")),
                           [_matrix(cut.column(f"segments_{n}")) for n in SEGMENTS])
    for search in searches.values():
        yield search.results()


def _best(index: DataFrame, anchors: DataFrame, keep: int, same: bool) -> DataFrame:
    """The first ``keep`` rows of ``index`` for each of the ``anchors`` and each of their ranges ``least`` to ``most``."""
    table = anchors.toArrow().combine_chunks()
    sizes = table.column("size").to_numpy()
    blocks = {}
    for size in np.unique(sizes):
        part = table.take(pa.array(np.flatnonzero(sizes == size))).combine_chunks()
        column = lambda name: part.column(name).combine_chunks()
        blocks[int(size)] = (column("vec_id").to_numpy(), column("label").to_numpy(), *(_matrix(column(c)) for c in ("vector", "least", "most")))
    shared = index.sparkSession.sparkContext.broadcast(blocks)
    found = index.mapInArrow(partial(_scan, shared, keep, same), "anchor_id long, span long, vec_id long, score long")
    return top_k_per_group(found, ["anchor_id", "span"], [F.desc("score"), F.col("vec_id")], keep)


def _mined(index: DataFrame, anchors: DataFrame, keep: Callable[..., DataFrame], name: str) -> DataFrame:
    """Hard negatives of one block of anchors."""
    whole = [F.array(F.lit(float(x))).alias(side) for side, x in (("least", "-inf"), ("most", "inf"))]
    positives = keep(_best(index, anchors.select("vec_id", "label", "size", "vector", *whole), POSITIVES, True)
                     .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), (F.col("rank") - 1).alias("span")),
                     f"positives-{name}")
    # Half of a negative score is more than most of it, so its range is empty, and so are those of positives that an anchor lacks.
    bound = lambda percent, whole, none: F.transform(
        F.sequence(F.lit(0), F.lit(POSITIVES - 1)),
        lambda i: F.when(F.get("scores", i) >= 0, whole(F.get("scores", i) * percent / 100.0)).otherwise(F.lit(none)).cast("double"))
    ranges = (positives.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("span", "positive_score"))).alias("x"))
              .select(F.col("anchor_id").alias("vec_id"), F.col("x.positive_score").alias("scores"))
              .select("vec_id", bound(LEAST_PERCENT, F.ceil, float("inf")).alias("least"), bound(MOST_PERCENT, F.floor, float("-inf")).alias("most")))
    negatives = _best(index, anchors.select("vec_id", "label", "size", "vector").join(ranges, "vec_id"), NEGATIVES, False)
    return keep(positives.join(negatives.select("anchor_id", "span", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score")),
                               ["anchor_id", "span"])
                .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"), f"negatives-{name}")


def hard_negatives(rows: DataFrame, is_anchor: str) -> DataFrame:
    """For each anchor and each of its positives, the most similar vectors of other labels that aren't too similar.

    ``rows`` has ``vec_id``, ``label`` and ``vector``; ``is_anchor`` is a condition on
    ``vec_id``.  Scores are inner products in units of 1 / ``SCALE`` squared, exact below
    2 ** 53; equal scores go by id.  An anchor's positives are the best ``POSITIVES``
    other vectors of its label.  Negatives score between ``LEAST_PERCENT`` and
    ``MOST_PERCENT`` of the positive; the best ``NEGATIVES`` come back, with their ``rank``.
    See :func:`vector_index` for the rows that take part.
    """
    spark = rows.sparkSession
    with passing_steps(spark, "hard-negatives") as keep:
        index = keep(vector_index(rows), "index")
        anchors = index.filter(is_anchor)
        blocks = max(1, -(-anchors.count() // ANCHORS_AT_A_TIME))
        block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
        found = [_mined(index, anchors.filter(block == i), keep, str(i)) for i in range(blocks)]
        return stored(reduce(DataFrame.unionByName, found), "hard-negatives")
