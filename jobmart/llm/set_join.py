"""Similarity join of documents as sets of word shingles, by prefixes of adaptive length.

All sets are ordered from rare to common shingles.  Sets similar enough to link
share a shingle within a short prefix of each, and every further shingle that both
prefixes take in adds one that they must share.  A longer prefix therefore meets
more documents but lets fewer of them through.  Each document picks its own length
by what its candidates would cost: one of rare shingles only keeps the shortest
prefix, one whose prefix runs into common phrases asks for several matches.

Two documents must share as many shingles as the less demanding of them asks for.
Only then are their full sets compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobmart.llm.linking import (
    PARITY_BITS, confirmed, full_sets, list_array, memberships, merged, parity_map, set_classes, set_digests, shingle_sets, star_links, with_centres,
)
from jobmart.llm.tables import passing_steps, read_table, small_side, stored
from jobmart.llm.words import blocks
from jobmart.session import ship_package

SHINGLE_WORDS = 4
#: Least similarity of a link, in percent of the union.
SIMILAR_PERCENT = 85
#: Shingles are counted in so many slots; a power of two.
COUNT_SLOTS = 1 << 20
#: Slots whose counts travel as one row.
SLOTS_PER_ROW = 1 << 12
#: Most matches that a document may ask for.
MOST_MATCHES = 8
#: Comparing two sets costs as much as joining one posting for so many of their shingles.
SHINGLES_PER_POSTING = 64
#: A round of centres pays while it links one in so many documents.
LINKED_A_ROUND = 100


def _slot_counts(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many sets of a task hold a shingle of each slot."""
    counts = np.zeros(COUNT_SLOTS, np.int64)
    for block in blocks(batches):
        np.add.at(counts, _slots(np.concatenate(shingle_sets(block.column("text"), size))), 1)
    yield _count_rows(np.arange(COUNT_SLOTS // SLOTS_PER_ROW), counts)


def _count_rows(rows: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    lists = pa.FixedSizeListArray.from_arrays(pa.array(counts.ravel()), SLOTS_PER_ROW).cast(pa.list_(pa.int64()))
    return pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), lists], ["row", "sets"])


def _added_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of all lists of each row."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for row, sets in zip(batch.column("row").to_pylist(), batch.column("sets")):
            totals[row] = totals.get(row, 0) + sets.values.to_numpy()
    if totals:
        yield _count_rows(np.array(list(totals)), np.stack(list(totals.values())))


def shingle_counts(docs: DataFrame, size: int) -> np.ndarray:
    """In how many of all ``docs`` a shingle of each slot occurs."""
    parts = docs.select("text").mapInArrow(partial(_slot_counts, size), "row long, sets array<long>")
    table = parts.repartition("row").mapInArrow(_added_counts, "row long, sets array<long>").toArrow()
    counts = np.zeros((COUNT_SLOTS // SLOTS_PER_ROW, SLOTS_PER_ROW), np.int64)
    for row, sets in zip(table.column("row").to_pylist(), table.column("sets")):
        counts[row] = sets.values.to_numpy()
    return counts.ravel()


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(COUNT_SLOTS - 1)).astype(np.int64)


def matches_to_ask(others: np.ndarray, shortest: int) -> int:
    """How many shared shingles a document should ask for.

    ``others`` holds, in prefix order, the estimated number of other documents with
    each shingle.  With ``k`` matches asked for, the prefix grows by ``k - 1``, its
    postings are joined, and at most one in ``k`` of them leads to a comparison.
    """
    most = min(MOST_MATCHES, len(others) - shortest + 1)
    postings = np.cumsum(others)[shortest - 1 : shortest - 1 + most]
    return int(np.argmin(postings * (1 + len(others) / SHINGLES_PER_POSTING / np.arange(1, most + 1)))) + 1


def _prefixes(size: int, percent: int, counts, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, digest and parity map of each set, its prefix (``keys``) and the matches it asks for (``ask``)."""
    table = counts.value
    usual = int(np.median(table))
    for block in blocks(batches):
        sets = shingle_sets(block.column("text"), size)
        keys, asks = [], []
        for shingles in sets:
            n = len(shingles)
            if n == 0:
                keys.append(shingles)
                asks.append(0)
                continue
            held = table[_slots(shingles)]
            order = np.lexsort((shingles, held))
            shortest = n - -(-n * percent // 100) + 1
            asks.append(matches_to_ask(np.maximum(held[order] - usual - 1, 0), shortest))
            keys.append(shingles[order[: shortest + asks[-1] - 1]])
        yield pa.RecordBatch.from_arrays(
            [block.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), *set_digests(sets), list_array([parity_map(s) for s in sets]),
             pa.array(asks, pa.int64()), list_array(keys)],
            ["doc_id", "n_shingles", "set_a", "set_b", "parity", "ask", "keys"])


def _shared(postings: DataFrame) -> DataFrame:
    """The postings whose ``key`` several documents hold; most are dropped here, so they are shuffled only once."""
    same_key = Window.partitionBy("key")
    return (postings.withColumn("least", F.min("doc_id").over(same_key)).withColumn("most", F.max("doc_id").over(same_key))
            .filter("least < most").drop("least", "most"))


def _enough(pairs: DataFrame, u: str, v: str) -> DataFrame:
    """Distinct pairs that share as many prefix shingles as one of them asks for."""
    return (pairs.groupBy(F.least(u, v).alias("u"), F.greatest(u, v).alias("v")).agg(F.count(F.lit(1)).alias("shared"), F.min("asked").alias("asked"))
            .filter("shared >= asked").select("u", "v"))


def _leaves_enough(rest: Column, ask: Column, sizes: Column, percent: int) -> Column:
    """Whether a match may be among the first ``ask`` of a similar pair: enough shingles follow for the rest of the overlap."""
    return (rest + ask - 1) * (100 + percent) >= sizes * percent


def _folded(half: int) -> Column:
    """Every second word of a parity map in one: a smaller map of the same set, to travel with each posting."""
    return reduce(Column.bitwiseXOR, [F.col("parity")[at] for at in range(half, PARITY_BITS // 64, 2)])


def _alike(one: tuple, other: tuple, percent: int) -> Column:
    """Whether two sets may link by their sizes and small maps.

    Each side names its size and, for each half of its map, the bits that all its sets
    have and those that any has; a single set has the same of both.
    """
    only = lambda a, b: F.bit_count(F.col(a[0]).bitwiseAND(F.bitwise_not(F.col(b[1]))))
    unlike = sum((only(a, b) + only(b, a) for a, b in zip(one[1:], other[1:])), F.lit(0))
    return unlike * (100 + percent) <= (F.col(one[0]) + F.col(other[0])) * (100 - percent)


def _set_map(size: str, even: str, odd: str) -> tuple:
    return size, (even, even), (odd, odd)


def _star_matches(percent: int, members: DataFrame, turn: int) -> DataFrame:
    """Candidates (u, v): the documents of each shingle with its centres, which stand for all their shingles alike."""
    met = with_centres(members, turn).withColumn("asked", F.least("ask", "c.ask"))
    likely = met.filter((F.least("n", "c.n") * 100 >= F.greatest("n", "c.n") * percent)
                        & _leaves_enough(F.least("rest", "c.rest"), F.col("asked"), F.col("n") + F.col("c.n"), percent)
                        & _alike(_set_map("n", "even", "odd"), _set_map("c.n", "c.even", "c.odd"), percent))
    return _enough(likely.select("doc_id", F.col("c.doc_id").alias("c"), "asked"), "doc_id", "c")


def _side(rows: DataFrame, name: str) -> DataFrame:
    return rows.select("key", *(F.col(c).alias(f"{c}_{name}") for c in rows.columns if c != "key"))


def _early(left: DataFrame, percent: int) -> DataFrame:
    """The postings by which the smaller set of a pair can meet the other: it does so early in its order."""
    return left.filter(_leaves_enough(F.col("rest"), F.col("ask"), 2 * F.col("n"), percent))


def _meetings(left: DataFrame, percent: int) -> DataFrame:
    """Documents (``_u``) with each other component (``_v``) at a shingle that may hold a larger set similar to theirs.

    What the component's sets there have in common decides, first with what those of the
    document's own component have in common, then with the document itself.  Many unlike
    texts around a common phrase are so told apart before they are paired.
    """
    leaves_enough = partial(_leaves_enough, percent=percent)

    def spans(rows: DataFrame) -> DataFrame:
        return rows.groupBy("key", "component_id").agg(
            F.min("n").alias("least"), F.max("n").alias("most"), F.min("doc_id").alias("first"), F.max("doc_id").alias("last"),
            F.max("rest").alias("furthest"), F.max("ask").alias("most_asked"),
            *(how(half).alias(f"{half}_{name}") for half in ("even", "odd") for how, name in ((F.bit_and, "all"), (F.bit_or, "any"))))

    def span_map(side: str) -> tuple:
        return f"most_{side}", (f"even_all_{side}", f"even_any_{side}"), (f"odd_all_{side}", f"odd_any_{side}")

    def before(size: str, doc: str) -> Column:
        return (F.col(size) < F.col("most_v")) | ((F.col(size) == F.col("most_v")) & (F.col(doc) < F.col("last_v")))

    early = _early(left, percent)
    met = (_side(spans(early), "u").join(_side(spans(left), "v"), "key")
           .filter((F.col("component_id_u") != F.col("component_id_v")) & before("least_u", "first_u")
                   & (F.col("most_u") * 100 >= F.col("least_v") * percent)
                   & leaves_enough(F.least("furthest_u", "furthest_v"), F.least("most_asked_u", "most_asked_v"), F.col("least_u") + F.col("least_v"))
                   & _alike(span_map("u"), span_map("v"), percent)))
    return (met.select("key", "component_id_u", *(c for c in met.columns if c.endswith("_v"))).join(_side(early, "u"), ["key", "component_id_u"])
            .filter(before("n_u", "doc_id_u") & (F.col("n_u") * 100 >= F.col("least_v") * percent)
                    & leaves_enough(F.least("rest_u", "furthest_v"), F.least("ask_u", "most_asked_v"), F.col("n_u") + F.greatest("n_u", "least_v"))
                    & _alike(_set_map("n_u", "even_u", "odd_u"), span_map("v"), percent))
            .select("key", "component_id_v", "doc_id_u", "n_u", "ask_u", "rest_u", "even_u", "odd_u"))


def _open_matches(left: DataFrame, percent: int) -> DataFrame:
    """Every pair of documents from two components that share as many prefix shingles as asked for.

    Components meet at a shingle before their documents do, so the documents of one
    are never paired with each other.  The first matches that a pair needs leave enough
    shingles behind them for the rest of the overlap; other matches are passed over.
    """
    pairs = (_meetings(left, percent).join(_side(left, "v"), ["key", "component_id_v"])
             .withColumn("asked", F.least("ask_u", "ask_v"))
             .filter((F.struct("n_u", "doc_id_u") < F.struct("n_v", "doc_id_v")) & (F.col("n_u") * 100 >= F.col("n_v") * percent)
                     & _leaves_enough(F.least("rest_u", "rest_v"), F.col("asked"), F.col("n_u") + F.col("n_v"), percent)
                     & _alike(_set_map("n_u", "even_u", "odd_u"), _set_map("n_v", "even_v", "odd_v"), percent)))
    return _enough(pairs, "doc_id_u", "doc_id_v")


def _joined(docs: DataFrame, size: int, percent: int, keep: Callable[..., DataFrame]) -> DataFrame:
    spark = docs.sparkSession
    ship_package(spark)
    work = partial(_prefixes, size, percent, spark.sparkContext.broadcast(shingle_counts(docs, size)))
    sketches = keep(docs.mapInArrow(work, "doc_id long, n_shingles long, set_a long, set_b long, parity array<long>, ask long, keys array<long>"),
                    "prefixes")
    classes = set_classes(sketches, keep)

    postings = (sketches.join(small_side(classes.heads), "doc_id", "left_semi").filter("n_shingles > 0")
                .select("doc_id", F.col("n_shingles").alias("n"), "ask", _folded(0).alias("even"), _folded(1).alias("odd"),
                        F.posexplode("keys").alias("at", "key"))
                .select("key", "doc_id", "n", "ask", (F.col("n") - F.col("at")).alias("rest"), "even", "odd"))
    members = keep(_shared(postings), "postings")
    near = keep(members.select("doc_id").distinct(), "candidates")
    count = near.count()
    maps = keep(sketches.join(small_side(near), "doc_id", "left_semi").select("doc_id", F.col("n_shingles").alias("n"), "parity"), "parity-maps")

    def shingles_of(pairs: DataFrame, name: str) -> DataFrame:
        """Full sets of the documents in ``pairs``; those of all candidates would take more disk than the texts."""
        ids = keep(pairs.select(F.explode(F.array("u", "v")).alias("doc_id")).distinct(), f"compared-{name}")
        return keep(full_sets(docs.join(small_side(ids), "doc_id", "left_semi"), size), f"shingle-sets-{name}")

    confirm = partial(confirmed, sets=maps, percent=percent, keep=keep, compared=[], shingles_of=shingles_of)
    # The last step finds every link that is left, so rounds of centres end once they connect few documents.
    groups, left = star_links(members, classes.repeated, partial(_star_matches, percent), confirm, keep, count // LINKED_A_ROUND)
    links = confirm(_open_matches(left, percent), "links-last")
    if not links.isEmpty():
        groups = merged(groups, links, keep, "groups-last")
    return memberships(sketches, classes, groups)


def similar_groups(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` (distinct shingles of ``size`` words) and ``component_id``.

    Documents link when their shingle sets share at least ``percent`` of their union;
    ``component_id`` is the least id that links reach.  No link is missed.  A text of
    fewer words than a shingle is one shingle, and a document without words links with
    nothing.  Rows that repeat an id count as one document and come back once each.
    Ids must be integers; rows with a null id stand alone.  Other columns are ignored.
    """
    with passing_steps(docs.sparkSession, "similar-groups") as keep:
        rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
        return stored(_joined(rows, size, percent, keep), "similar-documents")


def document_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group that it belongs to by nearly equal wording."""
    return similar_groups(read_table(spark, folder, "documents"))
