"""Near-duplicate documents by one-permutation MinHash.

A document is the set of its word shingles, hashed to 64 bits.  One permutation
serves all bins of the signature: the hash's leading bits choose the bin and the
least hash of a bin is its value.  Empty bins copy a filled bin that a fixed
random sequence picks (optimal densification), so short texts compare as well
as long ones.  Groups of bins form bands; documents that agree in a band share
a bucket.

Each bucket links its members to its least member only, so a bucket of n
documents yields n - 1 candidates, not n * n / 2.  A candidate becomes a link
when the two full shingle sets are similar enough.  Documents whose candidate
failed may still belong to each other: further rounds put those of a bucket
that are left to new centres, until a round finds no link.

Buckets that hold several components even then are settled exactly.  Similar sets
share one of their rarest shingles, so a join on these finds every link that is
left, while a template common to thousands of texts yields no candidates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.llm.linking import (
    confirmed, full_sets, list_array, memberships, merged, set_classes, set_digests, several, shingle_sets, star_links, with_centres,
)
from jobmart.llm.tables import passing_steps, read_table, small_side, stored
from jobmart.llm.words import blocks, mix
from jobmart.session import ship_package

SHINGLE_WORDS = 5
#: Least similarity of a link, in percent of the union.
SIMILAR_PERCENT = 75
#: Shingles are counted in so many slots to tell rare ones from common ones; a power of two.
RARITY_SLOTS = 1 << 20
#: Bins of a signature; a power of two.
BINS = 256
#: Documents that share no band are never compared: about 1 in 1,000 pairs at the least similarity, far fewer above it.
BANDS, BAND_BINS = 96, 8
#: Bands whose keys are shuffled together.
BANDS_AT_A_TIME = 24

_random = np.random.default_rng(5381)
#: For each attempt, the bin that an empty bin copies from.
_DONORS = _random.integers(0, BINS, (4096, BINS))
#: The bins that make up each band.
_BAND = np.stack([_random.permutation(BINS)[:BAND_BINS] for _ in range(BANDS)])


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``BINS`` values per non-empty set, densified."""
    values = np.zeros((len(sets), BINS), np.uint64)
    filled = np.zeros((len(sets), BINS), bool)
    shift = np.uint64(64 - (BINS.bit_length() - 1))
    for i, hashes in enumerate(sets):
        bins = (hashes >> shift).astype(np.int64)
        first = np.flatnonzero(np.diff(bins, prepend=-1))
        values[i, bins[first]] = hashes[first]
        filled[i, bins[first]] = True
    row, column = np.nonzero(~filled)
    attempt = 0
    while len(row):
        donor = _DONORS[attempt % len(_DONORS), column]
        found = filled[row, donor]
        values[row[found], column[found]] = values[row[found], donor[found]]
        row, column = row[~found], column[~found]
        attempt += 1
    return values


def band_keys(values: np.ndarray) -> np.ndarray:
    """A bucket key per signature and band."""
    keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(values), 1))
    for k in range(BAND_BINS):
        keys = mix(keys ^ values[:, _BAND[:, k]]) + np.uint64(k)
    return keys


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        sets = shingle_sets(block.column("text"), SHINGLE_WORDS)
        sizes = np.array([len(s) for s in sets], np.int64)
        keys = [np.zeros(0, np.uint64)] * len(sets)
        full = np.flatnonzero(sizes)
        if len(full):
            for i, row in zip(full, band_keys(signatures([sets[i] for i in full]))):
                keys[i] = row
        yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(sizes), *set_digests(sets), list_array(keys)],
                                         ["doc_id", "n_shingles", "set_a", "set_b", "keys"])


def _star_pairs(members: DataFrame, turn: int) -> DataFrame:
    """Candidates (u, v): each bucket's members with its centres."""
    met = with_centres(members, turn)
    return met.select(F.least("doc_id", "c.doc_id").alias("u"), F.greatest("doc_id", "c.doc_id").alias("v")).distinct()


def _rare_shingles(open_sets: DataFrame) -> DataFrame:
    """The rarest shingles of each set, one row each, with the number of shingles from there on (``rest``).

    A set that is similar enough to another of any size shares one of these with it.
    """
    slots = (open_sets.select(F.explode("shingles").alias("s")).groupBy(F.col("s").bitwiseAND(RARITY_SLOTS - 1).alias("slot"))
             .agg(F.count(F.lit(1)).alias("sets")).toArrow())
    counts = np.zeros(RARITY_SLOTS, np.int64)
    counts[slots.column("slot").to_numpy()] = slots.column("sets").to_numpy()
    shared = open_sets.sparkSession.sparkContext.broadcast(counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rare, rest = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for row in batch.column("shingles"):
                shingles = row.values.to_numpy()
                n = len(shingles)
                order = np.lexsort((shingles, shared.value[shingles & (RARITY_SLOTS - 1)]))
                rare.append(shingles[order[: n - -(-n * SIMILAR_PERCENT // 100) + 1]])
                rest.append(n - np.arange(len(rare[-1])))
            at = np.repeat(np.arange(batch.num_rows), [len(r) for r in rare[1:]])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(at)) for c in ("doc_id", "component_id", "n")), pa.array(np.concatenate(rare)), pa.array(np.concatenate(rest))],
                ["doc_id", "component_id", "n", "shingle", "rest"])

    return open_sets.select("doc_id", "component_id", "n", "shingles").mapInArrow(run, "doc_id long, component_id long, n int, shingle long, rest long")


def _open_pairs(members: DataFrame, sets: DataFrame, keep: Callable[..., DataFrame]) -> DataFrame:
    """Candidates (u, v) among all documents whose buckets hold several components; no similar pair of two components is missing.

    Components meet at a shingle before their documents do, so the documents of one are never paired with each other.
    """
    unsettled = keep(members.select("doc_id", "component_id").distinct(), "unsettled")
    rare = keep(several(_rare_shingles(sets.join(small_side(unsettled), "doc_id")), "shingle", "component_id"), "rare-shingles")
    # The smaller set of a pair shares a shingle even earlier in its order.
    early = rare.filter(F.col("rest") * (100 + SIMILAR_PERCENT) >= F.col("n") * 2 * SIMILAR_PERCENT)
    side = lambda rows, name: rows.select("shingle", *(F.col(c).alias(f"{c}_{name}") for c in rows.columns if c != "shingle"))
    bounds = lambda rows, name: side(rows.groupBy("shingle", "component_id").agg(
        F.min("n").alias("least"), F.max("n").alias("most"), F.max("rest").alias("rest")), name)
    met = (bounds(early, "u").join(bounds(rare, "v"), "shingle")
           .filter((F.col("component_id_u") != F.col("component_id_v")) & (F.col("least_u") <= F.col("most_v"))
                   & (F.least("rest_u", "rest_v") * (100 + SIMILAR_PERCENT) >= (F.col("least_u") + F.col("least_v")) * SIMILAR_PERCENT))
           .select("shingle", "component_id_u", "component_id_v", "least_v", "most_v", F.col("rest_v").alias("furthest_v")))
    # A document meets another component's bounds before it meets that component's documents.
    likely = (met.join(side(early, "u"), ["shingle", "component_id_u"])
              .filter((F.col("n_u") <= F.col("most_v"))
                      & (F.least("rest_u", "furthest_v") * (100 + SIMILAR_PERCENT) >= (F.col("n_u") + F.greatest("n_u", "least_v")) * SIMILAR_PERCENT)))
    pairs = (likely.join(side(rare, "v"), ["shingle", "component_id_v"])
             .filter((F.col("n_u") <= F.col("n_v"))
                     & (F.least("rest_u", "rest_v") * (100 + SIMILAR_PERCENT) >= (F.col("n_u") + F.col("n_v")) * SIMILAR_PERCENT)))
    return pairs.select(F.least("doc_id_u", "doc_id_v").alias("u"), F.greatest("doc_id_u", "doc_id_v").alias("v")).distinct()


def _groups(docs: DataFrame, keep: Callable[..., DataFrame]) -> DataFrame:
    """Groups of ``docs`` (``doc_id``, ``text``), read from steps that ``keep`` stores."""
    ship_package(docs.sparkSession)
    sketches = keep(docs.mapInArrow(_sketches, "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>"), "sketches")
    classes = set_classes(sketches, keep)

    # Only buckets of several documents matter later; a part of the bands at a time keeps the shuffle files small.
    heads = sketches.join(small_side(classes.heads), "doc_id", "left_semi")
    parts = [keep(several(heads.select("doc_id", F.explode(F.slice("keys", at + 1, BANDS_AT_A_TIME)).alias("key")), "key", "doc_id"), f"buckets-{at}")
             for at in range(0, BANDS, BANDS_AT_A_TIME)]
    members = reduce(DataFrame.unionByName, parts)
    near = small_side(keep(members.select("doc_id").distinct(), "candidates"))
    sets = keep(full_sets(docs.join(near, "doc_id", "left_semi"), SHINGLE_WORDS), "shingle-sets")

    confirm = partial(confirmed, sets=sets, percent=SIMILAR_PERCENT, keep=keep, compared=[])
    groups, left = star_links(members, classes.repeated, _star_pairs, confirm, keep)
    links = confirm(_open_pairs(left, sets, keep), "links-last")
    if not links.isEmpty():
        groups = merged(groups, links, keep, "groups-last")
    return (memberships(sketches, classes, groups)
            .withColumn("kept", F.col("component_id").eqNullSafe(F.col("doc_id"))))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their shingle sets overlap by ``SIMILAR_PERCENT``
    or more; ``component_id`` is the least id that links reach, and only that
    document is ``kept``.  A document without words is linked with nothing.
    Rows that repeat an id count as one document and come back once each.
    Ids must be integers; rows with a null id stand alone and are kept.
    """
    with passing_steps(docs.sparkSession, "near-duplicates") as keep:
        rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
        return stored(_groups(rows, keep), "document-groups")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, and the one document of each group to keep."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
