"""Groups of documents whose sets of word shingles are similar.

Searches for similar sets differ in how they find candidates; what they share is
here.  Documents with equal sets form one class, of which only the head is searched.
Candidates come from keys that several heads hold.  A key's members are first
linked through one centre each round, which joins a group of n near copies with
about n comparisons, and keys whose members are all connected drop out of the
following rounds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.llm.tables import small_side
from jobmart.llm.words import NON_SPACE, blocks, mix, split_words, windows
from jobmart.operators.graph import connected_components


#: Random centres per key in each round after the first.
CENTRES = 6
#: Bits of a set's parity map; a multiple of 64.
PARITY_BITS = 512


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    A text of fewer than ``size`` words is one shingle; a text without words, or null, has none.
    """
    words = split_words(texts, NON_SPACE, lower=True)
    at, hashes = windows(words, size)
    cut = np.searchsorted(at, words.bounds)
    sets = []
    for i, (a, b) in enumerate(zip(words.bounds, words.bounds[1:])):
        if b - a >= size:
            sets.append(np.unique(hashes[cut[i] : cut[i + 1]]))
        else:
            whole = np.uint64(b - a)
            for h in words.hashes[a:b]:
                whole = mix(np.array([whole ^ h]))[0]
            sets.append(np.array([whole] if b > a else [], dtype=np.uint64))
    return sets


def set_digests(sets: list[np.ndarray]) -> list[pa.Array]:
    """Two independent 64-bit sums per set; equal sets have equal sums."""
    sums = [np.array([s.sum(dtype=np.uint64), mix(s + np.uint64(1)).sum(dtype=np.uint64)]).view(np.int64) for s in sets]
    return [pa.array(column) for column in np.array(sums, np.int64).reshape(-1, 2).T]


def list_array(lists: list[np.ndarray]) -> pa.Array:
    """Arrays of 64-bit values as one Arrow list column."""
    ends = np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*lists, np.zeros(0, np.uint64)]).astype(np.uint64).view(np.int64)))


def parity_map(shingles: np.ndarray) -> np.ndarray:
    """A map in which each shingle flips one bit: two sets differ by at least as many shingles as their maps do by bits."""
    odd = np.bincount((shingles >> np.uint64(40)).astype(np.int64) % PARITY_BITS, minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def _full_sets(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        sets = shingle_sets(block.column("text"), size)
        yield pa.RecordBatch.from_arrays([block.column("doc_id"), list_array([parity_map(s) for s in sets]), list_array(sets)],
                                         ["doc_id", "parity", "shingles"])


def full_sets(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``shingles``, their number ``n`` and parity map for each row of ``docs`` (``doc_id``, ``text``)."""
    return (docs.select("doc_id", "text").mapInArrow(partial(_full_sets, size), "doc_id long, parity array<long>, shingles array<long>")
            .withColumn("n", F.size("shingles")))


@dataclass
class SetClasses:
    """Classes of equal sets: ids of the ``heads``, each document's own head (``u``), and links between the texts of a repeated id."""

    heads: DataFrame
    own: DataFrame
    repeated: DataFrame


def set_classes(sketches: DataFrame, keep: Callable[..., DataFrame]) -> SetClasses:
    """Classes of a stored table with ``doc_id``, ``n_shingles``, ``set_a`` and ``set_b``; the least id of each is its head."""
    digest = ["set_a", "set_b", "n_shingles"]
    known = sketches.filter("doc_id is not null and n_shingles > 0").select("doc_id", *digest)
    same = keep(known.distinct().join(known.groupBy(*digest).agg(F.min("doc_id").alias("head")), digest).select("doc_id", "head"), "set-classes")
    own = same.groupBy("doc_id").agg(F.min("head").alias("u"), F.count(F.lit(1)).alias("texts"))
    repeated = own.filter("texts > 1").join(same, "doc_id").filter("u != head").select("u", F.col("head").alias("v"))
    return SetClasses(same.filter("doc_id = head").select("doc_id").distinct(), own, repeated)


def several(rows: DataFrame, key: str, of: str) -> DataFrame:
    """The rows whose ``key`` is held by more than one value of ``of``."""
    held = rows.groupBy(key).agg(F.min(of).alias("_least"), F.max(of).alias("_most")).filter("_least < _most").select(key)
    return rows.join(held, key, "left_semi")


def confirmed(pairs: DataFrame, name: str, sets: DataFrame, percent: int, keep: Callable[..., DataFrame], compared: list[DataFrame],
              shingles_of: Callable[[DataFrame, str], DataFrame] | None = None) -> DataFrame:
    """Those of the ``pairs`` (``u`` < ``v``) whose sets share ``percent`` of their union, stored as ``name``.

    Sizes and parity maps rule most other pairs out before any shingles move.
    ``compared`` collects the pairs whose sets were compared; none is compared twice.
    ``shingles_of`` makes the full sets of the pairs that are left, if ``sets`` lacks ``shingles``.
    """
    for side in ("u", "v"):
        pairs = pairs.join(sets.select(F.col("doc_id").alias(side), F.col("n").alias(f"n_{side}"), F.col("parity").alias(f"parity_{side}")), side)
    unlike = F.aggregate(F.zip_with("parity_u", "parity_v", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda total, bits: total + bits)
    likely = pairs.filter((F.least("n_u", "n_v") * 100 >= F.greatest("n_u", "n_v") * percent)
                          & (unlike * (100 + percent) <= (F.col("n_u") + F.col("n_v")) * (100 - percent)))
    likely = keep(likely.select("u", "v"), f"likely-{name}")
    if compared:
        # Only stored pairs are looked up; the planner would look up every candidate, before most are ruled out.
        likely = keep(likely.join(reduce(DataFrame.unionByName, compared), ["u", "v"], "left_anti"), f"new-{name}")
    compared.append(likely)
    if shingles_of:
        sets = shingles_of(likely, name)
    likely = small_side(likely)
    left = sets.select(F.col("doc_id").alias("u"), F.col("shingles").alias("a")).join(likely, "u")
    right = sets.select(F.col("doc_id").alias("v"), F.col("shingles").alias("b")).join(likely, "v")
    common, sizes = F.size(F.array_intersect("a", "b")), F.size("a") + F.size("b")
    return keep(left.join(right, ["u", "v"]).select("u", "v", common.alias("common"), sizes.alias("sizes"))
                .filter(F.col("common") * 100 >= (F.col("sizes") - F.col("common")) * percent).select("u", "v"), name)


def with_centres(members: DataFrame, turn: int) -> DataFrame:
    """``members`` with each centre ``c`` of their key that belongs to another component.

    A key's centre is its least document at first.  Later rounds draw ``CENTRES``
    random ones.  Keys that hold the same documents draw the same centres, so that
    these documents meet few centres however many keys they share.
    """
    row = F.struct(*(c for c in members.columns if c != "key"))
    orders = [F.xxhash64(F.lit(turn * CENTRES + i), "doc_id") for i in range(CENTRES)] if turn else [F.col("doc_id")]
    centres = members.groupBy("key").agg(F.array_distinct(F.array(*(F.min_by(row, F.struct(order, "doc_id")) for order in orders))).alias("centres"))
    others = F.filter("centres", lambda c: c["component_id"] != F.col("component_id"))
    return members.join(centres, "key").withColumn("c", F.explode(others)).drop("centres")


def star_links(members: DataFrame, known: DataFrame, pairs: Callable[[DataFrame, int], DataFrame],
               confirm: Callable[[DataFrame, str], DataFrame], keep: Callable[..., DataFrame], worthwhile: int = 1) -> tuple[DataFrame, DataFrame]:
    """Link the members of each key through centres until a round finds fewer than ``worthwhile`` links.

    ``members`` has ``key`` and ``doc_id``; ``pairs`` proposes candidates from them
    and the number of the round, ``confirm`` stores the links among these, and
    ``known`` holds links found before.  Returns the groups (``node``, ``component``)
    and the members, with ``component_id``, of keys that still hold several components.
    """
    left = members.withColumn("component_id", F.col("doc_id"))
    groups = known.select(F.col("u").alias("node"), F.col("v").alias("component")).limit(0)
    links = confirm(pairs(left, 0), "links-0").unionByName(known)
    turn = 0
    while not links.isEmpty():
        groups = merged(groups, links, keep, f"groups-{turn}")
        named = left.drop("component_id").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        left = keep(several(named.select(*members.columns, F.coalesce("component", "doc_id").alias("component_id")), "key", "component_id"),
                    f"open-{turn}")
        if links.count() < worthwhile:
            break
        turn += 1
        links = confirm(pairs(left, turn), f"links-{turn}")
    return groups, left


def merged(groups: DataFrame, links: DataFrame, keep: Callable[..., DataFrame], name: str) -> DataFrame:
    """The groups after further links."""
    edges = links.unionByName(groups.select(F.col("component").alias("u"), F.col("node").alias("v")))
    return keep(connected_components(edges), name)


def memberships(sketches: DataFrame, classes: SetClasses, groups: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the least id that links reach, for each row of ``sketches``."""
    joined = (classes.own.join(groups.withColumnRenamed("node", "u"), "u", "left")
              .select("doc_id", F.coalesce("component", "u").alias("component_id")))
    return (sketches.select("doc_id", "n_shingles").join(joined, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
