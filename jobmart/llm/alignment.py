"""Which tokens of two tokenizers cover the same stretch of a text.

Both tokenizers cut the same bytes, so byte offsets align them: where a token of
each ends, a group of tokens closes.  The shorter list of ends drives a galloping
search through the longer one: each end starts from where its left neighbour was
found, doubles its step until it has passed its place, and halves the stretch that
is left.  Common ends slice both id lists into groups, and the differences of
their ranks say how many tokens of either side a group holds.

Tokens of one group are linked.  How many documents link two ids tells good
partners from chance ones, as needed to carry embeddings from one vocabulary over
to another.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.llm.tables import BROADCAST_ROWS, passing_steps, read_table, stored
from jobmart.llm.token_counts import PRE_TOKEN
from jobmart.llm.words import blocks
from jobmart.session import ship_package


def gallop(ends: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Index of the first of ``others`` that isn't less than each of ``ends``; both ascend.

    All searches of a level run side by side: first every 2**k-th end, then those halfway between them.
    """
    padded = np.append(others, np.iinfo(np.int64).max)
    at = np.zeros(len(ends), np.int64)
    stride = 1 << max(len(ends) - 1, 0).bit_length()
    while stride:
        turn = np.arange(stride, len(ends), 2 * stride) if stride < len(ends) else np.zeros(min(len(ends), 1), np.int64)
        low = at[turn - stride] if stride < len(ends) else turn * 0
        high, target = low.copy(), ends[turn]
        open_, step = np.flatnonzero(padded[low] < target), 1
        while len(open_):
            probe = np.minimum(low[open_] + step, len(others))
            passed = padded[probe] >= target[open_]
            high[open_[passed]] = probe[passed]
            open_, probe, step = open_[~passed], probe[~passed], 2 * step
            low[open_] = probe
        open_ = np.flatnonzero(high - low > 1)
        while len(open_):
            middle = (low[open_] + high[open_]) // 2
            passed = padded[middle] >= target[open_]
            high[open_[passed]] = middle[passed]
            low[open_[~passed]] = middle[~passed]
            open_ = open_[high[open_] - low[open_] > 1]
        at[turn] = high
        stride //= 2
    return at


def common_ends(ends: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranks in both lists of the values that they share; ``ends`` should be the shorter one."""
    at = gallop(ends, others)
    rank = np.flatnonzero(np.append(others, -1)[at] == ends)
    return rank, at[rank]


@dataclass
class Tokens:
    """Tokens of some texts: ``bounds[i]:bounds[i + 1]`` are those of text ``i``, ``ends`` their ends in the joined bytes."""

    ids: np.ndarray
    bounds: np.ndarray
    ends: np.ndarray


class Aligner:
    """Encodes texts with a byte-level BPE tokenizer (A) and a sentencepiece model (B), and aligns both."""

    def __init__(self, definition: str, model: bytes):
        import sentencepiece
        from tokenizers import Tokenizer

        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(shown)))}
        tokenizer = Tokenizer.from_str(definition)
        special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
        ranks = {bytes(map(byte_of.__getitem__, piece)): i for piece, i in tokenizer.get_vocab().items() if piece not in special}
        #: The same vocabulary in a faster encoder, to which special tokens are plain text.
        self.a = tiktoken.Encoding("bytes", pat_str=PRE_TOKEN.pattern, mergeable_ranks=ranks, special_tokens={})
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for piece, i in ranks.items():
            self.a_bytes[i] = piece
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in table]) for table in (self.a_bytes, self.b_bytes))
        numbers = [b"%d" % i for i in range(max(len(self.a_bytes), len(self.b_bytes)))]
        #: An id as it is written within its group, and as the last of its side.
        self.written = np.array([n + mark for mark in (b",", b"|", b";") for n in numbers], object)

    def encode(self, texts: list[str | None]) -> tuple[Tokens, Tokens]:
        """Tokens of both tokenizers; a text that either doesn't give back byte for byte has none."""
        spaced = [" " + text if text else "" for text in texts]
        a = [self.a.encode_ordinary(text) for text in spaced]
        b = self.b.encode([text or "" for text in texts], num_threads=1)
        for i, text in enumerate(spaced):
            whole = text.encode()
            if not text or b"".join(map(self.a_bytes.__getitem__, a[i])) != whole or b"".join(map(self.b_bytes.__getitem__, b[i])) != whole:
                a[i] = b[i] = []
        return self._tokens(a, self.a_sizes), self._tokens(b, self.b_sizes)

    @staticmethod
    def _tokens(lists: list[list[int]], sizes: np.ndarray) -> Tokens:
        ids = np.fromiter(chain.from_iterable(lists), np.int64)
        return Tokens(ids, np.concatenate([[0], np.cumsum([len(x) for x in lists], dtype=np.int64)]), np.cumsum(sizes[ids]))


def group_stops(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """For each group of all texts, in order, the number of tokens of A and of B up to its end."""
    shorter = np.diff(a.bounds) <= np.diff(b.bounds)
    in_a, in_b = np.repeat(shorter, np.diff(a.bounds)), np.repeat(shorter, np.diff(b.bounds))
    stops_a, stops_b = [], []
    for of_a, of_b, a_drives in ((in_a, in_b, True), (~in_a, ~in_b, False)):
        rows_a, rows_b = np.flatnonzero(of_a), np.flatnonzero(of_b)
        ends_a, ends_b = a.ends[rows_a], b.ends[rows_b]
        rank_a, rank_b = common_ends(ends_a, ends_b) if a_drives else common_ends(ends_b, ends_a)[::-1]
        stops_a.append(rows_a[rank_a] + 1)
        stops_b.append(rows_b[rank_b] + 1)
    return np.sort(np.concatenate(stops_a)), np.sort(np.concatenate(stops_b))


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values))


def _groups(aligner: Aligner, block: pa.RecordBatch) -> pa.RecordBatch:
    """Ids of both sides and where each group stops in them."""
    a, b = aligner.encode(block.column("text").to_pylist())
    stops_a, stops_b = group_stops(a, b)
    cut = np.searchsorted(stops_a, a.bounds, side="right")
    per_text = np.diff(cut)
    columns = [_lists(a.ids, a.bounds), _lists(b.ids, b.bounds),
               _lists(stops_a - np.repeat(a.bounds[:-1], per_text), cut), _lists(stops_b - np.repeat(b.bounds[:-1], per_text), cut)]
    return pa.RecordBatch.from_arrays([block.column("doc_id"), *columns], ["doc_id", "a_ids", "b_ids", "a_stops", "b_stops"])


def _links(aligner: Aligner, block: pa.RecordBatch) -> pa.RecordBatch:
    """Counts and digest of the groups, and each distinct linked id pair with its number of links."""
    a, b = aligner.encode(block.column("text").to_pylist())
    stops_a, stops_b = group_stops(a, b)
    cut = np.searchsorted(stops_a, a.bounds, side="right")
    n_a, n_b = np.diff(stops_a, prepend=0), np.diff(stops_b, prepend=0)

    # Written in order, a group's tokens of A follow those of B of all groups before it.
    width = len(aligner.written) // 3
    code = np.empty(len(a.ids) + len(b.ids), np.int64)
    code[np.arange(len(a.ids)) + np.repeat(stops_b - n_b, n_a)] = a.ids
    code[np.arange(len(b.ids)) + np.repeat(stops_a, n_b)] = b.ids
    code[stops_a + stops_b - n_b - 1] += width
    code[stops_a + stops_b - 1] += 2 * width
    written, ends = aligner.written[code].tolist(), (a.bounds + b.bounds).tolist()
    digests = [hashlib.sha256(b"".join(written[i:j])[:-1]).hexdigest() if j > i else "" for i, j in zip(ends, ends[1:])]

    links = n_a * n_b
    group = np.repeat(np.arange(len(links)), links)
    place = np.arange(len(group)) - np.repeat(np.cumsum(links) - links, links)
    left, right = a.ids[(stops_a - n_a)[group] + place // n_b[group]], b.ids[(stops_b - n_b)[group] + place % n_b[group]]
    text = np.repeat(np.arange(len(cut) - 1), np.diff(cut))[group]
    size_a, size_b = len(aligner.a_bytes), len(aligner.b_bytes)
    pairs, times = np.unique((text * size_a + left) * size_b + right, return_counts=True)
    bounds = np.searchsorted(pairs, np.arange(len(cut)) * size_a * size_b)
    counts = [np.diff(a.bounds), np.diff(b.bounds), np.diff(cut), np.bincount(text, minlength=len(cut) - 1)]
    return pa.RecordBatch.from_arrays(
        [block.column("doc_id"), *(pa.array(c.astype(np.int64)) for c in counts), pa.array(digests, pa.string()),
         _lists(pairs % (size_a * size_b) // size_b, bounds), _lists(pairs % size_b, bounds), _lists(times.astype(np.int64), bounds)],
        ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "a_linked", "b_linked", "times"])


_aligners: dict[tuple[str, str], Aligner] = {}


def _aligned(docs: DataFrame, byte_file: str, piece_file: str, work, schema: str) -> DataFrame:
    """``work`` over blocks of ``docs``; the driver reads the tokenizers' files and ships them to the tasks."""
    ship_package(docs.sparkSession)
    with open(byte_file, encoding="utf-8") as a, open(piece_file, "rb") as b:
        definitions = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (byte_file, piece_file) not in _aligners:
            _aligners[byte_file, piece_file] = Aligner(*definitions.value)
        for block in blocks(batches):
            yield work(_aligners[byte_file, piece_file], block)

    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {schema}")


def token_groups(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ids of both tokenizers, and for each group the tokens of either side up to its end.

    ``byte_file`` defines a byte-level BPE tokenizer, which gets the text after a
    space, and ``piece_file`` a sentencepiece model that adds this space by itself.
    Null and empty texts, and texts that a tokenizer doesn't give back byte for
    byte, have empty lists.  Repeated rows come back each; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    lists = ", ".join(f"{name} array<long>" for name in ("a_ids", "b_ids", "a_stops", "b_stops"))
    return _aligned(rows, byte_file, piece_file, _groups, lists)


def link_counts(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How well the links of each document agree with those of all documents.

    Columns besides ``doc_id``: ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links``
    (pairs of tokens within a group), ``n_best`` (links to the partner that most
    documents link to this id of A, or to one of several such), ``count_sum`` (for
    each link, the number of documents with this id pair) and ``groups_sha256`` (of
    all groups in writing).  Documents without tokens have zeros and an empty
    digest; each repeated row counts as a document.  Files as for :func:`token_groups`.
    """
    spark = docs.sparkSession
    with passing_steps(spark, "alignment") as keep:
        rows = docs.select(F.struct(F.col(id_col), F.monotonically_increasing_id()).alias("doc_id"), F.col(text_col).alias("text"))
        linked = keep(_aligned(rows, byte_file, piece_file, _links,
                               "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                               "a_linked array<long>, b_linked array<long>, times array<long>"), "links")
        pairs = linked.select("doc_id", F.explode(F.arrays_zip("a_linked", "b_linked", "times")).alias("x")).select(
            "doc_id", F.col("x.a_linked").alias("a"), F.col("x.b_linked").alias("b"), F.col("x.times").alias("times"))
        held = keep(pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("docs")), "pair-counts")
        most = held.groupBy("a").agg(F.max("docs").alias("most"))
        rated = keep(held.join(F.broadcast(most), "a").select("a", "b", "docs", (F.col("docs") == F.col("most")).alias("best")), "rated-pairs")

        # Pairs of many documents are few and go to every task; only those of few documents are shuffled.
        per_scale = rated.groupBy(F.floor(F.log2("docs")).alias("scale")).count().orderBy(F.desc("scale")).collect()
        common, limit = 0, 1 << 62
        for scale in per_scale:
            common += scale["count"]
            if common > BROADCAST_ROWS:
                break
            limit = 1 << scale["scale"]
        often, seldom = F.broadcast(rated.filter(F.col("docs") >= limit)), rated.filter(F.col("docs") < limit)
        near = pairs.join(often, ["a", "b"], "left")
        sums = [F.sum(F.col("times") * F.col("docs")).alias("count_sum"), F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best")]
        parts = near.filter("docs is not null").groupBy("doc_id").agg(*sums)
        if limit > 1:
            rare = near.filter("docs is null").select("doc_id", "a", "b", "times").join(seldom, ["a", "b"])
            parts = parts.unionByName(rare.groupBy("doc_id").agg(*sums))
        totals = parts.groupBy("doc_id").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
        columns = ["n_a", "n_b", "n_groups", "n_links"]
        result = linked.select("doc_id", *columns, "groups_sha256").join(totals, "doc_id", "left").select(
            F.col("doc_id")[id_col].alias("doc_id"), *columns, *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")),
            "groups_sha256")
        return stored(result, "aligned-documents")


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens under two vocabularies, aligned, and how usual their links are in the corpus."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return link_counts(read_table(spark, folder, "documents"), *files)
