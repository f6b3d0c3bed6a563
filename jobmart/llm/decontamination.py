"""Find benchmark passages in a training corpus with a positional inverted index.

The corpus is cut into shards.  A shard's index row lists its terms, for every
term the ascending positions of its postings, and the first position of every
document.  The index is written once and serves any number of test sets.

Test items become windows of consecutive words.  For each shard, a window takes
the posting lists of its terms from the rarest up, shifts every list by the
term's offset in the window and intersects them; starts that survive all terms
are exact phrases.  Those that keep all terms but a few within a slightly wider
stretch are proximity matches.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.llm.tables import passing_steps, read_table, stored
from jobmart.llm.words import ALPHANUMERIC, blocks, split_words
from jobmart.session import ship_package

WINDOW_WORDS = 10
#: Text of test items looked up in one pass over the index; more items take more passes.
BYTES_PER_PASS = 2 << 20
#: Index rows of some 5 MB that go to a Python worker at a time.
SHARDS_AT_ONCE = 4
#: A proximity match has this many of a window's words within ``WINDOW_WORDS + SLACK_WORDS`` words.
NEAR_WORDS, SLACK_WORDS = 8, 3
#: Stretches that are compared with their windows at a time.
STRETCHES_AT_ONCE = 1 << 16

INDEX = "doc_ids array<long>, bounds array<int>, terms array<long>, ends array<int>, positions array<int>"


def _index_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        words = split_words(block.column("text"), ALPHANUMERIC, lower=True)
        hashes = words.hashes.view(np.int64)
        order = np.argsort(hashes, kind="stable").astype(np.int32)
        terms, counts = np.unique(hashes, return_counts=True)
        row = [block.column("doc_id"), pa.array(words.bounds.astype(np.int32)), pa.array(terms),
               pa.array(np.cumsum(counts).astype(np.int32)), pa.array(order)]
        lists = [pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values) for values in row]
        yield pa.RecordBatch.from_arrays(lists, ["doc_ids", "bounds", "terms", "ends", "positions"])


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: Callable[..., DataFrame] = stored) -> DataFrame:
    """Write the positional index of all documents through ``keep``, one row per shard of about 1 MB of text, and return it.

    Documents come in as they are, in any order; a null text has no words.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return keep(rows.mapInArrow(_index_rows, INDEX), "positional-index")


@dataclass
class Windows:
    """Distinct windows of some test items: terms row by row, their number, and which items have them."""

    terms: np.ndarray
    sizes: np.ndarray
    item: np.ndarray
    window: np.ndarray


def test_windows(items: pa.Array) -> Windows:
    """Every run of ``WINDOW_WORDS`` words of each item; an item of fewer words is one window."""
    words = split_words(items, ALPHANUMERIC, lower=True)
    rows, owners = [], []
    for i, (a, b) in enumerate(zip(words.bounds, words.bounds[1:])):
        for at in range(a, max(b - WINDOW_WORDS + 1, min(b, a + 1))):
            row = words.hashes[at : min(at + WINDOW_WORDS, b)]
            rows.append(np.concatenate([[len(row)], row.view(np.int64), np.zeros(WINDOW_WORDS - len(row), np.int64)]))
            owners.append(i)
    table, window = np.unique(np.array(rows, np.int64).reshape(-1, WINDOW_WORDS + 1), axis=0, return_inverse=True)
    return Windows(table[:, 1:], table[:, 0], np.array(owners, np.int64), window.ravel())


class ShardIndex:
    """One row of the index, with its posting lists."""

    def __init__(self, row: dict[str, np.ndarray]):
        self.doc_ids, self.bounds, self.terms, self.ends, self.positions = (
            row[name] for name in ("doc_ids", "bounds", "terms", "ends", "positions"))
        self.starts = np.concatenate([[0], self.ends[:-1]]).astype(np.int64)
        self.term_at = np.zeros(len(self.positions), np.int32)
        self.term_at[self.positions] = np.repeat(np.arange(len(self.terms), dtype=np.int32), self.ends - self.starts)

    def lookup(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each term in this shard, -1 if it has no postings, and the length of its list."""
        at = np.minimum(np.searchsorted(self.terms, terms), max(len(self.terms) - 1, 0))
        found = self.terms[at] == terms if len(self.terms) else np.zeros(terms.shape, bool)
        return np.where(found, at, -1), np.where(found, (self.ends - self.starts)[at] if len(self.terms) else 0, 0)

    def candidates(self, term: np.ndarray, offset: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Shifted postings of one term per window: (index of the window, start that the posting implies)."""
        counts = self.ends[term] - self.starts[term]
        which = np.repeat(np.arange(len(term)), counts)
        place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return which, self.positions[self.starts[term][which] + place].astype(np.int64) - offset[which]

    def phrases(self, tests: Windows) -> tuple[np.ndarray, np.ndarray]:
        """(window, first word) of every exact occurrence."""
        number, length = self.lookup(tests.terms)
        used = np.arange(tests.terms.shape[1]) < tests.sizes[:, None]
        possible = np.flatnonzero(((number >= 0) | ~used).all(1))
        rarest = np.argsort(np.where(used, length, np.iinfo(np.int64).max)[possible], axis=1, kind="stable")
        which, start = self.candidates(number[possible, rarest[:, 0]], rarest[:, 0])
        window = possible[which]
        doc = np.searchsorted(self.bounds, start, side="right") - 1
        inside = (start >= 0) & (start + tests.sizes[window] <= self.bounds[np.clip(doc + 1, 0, len(self.bounds) - 1)])
        which, window, start = which[inside], window[inside], start[inside]
        for k in range(1, tests.terms.shape[1]):
            offset = rarest[which, k]
            real = offset < tests.sizes[window]
            meets = ~real | (self.term_at[np.where(real, start + offset, 0)] == number[window, offset])
            which, window, start = which[meets], window[meets], start[meets]
        return window, start

    def near(self, tests: Windows) -> tuple[np.ndarray, np.ndarray]:
        """(window, first word) of stretches with at least ``NEAR_WORDS`` terms of a full window in any order."""
        number, length = self.lookup(tests.terms)
        full = np.flatnonzero((tests.sizes == WINDOW_WORDS) & ((number >= 0).sum(1) >= NEAR_WORDS))
        span = WINDOW_WORDS + SLACK_WORDS
        pairs = []
        # A match lacks at most WINDOW_WORDS - NEAR_WORDS terms, so it holds one of the rarest that occur.
        rarest = np.argsort(np.where(number >= 0, length, np.iinfo(np.int64).max)[full], axis=1, kind="stable")
        for k in range(WINDOW_WORDS - NEAR_WORDS + 1):
            term = number[full, rarest[:, k]]
            which, start = self.candidates(np.maximum(term, 0), rarest[:, k])
            pairs.append((full[which] * (len(self.positions) + WINDOW_WORDS) + start + WINDOW_WORDS)[term[which] >= 0])
        window, start = np.divmod(np.unique(np.concatenate(pairs)), len(self.positions) + WINDOW_WORDS)
        start -= WINDOW_WORDS
        ordered = np.full(number.shape, -1, np.int32)
        ordered[full] = np.take_along_axis(number[full], rarest, axis=1)
        width = span + SLACK_WORDS
        stretches = np.lib.stride_tricks.sliding_window_view(np.pad(self.term_at, width, constant_values=-2), width)
        # Fewer words of a passage than this may precede the document that holds the rest.
        doc = np.clip(np.searchsorted(self.bounds, start + WINDOW_WORDS - NEAR_WORDS, side="right") - 1, 0, len(self.bounds) - 2)
        enough = np.zeros(len(start), bool)
        for a in range(0, len(start), STRETCHES_AT_ONCE):
            close = np.arange(a, min(a + STRETCHES_AT_ONCE, len(start)))
            seen, missed = stretches[start[close] + span], np.zeros(len(close), np.int64)
            for k in range(WINDOW_WORDS):
                wanted = ordered[window[close], k]
                missed += (wanted < 0) | ~(seen == wanted[:, None]).any(1)
                left = missed <= WINDOW_WORDS - NEAR_WORDS
                close, seen, missed = close[left], seen[left], missed[left]
            at = start[close, None] - SLACK_WORDS + np.arange(width)
            seen = np.where((at >= self.bounds[doc[close]][:, None]) & (at < self.bounds[doc[close] + 1][:, None]), seen, -2)
            # Each word of the stretch serves one word of the window, and all lie within ``span`` words.
            terms = ordered[window[close]]
            earlier = np.tril(terms[:, :, None] == terms[:, None, :], -1).sum(2)
            for shift in range(SLACK_WORDS + 1):
                stretch = seen[:, shift : shift + span]
                met = ((stretch[:, None, :] == terms[:, :, None]).sum(2) > earlier) & (terms >= 0)
                enough[close[met.sum(1) >= NEAR_WORDS]] = True
        return window[enough], np.maximum(start[enough], self.bounds[doc[enough]])


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[ShardIndex]:
    names = ["doc_ids", "bounds", "terms", "ends", "positions"]
    for batch in batches:
        for i in range(batch.num_rows):
            lists = [batch.column(name)[i].values for name in names]
            yield ShardIndex({name: (values.fill_null(-1) if values.null_count else values).to_numpy(zero_copy_only=False)
                              for name, values in zip(names, lists)})


def _passages(shard: ShardIndex, tests: Windows, window: np.ndarray, start: np.ndarray, kind: str, items: np.ndarray) -> pa.RecordBatch:
    """Occurrences of windows, with those of one item that touch or overlap joined into one passage."""
    by_window = np.argsort(tests.window, kind="stable")
    ends = np.cumsum(np.bincount(tests.window, minlength=len(tests.sizes)))
    counts = np.diff(ends, prepend=0)[window]
    at = np.repeat(np.arange(len(window)), counts)
    item = tests.item[by_window[(ends[window] - counts)[at] + np.arange(len(at)) - np.repeat(np.cumsum(counts) - counts, counts)]]
    found = np.unique(np.stack([item, start[at], tests.sizes[window[at]]]), axis=1) if len(at) else np.zeros((3, 0), np.int64)
    item, start, size = found
    doc = np.searchsorted(shard.bounds, start, side="right") - 1
    new = np.ones(len(start), bool)
    new[1:] = (item[1:] != item[:-1]) | (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + size[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start))[: len(first)] - 1
    base = shard.bounds[doc[first]]
    end = np.minimum(start[last] + size[last], shard.bounds[doc[first] + 1])
    return pa.RecordBatch.from_arrays(
        [pa.array(shard.doc_ids[doc[first]]), pa.array(items[item[first]], pa.string()), pa.array([kind] * len(first), pa.string()),
         pa.array((start[first] - base).astype(np.int64)), pa.array((end - base).astype(np.int64))],
        ["doc_id", "item_id", "kind", "first_word", "end_word"])


def find_passages(index: DataFrame, tests: DataFrame, id_col: str = "item_id", text_col: str = "text", proximity: bool = True) -> DataFrame:
    """Passages of the indexed documents that test items contain: ``doc_id``, ``item_id``, ``kind``, ``first_word``, ``end_word``.

    ``kind`` is ``phrase`` for exact runs of words, and with ``proximity`` also
    ``near``.  Items without words, or with null text, match nothing; a null item
    id reads as an empty one.  The test set is taken in parts of bounded size.
    """
    spark = index.sparkSession
    ship_package(spark)
    tests = tests.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("item_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    size = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, math.ceil(size / BYTES_PER_PASS))
    found = None
    for part in range(passes):
        rows = tests.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part).toPandas()
        shared = spark.sparkContext.broadcast((test_windows(pa.array(rows["text"], pa.string())), rows["item_id"].to_numpy(object)))

        def match(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            windows, items = shared.value
            for shard in _shards(batches) if len(windows.sizes) else ():
                if len(shard.positions):
                    yield _passages(shard, windows, *shard.phrases(windows), "phrase", items)
                    if proximity:
                        yield _passages(shard, windows, *shard.near(windows), "near", items)

        matches = index.mapInArrow(match, "doc_id long, item_id string, kind string, first_word long, end_word long")
        found = matches if found is None else found.unionByName(matches)
    return found


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in exact and in near passages of the benchmark, and the items they come from."""
    return contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), proximity=True)


def contamination(docs: DataFrame, tests: DataFrame, proximity: bool = False) -> DataFrame:
    """One row per document: words, words in exact benchmark passages, and the items found.

    With ``proximity``, ``n_near_hit`` and ``n_near_items`` count the words and
    items of near passages, exact ones of full windows included.  Rows that
    repeat an id share their matches; null ids never match.
    """
    with passing_steps(docs.sparkSession, "contamination") as keep:
        return stored(_contamination(build_index(docs, keep=keep), tests, proximity, keep), "contaminated-documents")


def _contamination(index: DataFrame, tests: DataFrame, proximity: bool, keep: Callable[..., DataFrame]) -> DataFrame:
    documents = index.selectExpr("inline(transform(doc_ids, (d, i) -> named_struct('doc_id', d, "
                                 "'n_words', cast(bounds[i + 1] - bounds[i] as long))))")
    passages = keep(find_passages(index, tests, proximity=proximity), "passages", batch_rows=SHARDS_AT_ONCE)

    def matches(kind: str) -> DataFrame:
        found = passages.filter(F.col("kind") == kind)
        items = found.groupBy("doc_id").agg(F.sort_array(F.collect_set("item_id")).alias(f"{kind}_items"))
        words = (found.select("doc_id", F.explode(F.expr("sequence(first_word, end_word - 1)")).alias("word")).distinct()
                 .groupBy("doc_id").agg(F.count(F.lit(1)).alias(f"{kind}_hit")))
        return items.join(words, "doc_id")

    counts = lambda kind: (F.coalesce(f"{kind}_hit", F.lit(0)).cast("long"), F.greatest(F.size(f"{kind}_items"), F.lit(0)).cast("long"))
    hits, n_items = counts("phrase")
    columns = ["doc_id", "n_words", hits.alias("n_hit"), n_items.alias("n_items"),
               F.sha2(F.coalesce(F.concat_ws(",", "phrase_items"), F.lit("")), 256).alias("items_sha256"), (hits > 0).alias("contaminated")]
    rows = documents.join(matches("phrase"), "doc_id", "left")
    if proximity:
        rows = rows.join(matches("near"), "doc_id", "left")
        columns += [column.alias(name) for column, name in zip(counts("near"), ("n_near_hit", "n_near_items"))]
    return rows.select(*columns)
