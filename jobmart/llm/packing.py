"""Pack tokenised documents into training sequences of fixed length.

Documents become pieces: whole documents, or stretches of a sequence's length
where a document is longer.  Packing is hierarchical.  Each partition packs its
pieces by best fit and emits the bins that are nearly full.  What lies in
underfull bins moves up the tree, is merged with that of other partitions and
packed again, until one partition holds the rest or merging saves nothing more.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.llm.tables import read_table, stored
from jobmart.llm.words import NON_SPACE, blocks, split_words
from jobmart.session import ship_package

SEQUENCE_TOKENS = 2048
#: The id that ends every document.
END_ID = 0
#: Pieces that one task packs; they take about 50 bytes each.
TASK_PIECES = 250_000
#: Bins filled to this share leave the tree before its last level.
NEARLY_FULL = 0.995
#: Tokenised words that a Python worker keeps; it starts anew beyond, which changes no result.
KEPT_WORDS = 600_000

#: How the word tokenizer cuts lower-case ASCII text.
PRE_TOKEN = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")

#: Letters below need no Unicode normalisation and have a lower case of their own.
PLAIN_BELOW = "\u0130"

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def merger_of(tokenizer) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The same merges over pre-tokens that a space closes, and which ids close one.

    The vocabulary marks the end of a pre-token; a space can stand for that mark
    since pre-tokens hold none.  Merging a long list this way takes a fraction of
    the tokenizer's time.
    """
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(shown)))}
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    ranks = {}
    for piece, number in tokenizer.get_vocab(with_added_tokens=True).items():
        if piece not in special:
            ranks[bytes(byte_of[c] for c in piece.removesuffix("</w>")) + b" " * piece.endswith("</w>")] = number
    closes = np.zeros(max(ranks.values()) + 1, bool)
    closes[[number for piece, number in ranks.items() if len(piece) > 1 and piece.endswith(b" ")]] = True
    return tiktoken.Encoding("pre-tokens", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={}), closes


class WordTokenizer:
    """Ids of texts under a tokenizer that drops white space, so that words between it can be encoded one by one."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merger, self.closes = merger_of(self.tokenizer)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.words = 0
        self.ids = np.zeros(1 << 20, np.int32)
        self.ends = np.zeros(1 << 18, np.int64)

    def _learn(self, hashes: list[int], words: list[str]) -> None:
        """Keep the ids of new words: common ones through ``merger`` in one call, others through the tokenizer."""
        plain, parts, counts, rest = [], [], [], []
        for i, word in enumerate(words):
            if word.isalpha() and max(word) < PLAIN_BELOW:
                parts.append(word)
                counts.append(1)
            elif word.isascii() and "<|" not in word:
                cut = PRE_TOKEN.findall(word.lower())
                parts += cut
                counts.append(len(cut))
            else:
                rest.append(i)
                continue
            plain.append(i)
        parts.append("")
        ids = np.array(self.merger.encode_ordinary(" ".join(parts).lower()), np.int32)
        last = np.flatnonzero(self.closes[ids]) + 1
        self._keep([hashes[i] for i in plain], ids, last[np.cumsum(counts, dtype=np.int64) - 1])
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast([words[i] for i in rest], add_special_tokens=False)]
        self._keep([hashes[i] for i in rest], np.array([x for e in encoded for x in e], np.int32), np.cumsum([len(e) for e in encoded]))

    def _keep(self, hashes: list[int], ids: np.ndarray, ends: np.ndarray) -> None:
        used, words = int(self.ends[self.words]), len(hashes)
        while used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while self.words + words >= len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        self.ids[used : used + len(ids)] = ids
        self.ends[self.words + 1 : self.words + 1 + words] = used + ends
        self.known.update(zip(hashes, range(self.words, self.words + words)))
        self.words += words

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, each text closed by ``END_ID``, and the ``n + 1`` bounds."""
        words = split_words(texts, NON_SPACE)
        distinct, first, number = np.unique(words.hashes, return_index=True, return_inverse=True)
        keys = distinct.tolist()
        if len(self.known) > KEPT_WORDS:
            self._forget()
        new = [i for i, key in enumerate(keys) if key not in self.known]
        spans, data = zip(words.start[first[new]].tolist(), words.end[first[new]].tolist()), words.data.tobytes()
        self._learn([keys[i] for i in new], [data[a:b].decode() for a, b in spans])
        entry = np.array(list(map(self.known.__getitem__, keys)), np.int64)[number]
        ends = self.ends
        counts = ends[entry + 1] - ends[entry]
        places = np.concatenate([[0], np.cumsum(counts)])
        closing = np.arange(len(words.bounds) - 1)
        bounds = places[words.bounds] + np.arange(len(words.bounds))
        ids = np.full(bounds[-1], END_ID, np.uint32)
        inner = np.ones(len(ids), bool)
        inner[bounds[closing + 1] - 1] = False
        ids[inner] = self.ids[np.repeat(ends[entry] - places[:-1], counts) + np.arange(places[-1])]
        return ids, bounds


_tokenizers: dict[str, WordTokenizer] = {}


def cut_pieces(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Pieces of all documents: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, and with ``with_ids`` the ``ids``.

    A document is its ids and a closing ``END_ID``; null text is empty.  Only
    documents longer than a sequence are cut.  Rows that repeat a document are
    packed again; a null id is kept.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_file not in _tokenizers:
            _tokenizers[tokenizer_file] = WordTokenizer(definition.value)
        for block in blocks(batches):
            ids, bounds = _tokenizers[tokenizer_file].encode(block.column("text"))
            sizes = np.diff(bounds)
            pieces = -(-sizes // SEQUENCE_TOKENS)
            doc = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * SEQUENCE_TOKENS
            length = np.minimum(sizes[doc] - start, SEQUENCE_TOKENS)
            at = bounds[doc] + start
            data = ids.astype("<u4")
            sums = [zlib.crc32(data[a : a + n]) for a, n in zip(at.tolist(), length.tolist())]
            columns = [block.column("doc_id").take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(sums, pa.int64())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                ends = np.append(at, bounds[-1]).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(ids.astype(np.int32))))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(cut, PIECE + ", ids array<int>" * with_ids)


def best_fit(lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack lengths, longest first, each into the fullest bin that takes it: (bin, offset) of each and the fill of each bin."""
    bin_of, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    fills: list[int] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms: list[int] = []
    order = np.argsort(-lengths, kind="stable")
    for i, length in zip(order.tolist(), lengths[order].tolist()):
        k = bisect_left(rooms, length)
        if k < len(rooms):
            room = rooms[k]
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms.pop(k)
        else:
            room, chosen = capacity, len(fills)
            fills.append(0)
        bin_of[i], offset[i] = chosen, fills[chosen]
        fills[chosen] += length
        room -= length
        if room:
            if not by_room[room]:
                insort(rooms, room)
            by_room[room].append(chosen)
    return bin_of, offset, np.array(fills, np.int64)


def _level(pieces: DataFrame, level: int, partitions: int, last: bool) -> DataFrame:
    """Pack each partition; pieces of bins that should be tried again have no ``sequence_id``."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [batch for batch in batches if batch.num_rows]
        if not rows:
            return
        table = pa.Table.from_batches(rows)
        bins, offset, fills = best_fit(table.column("length").to_numpy())
        done = (fills >= NEARLY_FULL * SEQUENCE_TOKENS)[bins] | last
        first = (level << 56) + (TaskContext.get().partitionId() << 32)
        yield from (table.append_column("sequence_id", pa.array(first + bins, mask=~done))
                    .append_column("offset", pa.array(offset)).combine_chunks().to_batches(max_chunksize=10_000))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return stored(pieces.repartition(partitions).mapInArrow(pack, schema + ", sequence_id long, offset long"), "packed")


def pack_pieces(pieces: DataFrame) -> DataFrame:
    """Place stored pieces of ``length`` up to ``SEQUENCE_TOKENS``: adds ``sequence_id`` and the gapless ``offset`` there."""
    packed, level, before = None, 0, None
    while True:
        count = pieces.count()
        partitions = max(1, -(-count // TASK_PIECES))
        last = partitions == 1 or (before is not None and count > 0.9 * before)
        placed = _level(pieces, level, partitions, last)
        done = placed.filter("sequence_id is not null")
        packed = done if packed is None else packed.unionByName(done)
        if last:
            return packed
        pieces = placed.filter("sequence_id is null").drop("sequence_id", "offset")
        before, level = count, level + 1


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's pieces in sequences of at most 2,048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_pieces(stored(cut_pieces(docs, tokenizer), "pieces"))
