"""Token counts of documents without building their id sequences.

A byte-level BPE tokenizer first cuts a text into pre-tokens and then splits
each pre-token on its own, so a text's token count is the sum over its distinct
pre-tokens of frequency times number of pieces.  Each task splits a distinct
pre-token once and joins the piece counts to the documents' frequencies.  The
table of piece counts stays with the task: splitting a pre-token again in
another task costs microseconds, less than shuffling its occurrences.

Only code points that Unicode assigned after the tokenizer library's tables were
made may be cut in another place than the library cuts them.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.llm.tables import read_table
from jobmart.llm.words import blocks
from jobmart.session import ship_package

#: How byte-level BPE cuts text: contractions, letters, digits, other signs, white space.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Piece counts that a Python worker keeps; it starts anew beyond, which changes no result.
KEPT_PRE_TOKENS = 1_000_000
#: Tokens beyond which a document doesn't fit the model's context.
TOKEN_LIMIT = 1024


class PieceCounter:
    """Counts tokens by distinct pre-token; added special tokens in a text count one each."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.pieces: dict[str, int] = {}

    def frequencies(self, text: str) -> tuple[int, Counter]:
        """Number of special tokens, and how often each pre-token occurs between them."""
        parts = self.special.split(text) if self.special else [text]
        found = Counter(PRE_TOKEN.findall(parts[0]))
        for part in parts[1:]:
            found.update(PRE_TOKEN.findall(part))
        return len(parts) - 1, found

    def count(self, texts: list[str]) -> list[int]:
        documents = [self.frequencies(text) for text in texts]
        if len(self.pieces) > KEPT_PRE_TOKENS:
            self.pieces = {}
        new = list(set().union(*(found for _, found in documents)).difference(self.pieces))
        encoded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self.pieces.update((token, len(e.ids)) for token, e in zip(new, encoded))
        pieces = self.pieces
        return [special + sum(n * pieces[token] for token, n in found.items()) for special, found in documents]


_counters: dict[str, PieceCounter] = {}


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``tokenizer_file`` is the definition of a byte-level BPE tokenizer; the
    driver reads it and ships it to the tasks.  A null text counts as empty and
    has no tokens; repeated rows are counted each; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counters.setdefault(tokenizer_file, None) or PieceCounter(definition.value)
        _counters[tokenizer_file] = counter
        for block in blocks(batches):
            counts = counter.count(block.column("text").fill_null("").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), block.column("n_bytes"), pa.array(counts, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context of 1,024 tokens."""
    counts = count_tokens(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
