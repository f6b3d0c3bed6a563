"""Toxicity scores by a factorization machine over hashed terms.

Terms are words and word beginnings, hashed to 64 bits.  Next to a weight, every
term has a short vector; the product of two terms' vectors weighs their occurring
together, so that an insult counts for more beside a mention of a group, which
no sum of single weights can say.

The model is fitted on a bounded sample of labelled documents and shipped to all
tasks; scoring reads every whole text once and shuffles nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.llm.tables import read_table, stored
from jobmart.llm.words import ALPHANUMERIC, blocks, mix, segment_hashes, split_words
from jobmart.session import ship_package

#: Labelled documents that the model is fitted on at most.
SAMPLE_DOCS = 12_000
#: Terms of the model: those most linked to the label by themselves, and the most common ones, which may tell something only beside others.
STRONG_TERMS, COMMON_TERMS = 2048, 1024
#: Word beginnings that are terms besides the whole word, in bytes.
BEGINNINGS = (4, 5, 6)
#: Documents of the sample that a term must occur in, and the least chi-squared of a strong term's link to the label.
LEAST_DOCS, LEAST_STRENGTH = 4, 15.0
FACTORS, EPOCHS, BATCH, RATE, DECAY = 8, 30, 256, 0.02, 1e-4
#: Steps that a fit takes even over a few documents.
LEAST_STEPS = 1000
#: Score from which a document counts as toxic.
TOXIC_FROM = 0.3


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, term) of every occurrence of a term."""
    words = split_words(texts, ALPHANUMERIC, lower=True)
    owner, size = words.owner, words.end - words.start
    owners, found = [owner], [words.hashes]
    for n in BEGINNINGS:
        long = size >= n
        owners.append(owner[long])
        found.append(mix(segment_hashes(words.data, words.start[long], words.start[long] + n) + np.uint64(n)))
    return np.concatenate(owners), np.concatenate(found).view(np.int64)


def known_terms(chosen: np.ndarray, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, place in ``chosen``) of the terms that are among the sorted ``chosen``."""
    owner, found = terms(texts)
    at = np.searchsorted(chosen, found)
    known = chosen[np.minimum(at, len(chosen) - 1)] == found if len(chosen) else np.zeros(len(found), bool)
    return np.divmod(np.unique(owner[known] * len(chosen) + at[known]), max(len(chosen), 1))


@dataclass
class FactorizationMachine:
    """Logistic model with pairwise interactions over the presence of ``terms`` (sorted)."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Chance of each text to be toxic; a text without known terms gets that of the bias."""
        text, term = known_terms(self.terms, texts)
        n = len(texts)
        total = self.bias + np.bincount(text, self.weights[term], n)
        for vector in self.vectors.T:
            total += 0.5 * (np.bincount(text, vector[term], n) ** 2 - np.bincount(text, vector[term] ** 2, n))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit(terms: np.ndarray, x: np.ndarray, toxic: np.ndarray, seed: int = 3) -> FactorizationMachine:
    """Fit the machine to documents, whose rows of ``x`` mark with 1 which of the sorted ``terms`` they hold."""
    random = np.random.default_rng(seed)
    share = np.clip(toxic.mean() if len(toxic) else 0.0, 1e-3, 1 - 1e-3)
    parameters = [np.array([np.log(share / (1 - share))], np.float32), np.zeros(len(terms), np.float32),
                  random.normal(0, 0.05, (len(terms), FACTORS)).astype(np.float32)]
    slope, square, step = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters], 0
    batches = max(1, len(toxic) // BATCH)
    for _ in range(max(EPOCHS, LEAST_STEPS // batches) if len(toxic) else 0):
        order = random.permutation(len(toxic))
        for part in np.array_split(order, batches):
            bias, weights, vectors = parameters
            sample = x[part].astype(np.float32)
            sums = sample @ vectors
            raw = bias + sample @ weights + 0.5 * (sums**2 - sample @ vectors**2).sum(1)
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - toxic[part]).astype(np.float32) / len(part)
            pull = sample.T @ error
            gradients = [error.sum(keepdims=True), pull + DECAY * weights,
                         sample.T @ (error[:, None] * sums) - pull[:, None] * vectors + DECAY * vectors]
            step += 1
            for p, g, m, v in zip(parameters, gradients, slope, square):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return FactorizationMachine(terms, float(parameters[0][0]), parameters[1], parameters[2])


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents and toxic documents of each term, by block."""
    for block in blocks(batches):
        owner, found = terms(block.column("text"))
        order = np.lexsort((owner, found))
        owner, found = owner[order], found[order]
        first = np.ones(len(found), bool)
        first[1:] = (owner[1:] != owner[:-1]) | (found[1:] != found[:-1])
        distinct, number = np.unique(found[first], return_inverse=True)
        hits = np.bincount(number, block.column("toxic").to_numpy()[owner[first]], len(distinct)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(distinct), pa.array(np.bincount(number, minlength=len(distinct))), pa.array(hits)], ["term", "docs", "hits"])


def train(docs: DataFrame, labels: DataFrame) -> FactorizationMachine:
    """Fit on at most ``SAMPLE_DOCS`` labelled documents, a random sample that a hash of the id picks.

    Terms take part if their presence differs between the classes, or if they are common; these need no link to the label of their own.
    """
    ship_package(docs.sparkSession)
    sample = (labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter("toxic in (0, 1) and doc_id is not null").distinct()
              .orderBy(F.xxhash64("doc_id"), "toxic").limit(SAMPLE_DOCS))
    rows = stored(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("toxic", "text"), "toxicity-sample")
    size, toxic = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    share = toxic / max(size, 1)
    excess = F.col("hits") - F.col("docs") * share
    strength = excess * excess / (F.col("docs") * max(share * (1 - share), 1e-9))
    counts = stored(rows.mapInArrow(_term_counts, "term long, docs long, hits long").groupBy("term").agg(F.sum("docs").alias("docs"), F.sum("hits").alias("hits"))
                    .filter(F.col("docs") >= LEAST_DOCS).select("term", "docs", strength.alias("strength")), "toxicity-terms")
    strong = counts.filter(F.col("strength") >= LEAST_STRENGTH).orderBy(F.desc("strength"), "term").limit(STRONG_TERMS)
    common = counts.orderBy(F.desc("docs"), "term").limit(COMMON_TERMS)
    chosen = np.unique(np.array([row["term"] for row in strong.union(common).select("term").collect()], np.int64))

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            text, term = known_terms(chosen, block.column("text"))
            ends = np.searchsorted(text, np.arange(block.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([block.column("toxic"), pa.ListArray.from_arrays(pa.array(ends), pa.array(term))], ["toxic", "terms"])

    found = rows.mapInArrow(present, "toxic int, terms array<long>").toArrow()
    lists = found.column("terms").combine_chunks()
    x = np.zeros((len(lists), len(chosen)), np.uint8)
    x[np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()] = 1
    return fit(chosen, x, found.column("toxic").to_numpy().astype(np.float32))


def score(docs: DataFrame, model: FactorizationMachine, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of every row and its ``score``; null text scores as empty text."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "_text"):
            columns = [block.column(i) for i in range(len(keep))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(shared.value.scores(block.column("_text")))], [*keep, "score"])

    rows = docs.select(*keep, F.col("text").alias("_text"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(run, schema + ", score double")


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learned from, a quarter of all."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document under a model that never saw the held-out quarter's labels."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    scored = score(docs, train(docs, labels.filter(~held_out(F.col("doc_id")))), ["doc_id"])
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
