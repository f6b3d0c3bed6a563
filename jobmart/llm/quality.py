"""Quality rules whose cutoffs come with a guarantee against rejecting good text.

Signals of poor text are measured on every document.  For each stratum, such as
a language, labelled documents held out for the purpose decide how strict each
signal's rule may be: a cutoff is used only if an exact binomial test shows, at
the chosen confidence, that it rejects at most the allowed share of good
documents.  The confidence is divided among all strata (Bonferroni), and within a stratum
cutoffs are tested from the mildest on until one fails, which needs no further
correction.  Of the cutoffs that passed, the one that tells poor from good text
best is used.  Where labels are too few, no cutoff passes and no rule applies.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.llm.tables import read_table, small_side, stored
from jobmart.llm.words import NON_SPACE, blocks, mix, segment_hashes, split_words, windows
from jobmart.session import ship_package

#: Share of good documents that the rules may reject in a stratum, and the chance that any stratum rejects more.
FALSE_REJECTIONS, ERROR = 0.01, 0.05
REPEAT_WORDS = 5
LEAST_WORDS, MOST_REPEATED_PERCENT = 10, 20

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_CODE_POINT = (np.arange(256) & 0xC0) != 0x80
_UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_MARK = np.isin(np.arange(256), np.frombuffer(b"!?", np.uint8))
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks", "n_echoes", "text_hash"]


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of marked places between neighbouring offsets."""
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])


def _repeated(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur twice or more in their text, and which of these are not the first."""
    key = mix(hashes + mix(owner.astype(np.uint64)))
    _, first, number, counts = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
    later = np.ones(len(key), bool)
    later[first] = False
    return counts[number] > 1, later


def _measures(texts: pa.Array) -> list[np.ndarray]:
    words = split_words(texts, NON_SPACE)
    data, offsets, n = words.data, words.texts, len(texts)
    inside = NON_SPACE[data]

    breaks = np.flatnonzero(data == 10)
    start = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    end = np.sort(np.concatenate([offsets[1:], breaks]))
    filled = np.concatenate([[0], np.cumsum(inside)])
    real = filled[end] > filled[start]
    start, end = start[real], end[real]
    line_owner = np.searchsorted(offsets, start, side="right") - 1
    repeats = _repeated(line_owner, segment_hashes(data, start, end))[1]

    at, hashes = windows(words, REPEAT_WORDS)
    twice = at[_repeated(np.searchsorted(words.bounds, at, side="right") - 1, hashes)[0]]
    depth = np.bincount(twice, minlength=len(words.start) + 1) - np.bincount(twice + REPEAT_WORDS, minlength=len(words.start) + 1)
    covered = np.cumsum(depth)[: len(words.start)] > 0

    echoes = np.zeros(len(words.start), bool)
    echoes[1:] = words.hashes[1:] == words.hashes[:-1]
    echoes[words.bounds[:-1][words.counts > 0]] = False

    count = lambda flags: _per_text(flags, offsets)
    return [words.counts, count(inside & _CODE_POINT[data]), count(_SYMBOL[data]), np.bincount(line_owner[repeats], minlength=n),
            _per_text(covered, words.bounds), np.bincount(line_owner, minlength=n), count(_UPPER[data]), count(_MARK[data]),
            _per_text(echoes, words.bounds), segment_hashes(data, offsets[:-1], offsets[1:]).view(np.int64)]


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang") -> DataFrame:
    """Counts of every whole text that the rules read, one row per row of ``docs``; null text counts as empty."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), block.column("stratum"),
                                              *(pa.array(x.astype(np.int64)) for x in _measures(block.column("text")))],
                                             ["doc_id", "stratum", *MEASURES])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(stratum_col).cast("string"), F.lit("")).alias("stratum"),
                       F.col(text_col).alias("text"))
    return stored(rows.mapInArrow(run, "doc_id long, stratum string, " + ", ".join(f"{m} long" for m in MEASURES)), "quality-measures")


def severity() -> Column:
    """The strongest signal of poor text in percent, from 0 to 100.

    Signals are symbols and capitals among a text's characters, exclamation and
    question marks per word, repeated lines, words in repeated runs, and words
    that echo the word before.  A fifth of all characters being symbols counts in full.
    """
    share = lambda part, whole: F.least(F.lit(100), F.expr(f"coalesce(100 * {part} div nullif({whole}, 0), 0)"))
    return F.greatest(share("5 * n_symbols", "word_chars"), share("n_upper", "word_chars"), share("n_marks", "n_words"),
                      share("n_dup_lines", "n_lines"), share("n_repeat_words", "n_words"), share("n_echoes", "n_words")).cast("int")


def at_most(k: int, n: int, rate: float) -> float:
    """Chance that ``k`` or fewer of ``n`` independent cases occur, each at ``rate`` (exact binomial tail)."""
    if k >= n * rate:
        return 1.0
    i = np.arange(1, k + 1)
    steps = np.log((n - i + 1) / i) + math.log(rate / (1 - rate))
    return float(np.exp(n * math.log1p(-rate) + np.concatenate([[0.0], np.cumsum(steps)])).sum())


def certified_cutoff(good: np.ndarray, poor: np.ndarray, rate: float, error: float) -> int:
    """Largest severity to keep, from the counts of good and poor texts by severity (0 to 100); 100 keeps all.

    Cutoffs are tried from 99 down; the first that can't be shown to reject at
    most ``rate`` of good texts ends the search.
    """
    n, best, gain = int(good.sum()), 100, 0
    for cutoff in range(99, -1, -1):
        rejected = int(good[cutoff + 1 :].sum())
        if at_most(rejected, n, rate) > error:
            break
        if poor[cutoff + 1 :].sum() - rejected > gain:
            best, gain = cutoff, poor[cutoff + 1 :].sum() - rejected
    return best


def choose_cutoffs(measures: DataFrame, labels: DataFrame) -> DataFrame:
    """``stratum`` and ``cutoff`` from labelled documents (``doc_id``, ``quality`` 1 for good, 0 for poor).

    Copies of a text count once, since they aren't independent cases.
    """
    known = labels.select("doc_id", "quality").filter("quality in (0, 1)").distinct()
    texts = (measures.join(known, "doc_id").groupBy("stratum", "text_hash")
             .agg(F.max(severity()).alias("severity"), F.max("quality").alias("quality")))
    counts = stored(texts.groupBy("stratum", "severity", "quality").agg(F.count(F.lit(1)).alias("texts")), "severity-counts")
    strata = max(1, counts.select("stratum").distinct().count())

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        by = [np.bincount(part["severity"], part["texts"], 101) for part in (rows[rows["quality"] == q] for q in (1, 0))]
        return pd.DataFrame({"stratum": rows["stratum"].iloc[:1], "cutoff": [certified_cutoff(*by, FALSE_REJECTIONS, ERROR / strata)]})

    return stored(counts.groupBy("stratum").applyInPandas(choose, "stratum string, cutoff int"), "cutoffs")


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Measures, base verdict and final verdict of every document.

    ``base_failed`` marks texts of under ten words or with a fifth of their words
    in repeated runs.  ``kept`` is false for these and for texts whose severity
    exceeds their language's certified cutoff.  Null or empty text fails the base;
    a null language is a stratum of its own; repeated rows are judged each.
    """
    measures = measure(docs)
    cutoffs = small_side(choose_cutoffs(measures, labels))
    base = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED_PERCENT)
    return (measures.join(cutoffs, "stratum", "left").withColumn("severity", severity()).withColumn("base_failed", base)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & (F.col("severity") <= F.coalesce("cutoff", F.lit(100)))).alias("kept"), "severity"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether the certified rules keep it."""
    return judge_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
