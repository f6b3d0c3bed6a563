"""Find licence notices in texts by the positions of their rarest words.

A notice is a run of words with a key phrase that every copy must hold, such as
``apache license``.  The corpus decides which word of each key phrase is rarest
(highest inverse document frequency).  A file is looked up by these words alone:
each posting, shifted by the word's offset in the notice, gives a place where the
notice may start; the key phrase is verified there word by word, and the share of
the notice's other words that stand where they should is the score.

Everything is a column expression; only the document frequencies of the few
notice words are gathered before the second step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.llm.tables import read_table, stored

#: Phrases that always count: words and label.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Usual notices by label: the notice's words and the key phrase within them.
NOTICES = {
    "agpl": ("licensed under the gnu affero general public license", "affero general public license"),
    "apache-2.0": ("licensed under the apache license version 2 0", "apache license"),
    "bsd": ("distributed under the bsd license", "bsd license"),
    "cc-by-nc": ("licensed under cc by nc", "cc by nc"),
    "cc-by-nd": ("licensed under cc by nd", "cc by nd"),
    "cc-by-sa": ("licensed under cc by sa", "cc by sa"),
    "cc0": ("dedicated to the public domain under cc0", "under cc0"),
    "epl": ("licensed under the eclipse public license", "eclipse public license"),
    "gpl-3.0": ("licensed under the gnu general public license version 3", "general public license version 3"),
    "lgpl": ("licensed under the gnu lesser general public license", "lesser general public license"),
    "mit": ("released under the mit license", "mit license"),
    "mpl-2.0": ("subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
}
#: Passages of the licences themselves, which need not name the licence: label, words and key phrase.
PASSAGES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
     "free of charge to any person obtaining a copy of this software"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "use in source and binary forms"),
    ("cc-by-nc", "attribution noncommercial 4 0 international", "attribution noncommercial"),
    ("cc-by-nd", "attribution noderivatives 4 0 international", "attribution noderivatives"),
    ("cc-by-sa", "attribution sharealike 4 0 international", "attribution sharealike"),
]
#: SPDX identifiers by label, alone or within an expression.  Names that also mean something else need the tag or each other.
IDENTIFIERS = {
    "agpl": ["agpl 3 0"], "bsd": ["bsd 2 clause", "bsd 3 clause", "identifier 0bsd"], "cc0": ["cc0 1 0"], "epl": ["epl 1 0", "epl 2 0"],
    "apache-2.0": ["license identifier apache 2 0", "mit or apache 2 0", "apache 2 0 or mit"],
    "gpl": ["gpl 2 0"], "gpl-3.0": ["gpl 3 0"], "lgpl": ["lgpl 2 1", "lgpl 3 0"],
    "mit": ["license identifier mit", "mit or apache 2 0", "apache 2 0 or mit"], "mpl-2.0": ["mpl 2 0"],
}
#: Bytes between words once A-Z count as letters.
BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words_array(words: list[str]) -> Column:
    return F.array(*map(F.lit, words))


def _patterns() -> list[tuple[str, bool, list[str], list[str]]]:
    """(label, base, notice words, key words) of every phrase and notice."""
    base = [(label, True, phrase.split(), phrase.split()) for phrase, label in BASE_PHRASES.items()]
    notices = [(label, notice, key) for label, (notice, key) in NOTICES.items()] + PASSAGES
    tagged = [(label, name, name) for label, names in IDENTIFIERS.items() for name in names]
    return base + [(label, False, notice.split(), key.split()) for label, notice, key in notices + tagged]


def _offset(words: list[str], part: list[str]) -> int:
    return next(i for i in range(len(words)) if words[i : i + len(part)] == part)


def split_files(files: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Number of words of each file, its key-phrase words, and all words of files that may hold a key phrase."""
    keys = [key for _, _, _, key in _patterns()]
    vocabulary = sorted({word for key in keys for word in key})
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.array_remove(F.split(F.lower(text), BREAKS, -1), "")
    counted = files.select(F.col(id_col).alias("doc_id"), words.alias("words")).select(
        "doc_id", F.size("words").cast("long").alias("n_words"), "words", F.array_intersect("words", _words_array(vocabulary)).alias("found"))
    complete = F.lit(False)
    for key in keys:
        complete = complete | (F.size(F.array_intersect("found", _words_array(key))) == len(set(key)))
    return stored(counted.select("doc_id", "n_words", "found", F.when(complete, F.col("words")).alias("words")), "licence-words")


def _places(label: str, base: bool, notice: list[str], key: list[str], rarest: str) -> Column:
    """Where the key phrase stands, looked up by the postings of its rarest word, with the notice's score there."""
    shift, before = key.index(rarest), _offset(notice, key)
    postings = F.filter(F.transform("words", lambda word, i: F.when(word == rarest, i - shift)), lambda start: start >= 0)
    starts = F.filter(postings, lambda start: F.slice("words", start + 1, len(key)) == _words_array(key))

    def place(start: Column) -> Column:
        meets = [F.when(start + (k - before) >= 0, F.get("words", start + (k - before)) == word) for k, word in enumerate(notice)]
        share = sum((F.coalesce(m, F.lit(False)).cast("int") for m in meets), F.lit(0)) / len(notice)
        return F.struct(F.lit(label).alias("label"), F.lit(base).alias("base"), start.cast("long").alias("start"), share.alias("score"))

    return F.when(F.array_contains("found", rarest), F.transform(starts, place)).otherwise(F.array())


def scan_licenses(files: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per file: ``doc_id``, ``n_words``, ``places`` of key phrases, ``labels`` and ``score``.

    ``places`` holds label, whether it is a base phrase, the first word's number
    and the share of the notice found there.  Null text has no words; repeated
    rows are scanned each.
    """
    split = split_files(files, id_col, text_col)
    frequency = dict(split.select(F.explode("found").alias("word")).groupBy("word").count().collect())
    rarest = lambda key: min(key, key=lambda word: (frequency.get(word, 0), word))
    found = [_places(label, base, notice, key, rarest(key)) for label, base, notice, key in _patterns()]
    places = F.when(F.col("words").isNotNull(), F.concat(*found)).otherwise(F.array())
    kind = "array<struct<label:string,base:boolean,start:bigint,score:double>>"
    return (split.select("doc_id", "n_words", places.cast(kind).alias("places"))
            .withColumn("labels", F.array_sort(F.array_distinct("places.label")))
            .withColumn("score", F.coalesce(F.array_max("places.score"), F.lit(0.0))))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    scanned = scan_licenses(read_table(spark, folder, "documents"))
    base = scanned.withColumn("base", F.filter("places", lambda place: place["base"]))
    joined = lambda labels: F.concat_ws(",", labels)
    return base.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"), joined(F.array_sort(F.array_distinct("base.label"))).alias("base_labels"),
        joined(F.col("labels")).alias("labels"), "score")
