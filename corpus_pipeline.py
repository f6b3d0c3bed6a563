"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, documents so far, input folder) and returns what it
keeps; :func:`run` writes every stage's result and reads it back, so that a
failure costs one stage.  All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.llm import decontamination, near_duplicates, packing, pii, toxicity
from jobmart.llm.tables import read_table, small_side, stored


def _without(docs: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """``docs`` except those with the given ids; rows without an id stay."""
    return docs.join(small_side(stored(ids.select("doc_id").distinct(), name)), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    model = toxicity.train(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    toxic = toxicity.score(docs, model, ["doc_id"]).filter(F.col("score") >= toxicity.TOXIC_FROM)
    return _without(docs, toxic, "toxic")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the least id, of each group of near-duplicates."""
    return _without(docs, near_duplicates.near_duplicate_groups(docs).filter("not kept"), "copies")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark, neither word for word nor with a few words changed."""
    found = decontamination.contamination(docs, read_table(spark, sf_dir, "benchmark"), proximity=True)
    return _without(docs, found.filter("contaminated or n_near_hit > 0"), "contaminated")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind; ``n_chars`` follows the text."""
    clean = pii.redact(pii.find_personal_data(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every document's pieces in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder and return the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
