"""Models over the trusted layer: industry from posting text, salary from posting attributes.

Both are Spark ML pipelines, so training is a series of distributed passes
(term hashing needs no vocabulary pass) and scoring is a narrow map.  A fixed
20% of the labelled rows, chosen by a hash of a row's key before training,
is held out; the hold-out score is logged and stored as a one-row
``metrics`` table beside the saved model.
"""

from __future__ import annotations

import json
import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.functions.text import nfc, norm_key
from jobmart.functions.values import first_int, salary_fields
from jobmart.plans.inputs import trusted
from jobmart.session import checkpoint_root, fresh_dir
from jobmart.sources.layers import write_layer

LOG = logging.getLogger(__name__)
HOLDOUT_BUCKETS = 5
# Predictions are positive, in million VND.
LEAST_SALARY = 0.001
# Training rows per task; the trees keep a number per feature of each, about 5 KB a row.
TRAINING_ROWS = 50_000
WORD_PATTERN = "[^\\p{L}\\p{M}\\p{N}]+"


def in_holdout(key: Column) -> Column:
    """The fixed 20% of rows whose key hashes to bucket 0 of 5."""
    return F.pmod(F.xxhash64(key.cast("string")), F.lit(HOLDOUT_BUCKETS)) == 0


def _store(spark: SparkSession, name: str, model: PipelineModel, metrics: dict) -> str:
    folder = fresh_dir(spark, name)
    model.write().overwrite().save(f"{folder}/model")
    write_layer(spark.createDataFrame([(json.dumps(metrics),)], "metrics string"), f"{folder}/metrics")
    LOG.info("%s hold-out: %s (model in %s)", name, metrics, folder)
    return folder


def industry_pipeline() -> Pipeline:
    """Tokens of title and description, hashed term frequencies, IDF, multinomial logistic regression.

    Rows without a label (the crawled postings) keep their place, so the
    fitted pipeline scores them.
    """
    return Pipeline(stages=[
        StringIndexer(inputCol="industry", outputCol="label", handleInvalid="keep"),
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=WORD_PATTERN, gaps=True, toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << 16),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
    ])


def posting_text(df: DataFrame) -> DataFrame:
    return df.withColumn("text", nfc(F.concat_ws(" ", F.col("job_title"), F.col("job_responsibilities"))))


def train_industry(rows: DataFrame) -> tuple[PipelineModel, dict]:
    """Fit on feed rows with a single industry outside the hold-out; return the model and its accuracy.

    ``rows`` carries the ``text`` column of ``posting_text``.
    """
    labelled = rows.filter(
        F.col("source_batch").isNotNull() & F.col("industry").isNotNull() & ~F.col("industry").contains(","))
    train = labelled.filter(~in_holdout(F.col("url_job")))
    test = labelled.filter(in_holdout(F.col("url_job")))
    model = industry_pipeline().fit(train)
    scored = model.transform(test)
    counts = scored.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("prediction") == F.col("label")).alias("hit")).first()
    accuracy = counts.hit / counts.n if counts.n else None
    return model, {"holdout_rows": counts.n, "accuracy": accuracy}


def industry_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Predicted industry of every crawled posting, from a model trained on the feed."""
    # Each fitting stage passes over its input; the narrow text table is
    # checkpointed once so no pass re-runs the cleaning of both sources.
    checkpoint_root(spark)
    rows = posting_text(trusted(spark, base).select(
        "job_id", "url_job", "source_batch", "industry", "job_title", "job_responsibilities")).select(
        "job_id", "url_job", "source_batch", "industry", "text").checkpoint()
    model, metrics = train_industry(rows)
    _store(spark, "industry_classifier", model, metrics)
    labels = model.stages[0].labels
    web = rows.filter(F.col("source_batch").isNull())
    scored = model.transform(web)
    named = IndexToString(inputCol="prediction", outputCol="predicted_industry", labels=labels).transform(scored)
    return named.select("job_id", "url_job", "predicted_industry")


def salary_features(rows: DataFrame) -> DataFrame:
    """Title text and the categorical and numeric attributes the salary model reads."""
    return rows.select(
        "job_id", "url_job", "salary",
        nfc(F.coalesce(F.col("job_title"), F.lit(""))).alias("title"),
        F.coalesce(F.col("career_level"), F.lit("?")).alias("level"),
        F.coalesce(norm_key("job_city"), F.lit("?")).alias("city"),
        F.coalesce(F.col("company_scale"), F.lit("?")).alias("scale"),
        F.coalesce(first_int("year_of_experience"), F.lit(-1)).cast("double").alias("years"),
    )


def salary_pipeline() -> Pipeline:
    """Hashed title words and attributes with experience years, gradient-boosted trees on log salary."""
    return Pipeline(stages=[
        RegexTokenizer(inputCol="title", outputCol="tokens", pattern=WORD_PATTERN, gaps=True, toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="title_tf", numFeatures=1 << 10),
        FeatureHasher(inputCols=["level", "city", "scale"], outputCol="attrs", numFeatures=1 << 8),
        VectorAssembler(inputCols=["title_tf", "attrs", "years"], outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="log_mid", maxIter=60, maxDepth=5, stepSize=0.1, seed=7),
    ])


def with_midpoint(rows: DataFrame) -> DataFrame:
    parsed = rows.withColumns(salary_fields("salary"))
    ok = (F.col("currency") == "VND") & F.col("salary_min").isNotNull() & F.col("salary_max").isNotNull()
    return parsed.withColumn("midpoint", F.when(ok, (F.col("salary_min") + F.col("salary_max")) / 2))


def in_small_tasks(rows: DataFrame, size: int = TRAINING_ROWS) -> DataFrame:
    """``rows`` dealt out by ``job_id`` to tasks of about ``size``; no more than ``size`` rows stay as they are."""
    tasks = -(-rows.count() // size)
    return rows.repartition(tasks, "job_id") if tasks > 1 else rows


def train_salary(features: DataFrame) -> tuple[PipelineModel, dict]:
    """Fit on labelled rows outside the hold-out; return the model and the hold-out median absolute % error (of salaries other than 0)."""
    labelled = (features.filter(F.col("midpoint").isNotNull())
                .withColumn("log_mid", F.log1p(F.col("midpoint"))))
    train = labelled.filter(~in_holdout(F.col("job_id")))
    test = labelled.filter(in_holdout(F.col("job_id")))
    model = salary_pipeline().fit(in_small_tasks(train))
    errors = model.transform(test).filter("midpoint != 0").select(  # no error is a share of nothing
        (F.abs(F.expm1(F.col("prediction")) - F.col("midpoint")) / F.col("midpoint")).alias("ape"))
    row = errors.agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("ape", 0.5).alias("mdape")).first()
    return model, {"holdout_rows": row.n, "median_abs_pct_error": row.mdape}


def salary_regressor(spark: SparkSession, base: str) -> DataFrame:
    """Predicted monthly salary midpoint (million VND) of postings without a usable salary range."""
    # Boosting makes a pass per tree; the feature table is checkpointed once
    # so no pass re-runs the cleaning of both sources.
    checkpoint_root(spark)
    features = with_midpoint(salary_features(trusted(spark, base))).checkpoint()
    model, metrics = train_salary(features)
    _store(spark, "salary_regressor", model, metrics)
    unlabelled = features.filter(F.col("midpoint").isNull())
    return model.transform(unlabelled).select("job_id", "url_job", F.greatest(F.expm1("prediction"), F.lit(LEAST_SALARY)).alias("predicted_midpoint"))
