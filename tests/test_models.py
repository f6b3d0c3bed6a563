"""Hold-out quality of the industry and salary models against trivial predictors."""

from __future__ import annotations

import os
import statistics

from pyspark.sql import functions as F

from jobmart.plans import models
from jobmart.plans.inputs import trusted


def test_industry_model_beats_the_most_common_label(spark, data_dir):
    rows = models.posting_text(trusted(spark, os.path.join(data_dir, "sf0.01")))
    _, metrics = models.train_industry(rows)
    labelled = rows.filter(F.col("source_batch").isNotNull() & F.col("industry").isNotNull()
                           & ~F.col("industry").contains(","))
    held = labelled.filter(models.in_holdout(F.col("url_job")))
    top = held.groupBy("industry").count().agg(F.max("count")).first()[0]
    assert metrics["holdout_rows"] == held.count() > 0
    assert metrics["accuracy"] > top / metrics["holdout_rows"]
    assert metrics["accuracy"] >= 0.75


def test_salary_model_beats_the_training_median(spark, data_dir):
    features = models.with_midpoint(models.salary_features(trusted(spark, os.path.join(data_dir, "sf0.01"))))
    _, metrics = models.train_salary(features)
    labelled = features.filter(F.col("midpoint") > 0)
    train = [r.midpoint for r in labelled.filter(~models.in_holdout(F.col("job_id"))).select("midpoint").collect()]
    held = [r.midpoint for r in labelled.filter(models.in_holdout(F.col("job_id"))).select("midpoint").collect()]
    guess = statistics.median(train)
    baseline = statistics.median(abs(guess - m) / m for m in held)
    assert metrics["holdout_rows"] == len(held) > 0
    assert metrics["median_abs_pct_error"] < baseline
    assert metrics["median_abs_pct_error"] <= 0.35


def test_every_crawled_posting_gets_one_prediction(spark, small):
    predicted = models.industry_classifier(spark, small)
    crawled = trusted(spark, small).filter(F.col("source_batch").isNull())
    assert predicted.count() == crawled.count()
    assert predicted.filter(F.col("predicted_industry").isNull()).count() == 0


def test_many_training_rows_are_dealt_to_small_tasks(spark):
    rows = spark.range(1000).select(F.col("id").cast("string").alias("job_id")).coalesce(1)
    per_task = models.in_small_tasks(rows, 100).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in per_task) == 1000
    assert max(r["count"] for r in per_task) < 250
