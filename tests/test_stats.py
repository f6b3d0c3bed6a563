"""Grouped statistics that stay exact when one group holds most rows."""

from __future__ import annotations

import random
import statistics

from pyspark.sql import functions as F

from jobmart.operators.stats import exact_median, top_k_per_group


def test_exact_median_matches_python(spark):
    rng = random.Random(9)
    rows = [("hot", float(rng.randrange(30))) for _ in range(501)]
    rows += [("even", v) for v in (1.0, 2.0, 10.0, 20.0)]
    rows += [("one", 7.5), ("nulls", None), ("mixed", None), ("mixed", 4.0), ("mixed", 4.0), ("mixed", 6.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(6)
    got = {r.g: (r.median, r.n, r.mean) for r in exact_median(df, ["g"], "v", count_out="n", mean_out="mean").collect()}
    by: dict[str, list[float]] = {}
    for g, v in rows:
        if v is not None:
            by.setdefault(g, []).append(v)
    assert set(got) == set(by)
    for g, values in by.items():
        median, n, mean = got[g]
        assert median == statistics.median(values)
        assert n == len(values)
        assert abs(mean - statistics.fmean(values)) < 1e-9


def test_top_k_breaks_ties_by_order(spark):
    rows = [("HN", "A", 5), ("HN", "B", 5), ("HN", "C", 4), ("HN", "D", 1), ("HCM", "E", 2)]
    df = spark.createDataFrame(rows, "city string, company string, n long")
    top = top_k_per_group(df, ["city"], [F.col("n").desc(), F.col("company")], 2)
    got = sorted((r.city, r.company, r.rank) for r in top.collect())
    assert got == [("HCM", "E", 1), ("HN", "A", 1), ("HN", "B", 2)]
