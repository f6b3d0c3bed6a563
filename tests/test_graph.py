"""Connected components and record grouping, checked against union-find."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from jobmart.operators.graph import components_of_records, connected_components


def _union_find(edges):
    parent: dict[str, str] = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        ru, rv = find(u), find(v)
        if ru != rv:
            parent[max(ru, rv)] = min(ru, rv)
    return {x: find(x) for x in parent}


def test_components_match_union_find(spark):
    rng = random.Random(5)
    nodes = [f"n{i:03d}" for i in range(300)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(220)]
    edges += [("n000", n) for n in nodes[::3]]
    edges += [(nodes[i], nodes[i + 1]) for i in range(100, 160)]
    edges += [("n299", "n299")]
    df = spark.createDataFrame(edges, "u string, v string").repartition(5)
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == _union_find(edges)


def test_long_chain_converges(spark):
    edges = [(f"c{i:04d}", f"c{i + 1:04d}") for i in range(400)]
    rng = random.Random(2)
    rng.shuffle(edges)
    got = connected_components(spark.createDataFrame(edges, "u string, v string"))
    assert got.select("component").distinct().collect()[0].component == "c0000"
    assert got.count() == 401


def test_records_grouped_by_any_shared_key(spark):
    rows = [
        ("Cong ty A", "a", "1 Le Loi"),
        ("CÔNG TY A ", "a", None),
        ("A Corp", "acorp", "1 Le Loi"),
        ("B Ltd", "b", "2 Hai Ba Trung"),
        ("B Ltd", "b", "2 Hai Ba Trung"),
        ("Lone", "lone", None),
        (None, "x", "1 Le Loi"),
    ]
    df = spark.createDataFrame(rows, "name string, norm string, address string")
    out = components_of_records(df, "name", {"norm": F.col("norm"), "address": F.col("address")})
    got = {r.record: (r.group, r.group_size) for r in out.collect()}
    assert got == {
        "Cong ty A": ("A Corp", 3),
        "CÔNG TY A ": ("A Corp", 3),
        "A Corp": ("A Corp", 3),
        "B Ltd": ("B Ltd", 1),
        "Lone": ("Lone", 1),
    }
