"""Connected components of large graphs with DataFrame joins and aggregates.

Records that share a key (a normalized name, an address, a title tuple) are
linked through a node for the key instead of by pairwise edges, so a key
held by a third of all records adds one edge per record, never all pairs.

Components use the alternating large-star / small-star rounds of Kiveris et
al., "Connected Components in Map Reduce and Beyond" (SoCC 2014): each round
is two grouped minimums and two joins, and the number of rounds grows with
the logarithm of the component size.  Every round's edges are checkpointed
to the shared checkpoint folder, so lineage stays short and a lost executor
recomputes one round at most.  The joins run on the smaller node id of each
edge; a hub node's edges are split by adaptive skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmart.session import checkpoint_root

# Node ids: records sort before key nodes, so a component's least id is a record.
RECORD_PREFIX = "0"
KEY_PREFIX = "1"
MAX_ROUNDS = 200


def record_node(value: Column) -> Column:
    return F.concat(F.lit(RECORD_PREFIX), value)


def key_node(kind: str, value: Column) -> Column:
    return F.concat(F.lit(f"{KEY_PREFIX}{kind}\u0001"), value)


def _normalized(edges: DataFrame) -> DataFrame:
    """Undirected edges as (u, v) with u < v, without loops or repeats."""
    return (edges.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
            .filter(F.col("u") != F.col("v")).distinct())


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the least node of its neighbourhood."""
    sym = _both_ways(edges)
    least_nb = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return _normalized(sym.filter(F.col("v") > F.col("u")).join(least_nb, "u")
                       .select(F.col("v").alias("u"), F.col("m").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    smaller = _both_ways(edges).filter(F.col("v") < F.col("u"))
    least_nb = smaller.groupBy("u").agg(F.min("v").alias("m"))
    linked = smaller.join(least_nb, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _normalized(linked.unionByName(least_nb.select("u", F.col("m").alias("v"))))


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every edge joins a leaf to a root that is nobody's leaf, and each leaf has one root."""
    leaves = edges.groupBy("v").agg(F.count(F.lit(1)).alias("roots"))
    if not leaves.filter(F.col("roots") > 1).isEmpty():
        return False
    roots = edges.select(F.col("u").alias("v")).distinct()
    return leaves.join(roots, "v", "left_semi").isEmpty()


def connected_components(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """(node, component) for every node on an edge; the component is its least node id.

    ``edges`` has string columns ``u`` and ``v``.  Nodes on no edge are not
    listed; callers add them as their own component.  Raises if the rounds
    do not converge within ``max_rounds`` instead of returning a partial result.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    current = _normalized(edges).checkpoint()
    for _ in range(max_rounds):
        current = _small_star(_large_star(current)).checkpoint()
        if _is_star_forest(current):
            members = current.select(F.col("v").alias("node"), F.col("u").alias("component"))
            roots = current.select(F.col("u").alias("node"), F.col("u").alias("component")).distinct()
            return members.unionByName(roots)
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")


def components_of_records(records: DataFrame, record_col: str, keys: dict[str, Column]) -> DataFrame:
    """Group distinct records linked by equal non-NULL keys, transitively.

    ``records`` holds one row per occurrence with ``record_col`` and the key
    columns' inputs; ``keys`` maps a key kind to its value expression.  Output:
    one row per distinct non-NULL record with ``group`` (the least record of its
    component, by code point) and ``group_size`` (records in the component).
    """
    rows = records.filter(F.col(record_col).isNotNull())
    nodes = rows.select(F.col(record_col).alias("record")).distinct()
    edge_parts = [rows.select(record_node(F.col(record_col)).alias("u"), key_node(kind, value).alias("v"))
                  .filter(F.col("v").isNotNull()) for kind, value in keys.items()]
    edges = edge_parts[0]
    for part in edge_parts[1:]:
        edges = edges.unionByName(part)
    comps = connected_components(edges.distinct())
    record_comps = (comps.filter(F.col("node").startswith(RECORD_PREFIX))
                    .select(F.expr("substring(node, 2)").alias("record"),
                            F.expr("substring(component, 2)").alias("group")))
    assigned = (nodes.join(record_comps, "record", "left")
                .select("record", F.coalesce(F.col("group"), F.col("record")).alias("group")))
    sizes = assigned.groupBy("group").agg(F.count(F.lit(1)).alias("group_size"))
    return assigned.join(sizes, "group").select("record", "group", "group_size")
