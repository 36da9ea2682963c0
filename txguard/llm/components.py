"""Connected components of a large graph, by alternating star steps.

A star step hangs neighbours of each node below the smallest one. Large steps
move a node's larger neighbours, small steps its smaller ones, until every
component is one star. No node's neighbours meet in one task, and each step's
edges are stored in the shared checkpoint folder.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txguard.llm.spread import with_group
from txguard.sources.workspace import materialize


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Each node's ``larger`` neighbours ``b``, or its smaller ones and itself, below the smallest."""
    least = with_group(edges, ["a"], "b", least=(F.min(F.least("a", "b")), "min"))
    moved = least.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")) if larger else least.select(
        F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return moved.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for each node of ``edges`` (a, b: numbers): the smallest node of its component."""
    nodes = edges.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = materialize(_star(_star(both, larger=True), larger=False))
        now = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(20)"))).first()
        if now == before:
            break
        before = now
    tree = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = tree.select(F.col("root").alias("node"), "root").distinct()
    return tree.unionByName(roots).unionByName(nodes.join(tree.unionByName(roots), "node", "left_anti"))
