"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesframe.llm.common import staged


def tree_roots(parents: DataFrame) -> DataFrame:
    """(node, root) for links (node, root) that lead from each node to one
    smaller node.  Every round doubles the steps that a link goes."""
    n = parents.count()
    while True:
        up = parents.select(F.col("node").alias("root"), F.col("root").alias("higher"))
        further = parents.join(up, "root", "left")
        parents = staged(further.select("node", F.coalesce("higher", "root").alias("root"), F.col("higher").isNotNull().alias("moved")), "tree-roots", n)
        if parents.where("moved").isEmpty():
            return parents.drop("moved")
        parents = parents.drop("moved")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a, b) that is not
    itself the smallest of its component.

    Every round joins each node's larger neighbours, then its smaller ones, to
    the smallest node it knows, which takes a logarithmic number of rounds also
    on long chains.  Nodes with many links are reduced by ``min`` before the
    join, so no task gathers a node's links.
    """
    down = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    down, before = staged(down, "components", links.count()), None
    while True:
        state = tuple(down.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
        if state == before or not state[0]:
            return down
        before, rows = state, 2 * state[0]
        both = down.unionByName(down.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        larger = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        larger = staged(larger.distinct(), "components", rows)
        least = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = larger.join(least, "node").where("root <> low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        down = staged(smaller.unionByName(least.withColumnRenamed("low", "root")).distinct(), "components", rows)
