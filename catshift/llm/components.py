"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catshift.llm.storage import store


def _toward_smallest(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours, then its smaller ones, to its smallest neighbour.

    ``edges`` hold ``node > near``.  Both steps keep every component connected.  Hub nodes are
    joined on their own id, where adaptive execution splits them over tasks.
    """
    both = edges.unionByName(edges.select(F.col("near").alias("node"), F.col("node").alias("near")))
    least = both.groupBy("node").agg(F.min("near").alias("near"))
    least = least.select("node", F.least("node", "near").alias("least"))
    larger = (both.where("near > node").join(least, "node")
              .select(F.col("near").alias("node"), F.col("least").alias("near")))
    edges = larger.unionByName(
        least.where("least < node").select("node", F.col("least").alias("near"))).distinct()

    least = edges.groupBy("node").agg(F.min("near").alias("least"))
    smaller = (edges.join(least, "node").where("near > least")
               .select(F.col("near").alias("node"), F.col("least").alias("near")))
    return smaller.unionByName(least.select("node", F.col("least").alias("near"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component``: the smallest node reachable, for every node with a link to another.

    ``links`` has two columns of ids, in any order and repeated at will; links of a node with
    itself and links with a null count for nothing.  Each round at least halves what is left of
    long chains, and is stored, so that the plan stays short.  Only two totals reach the driver.
    """
    a, b = links.columns
    edges = store(links.where(F.col(a) != F.col(b))
                  .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near"))
                  .distinct(), "links")
    state = None
    while True:
        new = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if new == state or not new[0]:
            return edges.withColumnRenamed("near", "component")
        state = new
        edges = store(_toward_smallest(edges), "links")
