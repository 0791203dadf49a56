"""The folder tree numbered so that everything below a node is one range of numbers.

A scope is then a test on one number, which reaches the scan of any table that stores it, in place
of a search through arrays of ancestors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catshift.operators.discovery import KNOWN_NODE_TYPES, walk_folder_tree
from catshift.sources.ordering import number_rows


def label_scopes(projects: DataFrame, folder_tree: DataFrame) -> DataFrame:
    """``nodeType, nodeId, depth, projects, rangeStart, rangeEnd`` for each project with ancestors and
    each organization and folder that reaches the top through organizations and folders.

    Node B lies below A exactly when ``A.rangeStart < B.rangeStart <= A.rangeEnd``.  Sorted by their
    paths from the top, the nodes below one follow it directly, so its range is as long as their count.
    """
    def typed(path):
        return F.transform(path, lambda node: F.struct(F.upper(node["type"]).alias("type"), node["id"].alias("id")))

    known = [kind.upper() for kind in KNOWN_NODE_TYPES]
    folders = walk_folder_tree(folder_tree).where("status = 'OK'").select(F.reverse(typed("path")).alias("path")).where(
        F.forall("path", lambda node: F.coalesce(node["type"].isin(known), F.lit(False))))
    leaves = projects.where(F.size("ancestry") > 0).select(F.concat(
        F.reverse(typed("ancestry")),
        F.array(F.struct(F.lit("PROJECT").alias("type"), F.col("projectId").alias("id")))).alias("path"))
    nodes = number_rows(folders.unionByName(leaves).withColumn("node", F.element_at("path", -1)), "path")
    below = (nodes.select("node", F.explode("path").alias("above")).groupBy(F.col("above").alias("node"))
             .agg(F.count("*").alias("nodes"), F.count_if(F.col("node.type") == "PROJECT").alias("projects")))
    return nodes.join(below, "node").select(
        F.col("node.type").alias("nodeType"), F.col("node.id").alias("nodeId"), (F.size("path") - 1).alias("depth"),
        "projects", F.col("number").alias("rangeStart"), (F.col("number") + F.col("nodes") - 1).alias("rangeEnd"))


def projects_in_range(labels: DataFrame, node_type: str, node_id: str) -> DataFrame:
    """``projectId`` of the projects at or below one node of ``label_scopes``."""
    node = labels.where((F.col("nodeType") == node_type) & (F.col("nodeId") == node_id)).first()
    inside = F.lit(False) if node is None else F.col("rangeStart").between(node["rangeStart"], node["rangeEnd"])
    return labels.where((F.col("nodeType") == "PROJECT") & inside).select(F.col("nodeId").alias("projectId"))
