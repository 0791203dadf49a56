"""Resources that must move together, and transfers split into waves that never part them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catshift.sources.ordering import number_rows
from catshift.sources.sinks import materialize


def linked_groups(links: DataFrame) -> DataFrame:
    """``name, leader`` for each name in ``links`` (name, other): the least name that it is linked to
    over any number of links, itself included.

    In each round a name takes the least leader found by any name that follows the same leader, and
    then that leader's own, so whole groups join at once.  Rounds are stored; only whether a leader
    changed reaches the driver.
    """
    both = materialize(links.select("name", "other").union(links.select("other", "name")).distinct(), "links")
    leaders = materialize(both.groupBy("name").agg(F.min("other").alias("other"))
                          .select("name", F.least("name", "other").alias("leader")), "leaders")
    while True:
        near = (both.join(leaders.select(F.col("name").alias("other"), F.col("leader").alias("near")), "other")
                .groupBy("name").agg(F.min("near").alias("near")))
        seen = leaders.join(near, "name")
        found = seen.groupBy("leader").agg(F.min("near").alias("near")).select(
            "leader", F.least("leader", "near").alias("found"))
        told = leaders.join(found, "leader").select("name", F.col("leader").alias("before"), "found")
        further = told.select(F.col("name").alias("found"), F.col("found").alias("further"))
        moved = materialize(told.join(further, "found").select("name", "before", F.col("further").alias("leader")), "leaders")
        leaders = moved.select("name", "leader")
        if not moved.where("leader <> before").limit(1).count():
            return leaders


def shared_target_groups(name_mappings: DataFrame) -> DataFrame:
    """``resourceType, resourceName, groupId``: mapped sources of one kind that share a target,
    directly or through others, are one group, called after the least of them."""
    source = F.struct("resourceType", F.col("dataCatalogResourceName").alias("resourceName"))
    pairs = name_mappings.select(source.alias("name"), "resourceType", "dataplexResourceName").distinct()
    first = pairs.groupBy("resourceType", "dataplexResourceName").agg(F.min("name").alias("other"))
    links = pairs.join(first, ["resourceType", "dataplexResourceName"]).select("name", "other")
    return linked_groups(links).select("name.*", F.col("leader.resourceName").alias("groupId"))


def transfer_waves(plan: DataFrame, groups: DataFrame, max_items: int = 100) -> DataFrame:
    """Deal planned resources into waves: ``resourceType, resourceName, groupId, wave``, from 1.

    No group is parted, and a resource without a group is its own.  A wave holds at most ``max_items``
    resources, or one larger group alone.  All groups are lined up and the line is cut every
    ``max_items`` resources; a group that lies across a cut gets a wave of its own.
    """
    if max_items < 1:
        raise ValueError(f"max_items must be at least 1, got {max_items}")
    rows = plan.select("resourceType", "resourceName").distinct().join(groups, ["resourceType", "resourceName"], "left")
    line = number_rows(rows.withColumn("groupId", F.coalesce("groupId", "resourceName")),
                       "resourceType", "groupId", "resourceName")
    spans = line.groupBy("resourceType", "groupId").agg(F.min("number").alias("first"), F.count("*").alias("size"))
    cut = F.expr(f"first div {max_items}")
    across = F.expr(f"(first + size - 1) div {max_items}") > cut
    spans = materialize(spans.select(
        "resourceType", "groupId", F.when(F.col("size") > max_items, F.col("first")).otherwise(cut * max_items).alias("at"),
        F.when(F.col("size") > max_items, 2).when(across, 1).otherwise(0).alias("kind")), "group-spans")
    waves = number_rows(spans.select("at", "kind").distinct(), "at", "kind", column="wave")
    return (line.join(spans, ["resourceType", "groupId"]).join(waves, ["at", "kind"])
            .select("resourceType", "resourceName", "groupId", (F.col("wave") + 1).alias("wave")))
