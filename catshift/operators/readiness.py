"""Readiness and inventory reports over the current snapshot.

Resources are reduced to per-project counts before they meet the hierarchy, so a subtree rollup
joins one row per project with at most one row per ancestor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catshift import ENTRY_GROUP, SOURCE_SYSTEM, TAG_TEMPLATE, TARGET_SYSTEM
from catshift.operators.audit import attributed


def _kind_system(kind: str, system: str):
    return F.count_if((F.col("resourceType") == F.lit(kind))
                      & (F.col("managingSystem") == F.lit(system)))


def resources_per_project(current: DataFrame) -> DataFrame:
    """Distinct current resources per project, by kind and managing system."""
    distinct = current.select("projectId", "resourceType", "resourceName",
                              "managingSystem").distinct()
    return distinct.groupBy("projectId").agg(
        F.count("*").alias("resources"),
        _kind_system(ENTRY_GROUP, SOURCE_SYSTEM).alias("entryGroupsSource"),
        _kind_system(ENTRY_GROUP, TARGET_SYSTEM).alias("entryGroupsTarget"),
        _kind_system(TAG_TEMPLATE, SOURCE_SYSTEM).alias("tagTemplatesSource"),
        _kind_system(TAG_TEMPLATE, TARGET_SYSTEM).alias("tagTemplatesTarget"))


def folder_resource_rollup(projects: DataFrame, current: DataFrame) -> DataFrame:
    """Per organization and folder: projects and resources of its whole subtree."""
    counts = resources_per_project(current)
    nodes = projects.select("projectId", F.explode("ancestry").alias("node")).select(
        "projectId", F.col("node.type").alias("nodeType"), F.col("node.id").alias("nodeId"))
    joined = nodes.join(counts, "projectId", "left")
    cols = ["entryGroupsSource", "entryGroupsTarget", "tagTemplatesSource",
            "tagTemplatesTarget"]
    return joined.groupBy("nodeType", "nodeId").agg(
        F.count_distinct("projectId").alias("projects"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def project_api_readiness(projects: DataFrame, current: DataFrame) -> DataFrame:
    """Projects holding resources whose target API is off or which have no ancestry."""
    counts = resources_per_project(current).select("projectId", "resources")
    joined = projects.join(counts, "projectId")
    api_off = ~F.col("isDataplexApiEnabled")
    orphan = F.size("ancestry") == 0
    reason = (F.when(api_off & orphan, F.lit("BOTH")).when(api_off, F.lit("TARGET_API_OFF"))
              .when(orphan, F.lit("NO_ANCESTRY")))
    return (joined.where((F.col("resources") >= 1) & (api_off | orphan))
            .select("projectId", "projectNumber", "resources", reason.alias("reason")))


def transfer_readiness(current: DataFrame, name_mappings: DataFrame,
                       target_catalog: DataFrame, stored_policies: DataFrame) -> DataFrame:
    """What still blocks each source-managed current resource from transfer."""
    resources = (current.where(F.col("managingSystem") == F.lit(SOURCE_SYSTEM))
                 .groupBy("resourceType", "resourceName")
                 .agg(F.bool_or(F.coalesce(F.col("isPubliclyReadable"), F.lit(False)))
                      .alias("_public")))
    existing = target_catalog.select(F.col("name").alias("dataplexResourceName")).distinct()
    mapped = (name_mappings.select("resourceType",
                                   F.col("dataCatalogResourceName").alias("resourceName"),
                                   "dataplexResourceName").distinct()
              .join(existing.withColumn("_exists", F.lit(True)), "dataplexResourceName", "left")
              .groupBy("resourceType", "resourceName")
              .agg(F.bool_or(F.coalesce(F.col("_exists"), F.lit(False))).alias("targetExists")))
    read = (stored_policies.where(F.col("system") == F.lit(SOURCE_SYSTEM))
            .select("resourceName").distinct().withColumn("policyRead", F.lit(True)))
    joined = (resources.join(mapped, ["resourceType", "resourceName"], "left")
              .join(read, "resourceName", "left"))
    is_mapped = F.col("targetExists").isNotNull()
    private = (F.col("resourceType") == F.lit(TAG_TEMPLATE)) & ~F.col("_public")
    target_exists = F.coalesce(F.col("targetExists"), F.lit(False))
    policy_read = F.coalesce(F.col("policyRead"), F.lit(False))
    return joined.select(
        "resourceType", "resourceName", is_mapped.alias("mapped"), private.alias("private"),
        target_exists.alias("targetExists"), policy_read.alias("policyRead"),
        (is_mapped & ~private & target_exists & policy_read).alias("ready"))


def scope_impact(scope: str, scoped_projects: DataFrame, current: DataFrame,
                 name_mappings: DataFrame, stored_policies: DataFrame,
                 interactions: DataFrame) -> DataFrame:
    """One summary row for a scope: projects, resources by system, mapped, with stored
    policies, and distinct principals that touched its resources."""
    resources = (current.join(scoped_projects.select("projectId"), "projectId", "left_semi")
                 .select("resourceType", "resourceName", "managingSystem").distinct())
    mapped = (name_mappings.select("resourceType",
                                   F.col("dataCatalogResourceName").alias("resourceName"))
              .distinct().withColumn("_mapped", F.lit(True)))
    with_policy = (stored_policies.select("resourceName").distinct()
                   .withColumn("_policy", F.lit(True)))
    flagged = (resources.join(mapped, ["resourceType", "resourceName"], "left")
               .join(with_policy, "resourceName", "left"))
    resource_counts = flagged.agg(
        F.count_if(F.col("managingSystem") == F.lit(SOURCE_SYSTEM)).alias("resourcesSource"),
        F.count_if(F.col("managingSystem") == F.lit(TARGET_SYSTEM)).alias("resourcesTarget"),
        F.count_if(F.col("_mapped").isNotNull()).alias("mapped"),
        F.count_if(F.col("_policy").isNotNull()).alias("withPolicies"))
    keys = resources.select(F.col("resourceType").alias("parentType"),
                            F.col("resourceName").alias("parentName")).distinct()
    touched = (attributed(interactions.where(F.col("principal").isNotNull())
                          .select("resourceName", "principal").distinct())
               .select("parentType", "parentName", "principal").distinct()
               .join(keys, ["parentType", "parentName"], "left_semi"))
    principals = touched.agg(F.count_distinct("principal").alias("principals"))
    projects = scoped_projects.agg(F.count("*").alias("projects"))
    one = F.lit(1).alias("_row")
    return (projects.select("*", one).join(resource_counts.select("*", one), "_row")
            .join(principals.select("*", one), "_row")
            .select(F.lit(scope).alias("scope"), "projects", "resourcesSource",
                    "resourcesTarget", "mapped", "withPolicies", "principals"))


def resources_by_location(current: DataFrame) -> DataFrame:
    """Current resources and their projects per (kind, location, managing system)."""
    distinct = current.select("resourceType", "resourceName", "location", "projectId",
                              "managingSystem").distinct()
    return distinct.groupBy("resourceType", "location", "managingSystem").agg(
        F.count_distinct("resourceName").alias("resources"),
        F.count_distinct("projectId").alias("projects"))
