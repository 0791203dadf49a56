"""Name resolution: parsing, the two catalog views, matching and mapping-quality reports.

Matching explodes each unmapped resource into its two ranked candidates, keeps those that exist
in the target with one join, and takes the best rank with ``min_by``, so no candidate is probed
one at a time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catshift import ENTRY_GROUP, TAG_TEMPLATE
from catshift.functions.names import parse_name, target_candidates
from catshift.operators.discovery import latest_on_or_before


def parse_resource_names(source_catalog: DataFrame) -> DataFrame:
    """Each distinct (kind, name) of the group and template search rows, split into parts.

    Columns ``resourceType, resourceName, projectId, location, resourceId, ok``; rows with
    ``ok`` false (and null parts) are the rejects.
    """
    kind = (F.when(F.col("searchResultType") == 2, F.lit(TAG_TEMPLATE))
            .when(F.col("searchResultType") == 3, F.lit(ENTRY_GROUP)))
    names = (source_catalog.where(F.col("searchResultType").isin(2, 3))
             .select(kind.alias("resourceType"),
                     F.col("relativeResourceName").alias("resourceName"))
             .distinct())
    p = parse_name(F.col("resourceName"), F.col("resourceType"))
    return names.select("resourceType", "resourceName", p["projectId"].alias("projectId"),
                        p["location"].alias("location"), p["resourceId"].alias("resourceId"),
                        p["ok"].alias("ok"))


def candidate_target_names(resources: DataFrame) -> DataFrame:
    """Two ranked candidate target names per distinct resource: ``resourceType, resourceName,
    rank, candidateName``."""
    distinct = resources.select("resourceType", "resourceName", "projectId", "location",
                                "resourceId").distinct()
    return distinct.select(
        "resourceType", "resourceName",
        F.posexplode(target_candidates(F.col("resourceType"), F.col("projectId"),
                                       F.col("location"), F.col("resourceId"))),
    ).select("resourceType", "resourceName", (F.col("pos") + 1).cast("int").alias("rank"),
             F.col("col").alias("candidateName"))


def mapping_pairs(name_mappings: DataFrame, resource_type: str) -> DataFrame:
    """Distinct (source, target) name pairs of one kind from the mapping ledger."""
    return (name_mappings.where(F.col("resourceType") == F.lit(resource_type))
            .select("dataCatalogResourceName", "dataplexResourceName").distinct())


def _view(snapshots: DataFrame, name_mappings: DataFrame, kind: str, id_col: str,
          extra: list[str]) -> DataFrame:
    rows = snapshots.where(F.col("resourceType") == F.lit(kind))
    pairs = mapping_pairs(name_mappings, kind)
    joined = rows.join(pairs, rows["resourceName"] == pairs["dataCatalogResourceName"], "left")
    return joined.select("resourceName", "projectId", "location",
                         F.col("resourceId").alias(id_col), "managingSystem", *extra,
                         "createdAt", "dataplexResourceName")


def entry_groups_view(snapshots: DataFrame, name_mappings: DataFrame) -> DataFrame:
    """Every entry-group snapshot row of every date with its mapped target name (or null)."""
    return _view(snapshots, name_mappings, ENTRY_GROUP, "entryGroupId", [])


def tag_templates_view(snapshots: DataFrame, name_mappings: DataFrame) -> DataFrame:
    """Every tag-template snapshot row of every date with its public flag and target name."""
    return _view(snapshots, name_mappings, TAG_TEMPLATE, "tagTemplateId",
                 ["isPubliclyReadable"])


def unmapped_entry_groups(view: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Entry groups of the latest view date with no recorded target, under either system."""
    latest = latest_on_or_before(view, as_of, per=None)
    return (latest.where(F.col("dataplexResourceName").isNull())
            .select("resourceName", "projectId", "location", "entryGroupId", "managingSystem")
            .dropDuplicates(["resourceName"]))


def unmapped_tag_templates(view: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Public tag templates of the latest view date with no recorded target; private and
    null-flagged templates are never mapped."""
    latest = latest_on_or_before(view, as_of, per=None)
    return (latest.where(F.col("dataplexResourceName").isNull()
                         & F.coalesce(F.col("isPubliclyReadable"), F.lit(False)))
            .select("resourceName", "projectId", "location", "tagTemplateId", "managingSystem")
            .dropDuplicates(["resourceName"]))


def _best_candidate(unmapped: DataFrame, kind: str, id_col: str, target_catalog: DataFrame,
                    need_status: bool) -> DataFrame:
    candidates = unmapped.select(
        "resourceName",
        F.posexplode(target_candidates(F.lit(kind), F.col("projectId"), F.col("location"),
                                       F.col(id_col))))
    targets = target_catalog
    if need_status:
        targets = targets.where(F.col("transferStatus").isNotNull())
    existing = targets.select(F.col("name").alias("col")).distinct()
    found = candidates.join(existing, "col", "left_semi")
    return found.groupBy(F.col("resourceName").alias("dataCatalogResourceName")).agg(
        F.min_by("col", "pos").alias("dataplexResourceName"))


def match_entry_groups(unmapped: DataFrame, target_catalog: DataFrame) -> DataFrame:
    """Best-ranked candidate of each unmapped group that exists in the target, any status."""
    return _best_candidate(unmapped, ENTRY_GROUP, "entryGroupId", target_catalog, False)


def match_tag_templates(unmapped: DataFrame, target_catalog: DataFrame) -> DataFrame:
    """Best-ranked candidate aspect type of each unmapped template that carries a status."""
    return _best_candidate(unmapped, TAG_TEMPLATE, "tagTemplateId", target_catalog, True)


def find_resource_names(snapshots: DataFrame, name_mappings: DataFrame,
                        target_catalog: DataFrame, as_of: str | dt.date) -> DataFrame:
    """New mappings for every unmapped current resource: ``resourceType,
    dataCatalogResourceName, dataplexResourceName``."""
    groups = match_entry_groups(
        unmapped_entry_groups(entry_groups_view(snapshots, name_mappings), as_of),
        target_catalog)
    templates = match_tag_templates(
        unmapped_tag_templates(tag_templates_view(snapshots, name_mappings), as_of),
        target_catalog)
    return (groups.select(F.lit(ENTRY_GROUP).alias("resourceType"), "*")
            .unionByName(templates.select(F.lit(TAG_TEMPLATE).alias("resourceType"), "*")))


def template_id_conflicts(current: DataFrame) -> DataFrame:
    """Template ids used in two or more locations of one project, which compete for one
    aspect type: ``projectId, resourceId, targetName, locations, publicCount``."""
    templates = (current.where(F.col("resourceType") == F.lit(TAG_TEMPLATE))
                 .select("projectId", "resourceId", "location", "resourceName",
                         "isPubliclyReadable").distinct())
    per_location = templates.groupBy("projectId", "resourceId", "location").agg(
        F.count_if(F.col("isPubliclyReadable")).alias("_public"))
    grouped = per_location.groupBy("projectId", "resourceId").agg(
        F.array_sort(F.collect_list("location")).alias("locations"),
        F.sum("_public").cast("bigint").alias("publicCount"))
    return grouped.where(F.size("locations") >= 2).select(
        "projectId", "resourceId",
        F.concat(F.lit("projects/"), F.col("projectId"), F.lit("/locations/global/aspectTypes/"),
                 F.col("resourceId")).alias("targetName"),
        "locations", "publicCount")


def target_only_resources(target_catalog: DataFrame, name_mappings: DataFrame,
                          candidates: DataFrame) -> DataFrame:
    """Target resources that no recorded or candidate source name points to."""
    targets = target_catalog.groupBy("name").agg(
        F.max("resourceKind").alias("resourceKind"),
        F.max("transferStatus").alias("transferStatus"))
    recorded = name_mappings.select(F.col("dataplexResourceName").alias("name"))
    proposed = candidates.select(F.col("candidateName").alias("name"))
    return (targets.join(recorded, "name", "left_anti").join(proposed, "name", "left_anti")
            .select("name", "resourceKind", "transferStatus"))


def mapping_collisions(name_mappings: DataFrame) -> DataFrame:
    """Target names claimed by two or more distinct source names of one kind."""
    triples = name_mappings.select("resourceType", "dataCatalogResourceName",
                                   "dataplexResourceName").distinct()
    grouped = triples.groupBy("resourceType", "dataplexResourceName").agg(
        F.count("*").alias("sources"),
        F.array_sort(F.collect_list("dataCatalogResourceName")).alias("sourceNames"))
    return grouped.where(F.col("sources") >= 2)


def stale_mappings(name_mappings: DataFrame, target_catalog: DataFrame,
                   current: DataFrame) -> DataFrame:
    """Recorded mappings with a missing source, a missing target, or a conflicting target."""
    triples = name_mappings.select("resourceType", "dataCatalogResourceName",
                                   "dataplexResourceName").distinct()
    targets_per_source = triples.groupBy("resourceType", "dataCatalogResourceName").agg(
        F.count("*").alias("_targets"))
    present = (current.select("resourceType",
                              F.col("resourceName").alias("dataCatalogResourceName"))
               .distinct().withColumn("_present", F.lit(True)))
    existing = (target_catalog.select(F.col("name").alias("dataplexResourceName")).distinct()
                .withColumn("_exists", F.lit(True)))
    flagged = (triples.join(targets_per_source, ["resourceType", "dataCatalogResourceName"])
               .join(present, ["resourceType", "dataCatalogResourceName"], "left")
               .join(existing, "dataplexResourceName", "left")
               .select("resourceType", "dataCatalogResourceName", "dataplexResourceName",
                       F.col("_present").isNull().alias("sourceMissing"),
                       F.col("_exists").isNull().alias("targetMissing"),
                       (F.col("_targets") > 1).alias("conflicting")))
    return flagged.where(F.col("sourceMissing") | F.col("targetMissing") | F.col("conflicting"))
