"""Discovery: projects from the asset inventory, their ancestry, and catalog snapshots.

The folder tree is walked once, level by level, in a recursive query; projects then join the
resolved nodes once, so the per-project work is one join whatever the depth of the tree.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catshift import ENTRY_GROUP, SOURCE_SYSTEM, TAG_TEMPLATE, TARGET_SYSTEM
from catshift.functions.names import parse_name, source_name
from catshift.sources.sinks import materialize

SERVICE_ASSET_TYPE = "serviceusage.apis.example/Service"
SOURCE_API = "datacatalog.apis.example"
TARGET_API = "dataplex.apis.example"
PROJECT_TAIL = r".*projects/([^/]+)$"
KNOWN_NODE_TYPES = ("folder", "organization")

ANCESTRY_TYPE = "array<struct<type:string,id:string>>"


def _date(value: str | dt.date) -> Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


# ---------------------------------------------------------------------------------- projects

def projects_from_assets(assets: DataFrame,
                         source_api: str = SOURCE_API,
                         target_api: str = TARGET_API) -> tuple[DataFrame, DataFrame]:
    """One row per catalog-API service asset: project id, number and the API it names.

    Returns ``(rows, rejects)``.  Rows whose parent or project text does not end in
    ``projects/<segment>`` (digits for the number) are rejects with reason
    ``malformed_parent`` or ``malformed_project``; rows and rejects together equal the input.
    """
    used = assets.where((F.col("assetType") == F.lit(SERVICE_ASSET_TYPE))
                        & F.col("displayName").isin(source_api, target_api))
    parent_ok = F.coalesce(F.regexp_like("parentFullResourceName", F.lit(PROJECT_TAIL)),
                           F.lit(False))
    number_text = F.regexp_extract("project", PROJECT_TAIL, 1)
    project_ok = (F.coalesce(F.regexp_like("project", F.lit(PROJECT_TAIL)), F.lit(False))
                  & F.regexp_like(number_text, F.lit(r"^[0-9]+$"))
                  & number_text.try_cast("bigint").isNotNull())
    reason = (F.when(~parent_ok, F.lit("malformed_parent"))
              .when(~project_ok, F.lit("malformed_project")))
    marked = used.withColumn("_reason", reason)
    rows = marked.where(F.col("_reason").isNull()).select(
        F.regexp_extract("parentFullResourceName", PROJECT_TAIL, 1).alias("projectId"),
        number_text.try_cast("bigint").alias("projectNumber"),
        (F.col("displayName") == F.lit(source_api)).alias("isDataCatalogApiEnabled"),
        (F.col("displayName") == F.lit(target_api)).alias("isDataplexApiEnabled"),
    )
    rejects = marked.where(F.col("_reason").isNotNull()).select(
        "name", "parentFullResourceName", "project", "displayName",
        F.col("_reason").alias("reason"))
    return rows, rejects


def merge_projects(rows: DataFrame) -> DataFrame:
    """One row per project id; API flags are ORed and the least project number is kept."""
    return rows.groupBy("projectId").agg(
        F.min("projectNumber").alias("projectNumber"),
        F.bool_or("isDataCatalogApiEnabled").alias("isDataCatalogApiEnabled"),
        F.bool_or("isDataplexApiEnabled").alias("isDataplexApiEnabled"),
    )


# ------------------------------------------------------------------------------ folder walk

def walk_folder_tree(folder_tree: DataFrame) -> DataFrame:
    """Follow parent pointers from every node of the folder tree.

    Returns ``start, path, status, cause`` per node, where ``path`` lists the visited nodes
    ``{type, id}`` from the node itself upwards (types as stored), ``status`` is ``OK`` (reached
    a node with a null parent), ``DANGLING`` (reached an id the tree lacks, given as ``cause``)
    or ``CYCLE`` (revisited a node; ``cause`` is the least id of the cycle, as a string).

    Each round joins every open walk to the walk of the node it stands at, which doubles its
    length, so a chain of n folders takes log2(n) rounds whatever the size of the tree.  Rounds
    are stored; only the number of open walks reaches the driver.
    """
    walks = materialize(
        folder_tree.dropDuplicates(["nodeId"]).select(
            F.col("nodeId").alias("start"),
            F.array(F.struct(F.col("nodeType").alias("type"), F.col("nodeId").alias("id"))).alias("path"),
            F.col("parentId").alias("at"), F.lit(None).cast("string").alias("missing")), "folder-walk")
    while walks.where(F.col("at").isNotNull()).limit(1).count():
        onward = walks.select(F.col("start").alias("at"), F.col("path").alias("_path"),
                              F.col("at").alias("_at"), F.col("missing").alias("_missing"))
        opened = walks.where(F.col("at").isNotNull()).join(onward, "at", "left")
        path = F.when(F.col("_path").isNull(), F.col("path")).otherwise(F.concat("path", "_path"))
        revisits = F.size(F.array_distinct(path["id"])) < F.size(path)
        moved = opened.select(
            "start", path.alias("path"),
            F.when(~revisits, F.col("_at")).alias("at"),
            F.when(F.col("_path").isNull(), F.col("at")).otherwise(F.col("_missing")).alias("missing"))
        walks = materialize(walks.where(F.col("at").isNull()).unionByName(moved), "folder-walk")

    ids = F.col("path")["id"]
    visited = F.size(F.array_distinct(ids))
    cycle = F.slice(ids, F.array_position(ids, F.get(ids, visited)).cast("int"), visited)
    return walks.select(
        "start", F.slice("path", 1, visited).alias("path"),
        F.when(visited < F.size("path"), F.lit("CYCLE"))
        .when(F.col("missing").isNotNull(), F.lit("DANGLING")).otherwise(F.lit("OK")).alias("status"),
        F.when(visited < F.size("path"), F.array_min(cycle)).otherwise(F.col("missing")).alias("cause"))


def hierarchy_cycles(folder_tree: DataFrame) -> DataFrame:
    """Folder-tree nodes that never reach a root: ``nodeId, status, rootCause``.

    ``CYCLE`` covers members of a cycle, self-parents and nodes leading into a cycle; its root
    cause is the least id of the cycle.  ``DANGLING`` nodes lead to a missing id, the root cause.
    """
    walk = walk_folder_tree(folder_tree)
    return walk.where(F.col("status") != F.lit("OK")).select(
        F.col("start").alias("nodeId"), "status", F.col("cause").alias("rootCause"))


def _upper_path(path: Column) -> Column:
    return F.transform(path, lambda e: F.struct(F.upper(e["type"]).alias("type"),
                                                e["id"].alias("id")))


def resolve_ancestry(project_parents: DataFrame, folder_tree: DataFrame) -> DataFrame:
    """Ordered folder and organization ancestors of each project, nearest first.

    One row per distinct project id: ``projectId, ancestry, status`` with status ``OK``,
    ``UNKNOWN_NODE`` (an id missing from the tree), ``UNKNOWN_TYPE`` (a node type other than
    folder or organization) or ``CYCLE``.  ``ancestry`` is ``[]`` for a project without a
    parent and null unless the status is ``OK``.
    """
    walk = walk_folder_tree(folder_tree)
    bad_type = F.exists("path", lambda e: ~F.coalesce(F.lower(e["type"]).isin(
        *KNOWN_NODE_TYPES), F.lit(False)))
    nodes = walk.select(
        F.col("start").alias("parentId"),
        F.when(bad_type, F.lit("UNKNOWN_TYPE")).when(F.col("status") == "DANGLING",
                                                     F.lit("UNKNOWN_NODE"))
        .when(F.col("status") == "CYCLE", F.lit("CYCLE")).otherwise(F.lit("OK"))
        .alias("_node_status"),
        _upper_path(F.col("path")).alias("_path"),
    )
    projects = (project_parents.select(F.col("nodeId").alias("projectId"), "parentType",
                                       "parentId")
                .dropDuplicates(["projectId"]))
    joined = projects.join(nodes, "parentId", "left")
    pointer_type_ok = F.coalesce(F.lower("parentType").isin(*KNOWN_NODE_TYPES), F.lit(False))
    status = (F.when(F.col("parentId").isNull(), F.lit("OK"))
              .when(~pointer_type_ok, F.lit("UNKNOWN_TYPE"))
              .when(F.col("_node_status").isNull(), F.lit("UNKNOWN_NODE"))
              .otherwise(F.col("_node_status")))
    return joined.select(
        "projectId",
        F.when(F.col("parentId").isNull(), F.array().cast(ANCESTRY_TYPE))
        .when(status == F.lit("OK"), F.col("_path")).alias("ancestry"),
        status.alias("status"),
    )


def project_organizations(resolved: DataFrame) -> DataFrame:
    """Organization (first ORGANIZATION ancestor, else null) and depth of each OK project."""
    ok = resolved.where(F.col("status") == F.lit("OK"))
    orgs = F.filter("ancestry", lambda e: e["type"] == F.lit("ORGANIZATION"))
    return ok.select("projectId", F.get(orgs, 0)["id"].alias("organizationId"),
                     F.size("ancestry").alias("depth"))


def discover_projects(assets: DataFrame, project_parents: DataFrame, folder_tree: DataFrame,
                      run_date: str | dt.date) -> tuple[DataFrame, DataFrame]:
    """The dated projects snapshot and its rejects.

    One row per project: ``projectId, projectNumber, isDataCatalogApiEnabled,
    isDataplexApiEnabled, ancestry, createdAt``.  Rejects carry ``stage, key, reason``: malformed
    asset rows, and projects absent from the parents table or whose ancestry does not resolve.
    """
    rows, asset_rejects = projects_from_assets(assets)
    merged = merge_projects(rows)
    resolved = resolve_ancestry(project_parents, folder_tree)
    joined = merged.join(resolved, "projectId", "left")
    reason = (F.when(F.col("status").isNull(), F.lit("UNKNOWN_PROJECT"))
              .when(F.col("status") != F.lit("OK"), F.col("status")))
    marked = joined.withColumn("_reason", reason)
    projects = marked.where(F.col("_reason").isNull()).select(
        "projectId", "projectNumber", "isDataCatalogApiEnabled", "isDataplexApiEnabled",
        "ancestry", _date(run_date).alias("createdAt"))
    rejects = asset_rejects.select(F.lit("service_assets").alias("stage"),
                                   F.col("name").alias("key"), "reason").unionByName(
        marked.where(F.col("_reason").isNotNull()).select(
            F.lit("ancestry").alias("stage"), F.col("projectId").alias("key"),
            F.col("_reason").alias("reason")))
    return projects, rejects


# ---------------------------------------------------------------------------------- catalog

def catalog_resources(source_catalog: DataFrame, projects: DataFrame,
                      search_date: str | dt.date | None = None) -> tuple[DataFrame, DataFrame]:
    """Entry-group and tag-template snapshot rows from the source catalog's search exports.

    Covers one ``search_date``, or every date when it is None.  Returns ``(rows, rejects)``:
    rows ``resourceType, resourceName, projectId, location, resourceId, managingSystem,
    isPubliclyReadable, createdAt``, one per distinct result of a discovered project, with names
    rebuilt from their parts; rejects are the names that do not parse, with ``reason``.
    """
    found = source_catalog.where(F.col("searchResultType").isin(2, 3))
    if search_date is not None:
        found = found.where(F.col("searchDate") == _date(search_date))
    kind = (F.when(F.col("searchResultType") == 2, F.lit(TAG_TEMPLATE))
            .otherwise(F.lit(ENTRY_GROUP)))
    parsed = found.select(
        kind.alias("resourceType"),
        "relativeResourceName", "searchDate", "isPublic", "transferred",
        parse_name(F.col("relativeResourceName"), kind).alias("p"),
    )
    rejects = parsed.where(~F.col("p.ok")).select(
        "resourceType", F.col("relativeResourceName").alias("resourceName"),
        F.col("searchDate").alias("createdAt"), F.lit("unparseable_name").alias("reason"))
    ids = projects.select("projectId")
    rows = (parsed.where(F.col("p.ok"))
            .select(
                "resourceType",
                source_name(F.col("resourceType"), F.col("p.projectId"), F.col("p.location"),
                            F.col("p.resourceId")).alias("resourceName"),
                F.col("p.projectId").alias("projectId"),
                F.col("p.location").alias("location"),
                F.col("p.resourceId").alias("resourceId"),
                F.when(F.col("transferred"), F.lit(TARGET_SYSTEM)).otherwise(F.lit(SOURCE_SYSTEM))
                .alias("managingSystem"),
                F.when(F.col("resourceType") == F.lit(TAG_TEMPLATE), F.col("isPublic"))
                .alias("isPubliclyReadable"),
                F.col("searchDate").alias("createdAt"))
            .join(ids, "projectId", "left_semi")
            .distinct())
    return rows.select("resourceType", "resourceName", "projectId", "location", "resourceId",
                       "managingSystem", "isPubliclyReadable", "createdAt"), rejects


def latest_on_or_before(snapshots: DataFrame, as_of: str | dt.date | None,
                        per: str | None = "resourceType", date_col: str = "createdAt",
                        after: str | dt.date | None = None) -> DataFrame:
    """Rows at the greatest date on or before ``as_of``, chosen per ``per`` (a table's kind).

    ``as_of`` None means no upper bound; ``after`` excludes dates on or before it.  The chosen
    dates form one row per kind, so joining them back is a broadcast of a bounded table.
    """
    eligible = snapshots
    if as_of is not None:
        eligible = eligible.where(F.col(date_col) <= _date(as_of))
    if after is not None:
        eligible = eligible.where(F.col(date_col) > _date(after))
    keys = [per] if per else []
    latest = eligible.groupBy(*keys).agg(F.max(date_col).alias(date_col))
    return eligible.join(F.broadcast(latest), keys + [date_col], "left_semi")


def snapshot_slices(projects: DataFrame, resources: DataFrame,
                    search_date: str | dt.date) -> DataFrame:
    """The six search work items per project, each with its slice's resource count.

    Slices are (tag_template, public, transferred) for both flags, and (entry_group, -,
    transferred).  A template with a null public flag falls in no slice.  ``workItem`` is the
    JSON search request.
    """
    slices = [("tag_template", True, False), ("tag_template", True, True),
              ("tag_template", False, False), ("tag_template", False, True),
              ("entry_group", None, False), ("entry_group", None, True)]
    slice_array = F.array(*[
        F.struct(F.lit(t).alias("resourceType"), F.lit(p).cast("boolean").alias("isPublic"),
                 F.lit(x).alias("isTransferred")) for t, p, x in slices])
    fanned = projects.select("projectId", F.inline(slice_array))
    wire = (F.when(F.col("resourceType") == F.lit(TAG_TEMPLATE), F.lit("tag_template"))
            .otherwise(F.lit("entry_group")))
    counts = (resources.select(
        "projectId", "resourceName", wire.alias("resourceType"),
        F.when(F.col("resourceType") == F.lit(TAG_TEMPLATE), F.col("isPubliclyReadable"))
        .alias("isPublic"),
        (F.col("managingSystem") == F.lit(TARGET_SYSTEM)).alias("isTransferred"))
        .where((F.col("resourceType") == F.lit("entry_group")) | F.col("isPublic").isNotNull())
        .groupBy("projectId", "resourceType", "isPublic", "isTransferred")
        .agg(F.count_distinct("resourceName").alias("resourceCount")))
    joined = fanned.join(
        counts,
        (fanned["projectId"] == counts["projectId"])
        & (fanned["resourceType"] == counts["resourceType"])
        & fanned["isPublic"].eqNullSafe(counts["isPublic"])
        & (fanned["isTransferred"] == counts["isTransferred"]),
        "left")
    created = F.lit(str(search_date))
    common = [fanned["projectId"].alias("scope"), fanned["resourceType"].alias("resource_type"),
              F.lit(None).cast("string").alias("next_page_token"),
              fanned["isTransferred"].alias("is_transferred"), created.alias("created_at")]
    opts = {"ignoreNullFields": "false"}
    item = (F.when(fanned["resourceType"] == F.lit("tag_template"),
                   F.to_json(F.struct(*common, fanned["isPublic"].alias("is_public")), opts))
            .otherwise(F.to_json(F.struct(*common), opts)))
    return joined.select(
        fanned["projectId"], fanned["resourceType"], fanned["isPublic"],
        fanned["isTransferred"],
        F.coalesce(counts["resourceCount"], F.lit(0)).cast("bigint").alias("resourceCount"),
        item.alias("workItem"))
