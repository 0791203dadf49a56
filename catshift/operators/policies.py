"""Access policies: the stored policy per resource and system, and their comparison.

Policies are read per resource; here a read is a row of the ``policy_reads`` export, and the
stored table keeps one row per (resourceName, system), the newest read winning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catshift import ENTRY_GROUP, SOURCE_SYSTEM, TAG_TEMPLATE, TARGET_SYSTEM
from catshift.functions.names import wire_kind
from catshift.operators.discovery import latest_on_or_before

BINDINGS_TYPE = "array<struct<role:string,members:array<string>>>"


def latest_policies(policy_reads: DataFrame) -> DataFrame:
    """One row per (resourceName, system): bindings and readAt of the newest read.

    Ties on readAt go to the read with more binding entries, then to the greater hash of the
    bindings, so the choice is deterministic.  Null bindings (nothing stored) stay distinct from ``[]``.
    ``max_by`` aggregates partially on the map side, so a resource read very often does not
    gather its reads in one task.
    """
    order = F.struct(F.col("readAt"), F.coalesce(F.size("bindings"), F.lit(-1)),
                     F.xxhash64("bindings"))
    return (policy_reads.groupBy("resourceName", "system")
            .agg(F.max_by(F.struct("readAt", "bindings"), order).alias("_w"))
            .select("resourceName", "system", F.col("_w.readAt").alias("readAt"),
                    F.col("_w.bindings").alias("bindings")))


def policy_read_plan(groups: DataFrame | None, templates: DataFrame | None,
                     created_at: str | dt.date) -> DataFrame:
    """Reads a scope needs: each mapped resource from its managing system under that system's
    name, with the JSON work item.  Inputs are the in-scope rows with ``name_from`` None."""
    parts = []
    if groups is not None:
        parts.append(groups.select(F.lit(ENTRY_GROUP).alias("resourceType"),
                                   "dataCatalogResourceName", "dataplexResourceName",
                                   "managingSystem", "projectId", "location",
                                   F.col("entryGroupId").alias("resourceId")))
    if templates is not None:
        parts.append(templates.select(F.lit(TAG_TEMPLATE).alias("resourceType"),
                                      "dataCatalogResourceName", "dataplexResourceName",
                                      "managingSystem", "projectId", "location",
                                      F.col("tagTemplateId").alias("resourceId")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    name = F.when(F.col("managingSystem") == F.lit(SOURCE_SYSTEM),
                  F.col("dataCatalogResourceName")).otherwise(F.col("dataplexResourceName"))
    item = F.to_json(F.struct(
        wire_kind(F.col("resourceType")).alias("resource_type"),
        F.lit(str(created_at)).alias("created_at"),
        F.struct(F.col("projectId").alias("project_id"), F.col("location").alias("location"),
                 F.col("resourceId").alias("resource_name"),
                 F.col("managingSystem").alias("system")).alias("resource")))
    return (union.select("resourceType", name.alias("resourceName"),
                         F.col("managingSystem").alias("system"), "projectId", "location",
                         "resourceId", item.alias("workItem"))
            .dropDuplicates(["resourceType", "resourceName", "system"]))


def collect_policies(plan: DataFrame, stored: DataFrame) -> DataFrame:
    """The policy of every planned read: ``resourceName, system, bindings, readAt``.

    One row per distinct (resourceName, system); bindings are ``[]`` when there is no read or
    the latest read stored none.
    """
    keys = plan.select("resourceName", "system").distinct()
    joined = keys.join(stored.select("resourceName", "system", "bindings", "readAt"),
                       ["resourceName", "system"], "left")
    return joined.select("resourceName", "system",
                         F.coalesce(F.col("bindings"), F.array().cast(BINDINGS_TYPE))
                         .alias("bindings"), "readAt")


def upsert_policies(stored: DataFrame | None, fresh: DataFrame) -> DataFrame:
    """The next version of the stored policies: of each key the newest read stays.

    A planned read that found nothing has no time of reading, so any real read replaces it.
    """
    new = fresh.select("resourceName", "system", "readAt", "bindings")
    if stored is None:
        return latest_policies(new)
    return latest_policies(stored.select("resourceName", "system", "readAt", "bindings")
                           .unionByName(new))


def current_resources(groups_view: DataFrame, templates_view: DataFrame) -> DataFrame:
    """Rows of both views at each view's greatest date after 1990-01-01, no upper bound."""
    def latest(view: DataFrame, kind: str) -> DataFrame:
        return latest_on_or_before(view, None, per=None, after="1990-01-01").select(
            F.lit(kind).alias("resourceType"), "resourceName", "dataplexResourceName",
            "createdAt")
    return latest(groups_view, ENTRY_GROUP).unionByName(latest(templates_view, TAG_TEMPLATE))


def resources_as_of(groups_view: DataFrame, templates_view: DataFrame,
                    as_of: str | dt.date) -> DataFrame:
    """Rows of both views at each view's greatest date on or before ``as_of``, so that
    future-dated exports do not replace the reporting date."""
    def latest(view: DataFrame, kind: str) -> DataFrame:
        return latest_on_or_before(view, as_of, per=None).select(
            F.lit(kind).alias("resourceType"), "resourceName", "dataplexResourceName",
            "createdAt")
    return latest(groups_view, ENTRY_GROUP).unionByName(latest(templates_view, TAG_TEMPLATE))


def iam_policies_comparison(resources: DataFrame, stored: DataFrame) -> DataFrame:
    """Each current resource's source policy beside its target policy; no diff is taken."""
    source = stored.where(F.col("system") == F.lit(SOURCE_SYSTEM)).select(
        F.col("resourceName").alias("_sname"), F.col("bindings").alias("dataCatalogBindings"))
    target = stored.where(F.col("system") == F.lit(TARGET_SYSTEM)).select(
        F.col("resourceName").alias("_tname"), F.col("bindings").alias("dataplexBindings"))
    # Unmapped resources share a null target name; they skip the join instead of meeting in it.
    joined = resources.join(source, resources["resourceName"] == source["_sname"], "left")
    mapped = F.col("dataplexResourceName").isNotNull()
    joined = (joined.where(mapped).join(target, F.col("dataplexResourceName") == F.col("_tname"), "left")
              .unionByName(joined.where(~mapped), allowMissingColumns=True))
    return joined.select("resourceType", "resourceName", "dataplexResourceName",
                         "dataCatalogBindings", "dataplexBindings")


COMPARED = ("resourceType", "resourceName", "dataplexResourceName")


def refreshed_comparison(stored: DataFrame, resources: DataFrame, policy_reads: DataFrame, since: Column,
                         ) -> tuple[DataFrame, DataFrame]:
    """Bring a stored policy comparison up to date: ``(rows, changes)``.

    ``stored`` is the comparison as of ``since``, ``resources`` the rows to compare now, and
    ``policy_reads`` all reads that count now.  Only resources that are new or whose policy was read
    after ``since`` are compared anew; all other rows are taken over.  ``changes`` has a row for each
    resource that was ``ADDED``, ``REMOVED`` or ``CHANGED``, with its present bindings.
    """
    now = resources.select(*COMPARED).distinct()
    read = policy_reads.where(F.col("readAt") > since).select("resourceName", "system").distinct()
    source = read.where(F.col("system") == SOURCE_SYSTEM).select("resourceName", F.lit(True).alias("_source"))
    target = read.where(F.col("system") == TARGET_SYSTEM).select(
        F.col("resourceName").alias("dataplexResourceName"), F.lit(True).alias("_target"))
    before = stored.select(*(F.col(name).alias(f"_{name}") for name in stored.columns), F.lit(True).alias("_stored"))
    same = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in COMPARED]
    met = now.withColumn("_now", F.lit(True)).join(before, same, "full")
    met = met.join(source, "resourceName", "left").join(target, "dataplexResourceName", "left")
    touched = F.col("_stored").isNull() | F.coalesce("_source", "_target", F.lit(False))
    old = [F.col(f"_{name}").alias(name) for name in stored.columns]

    affected = met.where(F.col("_now") & touched)
    names = (affected.select("resourceName", F.lit(SOURCE_SYSTEM).alias("system"))
             .unionByName(affected.select(F.col("dataplexResourceName").alias("resourceName"),
                                          F.lit(TARGET_SYSTEM).alias("system"))).distinct())
    policies = latest_policies(policy_reads.join(names, ["resourceName", "system"], "left_semi"))
    fresh = iam_policies_comparison(affected.select(*COMPARED), policies)
    rows = met.where(F.col("_now") & ~touched).select(*old).unionByName(fresh)

    compared = fresh.join(before, same, "left")
    differs = ~(F.col("dataCatalogBindings").eqNullSafe(F.col("_dataCatalogBindings"))
                & F.col("dataplexBindings").eqNullSafe(F.col("_dataplexBindings")))
    change = F.when(F.col("_stored").isNull(), "ADDED").when(differs, "CHANGED")
    removed = met.where(F.col("_now").isNull()).select(*old[:3], F.lit("REMOVED").alias("change"))
    changes = compared.select(*COMPARED, change.alias("change"), "dataCatalogBindings", "dataplexBindings").where(
        F.col("change").isNotNull())
    return rows, changes.unionByName(removed, allowMissingColumns=True)


def _trimmed(member: Column) -> Column:
    return F.regexp_replace(member, r"^\s+|\s+$", "")


def _grants(bindings: Column) -> Column:
    """Array of ``{role, member}`` with trimmed members, from a bindings array."""
    return F.flatten(F.transform(
        F.coalesce(bindings, F.array().cast(BINDINGS_TYPE)),
        lambda b: F.transform(F.coalesce(b["members"], F.array().cast("array<string>")),
                              lambda m: F.struct(b["role"].alias("role"),
                                                 _trimmed(m).alias("member")))))


def policy_members(stored: DataFrame) -> DataFrame:
    """One row per resource, system, role and trimmed member of the stored policies."""
    return (stored.select("resourceName", "system", F.inline(_grants(F.col("bindings"))))
            .where(F.col("member").isNotNull())
            .distinct())


def policy_diff(comparison: DataFrame) -> DataFrame:
    """KEPT, LOST or GAINED per (resource, role, member) where both policies are stored."""
    both = comparison.where(F.col("dataCatalogBindings").isNotNull()
                            & F.col("dataplexBindings").isNotNull())
    keys = ["resourceType", "resourceName", "dataplexResourceName"]
    source = (both.select(*keys, F.inline(_grants(F.col("dataCatalogBindings"))))
              .where(F.col("member").isNotNull()).distinct().withColumn("_s", F.lit(True)))
    target = (both.select(*keys, F.inline(_grants(F.col("dataplexBindings"))))
              .where(F.col("member").isNotNull()).distinct().withColumn("_t", F.lit(True)))
    joined = source.join(target, keys + ["role", "member"], "full")
    change = (F.when(F.col("_s").isNotNull() & F.col("_t").isNotNull(), F.lit("KEPT"))
              .when(F.col("_s").isNotNull(), F.lit("LOST")).otherwise(F.lit("GAINED")))
    out = [F.col(k) for k in keys + ["role", "member"]]
    return joined.select(*out, change.alias("change"))


def principal_access_loss(diff: DataFrame) -> DataFrame:
    """Per member: resources where it holds only lost grants, and all its lost grants."""
    per_resource = diff.groupBy("member", "resourceName").agg(
        F.count_if(F.col("change") == F.lit("LOST")).alias("_lost"),
        F.count_if(F.col("change") != F.lit("LOST")).alias("_other"))
    return (per_resource.groupBy("member").agg(
        F.count_if((F.col("_lost") > 0) & (F.col("_other") == 0)).alias("resourcesLost"),
        F.sum("_lost").cast("bigint").alias("lostGrants"))
        .where(F.col("resourcesLost") > 0))
