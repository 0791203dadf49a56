"""Audit analytics: who calls the source catalog, on what, and how.

Audit logs are dominated by a few service accounts, so every report aggregates before it joins:
interactions are first reduced to (resource, principal) counts, which are small, and only those
meet the resource tables.  Distinct principal counts use mergeable HLL sketches where a report
asks for estimates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catshift import TARGET_SYSTEM
from catshift.functions.audit import AuditFilter, principal_of, resource_type_of_method, utc_day
from catshift.functions.names import parent_resource
from catshift.operators.discovery import _date
from catshift.operators.policies import policy_members

DEFAULT_FILTER = AuditFilter()


def ingest_audit_log(raw: DataFrame, audit_filter: AuditFilter = DEFAULT_FILTER,
                     deduplicate: bool = True) -> DataFrame:
    """The landed audit table: kept entries, one per insertId, partitioned by UTC ``day``.

    Keeps source-catalog calls of the allowed v1 methods (see :class:`AuditFilter`), renames
    ``protoPayload`` to ``protopayload_auditlog`` and adds ``day``, the UTC date of the event.
    A repeated delivery repeats the whole row, so dropping repeats by insertId loses nothing.
    """
    kept = raw.where(audit_filter.condition(F.col("protoPayload")))
    if deduplicate:
        kept = kept.dropDuplicates(["insertId"])
    return kept.select("insertId", "timestamp", "receiveTimestamp", "severity", "logName",
                       F.col("protoPayload").alias("protopayload_auditlog"),
                       utc_day(F.col("timestamp")).alias("day"))


def interactions_with_time(landed: DataFrame) -> DataFrame:
    """One row per authorization check of each landed entry, keeping the entry's timestamp."""
    payload = F.col("protopayload_auditlog")
    return landed.select(
        "insertId", "timestamp", "day",
        payload["resourceName"].alias("resourceName"),
        resource_type_of_method(payload["methodName"]).alias("resourceType"),
        payload["methodName"].alias("methodName"),
        principal_of(payload["authenticationInfo"]).alias("principal"),
        F.explode(payload["authorizationInfo"]).alias("_check"),
    ).select("insertId", "timestamp", "day", "resourceName", "resourceType", "methodName",
             "principal", F.col("_check.permissionType").alias("permissionType"))


def resource_interactions(landed: DataFrame) -> DataFrame:
    """``insertId, resourceName, resourceType, methodName, principal, permissionType`` per
    authorization check; an entry without checks gives no row."""
    return interactions_with_time(landed).select(
        "insertId", "resourceName", "resourceType", "methodName", "principal",
        "permissionType")


SUMMARY_COLUMNS = ("principal", "totalCalls", "adminReadCalls", "dataReadCalls",
                   "dataWriteCalls", "tagTemplateCalls", "entryGroupCalls", "entryCalls")


def resource_interactions_summary(interactions: DataFrame) -> DataFrame:
    """Per principal (null as one group): checks in total, by permission and by resource type.

    ``totalCalls`` counts non-null principals, so it is 0 for the null group.
    """
    def count_is(col: str, value: str):
        return F.count_if(F.col(col) == F.lit(value))
    return interactions.groupBy("principal").agg(
        F.count("principal").alias("totalCalls"),
        count_is("permissionType", "ADMIN_READ").alias("adminReadCalls"),
        count_is("permissionType", "DATA_READ").alias("dataReadCalls"),
        count_is("permissionType", "DATA_WRITE").alias("dataWriteCalls"),
        count_is("resourceType", "TAG_TEMPLATE").alias("tagTemplateCalls"),
        count_is("resourceType", "ENTRY_GROUP").alias("entryGroupCalls"),
        count_is("resourceType", "ENTRY").alias("entryCalls"),
    )


def merge_summaries(a: DataFrame, b: DataFrame) -> DataFrame:
    """Sum two summaries by principal (null principal included) - summaries are additive."""
    counts = [c for c in SUMMARY_COLUMNS if c != "principal"]
    return (a.select(*SUMMARY_COLUMNS).unionByName(b.select(*SUMMARY_COLUMNS))
            .groupBy("principal")
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in counts]))


def daily_principal_activity(landed: DataFrame) -> DataFrame:
    """Per UTC day and non-null principal: entries, checks and distinct resources."""
    payload = F.col("protopayload_auditlog")
    rows = landed.select(
        "day", principal_of(payload["authenticationInfo"]).alias("principal"),
        payload["resourceName"].alias("resourceName"),
        F.coalesce(F.array_size(payload["authorizationInfo"]), F.lit(0)).alias("_checks"))
    return (rows.where(F.col("principal").isNotNull())
            .groupBy("day", "principal")
            .agg(F.count("*").alias("entries"), F.sum("_checks").cast("bigint").alias("checks"),
                 F.count_distinct("resourceName").alias("resources")))


def method_usage_by_type(landed: DataFrame) -> DataFrame:
    """Per method: its resource type, entries, checks and distinct non-null principals."""
    payload = F.col("protopayload_auditlog")
    rows = landed.select(
        payload["methodName"].alias("methodName"),
        principal_of(payload["authenticationInfo"]).alias("principal"),
        F.coalesce(F.array_size(payload["authorizationInfo"]), F.lit(0)).alias("_checks"))
    return (rows.groupBy("methodName")
            .agg(F.count("*").alias("entries"), F.sum("_checks").cast("bigint").alias("checks"),
                 F.count_distinct("principal").alias("principals"))
            .select("methodName", resource_type_of_method(F.col("methodName"))
                    .alias("resourceType"), "entries", "checks", "principals"))


def top_principals_by_calls(summary: DataFrame, k: int = 20) -> DataFrame:
    """The k principals with the most checks, ranked; ties go to the smaller principal.

    ``orderBy().limit()`` runs as a distributed top-k, so only k rows reach the final ranking.
    """
    top = (summary.where(F.col("principal").isNotNull())
           .orderBy(F.col("totalCalls").desc(), F.col("principal").asc())
           .limit(k))
    order = Window.orderBy(F.col("totalCalls").desc(), F.col("principal").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "principal",
                      "totalCalls")


def approx_principals_per_resource(interactions: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct non-null principals per resource, and its exact check count.

    DataSketches HLL keeps exact coupon lists for small groups, so counts up to a few hundred
    are exact; the sketch is merged partially on the map side for hot resources.
    """
    return interactions.groupBy("resourceName").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("principal", lg_config_k))
        .cast("double").alias("approxPrincipals"),
        F.count("*").alias("checks"))


def approx_daily_active_principals(landed: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct non-null principals per UTC day, and the day's exact entries."""
    payload = F.col("protopayload_auditlog")
    rows = landed.select("day", principal_of(payload["authenticationInfo"]).alias("principal"))
    return rows.groupBy("day").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("principal", lg_config_k))
        .cast("double").alias("approxPrincipals"),
        F.count("*").alias("entries"))


def late_audit_arrivals(landed: DataFrame, late_after_seconds: int = 86_400) -> DataFrame:
    """Per event day: entries, entries arriving more than a day late, and the longest delay."""
    delay_us = F.unix_micros("receiveTimestamp") - F.unix_micros("timestamp")
    rows = landed.select("day", delay_us.alias("_delay"))
    return rows.groupBy("day").agg(
        F.count("*").alias("entries"),
        F.count_if(F.col("_delay") > F.lit(late_after_seconds * 1_000_000)).alias("lateEntries"),
        F.floor(F.max("_delay") / F.lit(1_000_000)).cast("bigint").alias("maxDelaySeconds"))


# ------------------------------------------------------------------------- attribution

def attributed(rows: DataFrame) -> DataFrame:
    """Rows with the group or template their ``resourceName`` rolls up to, if any.

    Callers first reduce interactions to distinct names (with the keys they need), so the name
    patterns run once per distinct name and key, not once per authorization check.
    """
    parent = parent_resource(F.col("resourceName"))
    return rows.withColumn("_parent", parent).select(
        "*", F.col("_parent.resourceType").alias("parentType"),
        F.col("_parent.resourceName").alias("parentName")).drop("_parent")


def calls_by_name(interactions: DataFrame, *keys: str) -> DataFrame:
    """Checks and last call time per (resourceName, keys), aggregated on the map side."""
    return interactions.groupBy("resourceName", *keys).agg(
        F.count("*").alias("_checks"), F.max("timestamp").alias("_last"))


def _per_parent_principal(interactions: DataFrame) -> DataFrame:
    return (attributed(calls_by_name(interactions, "principal"))
            .where(F.col("parentName").isNotNull())
            .groupBy("parentType", "parentName", "principal")
            .agg(F.sum("_checks").alias("_checks")))


def resource_usage(current: DataFrame, interactions: DataFrame) -> DataFrame:
    """Checks and distinct principals per current resource, child paths included, unused
    resources kept with zeros."""
    per = _per_parent_principal(interactions).groupBy("parentType", "parentName").agg(
        F.sum("_checks").cast("bigint").alias("checks"),
        F.count("principal").alias("principals"))
    resources = current.select("resourceType", "resourceName").distinct()
    joined = resources.join(per, (resources["resourceType"] == per["parentType"])
                            & (resources["resourceName"] == per["parentName"]), "left")
    return joined.select("resourceType", "resourceName",
                         F.coalesce("checks", F.lit(0)).cast("bigint").alias("checks"),
                         F.coalesce("principals", F.lit(0)).cast("bigint").alias("principals"))


def daily_usage(interactions: DataFrame, resources: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """One row per UTC day and resource: ``day, resourceType, resourceName, checks`` and ``principals``,
    a sketch of who made them that can be merged with those of other days."""
    per_name = interactions.groupBy("resourceName", "day").agg(
        F.count("*").alias("_checks"), F.hll_sketch_agg("principal", lg_config_k).alias("_principals"))
    per = (attributed(per_name).groupBy("day", F.col("parentType").alias("resourceType"),
                                        F.col("parentName").alias("resourceName"))
           .agg(F.sum("_checks").cast("bigint").alias("checks"), F.hll_union_agg("_principals").alias("principals")))
    return per.join(resources.select("resourceType", "resourceName"), ["resourceType", "resourceName"], "left_semi")


def usage_for_period(daily: DataFrame, from_day: str | dt.date, to_day: str | dt.date) -> DataFrame:
    """Per resource used between two UTC days, both included: exact checks and active days, and
    about how many distinct principals, from the rows of :func:`daily_usage`."""
    return (daily.where(F.col("day").between(F.lit(str(from_day)).cast("date"), F.lit(str(to_day)).cast("date")))
            .groupBy("resourceType", "resourceName")
            .agg(F.sum("checks").alias("checks"), F.count("*").alias("activeDays"),
                 F.hll_sketch_estimate(F.hll_union_agg("principals")).cast("double").alias("approxPrincipals")))


def unused_resources(current: DataFrame, interactions: DataFrame, as_of: str | dt.date,
                     days: int = 30) -> DataFrame:
    """Current resources with no check between ``as_of - days`` and ``as_of`` (UTC days), and
    the last time any attributed check happened on or before ``as_of``."""
    end = _date(as_of)
    start = F.date_sub(end, days)
    per = (attributed(calls_by_name(interactions.where(F.col("day") <= end), "day"))
           .where(F.col("parentName").isNotNull())
           .groupBy("parentType", "parentName")
           .agg(F.max("_last").alias("lastUsed"),
                F.count_if(F.col("day") >= start).alias("_recent")))
    resources = current.select("resourceType", "resourceName").distinct()
    joined = resources.join(per, (resources["resourceType"] == per["parentType"])
                            & (resources["resourceName"] == per["parentName"]), "left")
    return (joined.where(F.coalesce(F.col("_recent"), F.lit(0)) == 0)
            .select("resourceType", "resourceName", "lastUsed"))


def transfer_dates(snapshots: DataFrame, as_of: str | dt.date) -> DataFrame:
    """First snapshot date on or before ``as_of`` showing each resource under the target."""
    return (snapshots.where((F.col("createdAt") <= _date(as_of))
                            & (F.col("managingSystem") == F.lit(TARGET_SYSTEM)))
            .groupBy("resourceType", "resourceName")
            .agg(F.min("createdAt").alias("transferDate")))


def source_usage_after_transfer(snapshots: DataFrame, interactions: DataFrame,
                                as_of: str | dt.date) -> DataFrame:
    """Principals still calling the source catalog on resources after their transfer."""
    moved = transfer_dates(snapshots, as_of)
    calls = (attributed(calls_by_name(interactions.where(F.col("principal").isNotNull()),
                                      "principal", "day"))
             .where(F.col("parentName").isNotNull())
             .groupBy("parentType", "parentName", "principal", "day")
             .agg(F.sum("_checks").alias("_checks"), F.max("_last").alias("_last")))
    joined = calls.join(moved, (calls["parentType"] == moved["resourceType"])
                        & (calls["parentName"] == moved["resourceName"]))
    after = joined.where(F.col("day") >= F.col("transferDate"))
    return (after.groupBy("resourceType", "resourceName", "principal")
            .agg(F.sum("_checks").cast("bigint").alias("checks"),
                 F.max("_last").alias("lastCall")))


def consumer_cutover_list(current: DataFrame, interactions: DataFrame, name_mappings: DataFrame,
                          stored: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Per principal and current resource it called up to ``as_of``: the target names to switch
    to, and whether it holds a grant on one of them (null when no target has a stored policy)."""
    kind = ["resourceType", "resourceName"]
    resources = current.select(kind).distinct()
    calls = (attributed(calls_by_name(interactions.where(F.col("principal").isNotNull()
                                                         & (F.col("day") <= _date(as_of))), "principal"))
             .groupBy("principal", F.col("parentType").alias("resourceType"),
                      F.col("parentName").alias("resourceName"))
             .agg(F.sum("_checks").cast("bigint").alias("checks"), F.max("_last").alias("lastCall"))
             .join(resources, kind, "left_semi"))

    stored = stored.where((F.col("system") == TARGET_SYSTEM) & F.col("bindings").isNotNull())
    mapped = (name_mappings.select("resourceType", F.col("dataCatalogResourceName").alias("resourceName"),
                                   F.col("dataplexResourceName").alias("target"))
              .distinct().join(resources, kind, "left_semi"))
    with_policy = stored.select(F.col("resourceName").alias("target"), F.lit(True).alias("_policy")).distinct()
    targets = (mapped.join(with_policy, "target", "left").groupBy(kind)
               .agg(F.sort_array(F.collect_set("target")).alias("targetNames"),
                    F.bool_or("_policy").alias("_policy")))
    grants = policy_members(stored).select(F.col("resourceName").alias("target"),
                                           F.col("member").alias("principal")).distinct()
    granted = (mapped.join(grants, "target").select(*kind, "principal").distinct()
               .withColumn("_granted", F.lit(True)))
    return (calls.join(targets, kind, "left").join(granted, [*kind, "principal"], "left")
            .select("principal", *kind,
                    F.coalesce("targetNames", F.array().cast("array<string>")).alias("targetNames"),
                    F.when(F.col("_policy"), F.coalesce("_granted", F.lit(False))).alias("hasTargetGrant"),
                    "checks", "lastCall"))


def unknown_resource_calls(interactions: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Checks on names that roll up to no catalog resource of any snapshot date."""
    per_name = attributed(calls_by_name(interactions, "principal"))
    known = snapshots.select(F.col("resourceName").alias("parentName")).distinct()
    # Names without a parent are unknown as they are; joined, they would all share one null key.
    rooted = F.col("parentName").isNotNull()
    unknown = (per_name.where(rooted).join(known, "parentName", "left_anti")
               .unionByName(per_name.where(~rooted)))
    return unknown.groupBy("resourceName").agg(
        F.sum("_checks").cast("bigint").alias("checks"),
        F.count("principal").alias("principals"))

