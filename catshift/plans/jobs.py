"""The jobs a migration team runs: each reads an export folder, writes its tables under an
output folder and returns its result.

Jobs never write into the export they read, and each output path is fresh or replaced only in
the partitions the job owns, so a rerun or a retried task after a lost executor is harmless.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catshift import ENTRY_GROUP, SOURCE_SYSTEM, TAG_TEMPLATE, TARGET_SYSTEM
from catshift.functions.audit import utc_midnight
from catshift.operators import (audit, discovery, history, migration, names, policies, scope,
                                work_items)
from catshift.plans.context import MigrationContext
from catshift.sources import sinks
from catshift.sources.tables import MissingInputs
from catshift.streaming import audit_stream

KINDS = (ENTRY_GROUP, TAG_TEMPLATE)
SYSTEMS = (SOURCE_SYSTEM, TARGET_SYSTEM)


def _path(out_dir: str, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}"


# ---------------------------------------------------------------------------- discovery

def discover_projects(ctx: MigrationContext, out_dir: str,
                      run_date: dt.date | None = None) -> tuple[DataFrame, DataFrame]:
    """Write the ``run_date`` partition of the projects snapshot; return (projects, rejects)."""
    run_date = run_date or ctx.period.run_date
    projects, rejects = discovery.discover_projects(
        ctx.table("service_assets"), ctx.table("project_parents"), ctx.table("folder_tree"),
        run_date)
    written = sinks.write_snapshot(projects, _path(out_dir, "projects"), run_date)
    rejects = sinks.write_snapshot(rejects.withColumn("runDate", F.lit(str(run_date)).cast("date")),
                                   _path(out_dir, "projects_rejects"), run_date, "runDate")
    return written, rejects


def discover_catalog_resources(ctx: MigrationContext, out_dir: str,
                               search_date: dt.date | None = None
                               ) -> tuple[DataFrame, DataFrame]:
    """Write the ``search_date`` partitions of the entry-group and tag-template snapshots."""
    search_date = search_date or ctx.period.run_date
    rows, rejects = discovery.catalog_resources(ctx.table("source_catalog"), ctx.projects,
                                                search_date)
    rows = sinks.materialize(rows, "search-export")
    groups = rows.where(F.col("resourceType") == F.lit(ENTRY_GROUP)).select(
        "resourceName", "projectId", "location", F.col("resourceId").alias("entryGroupId"),
        "managingSystem", "createdAt")
    templates = rows.where(F.col("resourceType") == F.lit(TAG_TEMPLATE)).select(
        "resourceName", "projectId", "location", F.col("resourceId").alias("tagTemplateId"),
        "managingSystem", "isPubliclyReadable", "createdAt")
    sinks.write_snapshot(groups, _path(out_dir, "entry_groups_table"), search_date)
    sinks.write_snapshot(templates, _path(out_dir, "tag_templates_table"), search_date)
    rejects = sinks.write_snapshot(rejects.withColumn("runDate", F.lit(str(search_date)).cast("date")),
                                   _path(out_dir, "resource_rejects"), search_date, "runDate")
    return rows, rejects


def plan_resource_searches(ctx: MigrationContext, out_dir: str,
                           search_date: dt.date | None = None) -> DataFrame:
    """The six search work items per project, also written as JSON lines."""
    search_date = search_date or ctx.period.run_date
    plan = sinks.materialize(
        discovery.snapshot_slices(ctx.projects, ctx.snapshot_on(search_date), search_date), "searches")
    sinks.write_json_lines(plan, "workItem", _path(out_dir, f"search_work_items/{search_date}"))
    return plan


def find_resource_names(ctx: MigrationContext, ledger: str, as_of: dt.date | None = None,
                        resources: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Match unmapped current resources and append the new mappings to ``ledger``.

    ``resources`` are snapshot rows to match instead of the export's.

    The recorded mappings are the export's ``name_mappings`` plus everything earlier runs
    appended to ``ledger``; a rerun appends nothing already recorded.
    """
    recorded = ctx.table("name_mappings").select(
        "dataCatalogResourceName", "dataplexResourceName", "resourceType")
    earlier = sinks.read_ledger(ctx.spark, ledger)
    if earlier is not None:
        recorded = recorded.unionByName(earlier.select(*recorded.columns))
    found = names.find_resource_names(resources or ctx.current(as_of), recorded, ctx.table("target_catalog"),
                                      as_of or ctx.period.as_of)
    stamped = found.withColumn("mappedAt", F.current_timestamp())
    return sinks.append_new(stamped, ledger, ["resourceType", "dataCatalogResourceName"],
                            ["resourceType", "dataCatalogResourceName",
                             "dataplexResourceName", "mappedAt"])


# ----------------------------------------------------------------------------- policies

def policy_plan(ctx: MigrationContext, scope_text: str | None, kinds=KINDS, systems=SYSTEMS,
                as_of: dt.date | None = None) -> tuple[DataFrame, DataFrame]:
    """(plan, rejects) of the policy reads a scope needs."""
    as_of = as_of or ctx.period.as_of
    projects = ctx.scoped_projects(scope_text)
    groups = templates = None
    rejects = []
    if ENTRY_GROUP in kinds:
        groups, rej = scope.entry_groups_in_scope(ctx.groups_at(as_of), projects, systems, None,
                                                  as_of)
        rejects.append(rej.withColumn("resourceType", F.lit(ENTRY_GROUP)))
    if TAG_TEMPLATE in kinds:
        templates, rej = scope.tag_templates_in_scope(ctx.templates_at(as_of), projects, systems,
                                                      None, as_of)
        rejects.append(rej.withColumn("resourceType", F.lit(TAG_TEMPLATE)))
    plan = policies.policy_read_plan(groups, templates, as_of)
    all_rejects = rejects[0]
    for r in rejects[1:]:
        all_rejects = all_rejects.unionByName(r)
    return plan, all_rejects


def fetch_policies(ctx: MigrationContext, out_dir: str, scope_text: str | None, kinds=KINDS,
                   systems=SYSTEMS, as_of: dt.date | None = None) -> DataFrame:
    """Collect the planned policies and write the next version of the stored policies.

    The table keeps what earlier runs fetched for other scopes; of one resource and system the
    newest read stays.
    """
    plan, rejects = policy_plan(ctx, scope_text, kinds, systems, as_of)
    collected = sinks.materialize(policies.collect_policies(plan, ctx.stored_policies), "fetched-policies")
    table = _path(out_dir, "iam_policies")
    sinks.write_version(policies.upsert_policies(sinks.read_version(ctx.spark, table), collected), table)
    sinks.write_version(rejects, _path(out_dir, "policy_plan_rejects"))
    return collected.drop("readAt")


def write_latest_policies(ctx: MigrationContext, out_dir: str) -> DataFrame:
    """Write the stored policies as a new version (never an append)."""
    return sinks.write_version(ctx.stored_policies, _path(out_dir, "iam_policies"))


def _compared_at(ctx: MigrationContext, date: dt.date | str) -> tuple[DataFrame, DataFrame, Column]:
    """What the policy comparison of ``date`` rests on: its resources, the policy reads up to the end
    of that UTC day, and this end."""
    end = utc_midnight(F.date_add(F.lit(str(date)).cast("date"), 1))
    mappings = ctx.table("name_mappings").where(F.col("mappedAt") < end)
    current = ctx.current(date)
    resources = policies.resources_as_of(names.entry_groups_view(current, mappings),
                                         names.tag_templates_view(current, mappings), date)
    return resources, ctx.table("policy_reads").where(F.col("readAt") < end), end


def build_policy_comparison(ctx: MigrationContext, out_dir: str, date: dt.date | str) -> DataFrame:
    """Store the policy comparison of ``date`` as a new version."""
    resources, reads, _ = _compared_at(ctx, date)
    keys = resources.select(*policies.COMPARED).distinct()
    return sinks.write_version(policies.iam_policies_comparison(keys, policies.latest_policies(reads)),
                               _path(out_dir, "iam_policies_comparison"))


def refresh_policy_comparison(ctx: MigrationContext, out_dir: str, from_date: dt.date | str,
                              to_date: dt.date | str) -> DataFrame:
    """Bring the comparison in ``out_dir`` from one date to a later one; returns what changed.

    The table is built first if there is none.  Only resources that changed between the dates are
    compared anew, and the result equals a comparison built afresh.
    """
    table = _path(out_dir, "iam_policies_comparison")
    stored = sinks.read_version(ctx.spark, table)
    if stored is None:
        stored = build_policy_comparison(ctx, out_dir, from_date)
    resources, reads, _ = _compared_at(ctx, to_date)
    since = utc_midnight(F.date_add(F.lit(str(from_date)).cast("date"), 1)) - F.expr("INTERVAL 1 MICROSECOND")
    rows, changes = policies.refreshed_comparison(stored, sinks.materialize(resources, "compared"), reads, since)
    changes = sinks.materialize(changes, "comparison-changes")
    sinks.write_version(rows, table)
    return changes


# ------------------------------------------------------------------------------ reports

REPORT_INPUTS = ("raw_audit_log", "source_catalog", "name_mappings", "policy_reads",
                 "service_assets", "project_parents", "folder_tree")


def refresh_analytics_reports(ctx: MigrationContext, out_dir: str) -> DataFrame:
    """Check every input first (naming all missing ones), then overwrite the three reports."""
    missing = ctx.export.missing(REPORT_INPUTS)
    if missing:
        raise MissingInputs(missing)
    interactions = audit.resource_interactions(ctx.landed)
    reports = {
        "resource_interactions": interactions,
        "resource_interactions_summary": audit.resource_interactions_summary(interactions),
        "iam_policies_comparison": ctx.comparison,
    }
    counts = []
    for name, df in reports.items():
        df.write.mode("overwrite").parquet(_path(out_dir, name))
        counts.append((name, ctx.spark.read.parquet(_path(out_dir, name)).count()))
    return ctx.spark.createDataFrame(counts, "report string, rowCount bigint")


def maintain_resource_history(ctx: MigrationContext, out_dir: str, as_of: dt.date | str | None = None
                              ) -> history.ResourceHistory:
    """Extend the history in ``out_dir`` by every search date up to ``as_of`` that it lacks."""
    kept = history.ResourceHistory(ctx.spark, _path(out_dir, "resource_history"))
    last = kept.last_date() or dt.date.min
    limit = F.lit(str(as_of or ctx.period.as_of)).cast("date")
    dates = ctx.table("source_catalog").where(F.col("searchDate") <= limit).select("searchDate").distinct().collect()
    for date in sorted(row[0] for row in dates):
        if date > last:
            kept.extend(ctx.snapshot_on(date), date)
    return kept


def store_daily_usage(ctx: MigrationContext, out_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Store one usage summary per UTC day and current resource; days summarised again are replaced."""
    table = _path(out_dir, "daily_usage")
    daily = audit.daily_usage(ctx.interactions, ctx.current(as_of))
    (daily.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(table))
    return ctx.spark.read.schema(daily.schema).parquet(table)


# ---------------------------------------------------------------------------- migration

def _in_scope_rows(ctx: MigrationContext, scope_text: str | None, kinds, systems, name_from,
                   as_of) -> tuple[DataFrame | None, DataFrame | None]:
    projects = ctx.scoped_projects(scope_text)
    groups = templates = None
    if ENTRY_GROUP in kinds:
        groups = scope.entry_groups_in_scope(ctx.groups_at(as_of), projects, systems, name_from,
                                             as_of)[0]
    if TAG_TEMPLATE in kinds:
        templates = scope.tag_templates_in_scope(ctx.templates_at(as_of), projects, systems,
                                                 name_from, as_of)[0]
    return groups, templates


def transfer_plan(ctx: MigrationContext, scope_text: str | None, kinds=KINDS,
                  as_of: dt.date | None = None) -> DataFrame:
    return migration.work_list(*_in_scope_rows(ctx, scope_text, kinds, (SOURCE_SYSTEM,),
                                               SOURCE_SYSTEM, as_of or ctx.period.as_of))


def cleanup_plan(ctx: MigrationContext, scope_text: str | None, kinds=KINDS,
                 as_of: dt.date | None = None) -> DataFrame:
    return migration.work_list(*_in_scope_rows(ctx, scope_text, kinds, (TARGET_SYSTEM,),
                                               SOURCE_SYSTEM, as_of or ctx.period.as_of))


def publish_plan(ctx: MigrationContext, scope_text: str,
                 plan_date: dt.date | None = None) -> DataFrame:
    private = scope.private_templates_in_scope(ctx.current(plan_date or ctx.period.plan_date),
                                               ctx.scoped_projects(scope_text),
                                               plan_date or ctx.period.plan_date)
    return migration.publish_work_list(private)


def write_plan(plan: DataFrame, out_dir: str, name: str) -> DataFrame:
    plan = sinks.materialize(plan, "work-list")
    sinks.write_json_lines(plan, "workItem", _path(out_dir, name))
    return plan


def _apply(ctx: MigrationContext, out_dir: str, stage: str, plan: DataFrame, apply,
           as_of: dt.date | None, ledger: str = "outcomes") -> DataFrame:
    """Apply a plan against the newest catalog state; append outcomes and write the next state.

    The state in ``out_dir`` is what earlier stages and runs left there; before the first one it
    is the export's current snapshot.  So a second run finds its work done.  The result is read
    back from the outcome ledger, tagged with this run's id.
    """
    state = _path(out_dir, "catalog_state")
    catalog = sinks.read_version(ctx.spark, state)
    if catalog is None:
        catalog = sinks.materialize(ctx.current(as_of or ctx.period.as_of), "catalog")
    nxt, outcomes = apply(sinks.materialize(plan, "work-list"), catalog)
    columns = outcomes.columns
    run_id = uuid.uuid4().hex
    ledger = _path(out_dir, ledger)
    (outcomes.withColumn("stage", F.lit(stage)).withColumn("runAt", F.current_timestamp())
     .withColumn("runId", F.lit(run_id))
     .write.mode("append").partitionBy("runId").parquet(ledger))
    sinks.write_version(nxt, state)
    return (ctx.spark.read.parquet(ledger).where(F.col("runId") == F.lit(run_id))
            .select(columns))


def publish_private_templates(ctx: MigrationContext, out_dir: str, scope_text: str,
                              plan_date=None, as_of=None) -> DataFrame:
    plan = publish_plan(ctx, scope_text, plan_date)
    return _apply(ctx, out_dir, "PUBLISH", plan, migration.apply_publish, as_of)


def transfer_resources(ctx: MigrationContext, out_dir: str, scope_text: str | None, kinds=KINDS,
                       plan_date=None, as_of=None) -> DataFrame:
    plan = transfer_plan(ctx, scope_text, kinds, plan_date or ctx.period.plan_date)
    return _apply(ctx, out_dir, "TRANSFER", plan, migration.apply_transfer, as_of)


def clean_up_resources(ctx: MigrationContext, out_dir: str, scope_text: str | None, kinds=KINDS,
                       plan_date=None, as_of=None) -> DataFrame:
    plan = cleanup_plan(ctx, scope_text, kinds, plan_date or ctx.period.plan_date)
    return _apply(ctx, out_dir, "CLEANUP", plan, migration.apply_cleanup, as_of)


def migrate_scope(ctx: MigrationContext, out_dir: str, scope_text: str, as_of=None) -> DataFrame:
    """Publish, match names, transfer and clean up one scope, each stage on the stored state that
    the last one left; says per resource which stages changed it.

    ``out_dir`` holds the catalog states, the mapping ledger and the outcome ledger, so a second
    run starts where this one ended and changes nothing.
    """
    key = ["resourceType", "resourceName"]
    as_of = as_of or ctx.period.as_of
    state, ledger = _path(out_dir, "catalog_state"), _path(out_dir, "name_mappings")
    projects = sinks.materialize(ctx.scoped_projects(scope_text).select("projectId").distinct(), "scope")
    if sinks.read_version(ctx.spark, state) is None:
        sinks.write_version(ctx.current(as_of), state)

    def resources() -> DataFrame:
        return sinks.read_version(ctx.spark, state).join(projects, "projectId", "left_semi")

    def mapped(system: str) -> DataFrame:
        names_of = ctx.table("name_mappings").select("resourceType", "dataCatalogResourceName")
        added = sinks.read_ledger(ctx.spark, ledger)
        if added is not None:
            names_of = names_of.unionByName(added.select(names_of.columns))
        return resources().where(F.col("managingSystem") == system).join(
            names_of.withColumnRenamed("dataCatalogResourceName", "resourceName"), key, "left_semi")

    start = resources().select(key).distinct()
    private = resources().where((F.col("resourceType") == TAG_TEMPLATE) & ~F.col("isPubliclyReadable"))
    published = _apply(ctx, out_dir, "PUBLISH", private, migration.apply_publish, as_of)
    matched, rejects = find_resource_names(ctx, ledger, as_of, resources())
    sinks.write_version(rejects, _path(out_dir, "name_mapping_rejects"))
    transferred = _apply(ctx, out_dir, "TRANSFER", mapped(SOURCE_SYSTEM), migration.apply_transfer, as_of)
    removed = _apply(ctx, out_dir, "CLEANUP", mapped(TARGET_SYSTEM), migration.apply_cleanup, as_of)

    result = start
    for name, changed in (
            ("published", published.where("outcome = 'PROCESSED'")),
            ("matched", matched.withColumnRenamed("dataCatalogResourceName", "resourceName")),
            ("transferred", transferred.where("outcome = 'PROCESSED'")),
            ("removed", removed.where("outcome = 'PROCESSED'"))):
        result = result.join(changed.select(key).distinct().withColumn(name, F.lit(True)), key, "left")
    return result.select(*key, *(F.coalesce(name, F.lit(False)).alias(name)
                                 for name in ("published", "matched", "transferred", "removed")))


def outcomes_by_stage(ctx: MigrationContext, out_dir: str, scope_text: str, plan_date=None,
                      as_of=None) -> dict[str, DataFrame]:
    """Run each stage on the export's catalog, in a folder of its own, and return its ledger."""
    return {
        "PUBLISH": publish_private_templates(ctx, _path(out_dir, "publish"), scope_text, plan_date, as_of),
        "TRANSFER": transfer_resources(ctx, _path(out_dir, "transfer"), scope_text, KINDS, plan_date, as_of),
        "CLEANUP": clean_up_resources(ctx, _path(out_dir, "cleanup"), scope_text, KINDS, plan_date, as_of),
    }


# ---------------------------------------------------------------------------- work items

def validate_work_items(ctx: MigrationContext, out_dir: str) -> DataFrame:
    """Write valid items and rejects separately; together they equal the input."""
    checked = sinks.materialize(work_items.validate_work_items(ctx.table("task_messages")), "checked-items")
    checked.where(F.col("valid")).write.mode("errorifexists").parquet(_path(out_dir, "valid"))
    checked.where(~F.col("valid")).write.mode("errorifexists").parquet(
        _path(out_dir, "rejects"))
    return checked.select("messageId", "attempt", "queue", "valid", "reason")


def apply_work_items(ctx: MigrationContext, out_dir: str, as_of=None) -> DataFrame:
    """Apply the queued publish and transfer items to the catalog state in ``out_dir``.

    Invalid items are set apart with their reason.  One outcome per message joins the ledger; a
    second run finds every change done.
    """
    checked = sinks.materialize(work_items.validate_work_items(ctx.table("task_messages"), "enqueuedAt"),
                                "checked-items")
    sinks.write_version(checked.where(~F.col("valid")), _path(out_dir, "rejected_items"))
    return _apply(ctx, out_dir, "WORK_ITEMS", work_items.catalog_changes(checked), migration.apply_items,
                  as_of, "item_outcomes")


# ---------------------------------------------------------------------------------- audit

def backfill_audit_days(ctx: MigrationContext, landed_table: str, from_day=None,
                        to_day=None) -> DataFrame:
    return audit_stream.backfill_audit_days(ctx.table("raw_audit_log"), landed_table, from_day,
                                            to_day, ctx.audit_filter)
