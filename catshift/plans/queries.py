"""Named reports and jobs, each a function of ``(spark, tables_dir)`` returning a DataFrame.

These are the entry points a scheduler or notebook calls.  Dates default to the export's
:class:`~catshift.plans.context.Period`; scope-based reports default to the organization with the
most projects.  Jobs that write tables put them in a fresh folder under the session's shared
checkpoint folder and return what they wrote or computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catshift import ENTRY_GROUP, TAG_TEMPLATE
from catshift.operators import (audit, capacity, discovery, groups, history, names, policies,
                                readiness, scope, scope_ranges, snapshots)
from catshift.plans import jobs, replay
from catshift.plans.context import LAST_DATE, MigrationContext
from catshift.session import work_folder
from catshift.sources import sinks
from catshift.sources.tables import table_path
from catshift.streaming import audit_stream
from catshift.streaming.transfer_warnings import TransferWarnings


def _ctx(spark: SparkSession, tables_dir: str) -> MigrationContext:
    return MigrationContext(spark, tables_dir)


def _scope(ctx: MigrationContext, scope_text: str | None) -> str:
    return scope_text or ctx.default_scope()


# ------------------------------------------------------------------------ audit reports

def ingest_audit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed audit table: kept source-catalog entries, one per insertId, with UTC day."""
    return _ctx(spark, tables_dir).landed


def resource_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per authorization check of each kept audit entry."""
    return audit.resource_interactions(_ctx(spark, tables_dir).landed)


def resource_interactions_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per principal: checks in total, by permission type and by resource type."""
    return audit.resource_interactions_summary(_ctx(spark, tables_dir).interactions)


def maintain_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the raw audit log into the interactions table and return the summary."""
    folder = work_folder(spark, "interactions")
    source, file = audit_stream.arrivals(spark, table_path(tables_dir, "raw_audit_log"))
    return audit_stream.maintain_interactions(spark, source, folder, file)


def daily_principal_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and principal: entries, checks and distinct resources."""
    return audit.daily_principal_activity(_ctx(spark, tables_dir).landed)


def method_usage_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per method: resource type, entries, checks and principals."""
    return audit.method_usage_by_type(_ctx(spark, tables_dir).landed)


def top_principals_by_calls(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k principals with the most authorization checks, ranked."""
    ctx = _ctx(spark, tables_dir)
    return audit.top_principals_by_calls(audit.resource_interactions_summary(ctx.interactions),
                                         k)


def hourly_calls_stream(spark: SparkSession, tables_dir: str,
                        lateness: str = "6 hours") -> DataFrame:
    """Finalized hourly counts per resource type from the streaming monitor."""
    folder = work_folder(spark, "hourly")
    source, file = audit_stream.arrivals(spark, table_path(tables_dir, "raw_audit_log"))
    return audit_stream.run_hourly_calls(spark, source, f"{folder}/hourly",
                                         f"{folder}/checkpoint", file, lateness)


def land_audit_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the raw audit log into a day-partitioned landed table and return that table."""
    folder = work_folder(spark, "landing")
    source, file = audit_stream.arrivals(spark, table_path(tables_dir, "raw_audit_log"))
    audit_stream.ingest_audit_stream(spark, source, f"{folder}/landed", f"{folder}/checkpoint",
                                     file).awaitTermination()
    return spark.read.parquet(f"{folder}/landed")


def approx_principals_per_resource(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct principals and exact checks per resource."""
    return audit.approx_principals_per_resource(_ctx(spark, tables_dir).interactions)


def approx_daily_active_principals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct active principals and exact entries per UTC day."""
    return audit.approx_daily_active_principals(_ctx(spark, tables_dir).landed)


def unknown_resource_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checks on names that are no catalog resource of any snapshot."""
    ctx = _ctx(spark, tables_dir)
    return audit.unknown_resource_calls(ctx.interactions, ctx.snapshots)


def late_audit_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event day: entries, late entries and the longest delay."""
    return audit.late_audit_arrivals(_ctx(spark, tables_dir).landed)


def backfill_audit_days(spark: SparkSession, tables_dir: str, from_day=None,
                        to_day=None) -> DataFrame:
    """Rebuild landed audit day partitions from the raw log; ``day, entries`` per day."""
    ctx = _ctx(spark, tables_dir)
    landed = f"{work_folder(spark, 'landed')}/landed"
    return jobs.backfill_audit_days(ctx, landed, from_day, to_day)


# ---------------------------------------------------------------------- name resolution

def template_id_conflicts(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Template ids used in several locations of one project."""
    ctx = _ctx(spark, tables_dir)
    return names.template_id_conflicts(ctx.current(as_of))


def target_only_resources(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Target resources no recorded or candidate source name points to."""
    ctx = _ctx(spark, tables_dir)
    candidates = names.candidate_target_names(ctx.current(as_of))
    return names.target_only_resources(ctx.table("target_catalog"), ctx.table("name_mappings"),
                                       candidates)


def mapping_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target names claimed by more than one source resource."""
    return names.mapping_collisions(_ctx(spark, tables_dir).table("name_mappings"))


def stale_mappings(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Recorded mappings with a missing source or target, or a conflict."""
    ctx = _ctx(spark, tables_dir)
    return names.stale_mappings(ctx.table("name_mappings"), ctx.table("target_catalog"),
                                ctx.current(as_of))


def parse_resource_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every group and template search name split into parts, with an ``ok`` flag."""
    return names.parse_resource_names(_ctx(spark, tables_dir).table("source_catalog"))


def candidate_target_names(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The two ranked target names of each current resource."""
    return names.candidate_target_names(_ctx(spark, tables_dir).current(as_of))


def entry_groups_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entry-group snapshot rows of every date with their mapped target names."""
    return _ctx(spark, tables_dir).groups_view


def tag_templates_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag-template snapshot rows of every date with public flag and target names."""
    return _ctx(spark, tables_dir).templates_view


def unmapped_entry_groups(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Latest entry groups without a recorded target name."""
    ctx = _ctx(spark, tables_dir)
    return names.unmapped_entry_groups(ctx.groups_at(as_of), as_of or ctx.period.as_of)


def unmapped_tag_templates(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Latest public tag templates without a recorded target name."""
    ctx = _ctx(spark, tables_dir)
    return names.unmapped_tag_templates(ctx.templates_at(as_of), as_of or ctx.period.as_of)


def match_entry_groups(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Best existing target name of each unmapped entry group."""
    ctx = _ctx(spark, tables_dir)
    unmapped = names.unmapped_entry_groups(ctx.groups_at(as_of), as_of or ctx.period.as_of)
    return names.match_entry_groups(unmapped, ctx.table("target_catalog"))


def match_tag_templates(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Best target aspect type (with a transfer status) of each unmapped public template."""
    ctx = _ctx(spark, tables_dir)
    unmapped = names.unmapped_tag_templates(ctx.templates_at(as_of), as_of or ctx.period.as_of)
    return names.match_tag_templates(unmapped, ctx.table("target_catalog"))


def find_resource_names(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Match unmapped resources and append the new mappings to a mapping ledger."""
    ctx = _ctx(spark, tables_dir)
    folder = work_folder(spark, "mappings")
    appended, rejects = jobs.find_resource_names(ctx, f"{folder}/name_mappings", as_of)
    sinks.write_version(rejects, f"{folder}/name_mapping_rejects")
    return appended.select("resourceType", "dataCatalogResourceName", "dataplexResourceName")


# ----------------------------------------------------------------------------- snapshots

def snapshot_changes(spark: SparkSession, tables_dir: str, from_date=None,
                     to_date=None) -> DataFrame:
    """Resources added, removed, transferred, returned, published or unpublished."""
    ctx = _ctx(spark, tables_dir)
    return snapshots.snapshot_changes(ctx.snapshots, from_date or ctx.period.plan_date,
                                      to_date or ctx.period.run_date)


def duplicate_search_rows(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Per search date: repeated and malformed rows, and future-dated exports."""
    ctx = _ctx(spark, tables_dir)
    return snapshots.duplicate_search_rows(ctx.table("source_catalog"),
                                           as_of or ctx.period.as_of)


def latest_catalog_snapshot(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The snapshot date and row count each catalog table uses."""
    ctx = _ctx(spark, tables_dir)
    return snapshots.latest_catalog_snapshot(ctx.table("source_catalog"),
                                             as_of or ctx.period.as_of)


def resource_history(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Each resource's states as dated intervals, from all search dates up to as_of."""
    return jobs.maintain_resource_history(_ctx(spark, tables_dir), work_folder(spark, "history"), as_of).intervals()


def migration_progress(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Per snapshot date and kind: totals, mapped, private, transferred and its change."""
    ctx = _ctx(spark, tables_dir)
    return snapshots.migration_progress(ctx.snapshots, ctx.table("name_mappings"),
                                        as_of or ctx.period.as_of)


# ----------------------------------------------------------------------------- discovery

def hierarchy_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folder-tree nodes that never reach a root."""
    return discovery.hierarchy_cycles(_ctx(spark, tables_dir).table("folder_tree"))


def projects_from_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project id, number and API flag of each catalog-API service asset."""
    return discovery.projects_from_assets(_ctx(spark, tables_dir).table("service_assets"))[0]


def merge_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per project with ORed API flags."""
    rows = discovery.projects_from_assets(_ctx(spark, tables_dir).table("service_assets"))[0]
    return discovery.merge_projects(rows)


def resolve_ancestry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each project's ordered ancestors and resolution status."""
    ctx = _ctx(spark, tables_dir)
    return discovery.resolve_ancestry(ctx.table("project_parents"), ctx.table("folder_tree"))


def project_organizations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Organization and depth of each resolved project."""
    return discovery.project_organizations(resolve_ancestry(spark, tables_dir))


def discover_projects(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    """Write and return the dated projects snapshot."""
    ctx = _ctx(spark, tables_dir)
    return jobs.discover_projects(ctx, work_folder(spark, "discovery"), run_date)[0]


def discover_catalog_resources(spark: SparkSession, tables_dir: str,
                               search_date=None) -> DataFrame:
    """Write and return one day's entry-group and tag-template snapshots."""
    ctx = _ctx(spark, tables_dir)
    return jobs.discover_catalog_resources(ctx, work_folder(spark, "discovery"),
                                           search_date)[0]


def replay_discovery_runs(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Rebuild the stored tables run by run; rows of each table after each run."""
    return replay.replay_discovery_runs(_ctx(spark, tables_dir), work_folder(spark, "replay"), as_of)


def plan_resource_searches(spark: SparkSession, tables_dir: str, search_date=None) -> DataFrame:
    """The six search work items per project with their slice counts."""
    ctx = _ctx(spark, tables_dir)
    return jobs.plan_resource_searches(ctx, work_folder(spark, "searches"), search_date)


# ------------------------------------------------------------------------------- scope

def label_scopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Organizations, folders and projects numbered so that each scope is a range of numbers."""
    ctx = _ctx(spark, tables_dir)
    return scope_ranges.label_scopes(ctx.projects, ctx.table("folder_tree"))


def projects_in_scope(spark: SparkSession, tables_dir: str, scope_text=None) -> DataFrame:
    """Projects under an organization, folder or project scope."""
    ctx = _ctx(spark, tables_dir)
    return ctx.scoped_projects(_scope(ctx, scope_text))


def entry_groups_in_scope(spark: SparkSession, tables_dir: str, scope_text=None,
                          systems=jobs.SYSTEMS, name_from=None, as_of=None) -> DataFrame:
    """Distinct mapped entry groups in scope, addressed by the chosen system's name."""
    ctx = _ctx(spark, tables_dir)
    projects = ctx.scoped_projects(_scope(ctx, scope_text))
    return scope.entry_groups_in_scope(ctx.groups_at(as_of), projects, systems, name_from,
                                       as_of or ctx.period.as_of)[0]


def tag_templates_in_scope(spark: SparkSession, tables_dir: str, scope_text=None,
                           systems=jobs.SYSTEMS, name_from=None, as_of=None) -> DataFrame:
    """Distinct mapped tag templates in scope, with public flag and chosen name."""
    ctx = _ctx(spark, tables_dir)
    projects = ctx.scoped_projects(_scope(ctx, scope_text))
    return scope.tag_templates_in_scope(ctx.templates_at(as_of), projects, systems, name_from,
                                        as_of or ctx.period.as_of)[0]


def private_templates_in_scope(spark: SparkSession, tables_dir: str, scope_text=None,
                               as_of=None) -> DataFrame:
    """Distinct private tag templates in scope."""
    ctx = _ctx(spark, tables_dir)
    projects = ctx.scoped_projects(_scope(ctx, scope_text))
    return scope.private_templates_in_scope(ctx.current(as_of), projects,
                                            as_of or ctx.period.as_of)


# ---------------------------------------------------------------------------- policies

def plan_policy_reads(spark: SparkSession, tables_dir: str, scope_text=None, kinds=jobs.KINDS,
                      systems=jobs.SYSTEMS, as_of=None) -> DataFrame:
    """The policy reads a scope needs, with JSON work items."""
    ctx = _ctx(spark, tables_dir)
    plan, _ = jobs.policy_plan(ctx, _scope(ctx, scope_text), kinds, systems, as_of)
    return plan.select("resourceType", "resourceName", "system", "workItem")


def fetch_policies(spark: SparkSession, tables_dir: str, scope_text=None, kinds=jobs.KINDS,
                   systems=jobs.SYSTEMS, as_of=None) -> DataFrame:
    """Collect the policies of a scope's mapped resources and upsert the stored policies."""
    ctx = _ctx(spark, tables_dir)
    return jobs.fetch_policies(ctx, work_folder(spark, "policies"), _scope(ctx, scope_text),
                               kinds, systems, as_of)


def latest_policies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One stored policy per resource and system, written as a new version."""
    ctx = _ctx(spark, tables_dir)
    return jobs.write_latest_policies(ctx, work_folder(spark, "policies")).select(
        "resourceName", "system", "readAt", "bindings")


def current_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest rows of both views, tagged by kind."""
    ctx = _ctx(spark, tables_dir)
    return policies.current_resources(ctx.groups_at(LAST_DATE), ctx.templates_at(LAST_DATE))


def iam_policies_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current resource's source policy beside its target policy."""
    return _ctx(spark, tables_dir).comparison


def iam_policies_comparison_as_of(spark: SparkSession, tables_dir: str,
                                  as_of=None) -> DataFrame:
    """The policy comparison for the resources of the latest snapshot on or before as_of."""
    ctx = _ctx(spark, tables_dir)
    resources = policies.resources_as_of(ctx.groups_at(as_of), ctx.templates_at(as_of),
                                         as_of or ctx.period.as_of)
    return policies.iam_policies_comparison(resources, ctx.stored_policies)


def policy_diff_as_of(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Grants kept, lost and gained by the resources that are being migrated at as_of."""
    diff = policies.policy_diff(iam_policies_comparison_as_of(spark, tables_dir, as_of))
    return diff.where(F.col("role").isNotNull())


def policy_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored policies flattened to one row per resource, system, role and member."""
    return policies.policy_members(_ctx(spark, tables_dir).stored_policies)


def policy_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept, lost and gained grants where both policies are stored."""
    return policies.policy_diff(_ctx(spark, tables_dir).comparison)


def refresh_policy_comparison(spark: SparkSession, tables_dir: str, from_date=None, to_date=None) -> DataFrame:
    """Bring a stored policy comparison to a later date; the resources whose comparison changed."""
    ctx = _ctx(spark, tables_dir)
    return jobs.refresh_policy_comparison(ctx, work_folder(spark, "comparison"), from_date or ctx.period.plan_date,
                                          to_date or ctx.period.run_date)


def grant_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who held which role on which resource and when, from all policy reads."""
    return history.grant_history(_ctx(spark, tables_dir).table("policy_reads"))


def principal_access_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per member: resources where all its grants are lost, and its lost grants."""
    return policies.principal_access_loss(policies.policy_diff(_ctx(spark, tables_dir)
                                                               .comparison))


def refresh_analytics_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Materialize the three analytics reports and return their row counts."""
    return jobs.refresh_analytics_reports(_ctx(spark, tables_dir),
                                          work_folder(spark, "reports"))


# --------------------------------------------------------------------------- migration

def plan_transfer(spark: SparkSession, tables_dir: str, scope_text=None, kinds=jobs.KINDS,
                  as_of=None) -> DataFrame:
    """Reviewable transfer work list, also written as JSON lines."""
    ctx = _ctx(spark, tables_dir)
    plan = jobs.transfer_plan(ctx, _scope(ctx, scope_text), kinds, as_of)
    return jobs.write_plan(plan, work_folder(spark, "plans"), "transfer")


def plan_transfer_waves(spark: SparkSession, tables_dir: str, scope_text=None, as_of=None,
                        max_items: int = 100) -> DataFrame:
    """The transfer plan in waves of limited size that keep resources with a shared target together."""
    ctx = _ctx(spark, tables_dir)
    return groups.transfer_waves(jobs.transfer_plan(ctx, scope_text, jobs.KINDS, as_of),
                                 groups.shared_target_groups(ctx.table("name_mappings")), max_items)


def plan_cleanup(spark: SparkSession, tables_dir: str, scope_text=None, kinds=jobs.KINDS,
                 as_of=None) -> DataFrame:
    """Reviewable clean-up work list, also written as JSON lines."""
    ctx = _ctx(spark, tables_dir)
    plan = jobs.cleanup_plan(ctx, _scope(ctx, scope_text), kinds, as_of)
    return jobs.write_plan(plan, work_folder(spark, "plans"), "cleanup")


def publish_private_templates(spark: SparkSession, tables_dir: str, scope_text=None,
                              plan_date=None, as_of=None) -> DataFrame:
    """Publish a scope's private templates; one outcome per planned template."""
    ctx = _ctx(spark, tables_dir)
    return jobs.publish_private_templates(ctx, work_folder(spark, "publish"),
                                          _scope(ctx, scope_text), plan_date, as_of)


def transfer_resources(spark: SparkSession, tables_dir: str, scope_text=None, kinds=jobs.KINDS,
                       plan_date=None, as_of=None) -> DataFrame:
    """Transfer a scope's mapped source-managed resources; one outcome each."""
    ctx = _ctx(spark, tables_dir)
    return jobs.transfer_resources(ctx, work_folder(spark, "transfer"),
                                   _scope(ctx, scope_text), kinds, plan_date, as_of)


def clean_up_resources(spark: SparkSession, tables_dir: str, scope_text=None, kinds=jobs.KINDS,
                       plan_date=None, as_of=None) -> DataFrame:
    """Delete transferred source copies in a scope; one outcome each."""
    ctx = _ctx(spark, tables_dir)
    return jobs.clean_up_resources(ctx, work_folder(spark, "cleanup"),
                                   _scope(ctx, scope_text), kinds, plan_date, as_of)


def migrate_scope(spark: SparkSession, tables_dir: str, scope_text=None, as_of=None) -> DataFrame:
    """Take a scope through all stages; which of them changed each resource."""
    ctx = _ctx(spark, tables_dir)
    return jobs.migrate_scope(ctx, work_folder(spark, "migration"), _scope(ctx, scope_text), as_of)


def apply_work_items(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Apply queued publish and transfer items once per message; one outcome each."""
    result = jobs.apply_work_items(_ctx(spark, tables_dir), work_folder(spark, "work_items"), as_of)
    return result.select("messageId", "queue", "resourceType", "resourceName", "outcome", "statusCode")


# ----------------------------------------------------------------------------- readiness

def folder_resource_rollup(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Per organization and folder: projects and current resources of its subtree."""
    ctx = _ctx(spark, tables_dir)
    return readiness.folder_resource_rollup(ctx.projects, ctx.current(as_of))


def project_api_readiness(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Projects with resources whose target API is off or which lack ancestry."""
    ctx = _ctx(spark, tables_dir)
    return readiness.project_api_readiness(ctx.projects, ctx.current(as_of))


def transfer_readiness(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """What still blocks each source-managed current resource."""
    ctx = _ctx(spark, tables_dir)
    return readiness.transfer_readiness(ctx.current(as_of), ctx.table("name_mappings"),
                                        ctx.table("target_catalog"), ctx.stored_policies)


def scope_impact(spark: SparkSession, tables_dir: str, scope_text=None, as_of=None) -> DataFrame:
    """One summary row of a scope's projects, resources, policies and principals."""
    ctx = _ctx(spark, tables_dir)
    text = _scope(ctx, scope_text)
    return readiness.scope_impact(text, ctx.scoped_projects(text), ctx.current(as_of),
                                  ctx.table("name_mappings"), ctx.stored_policies,
                                  ctx.interactions)


def resources_by_location(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Current resources by kind, location and managing system."""
    return readiness.resources_by_location(_ctx(spark, tables_dir).current(as_of))


def resource_usage(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Checks and principals per current resource, unused ones included."""
    ctx = _ctx(spark, tables_dir)
    return audit.resource_usage(ctx.current(as_of), ctx.interactions)


def usage_for_period(spark: SparkSession, tables_dir: str, from_day="2026-12-01", to_day="2026-12-31") -> DataFrame:
    """Checks, active days and estimated principals per resource over a range of days, from stored
    daily summaries."""
    daily = jobs.store_daily_usage(_ctx(spark, tables_dir), work_folder(spark, "usage"))
    return audit.usage_for_period(daily, from_day, to_day)


def warn_calls_after_transfer(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Audit entries and catalog exports streamed into warnings about calls after a transfer."""
    ctx = _ctx(spark, tables_dir)
    live = TransferWarnings(spark, work_folder(spark, "warnings"), ctx.projects, as_of or ctx.period.as_of)
    live.run(audit_stream.arrivals(spark, table_path(tables_dir, "raw_audit_log")), live.add_calls, "calls")
    live.run(audit_stream.arrivals(spark, table_path(tables_dir, "source_catalog")), live.add_exports, "exports")
    return live.warnings()


def unused_resources(spark: SparkSession, tables_dir: str, as_of=None, days: int = 30
                     ) -> DataFrame:
    """Current resources without checks in the last ``days`` days."""
    ctx = _ctx(spark, tables_dir)
    as_of = as_of or ctx.period.as_of
    return audit.unused_resources(ctx.current(as_of), ctx.interactions, as_of, days)


def consumer_cutover_list(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Who still calls which current resource, where to switch to, and whether access is there."""
    ctx = _ctx(spark, tables_dir)
    as_of = as_of or ctx.period.as_of
    return audit.consumer_cutover_list(ctx.current(as_of), ctx.interactions, ctx.table("name_mappings"),
                                       ctx.stored_policies, as_of)


def source_usage_after_transfer(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Principals still calling the source catalog on transferred resources."""
    ctx = _ctx(spark, tables_dir)
    return audit.source_usage_after_transfer(ctx.snapshots, ctx.interactions,
                                             as_of or ctx.period.as_of)


# ---------------------------------------------------------------------------- capacity

def quota_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One quota value per quota and region."""
    return capacity.quota_by_region(_ctx(spark, tables_dir).table("quotas")).select(
        "service", "quotaId", "region", "value")


def quota_rates(spark: SparkSession, tables_dir: str, percent: int = 20) -> DataFrame:
    """Per-second budgets for name matching and target policy reads."""
    return capacity.quota_rates(_ctx(spark, tables_dir).table("quotas"), percent)


def _dispatched(ctx: MigrationContext, scope_text: str | None, as_of) -> tuple[DataFrame, DataFrame]:
    """The resources still to match and the policy reads still to do."""
    as_of = as_of or ctx.period.as_of
    columns = (F.col("resourceName"), F.lit(None).cast("string").alias("system"), F.col("location"))
    unmapped = (names.unmapped_entry_groups(ctx.groups_at(as_of), as_of)
                .select(F.lit(ENTRY_GROUP).alias("resourceType"), *columns)
                .unionByName(names.unmapped_tag_templates(ctx.templates_at(as_of), as_of)
                             .select(F.lit(TAG_TEMPLATE).alias("resourceType"), *columns)))
    return unmapped, jobs.policy_plan(ctx, scope_text, jobs.KINDS, jobs.SYSTEMS, as_of)[0]


def regional_workload(spark: SparkSession, tables_dir: str, percent: int = 20, scope_text=None,
                      as_of=None) -> DataFrame:
    """Items, rate and minimum seconds per dispatch lane."""
    ctx = _ctx(spark, tables_dir)
    return capacity.regional_workload(*_dispatched(ctx, _scope(ctx, scope_text), as_of),
                                      capacity.quota_rates(ctx.table("quotas"), percent))


def schedule_dispatch(spark: SparkSession, tables_dir: str, percent: int = 20, scope_text=None,
                      as_of=None) -> DataFrame:
    """The second in which each name lookup and policy read starts, within the rate of its lane."""
    ctx = _ctx(spark, tables_dir)
    items = capacity.dispatch_items(*_dispatched(ctx, scope_text, as_of), capacity.quota_rates(ctx.table("quotas"), percent),
                                    "resourceType", "resourceName", "system")
    return capacity.schedule_dispatch(items)


# --------------------------------------------------------------------------- work items

def validate_work_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every queued work item; valid items and rejects are written separately."""
    return jobs.validate_work_items(_ctx(spark, tables_dir), work_folder(spark, "work_items"))
