"""The derived tables most jobs share, built lazily from one export folder.

``MigrationContext`` is the unit a job works on: the export's input tables plus the discovered
projects, the dated catalog snapshots, both catalog views, the stored policies and the landed
audit entries.  Nothing outlives the context, so a replaced export is seen by the next one.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catshift import ENTRY_GROUP, TAG_TEMPLATE
from catshift.functions.audit import AuditFilter
from catshift.operators import audit, discovery, names, policies
from catshift.operators.scope import Scope, projects_in_scope
from catshift.sources.sinks import materialize
from catshift.sources.tables import Export


@dataclass(frozen=True)
class Period:
    """Dates of one export: the report date, the discovery run and the plan snapshot.

    ``as_of`` is the last day the reports cover; ``run_date`` the discovery run that stamped the
    projects snapshot and the default search date; ``plan_date`` the snapshot a reviewed plan
    was made from, one weekly search before ``run_date``.
    """

    as_of: dt.date = dt.date(2026, 12, 31)
    run_date: dt.date = dt.date(2026, 12, 29)
    plan_date: dt.date = dt.date(2026, 12, 22)


DEFAULT_PERIOD = Period()
KINDS = (ENTRY_GROUP, TAG_TEMPLATE)
#: On or after every export date, for readers that follow future-dated exports too.
LAST_DATE = dt.date.max


class MigrationContext:
    def __init__(self, spark: SparkSession, tables_dir: str, period: Period = DEFAULT_PERIOD,
                 audit_filter: AuditFilter = audit.DEFAULT_FILTER,
                 landed_table: str | None = None):
        self.spark = spark
        self.export = Export(spark, tables_dir)
        self.period = period
        self.audit_filter = audit_filter
        self.landed_table = landed_table
        self._dates: dict[str, dict[str, dt.date]] = {}

    def table(self, name: str) -> DataFrame:
        return self.export.table(name)

    # discovery -------------------------------------------------------------------------
    @cached_property
    def projects(self) -> DataFrame:
        """The discovered projects snapshot of ``run_date``, stored once for this context."""
        return materialize(
            discovery.discover_projects(self.table("service_assets"), self.table("project_parents"),
                                        self.table("folder_tree"), self.period.run_date)[0],
            "projects")

    @cached_property
    def snapshots(self) -> DataFrame:
        """Catalog snapshot rows of every search date, future-dated exports included."""
        return discovery.catalog_resources(self.table("source_catalog"), self.projects)[0]

    def snapshot_on(self, date: dt.date | str) -> DataFrame:
        """Snapshot rows of one search date; only that date is read in full."""
        return discovery.catalog_resources(self.table("source_catalog"), self.projects, date)[0]

    def current_dates(self, as_of: dt.date | str | None = None) -> dict[str, dt.date]:
        """Each kind's latest date with snapshot rows on or before ``as_of``.

        The dates alone are read first; then one export at a time from the newest down, until
        every kind is found.
        """
        as_of = str(as_of or self.period.as_of)
        if as_of not in self._dates:
            exports = self.table("source_catalog").where(F.col("searchDate") <= F.lit(as_of).cast("date"))
            dates = sorted((row[0] for row in exports.select("searchDate").distinct().collect()), reverse=True)
            found: dict[str, dt.date] = {}
            for date in dates:
                kinds = self.snapshot_on(date).select("resourceType").distinct().collect()
                found = {row[0]: date for row in kinds} | found
                if len(found) == len(KINDS):
                    break
            self._dates[as_of] = found
        return self._dates[as_of]

    def current(self, as_of: dt.date | str | None = None) -> DataFrame:
        """Snapshot rows at each kind's latest date on or before ``as_of``; no other date is read."""
        dates = self.current_dates(as_of)
        if len(set(dates.values())) == 1:
            return self.snapshot_on(next(iter(dates.values())))
        parts = [self.snapshot_on(date).where(F.col("resourceType") == kind) for kind, date in dates.items()]
        return reduce(DataFrame.unionByName, parts) if parts else self.snapshots.limit(0)

    # views ------------------------------------------------------------------------------
    @cached_property
    def groups_view(self) -> DataFrame:
        return names.entry_groups_view(self.snapshots, self.table("name_mappings"))

    @cached_property
    def templates_view(self) -> DataFrame:
        return names.tag_templates_view(self.snapshots, self.table("name_mappings"))

    def groups_at(self, as_of: dt.date | str | None = None) -> DataFrame:
        """The rows of ``groups_view`` at its latest date on or before ``as_of``."""
        return names.entry_groups_view(self.current(as_of), self.table("name_mappings"))

    def templates_at(self, as_of: dt.date | str | None = None) -> DataFrame:
        """The rows of ``templates_view`` at its latest date on or before ``as_of``."""
        return names.tag_templates_view(self.current(as_of), self.table("name_mappings"))

    # policies ---------------------------------------------------------------------------
    @cached_property
    def stored_policies(self) -> DataFrame:
        return policies.latest_policies(self.table("policy_reads"))

    @cached_property
    def comparison(self) -> DataFrame:
        current = policies.current_resources(self.groups_at(LAST_DATE), self.templates_at(LAST_DATE))
        return policies.iam_policies_comparison(current, self.stored_policies)

    # audit ------------------------------------------------------------------------------
    @cached_property
    def landed(self) -> DataFrame:
        """Kept audit entries, one per insertId: the input of every audit report.

        They come from ``landed_table``, which the landing stream or a backfill keeps, or else
        straight from the raw log.
        """
        if self.landed_table:
            return self.spark.read.parquet(self.landed_table)
        return audit.ingest_audit_log(self.table("raw_audit_log"), self.audit_filter)

    @cached_property
    def interactions(self) -> DataFrame:
        return audit.interactions_with_time(self.landed)

    # scope ------------------------------------------------------------------------------
    def default_scope(self) -> str:
        """The organization holding the most discovered projects (ties: the smaller id)."""
        orgs = (self.projects.select("projectId", F.explode("ancestry").alias("n"))
                .where(F.col("n.type") == F.lit("ORGANIZATION"))
                .groupBy(F.col("n.id").alias("id")).agg(F.count("*").alias("projects"))
                .orderBy(F.col("projects").desc(), F.col("id").asc())
                .limit(1).collect())
        if not orgs:
            raise ValueError("no project has an organization; pass a scope explicitly")
        return f"organizations/{orgs[0]['id']}"

    def scoped_projects(self, scope: str | None) -> DataFrame:
        """The projects of a scope, or all that lie in any scope if it is None."""
        if scope is None:
            return self.projects.where(F.size("ancestry") > 0).select("projectId", "projectNumber")
        return projects_in_scope(self.projects, Scope.parse(scope))
