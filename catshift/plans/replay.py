"""The scheduled discovery run on stored tables, and a replay of all runs of an export.

One run stores the projects and catalog snapshots of its date, adds the target names it finds to
the recorded mappings, and brings the stored policies up to date.  Each run starts from what
earlier ones stored, so missed or doubtful runs can be rebuilt from the exports in order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catshift import ENTRY_GROUP, TAG_TEMPLATE
from catshift.functions.audit import utc_midnight
from catshift.operators import discovery, names, policies, scope
from catshift.plans.context import MigrationContext
from catshift.session import session_settings
from catshift.sources import sinks

_RESOURCE = "resourceName string, projectId string, location string, {} string, managingSystem string"
_PAIR = "dataCatalogResourceName string, dataplexResourceName string"

#: Columns of each stored table; all but those in ``OPTIONAL`` must be filled.
SCHEMAS = {
    "projects": "projectId string, projectNumber bigint, isDataCatalogApiEnabled boolean, "
                "isDataplexApiEnabled boolean, ancestry array<struct<type: string, id: string>>, createdAt date",
    "entry_groups_table": _RESOURCE.format("entryGroupId") + ", createdAt date",
    "tag_templates_table": _RESOURCE.format("tagTemplateId") + ", isPubliclyReadable boolean, createdAt date",
    "entry_groups_resource_mapping": _PAIR,
    "tag_templates_resource_mapping": _PAIR,
    "iam_policies": f"resourceName string, system string, bindings {policies.BINDINGS_TYPE}, "
                    "readAt timestamp, createdAt date",
}
#: Templates may lack the public flag, and a resource without any read has no time of reading.
OPTIONAL = {"isPubliclyReadable", "readAt"}
SNAPSHOTS = ("projects", "entry_groups_table", "tag_templates_table")
MAPPINGS = {ENTRY_GROUP: "entry_groups_resource_mapping", TAG_TEMPLATE: "tag_templates_resource_mapping"}

#: A run joins dozens of stored tables that all grow with the export.  Their compressed files look
#: small enough to broadcast, which would send them through the driver again for every date.
JOIN_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


class StoredTables:
    """The six tables under one folder, each written under its declared schema."""

    def __init__(self, ctx: MigrationContext, folder: str):
        self.spark, self.folder = ctx.spark, folder.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}"

    def _accept(self, rows: DataFrame, table: str, date: dt.date) -> DataFrame:
        """Stored ``rows`` in the table's columns and types; those that lack a required value are
        set apart in ``<table>_rejects`` with the reason."""
        schema = self.spark.createDataFrame([], SCHEMAS[table]).schema
        rows = rows.select(*(F.col(field.name).cast(field.dataType) for field in schema))
        marked = sinks.required_nulls(rows, [name for name in schema.names if name not in OPTIONAL])
        sinks.write_snapshot(marked.where("reason IS NOT NULL").withColumn("runDate", F.lit(date)),
                             self.path(f"{table}_rejects"), date, "runDate")
        return marked.where("reason IS NULL").drop("reason")

    def replace_date(self, rows: DataFrame, table: str, date: dt.date) -> DataFrame:
        return sinks.write_snapshot(self._accept(rows, table, date), self.path(table), date)

    def add_mappings(self, pairs: DataFrame, date: dt.date) -> None:
        """Record the name pairs (resourceType and both names) that the tables lack."""
        pairs = sinks.materialize(pairs, "name-pairs")
        for kind, table in MAPPINGS.items():
            rows = self._accept(pairs.where(F.col("resourceType") == kind), table, date)
            sinks.append_new(rows, self.path(table), rows.columns)

    def mappings(self) -> DataFrame:
        parts = [self.read(table).withColumn("resourceType", F.lit(kind)) for kind, table in MAPPINGS.items()]
        return parts[0].unionByName(parts[1])

    def put_policies(self, fetched: DataFrame, date: dt.date) -> None:
        """Replace the policies of the fetched resources and keep all others."""
        fetched = self._accept(sinks.materialize(fetched, "fetched-policies"), "iam_policies", date)
        stored = sinks.read_version(self.spark, self.path("iam_policies"))
        if stored is not None:
            fetched = fetched.unionByName(stored.join(fetched, ["resourceName", "system"], "left_anti"))
        sinks.write_version(fetched, self.path("iam_policies"))

    def read(self, table: str) -> DataFrame:
        if table == "iam_policies":
            return sinks.read_version(self.spark, self.path(table))
        stored = self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))
        return stored.select(self.spark.createDataFrame([], SCHEMAS[table]).columns)


def run_discovery(ctx: MigrationContext, tables: StoredTables, date: dt.date) -> dict[str, int]:
    """One scheduled run; returns the rows of each table.  Repeating it changes nothing.

    The mapping tables must exist: ``add_mappings`` with what is recorded so far creates them.
    Snapshots count the rows of ``date``, the other tables all their rows.
    """
    with session_settings(ctx.spark, JOIN_SETTINGS):
        day = F.lit(date)
        projects = tables.replace_date(ctx.projects.withColumn("createdAt", day), "projects", date)
        found = sinks.materialize(discovery.catalog_resources(ctx.table("source_catalog"), projects, date)[0], "resources")
        for kind, table, id_column in ((ENTRY_GROUP, "entry_groups_table", "entryGroupId"),
                                       (TAG_TEMPLATE, "tag_templates_table", "tagTemplateId")):
            tables.replace_date(found.where(F.col("resourceType") == kind).withColumnRenamed("resourceId", id_column),
                                table, date)

        tables.add_mappings(names.find_resource_names(found, tables.mappings(), ctx.table("target_catalog"), date), date)

        scoped = projects.where(F.size("ancestry") > 0)
        mappings = tables.mappings()
        groups = scope.entry_groups_in_scope(names.entry_groups_view(found, mappings), scoped, as_of=date)[0]
        templates = scope.tag_templates_in_scope(names.tag_templates_view(found, mappings), scoped, as_of=date)[0]
        reads = ctx.table("policy_reads").where(F.col("readAt") < utc_midnight(F.date_add(day, 1)))
        fetched = policies.collect_policies(policies.policy_read_plan(groups, templates, date),
                                            policies.latest_policies(reads))
        tables.put_policies(fetched.withColumn("createdAt", day), date)
        return {table: (tables.read(table).where(F.col("createdAt") == day) if table in SNAPSHOTS
                        else tables.read(table)).count() for table in SCHEMAS}


def replay_discovery_runs(ctx: MigrationContext, folder: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Run discovery for every search date on or before ``as_of``, oldest first.

    Returns ``runDate, tableName, rowCount``.  The loop is over dates, of which a schedule has
    few; all rows stay in Spark.
    """
    as_of = F.lit(str(as_of or ctx.period.as_of)).cast("date")
    dates = ctx.table("source_catalog").where(F.col("searchDate") <= as_of).select("searchDate").distinct()
    dates = [row["searchDate"] for row in dates.orderBy("searchDate").collect()]
    tables = StoredTables(ctx, folder)
    if dates:
        tables.add_mappings(ctx.table("name_mappings").distinct(), dates[0] - dt.timedelta(days=1))
    counts = [(date, table, count) for date in dates for table, count in run_discovery(ctx, tables, date).items()]
    return ctx.spark.createDataFrame(counts, "runDate date, tableName string, rowCount bigint")
