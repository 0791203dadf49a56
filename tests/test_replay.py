"""Discovery runs in turn on stored tables, over a small invented export."""

import contextlib
import datetime as dt
import io

from catshift.plans import replay
from catshift.plans.context import MigrationContext
from catshift.sources import sinks

FIRST, SECOND = dt.date(2026, 12, 1), dt.date(2026, 12, 8)
GROUP = "projects/p/locations/us/entryGroups/"


def context(spark, **tables):
    ctx = MigrationContext(spark, "unused")
    ctx.table = tables.__getitem__
    ctx.projects = spark.createDataFrame(
        [("p", 1, True, True, [("ORGANIZATION", "9")]), ("q", 2, True, True, [])],
        "projectId string, projectNumber long, isDataCatalogApiEnabled boolean, isDataplexApiEnabled boolean, "
        "ancestry array<struct<type: string, id: string>>")
    return ctx


def test_each_run_builds_on_the_stored_tables(spark, scratch):
    groups = [(GROUP + "a", FIRST), (GROUP + "a", FIRST), (GROUP + "b", SECOND), ("projects/q/locations/us/entryGroups/c", SECOND),
              ("not a name", SECOND), (GROUP + "late", dt.date(2999, 1, 1))]
    read = "resourceName string, system string, readAt timestamp, bindings array<struct<role:string,members:array<string>>>"
    ctx = context(
        spark,
        source_catalog=spark.createDataFrame(
            [(name, 3, date, None, False) for name, date in groups],
            "relativeResourceName string, searchResultType int, searchDate date, isPublic boolean, transferred boolean"),
        target_catalog=spark.createDataFrame(
            [(GROUP + "b", None), ("projects/q/locations/us/entryGroups/c", None)], "name string, transferStatus string"),
        name_mappings=spark.createDataFrame(
            [("ENTRY_GROUP", GROUP + "a", GROUP + "a2", 1), ("ENTRY_GROUP", GROUP + "a", GROUP + "a2", 2),
             ("TAG_TEMPLATE", "t", None, 1)],
            "resourceType string, dataCatalogResourceName string, dataplexResourceName string, mappedAt int"),
        policy_reads=spark.createDataFrame(
            [(GROUP + "a", "DATA_CATALOG", dt.datetime(2026, 12, 1, 23), [("r", ["m"])]),
             (GROUP + "a", "DATA_CATALOG", dt.datetime(2026, 12, 2), [])], read))

    got = {(r["runDate"], r["tableName"]): r["rowCount"] for r in replay.replay_discovery_runs(ctx, scratch).collect()}
    names = ("projects", "entry_groups_table", "tag_templates_table", "entry_groups_resource_mapping",
             "tag_templates_resource_mapping", "iam_policies")
    assert got == {**dict(zip([(FIRST, name) for name in names], (2, 1, 0, 1, 0, 1))),
                   **dict(zip([(SECOND, name) for name in names], (2, 2, 0, 3, 0, 2)))}

    tables = replay.StoredTables(ctx, scratch)
    policies = {r["resourceName"]: r for r in tables.read("iam_policies").collect()}
    # The first run's read stays, since the second run had no reason to read that resource again.
    assert policies[GROUP + "a"]["bindings"] == [("r", ["m"])] and policies[GROUP + "b"]["readAt"] is None

    before = {table: tables.read(table).collect() for table in replay.SCHEMAS}
    again = replay.run_discovery(ctx, tables, SECOND)
    assert again == {name: got[SECOND, name] for name in names}
    assert all(sorted(map(str, before[table])) == sorted(map(str, tables.read(table).collect()))
               for table in replay.SCHEMAS)


def test_stored_policies_are_not_broadcast(spark, scratch, monkeypatch):
    ctx = context(
        spark,
        source_catalog=spark.createDataFrame(
            [(GROUP + "a", 3, date, None, False) for date in (FIRST, SECOND)],
            "relativeResourceName string, searchResultType int, searchDate date, isPublic boolean, transferred boolean"),
        target_catalog=spark.createDataFrame([], "name string, transferStatus string"),
        name_mappings=spark.createDataFrame(
            [("ENTRY_GROUP", GROUP + "a", GROUP + "a")],
            "resourceType string, dataCatalogResourceName string, dataplexResourceName string"),
        policy_reads=spark.createDataFrame(
            [], "resourceName string, system string, readAt timestamp, bindings array<struct<role:string,members:array<string>>>"))
    plans, write = io.StringIO(), sinks.write_version

    def explained(rows, folder):
        with contextlib.redirect_stdout(plans):
            rows.explain()
        return write(rows, folder)

    monkeypatch.setattr(sinks, "write_version", explained)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    assert replay.replay_discovery_runs(ctx, scratch).count() == 12
    assert "SortMergeJoin" in plans.getvalue() and "Broadcast" not in plans.getvalue()
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == threshold
