"""Queued work items, whole-scope migration and the consumers' switch to target names."""

import datetime as dt
import os

from catshift.operators import audit
from catshift.plans import jobs
from catshift.plans.context import MigrationContext
from catshift.sources import sinks
from helpers import data_dir

GROUP, TEMPLATE = "projects/p/locations/l/entryGroups/g", "projects/p/locations/l/tagTemplates/t"
CATALOG = "resourceType string, resourceName string, managingSystem string, isPubliclyReadable boolean"


def test_second_run_over_the_queue_processes_nothing(spark, scratch):
    ctx = MigrationContext(spark, data_dir("sf0.001"))
    first, second = (jobs.apply_work_items(ctx, scratch) for _ in range(2))
    assert first.count() == second.count() == first.select("messageId").distinct().count() > 0
    assert second.where("outcome = 'PROCESSED'").count() == 0


def test_whole_scope_migrates_and_a_second_run_changes_nothing(spark, scratch):
    ctx = MigrationContext(spark, data_dir("sf0.001"))
    scope = ctx.default_scope()
    first = sinks.materialize(jobs.migrate_scope(ctx, scratch, scope), "first")
    state = sinks.read_version(spark, os.path.join(scratch, "catalog_state"))
    left = state.join(first, ["resourceType", "resourceName"])
    assert first.where("removed").count() > 0
    assert first.where("(transferred OR matched) AND NOT removed").count() == 0
    assert left.where("removed").count() == 0
    assert left.select("resourceType", "resourceName").distinct().count() == first.where("NOT removed").count()
    second = jobs.migrate_scope(ctx, scratch, scope)
    assert second.count() == first.where("NOT removed").count()
    assert second.where("published OR matched OR transferred OR removed").count() == 0


def test_consumers_learn_their_target_names(spark):
    day = dt.date(2026, 5, 1)
    at = dt.datetime(2026, 5, 1, 12)
    calls = spark.createDataFrame([
        ("ann", f"{GROUP}/entries/e", day, at), ("ann", GROUP, day, at - dt.timedelta(hours=1)),
        ("bob", GROUP, day, at), ("bob", TEMPLATE, day, at), (None, GROUP, day, at),
        ("cid", GROUP, day + dt.timedelta(days=1), at), ("ann", "elsewhere", day, at),
    ], "principal string, resourceName string, day date, timestamp timestamp")
    current = spark.createDataFrame([("ENTRY_GROUP", GROUP, "", None), ("TAG_TEMPLATE", TEMPLATE, "", None)], CATALOG)
    mappings = spark.createDataFrame([("ENTRY_GROUP", GROUP, "new/2"), ("ENTRY_GROUP", GROUP, "new/1")],
                                     "resourceType string, dataCatalogResourceName string, dataplexResourceName string")
    stored = spark.createDataFrame([("new/2", "DATAPLEX", [("viewer", [" ann"])]), ("new/1", "DATAPLEX", None),
                                    ("new/1", "DATA_CATALOG", [("viewer", ["bob"])])],
                                   "resourceName string, system string, "
                                   "bindings array<struct<role:string,members:array<string>>>")
    found = audit.consumer_cutover_list(current, calls, mappings, stored, day).collect()
    assert {tuple(map(str, r)) for r in found} == {
        ("ann", "ENTRY_GROUP", GROUP, "['new/1', 'new/2']", "True", "2", str(at)),
        ("bob", "ENTRY_GROUP", GROUP, "['new/1', 'new/2']", "False", "1", str(at)),
        ("bob", "TAG_TEMPLATE", TEMPLATE, "[]", "None", "1", str(at))}
