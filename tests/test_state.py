"""State that outlives a run: catalog states, stored policies, landed days, replaced exports."""

import os

from pyspark.sql import functions as F

from catshift.operators import discovery
from catshift.plans import jobs, queries
from catshift.plans.context import MigrationContext
from catshift.sources import sinks
from catshift.streaming import audit_stream
from helpers import data_dir


def outcomes(df):
    return {r["outcome"] for r in df.select("outcome").distinct().collect()}


def test_second_migration_run_finds_its_work_done(spark, scratch):
    ctx = MigrationContext(spark, data_dir("sf0.001"))
    scope = ctx.default_scope()
    for job, done, after in ((jobs.publish_private_templates, "PROCESSED", "ALREADY_PUBLIC"),
                             (jobs.transfer_resources, "PROCESSED", "ALREADY_TRANSFERRED"),
                             (jobs.clean_up_resources, "PROCESSED", "NOT_FOUND")):
        first = outcomes(job(ctx, scratch, scope))
        state = sinks.read_version(spark, os.path.join(scratch, "catalog_state"))
        second = outcomes(job(ctx, scratch, scope))
        again = sinks.read_version(spark, os.path.join(scratch, "catalog_state"))
        assert done in first and done not in second and after in second
        assert state.exceptAll(again).count() == 0 == again.exceptAll(state).count()


def test_policies_of_two_scopes_accumulate(spark, scratch):
    ctx = MigrationContext(spark, data_dir("sf0.001"))
    organizations = [r["id"] for r in ctx.projects.select(F.explode("ancestry").alias("a")).where(
        "a.type = 'ORGANIZATION'").select("a.id").distinct().orderBy("id").limit(2).collect()]
    fetched = [jobs.fetch_policies(ctx, scratch, f"organizations/{x}") for x in (*organizations, organizations[0])]
    stored = sinks.read_version(spark, os.path.join(scratch, "iam_policies"))
    keys = ["resourceName", "system"]
    expected = fetched[0].select(keys).union(fetched[1].select(keys)).distinct()
    assert stored.count() == stored.select(keys).distinct().count() == expected.count() > 0


def test_replaced_export_is_seen_in_the_same_session(spark, scratch):
    for table in ("service_assets", "project_parents", "folder_tree", "source_catalog"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet").write.parquet(f"{scratch}/{table}.parquet")
    before = queries.discover_projects(spark, scratch).count()
    assets = spark.read.parquet(f"{data_dir('sf0.001')}/service_assets.parquet")
    kept = queries.discover_projects(spark, scratch).orderBy("projectId").first()["projectId"]
    (assets.where(F.col("parentFullResourceName").endswith(f"/{kept}")).write.mode("overwrite")
     .parquet(f"{scratch}/service_assets.parquet"))
    assert before > 1 == queries.discover_projects(spark, scratch).count()
    assert queries.plan_resource_searches(spark, scratch).select("projectId").distinct().count() == 1


def test_large_folder_tree_resolves(spark):
    tree = spark.range(100_000).select(
        F.col("id").cast("string").alias("nodeId"), F.lit("folder").alias("nodeType"),
        F.when(F.col("id") % 25 != 0, (F.col("id") - 1).cast("string")).alias("parentId"))
    walk = discovery.walk_folder_tree(tree)
    assert walk.agg(F.count("*"), F.count_if(F.col("status") == "OK"), F.max(F.size("path"))).first()[:] == (100_000, 100_000, 25)


def test_broken_folder_chains_name_their_cause(spark):
    tree = spark.createDataFrame(
        [("r", None), ("a", "r"), ("b", "c"), ("c", "d"), ("d", "b"), ("e", "b"), ("s", "s"), ("x", "gone"), ("y", "x")],
        "nodeId string, parentId string").withColumn("nodeType", F.lit("folder"))
    got = {r["start"]: (r["status"], r["cause"], [n["id"] for n in r["path"]])
           for r in discovery.walk_folder_tree(tree).collect()}
    assert got == {
        "r": ("OK", None, ["r"]), "a": ("OK", None, ["a", "r"]),
        "b": ("CYCLE", "b", ["b", "c", "d"]), "c": ("CYCLE", "b", ["c", "d", "b"]),
        "d": ("CYCLE", "b", ["d", "b", "c"]), "e": ("CYCLE", "b", ["e", "b", "c", "d"]),
        "s": ("CYCLE", "s", ["s"]), "x": ("DANGLING", "gone", ["x"]), "y": ("DANGLING", "gone", ["y", "x"])}


def test_backfill_clears_days_without_entries(spark, scratch):
    raw = spark.read.parquet(f"{data_dir('odd')}/raw_audit_log.parquet")
    table = os.path.join(scratch, "landed")
    days = sorted(r["day"] for r in audit_stream.backfill_audit_days(raw, table).collect())
    gone, total = days[3], spark.read.parquet(table).count()
    entries = spark.read.parquet(table).where(F.col("day") == gone).count()
    left = raw.where(F.to_date("timestamp") != gone)
    assert audit_stream.backfill_audit_days(left, table, gone, gone).count() == 0
    assert spark.read.parquet(table).count() == total - entries


def test_streams_read_a_table_of_part_files(spark, scratch):
    source = data_dir("sf0.001")
    spark.read.parquet(f"{source}/raw_audit_log.parquet").repartition(3).write.parquet(
        f"{scratch}/raw_audit_log.parquet")
    one, parts = (queries.maintain_interactions(spark, path) for path in (source, scratch))
    assert one.count() > 0 and one.exceptAll(parts).count() == 0 == parts.exceptAll(one).count()
    landed = queries.land_audit_stream(spark, scratch)
    context = MigrationContext(spark, source)
    assert landed.count() == context.landed.count()
