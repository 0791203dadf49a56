"""Idempotent sinks: snapshot partitions are replaced, ledgers append only what they lack."""

import datetime as dt
import os

from catshift.plans import jobs
from catshift.plans.context import MigrationContext
from catshift.sources import sinks
from helpers import data_dir

D1, D2 = dt.date(2026, 12, 22), dt.date(2026, 12, 29)


def test_snapshot_rerun_replaces_its_partition(spark, scratch):
    path = os.path.join(scratch, "snap")
    schema = "resourceName string, createdAt date"
    def stored():
        return sorted((r["resourceName"], r["createdAt"]) for r in spark.read.parquet(path).collect())

    sinks.write_snapshot(spark.createDataFrame([("a", D1)], schema), path, D1)
    sinks.write_snapshot(spark.createDataFrame([("b", D2)], schema), path, D2)
    sinks.write_snapshot(spark.createDataFrame([("c", D2)], schema), path, D2)
    assert stored() == [("a", D1), ("c", D2)]
    assert sinks.write_snapshot(spark.createDataFrame([], schema), path, D2).count() == 0
    assert stored() == [("a", D1)]


def test_ledger_append_rejects_bad_rows_and_skips_recorded(spark, scratch):
    path = os.path.join(scratch, "ledger")
    schema = "k string, v string"
    rows = spark.createDataFrame([("a", "1"), ("b", None), ("a", "1")], schema)
    appended, rejects = sinks.append_new(rows, path, ["k"], ["k", "v"])
    assert [tuple(r) for r in appended.collect()] == [("a", "1")]
    assert [r["reason"] for r in rejects.collect()] == ["null_v"]
    again, _ = sinks.append_new(rows, path, ["k"], ["k", "v"])
    assert again.count() == 0
    assert sinks.read_ledger(spark, path).count() == 1


def test_find_resource_names_rerun_appends_nothing(spark, scratch):
    ctx = MigrationContext(spark, data_dir("sf0.001"))
    ledger = os.path.join(scratch, "name_mappings")
    first, _ = jobs.find_resource_names(ctx, ledger)
    assert first.count() > 0
    second, _ = jobs.find_resource_names(ctx, ledger)
    assert second.count() == 0
