"""Histories of resources and grants, and the refreshed policy comparison."""

import datetime as dt

import pytest

from catshift.operators.history import ResourceHistory, grant_history
from catshift.operators.policies import BINDINGS_TYPE
from catshift.plans import jobs
from catshift.plans.context import MigrationContext
from catshift.sources import sinks
from helpers import data_dir, spark_rows

STATES = "resourceType string, resourceName string, managingSystem string, isPubliclyReadable boolean"
DAYS = [dt.date(2026, 12, day) for day in (1, 8, 15, 22)]


def snapshot(spark, *states):
    rows = [("TAG_TEMPLATE", name, system, public) for name, system, public in states]
    return spark.createDataFrame(rows, STATES)


def test_history_opens_and_closes_intervals(spark, scratch):
    kept = ResourceHistory(spark, scratch)
    assert kept.last_date() is None and kept.intervals().count() == 0
    snapshots = [[("a", "OLD", None), ("b", "OLD", False), ("b", "OLD", False)],
                 [("a", "OLD", None), ("b", "NEW", False), ("b", "OLD", False)],
                 [("b", "NEW", False)],
                 [("a", "OLD", None), ("b", "NEW", True)]]
    for day, states in zip(DAYS, snapshots):
        before = {tuple(row) for row in kept.intervals().collect()}
        kept.extend(snapshot(spark, *states), day)
        after = {tuple(row) for row in kept.intervals().collect()}
        assert {row for row in before if row[-1]} <= after
        assert {row[:-1] for row in before} <= {row[:-1] for row in after}
    kept.extend(snapshot(spark), DAYS[1])
    found = {tuple(row)[1:] for row in kept.intervals().collect()}
    assert found == {("a", "OLD", None, DAYS[0], DAYS[2]), ("a", "OLD", None, DAYS[3], None),
                     ("b", "OLD", False, DAYS[0], DAYS[2]), ("b", "NEW", False, DAYS[1], DAYS[3]),
                     ("b", "NEW", True, DAYS[3], None)}
    for day, states in zip(DAYS, snapshots):
        assert {tuple(row)[1:] for row in kept.snapshot(day).collect()} == set(states)


def test_history_is_unmoved_by_a_run_that_broke_off(spark, scratch):
    kept = ResourceHistory(spark, scratch)
    kept.extend(snapshot(spark, ("a", "OLD", None)), DAYS[0])
    gone = spark.createDataFrame([("TAG_TEMPLATE", "a", "OLD", None, DAYS[0], DAYS[1])],
                                 f"{STATES}, validFrom date, validTo date")
    sinks.write_snapshot(gone, kept.closed, DAYS[1], "validTo")
    assert [tuple(row)[1:] for row in kept.intervals().collect()] == [("a", "OLD", None, DAYS[0], None)]


def test_grants_are_held_from_read_to_read(spark):
    at = [dt.datetime(2026, 12, 1, hour) for hour in range(5)]
    member = "user:invented@corp.example"
    held, bare = [("reader", [f" {member} ", None, member])], []
    reads = [("r", "DATA_CATALOG", at[0], held), ("r", "DATA_CATALOG", at[0], bare), ("r", "DATA_CATALOG", at[1], None),
             ("r", "DATA_CATALOG", at[2], held), ("r", "DATA_CATALOG", at[3], bare), ("r", "DATA_CATALOG", at[4], held),
             ("r", "DATAPLEX", at[1], [(None, [member])])]
    found = grant_history(spark.createDataFrame(
        reads, f"resourceName string, system string, readAt timestamp, bindings {BINDINGS_TYPE}")).collect()
    assert {(row.system, row.role, row.member, row.heldFrom, row.goneAt) for row in found} == {
        ("DATA_CATALOG", "reader", member, at[0], at[3]), ("DATA_CATALOG", "reader", member, at[4], None)}
    assert len(found) == 2


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_refreshed_comparison_equals_one_built_afresh(spark, scratch, scale):
    ctx = MigrationContext(spark, data_dir(scale))
    first, last = ctx.period.plan_date, ctx.period.run_date
    old = {row[:3]: row[3:] for row in spark_rows(jobs.build_policy_comparison(ctx, f"{scratch}/old", first))}
    new = {row[:3]: row[3:] for row in spark_rows(jobs.build_policy_comparison(ctx, f"{scratch}/new", last))}
    changes = spark_rows(jobs.refresh_policy_comparison(ctx, f"{scratch}/kept", first, last))
    assert {row[:3]: row[3:] for row in spark_rows(sinks.read_version(spark, f"{scratch}/kept/iam_policies_comparison"))} == new
    expected = {key: ("ADDED", *new[key]) for key in new.keys() - old.keys()}
    expected |= {key: ("REMOVED", None, None) for key in old.keys() - new.keys()}
    expected |= {key: ("CHANGED", *new[key]) for key in old.keys() & new.keys() if old[key] != new[key]}
    assert {row[:3]: row[3:] for row in changes} == expected and len(changes) == len(expected)
    assert {"ADDED", "CHANGED"} <= {row[3] for row in changes}


def test_newest_partition_is_found_by_name(spark, scratch):
    rows = spark.createDataFrame([("a", DAYS[0])], "name string, createdAt date")
    assert sinks.read_snapshot(spark, f"{scratch}/t", "name string") is None
    for day in DAYS[:3]:
        sinks.write_snapshot(rows.selectExpr(f"'{day}' AS name", f"DATE '{day}' AS createdAt"), f"{scratch}/t", day)
    found = sinks.read_snapshot(spark, f"{scratch}/t", "name string", DAYS[1])
    assert [tuple(row) for row in found.collect()] == [(str(DAYS[1]), DAYS[1])]
    assert sinks.read_snapshot(spark, f"{scratch}/t", "name string", "2026-11-30") is None
