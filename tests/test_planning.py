"""Ranges of the folder tree, transfer waves, dispatch times, usage summaries and live warnings."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from catshift.operators.groups import linked_groups, transfer_waves
from catshift.operators.scope_ranges import label_scopes, projects_in_range
from catshift.plans import queries
from catshift.plans.context import MigrationContext
from catshift.sources.ordering import number_rows
from catshift.sources.tables import table_path
from catshift.streaming import audit_stream
from catshift.streaming.transfer_warnings import TransferWarnings
from helpers import data_dir


def test_rows_are_numbered_in_order(spark):
    values = [random.Random(1).randrange(50) for _ in range(500)]
    found = number_rows(spark.createDataFrame([(value,) for value in values], "value int"), "value").collect()
    assert [row.value for row in sorted(found, key=lambda row: row.number)] == sorted(values)
    assert sorted(row.number for row in found) == list(range(500))


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_scope_ranges_hold_the_projects_in_scope(spark, scale):
    ctx = MigrationContext(spark, data_dir(scale))
    labels = label_scopes(ctx.projects, ctx.table("folder_tree"))
    nodes = labels.collect()
    assert len({row.rangeStart for row in nodes}) == len(nodes)
    ancestry = {row.projectId: [tuple(node) for node in row.ancestry]
                for row in ctx.projects.collect() if row.ancestry}
    assert {row.nodeId for row in nodes if row.nodeType == "PROJECT"} == set(ancestry)
    for node in nodes:
        below = {row.nodeId for row in nodes
                 if row.nodeType == "PROJECT" and node.rangeStart <= row.rangeStart <= node.rangeEnd}
        if node.nodeType == "PROJECT":
            assert below == {node.nodeId} and node.depth == len(ancestry[node.nodeId])
        else:
            assert below == {project for project, path in ancestry.items() if (node.nodeType, node.nodeId) in path}
        assert node.projects == len(below)
    organization = next(row for row in nodes if row.nodeType == "ORGANIZATION" and row.projects)
    found = projects_in_range(labels, "ORGANIZATION", organization.nodeId)
    assert found.count() == organization.projects and not projects_in_range(labels, "FOLDER", "none").count()


def test_chains_of_links_are_one_group(spark):
    rng = random.Random(4)
    names = [f"n{number:03}" for number in range(200)]
    links = list(zip(names[:99], names[1:100])) + [(rng.choice(names[100:]), rng.choice(names[100:])) for _ in range(60)]
    leader = {name: name for pair in links for name in pair}
    for _ in names:
        for a, b in links:
            leader[a] = leader[b] = min(leader[a], leader[b])
    rng.shuffle(links)
    found = linked_groups(spark.createDataFrame(links, "name string, other string")).collect()
    assert {row.name: row.leader for row in found} == leader and len(found) == len(leader)


def check_waves(rows, max_items):
    sizes = Counter(row.groupId for row in rows)
    waves = defaultdict(list)
    for row in rows:
        waves[row.wave].append(row.groupId)
    assert sorted(waves) == list(range(1, len(waves) + 1))
    assert all(len(set(wave for wave in waves if group in waves[wave])) == 1 for group in sizes)
    larger = sum(size > max_items for size in sizes.values())
    assert all(len(members) <= max_items or len(set(members)) == 1 for members in waves.values())
    assert len(waves) <= 2 * -(-len(rows) // max_items) + larger


def test_waves_keep_groups_whole(spark):
    rng = random.Random(2)
    rows = [("ENTRY_GROUP", f"r{number}", f"g{rng.randrange(40) if number > 60 else 99}") for number in range(400)]
    plan = spark.createDataFrame([row[:2] for row in rows], "resourceType string, resourceName string")
    groups = spark.createDataFrame(rows, "resourceType string, resourceName string, groupId string")
    found = transfer_waves(plan, groups, 15).collect()
    assert sorted(map(tuple, (row[:3] for row in found))) == sorted(rows)
    check_waves(found, 15)
    with pytest.raises(ValueError):
        transfer_waves(plan, groups, 0)


def test_planned_waves_follow_the_mappings(spark):
    tables = data_dir("sf0.01")
    found = queries.plan_transfer_waves(spark, tables, max_items=10).collect()
    check_waves(found, 10)
    pairs = {tuple(row) for row in MigrationContext(spark, tables).table("name_mappings").select(
        "resourceType", "dataCatalogResourceName", "dataplexResourceName").collect()}
    least = {source: source for _, source, _ in pairs}
    for _ in range(20):
        by_target = defaultdict(list)
        for kind, source, target in pairs:
            by_target[kind, target].append(least[source])
        for kind, source, target in pairs:
            least[source] = min(least[source], *by_target[kind, target])
    assert all(row.groupId == least[row.resourceName] for row in found) and found


def test_lanes_work_at_their_full_rate(spark):
    tables = data_dir("sf0.01")
    scope = MigrationContext(spark, tables).default_scope()
    starts = defaultdict(Counter)
    for row in queries.schedule_dispatch(spark, tables, scope_text=scope).collect():
        starts[row.stage, row.lane][row.startSecond] += 1
    lanes = queries.regional_workload(spark, tables).collect()
    assert set(starts) == {(row.stage, row.lane) for row in lanes}
    for lane in lanes:
        seconds = starts[lane.stage, lane.lane]
        assert sorted(seconds) == list(range(lane.seconds)) and sum(seconds.values()) == lane.items
        assert all(seconds[second] == lane.rate for second in range(lane.seconds - 1))
        assert seconds[lane.seconds - 1] <= lane.rate


@pytest.mark.parametrize("period", [("2026-09-01", "2026-12-31"), ("2026-12-10", "2026-12-10")])
def test_usage_of_a_period_comes_from_daily_summaries(spark, period):
    tables = data_dir("sf0.01")
    ctx = MigrationContext(spark, tables)
    from catshift.operators.audit import attributed
    calls = attributed(ctx.interactions.where(F.col("day").between(*(F.lit(day).cast("date") for day in period))))
    current = {tuple(row) for row in ctx.current().select("resourceType", "resourceName").collect()}
    days, principals, checks = defaultdict(set), defaultdict(set), Counter()
    for row in calls.select("parentType", "parentName", "day", "principal").collect():
        if row[:2] in current:
            checks[row[:2]] += 1
            days[row[:2]].add(row.day)
            principals[row[:2]] |= {row.principal} - {None}
    found = {row[:2]: row for row in queries.usage_for_period(spark, tables, *period).collect()}
    assert set(found) == set(checks)
    close = 0
    for key, row in found.items():
        exact = len(principals[key])
        assert (row.checks, row.activeDays) == (checks[key], len(days[key]))
        assert exact > 10 or row.approxPrincipals == exact
        close += abs(row.approxPrincipals - exact) <= 0.05 * exact
    assert close >= 0.95 * len(found)


@pytest.mark.parametrize("first", ["calls", "exports"])
def test_warnings_do_not_depend_on_the_order_of_arrival(spark, scratch, first):
    tables = data_dir("sf0.01")
    ctx = MigrationContext(spark, tables)
    live = TransferWarnings(spark, scratch, ctx.projects, ctx.period.as_of)
    streams = {"calls": ("raw_audit_log", live.add_calls), "exports": ("source_catalog", live.add_exports)}
    for name in sorted(streams, reverse=first == "exports"):
        table, add = streams[name]
        live.run(audit_stream.arrivals(spark, table_path(tables, table)), add, name)
    warned = live.warnings()
    live.add_calls(ctx.table("raw_audit_log").limit(2000), 7)
    live.add_exports(ctx.table("source_catalog"), 8)
    assert live.warnings().count() == warned.count() == warned.select("insertId").distinct().count()
    totals = warned.where("principal IS NOT NULL").groupBy("resourceType", "resourceName", "principal").agg(
        F.sum("checks"), F.max("calledAt"))
    expected = queries.source_usage_after_transfer(spark, tables)
    assert sorted(map(tuple, totals.collect())) == sorted(map(tuple, expected.collect()))
