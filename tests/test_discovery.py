"""Discovery: asset parsing, project merge, ancestry resolution and catalog snapshots."""

import datetime as dt

from pyspark.sql import functions as F

from catshift.operators import discovery

ASSETS = "name string, assetType string, displayName string, parentFullResourceName string, " \
         "project string"
SERVICE = "serviceusage.apis.example/Service"


def asset(n, api, parent, project):
    return (f"//serviceusage.apis.example/projects/{n}/services/{api}", SERVICE, api,
            parent, project)


def test_projects_from_assets_parses_and_rejects(spark):
    rows = [
        asset(1, "datacatalog.apis.example", "//crm.apis.example/projects/my-project", "projects/123"),
        asset(2, "dataplex.apis.example", "//crm.apis.example/projects/my-project", "projects/123"),
        asset(3, "datacatalog.apis.example", "//crm.apis.example/projects/", "projects/5"),
        asset(4, "datacatalog.apis.example", "//crm.apis.example/projects/p4", "project-44"),
        asset(5, "datacatalog.apis.example", "//crm.apis.example/folders/1", "projects/6"),
        asset(6, "compute.apis.example", "//crm.apis.example/projects/p6", "projects/7"),
    ]
    df = spark.createDataFrame(rows, ASSETS)
    good, rejects = discovery.projects_from_assets(df)
    got = sorted(tuple(r) for r in good.collect())
    assert got == [("my-project", 123, False, True), ("my-project", 123, True, False)]
    reasons = sorted((r["name"][-40:].split("/")[-3], r["reason"]) for r in rejects.collect())
    assert reasons == [("3", "malformed_parent"), ("4", "malformed_project"),
                       ("5", "malformed_parent")]
    assert good.count() + rejects.count() == 5


def test_merge_ors_flags_and_keeps_least_number(spark):
    rows = spark.createDataFrame(
        [("p1", 20, True, False), ("p1", 10, False, True), ("p1", 10, False, True),
         ("p2", 5, False, False)],
        "projectId string, projectNumber bigint, isDataCatalogApiEnabled boolean, "
        "isDataplexApiEnabled boolean")
    got = {r["projectId"]: tuple(r)[1:] for r in discovery.merge_projects(rows).collect()}
    assert got == {"p1": (10, True, True), "p2": (5, False, False)}


TREE = "nodeId string, nodeType string, parentType string, parentId string, displayName string"
PARENTS = "nodeId string, nodeType string, parentType string, parentId string"


def tree(spark):
    return spark.createDataFrame([
        ("111", "organization", None, None, "org"),
        ("11", "folder", "organization", "111", "f11"),
        ("222", "organization", None, None, "org2"),
        ("7", "folder", "folder", "8", "cycle-a"),
        ("8", "folder", "folder", "9", "cycle-b"),
        ("9", "folder", "folder", "7", "cycle-c"),
        ("6", "folder", "folder", "7", "into-cycle"),
        ("5", "folder", "folder", "5", "self"),
        ("4", "folder", "folder", "999", "dangling"),
        ("3", "workspace", "organization", "111", "odd type"),
    ], TREE)


def test_resolve_ancestry_cases(spark):
    parents = spark.createDataFrame([
        ("prj1", "project", "folder", "11"), ("prj1", "project", "folder", "11"),
        ("prj2", "PROJECT", "organization", "222"), ("prj3", "project", None, None),
        ("prj4", "project", "folder", "404"), ("prj5", "project", "folder", "6"),
        ("prj6", "project", "folder", "3"), ("prj7", "project", "folder", "4"),
    ], PARENTS)
    got = {r["projectId"]: (r["status"], None if r["ancestry"] is None else
                            [(e["type"], e["id"]) for e in r["ancestry"]])
           for r in discovery.resolve_ancestry(parents, tree(spark)).collect()}
    assert got == {
        "prj1": ("OK", [("FOLDER", "11"), ("ORGANIZATION", "111")]),
        "prj2": ("OK", [("ORGANIZATION", "222")]),
        "prj3": ("OK", []),
        "prj4": ("UNKNOWN_NODE", None),
        "prj5": ("CYCLE", None),
        "prj6": ("UNKNOWN_TYPE", None),
        "prj7": ("UNKNOWN_NODE", None),
    }


def test_hierarchy_cycles_root_causes(spark):
    got = {r["nodeId"]: (r["status"], r["rootCause"])
           for r in discovery.hierarchy_cycles(tree(spark)).collect()}
    assert got == {"7": ("CYCLE", "7"), "8": ("CYCLE", "7"), "9": ("CYCLE", "7"),
                   "6": ("CYCLE", "7"), "5": ("CYCLE", "5"), "4": ("DANGLING", "999")}


def test_project_organizations(spark):
    resolved = spark.createDataFrame(
        [("a", [("FOLDER", "1"), ("ORGANIZATION", "9")], "OK"), ("b", [], "OK"),
         ("c", None, "CYCLE")],
        "projectId string, ancestry array<struct<type:string,id:string>>, status string")
    got = sorted(tuple(r) for r in discovery.project_organizations(resolved).collect())
    assert got == [("a", "9", 2), ("b", None, 0)]


CATALOG = ("searchDate date, searchResultType int, relativeResourceName string, "
           "isPublic boolean, transferred boolean")


def test_catalog_resources_parse_rebuild_and_filter(spark):
    d = dt.date(2026, 12, 29)
    rows = [
        (d, 3, "projects/p1/locations/us/entryGroups/g", None, False),
        (d, 3, "projects/p1/locations/us/entryGroups/g", None, False),
        (d, 2, "projects/p1/locations/us/aspectTypes/t", True, True),
        (d, 2, "projects/p1/locations/us/tagTemplates/n", None, False),
        (d, 1, "projects/p1/locations/us/entryGroups/g/entries/e", None, False),
        (d, 3, "projects/p1/locations//entryGroups/bad", None, False),
        (d, 3, "invalid-resource-name", None, False),
        (d, 3, "projects/other/locations/us/entryGroups/g", None, False),
    ]
    source = spark.createDataFrame(rows, CATALOG)
    projects = spark.createDataFrame([("p1",)], "projectId string")
    good, rejects = discovery.catalog_resources(source, projects, d)
    got = sorted((r["resourceType"], r["resourceName"], r["managingSystem"],
                  r["isPubliclyReadable"]) for r in good.collect())
    assert got == [
        ("ENTRY_GROUP", "projects/p1/locations/us/entryGroups/g", "DATA_CATALOG", None),
        ("TAG_TEMPLATE", "projects/p1/locations/us/tagTemplates/n", "DATA_CATALOG", None),
        ("TAG_TEMPLATE", "projects/p1/locations/us/tagTemplates/t", "DATAPLEX", True),
    ]
    assert rejects.count() == 2


def test_search_slices_six_per_project(spark):
    d = dt.date(2026, 12, 29)
    projects = spark.createDataFrame([("p1",), ("p2",)], "projectId string")
    resources = spark.createDataFrame(
        [("TAG_TEMPLATE", "t1", "p1", "DATA_CATALOG", True),
         ("TAG_TEMPLATE", "t2", "p1", "DATA_CATALOG", None),
         ("ENTRY_GROUP", "g1", "p1", "DATAPLEX", None)],
        "resourceType string, resourceName string, projectId string, managingSystem string, "
        "isPubliclyReadable boolean")
    plan = discovery.snapshot_slices(projects, resources, d)
    assert plan.count() == 12
    counts = {(r["projectId"], r["resourceType"], r["isPublic"], r["isTransferred"]):
              r["resourceCount"] for r in plan.collect()}
    assert counts[("p1", "tag_template", True, False)] == 1
    assert counts[("p1", "entry_group", None, True)] == 1
    assert sum(v for (p, *_), v in counts.items() if p == "p1") == 2
    item = plan.where(F.col("resourceType") == "entry_group").first()["workItem"]
    assert '"next_page_token":null' in item and "is_public" not in item


def test_deep_chain_resolves_past_the_default_recursion_limit(spark):
    depth = 110
    rows = [("1000", "organization", None, None, "root")]
    rows += [(str(2000 + i), "folder", "folder" if i else "organization",
              str(2000 + i - 1) if i else "1000", f"level {i}") for i in range(depth)]
    deep = spark.createDataFrame(rows, TREE)
    parents = spark.createDataFrame([("leaf", "project", "folder", str(2000 + depth - 1))],
                                    PARENTS)
    got = discovery.resolve_ancestry(parents, deep).first()
    assert got["status"] == "OK"
    assert len(got["ancestry"]) == depth + 1
    assert got["ancestry"][-1]["type"] == "ORGANIZATION"
