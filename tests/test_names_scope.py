"""Name matching and scope selection: direct, suffixed and missing names; nested scopes."""

import datetime as dt

from catshift.functions.names import parse_name
from catshift.operators import names, scope

TARGET = "name string, transferStatus string, resourceKind string"


def test_parse_name_cases(spark):
    df = spark.createDataFrame([
        ("projects/p/locations/l/tagTemplates/my-template", "TAG_TEMPLATE"),
        ("projects/p/locations/l/aspectTypes/my-aspect", "TAG_TEMPLATE"),
        ("projects/p/locations/l/entryGroups/my-group", "ENTRY_GROUP"),
        ("projects/p/locations/l/entryGroups/g/entries/e", "ENTRY_GROUP"),
        ("projects/p/locations/l/wrongCollection/x", "ENTRY_GROUP"),
        ("projects/p/locations//entryGroups/x", "ENTRY_GROUP"),
        ("invalid-resource-name", "TAG_TEMPLATE"),
    ], "n string, k string")
    got = [tuple(r["p"]) for r in df.select(parse_name(df["n"], df["k"]).alias("p")).collect()]
    assert got == [(True, "p", "l", "my-template"), (True, "p", "l", "my-aspect"),
                   (True, "p", "l", "my-group"), (True, "p", "l", "g"),
                   (False, None, None, None), (False, None, None, None),
                   (False, None, None, None)]


def unmapped_group(spark):
    return spark.createDataFrame([("projects/p/locations/us-west1/entryGroups/eg1", "p",
                                   "us-west1", "eg1", "DATA_CATALOG")],
                                 "resourceName string, projectId string, location string, "
                                 "entryGroupId string, managingSystem string")


def test_match_entry_groups_ranked_and_missing(spark):
    u = unmapped_group(spark)
    direct = spark.createDataFrame(
        [("projects/p/locations/us-west1/entryGroups/eg1", None, "ENTRY_GROUP"),
         ("projects/p/locations/us-west1/entryGroups/eg1_us-west1", "X", "ENTRY_GROUP")], TARGET)
    suffixed = spark.createDataFrame(
        [("projects/p/locations/us-west1/entryGroups/eg1_us-west1", None, "ENTRY_GROUP")],
        TARGET)
    neither = spark.createDataFrame([("projects/p/locations/x/entryGroups/eg1", "X", "E")],
                                    TARGET)
    assert names.match_entry_groups(u, direct).first()["dataplexResourceName"].endswith("/eg1")
    assert names.match_entry_groups(u, suffixed).first()["dataplexResourceName"].endswith(
        "/eg1_us-west1")
    assert names.match_entry_groups(u, neither).count() == 0


def test_match_tag_templates_needs_status(spark):
    u = spark.createDataFrame([("projects/p/locations/us-west1/tagTemplates/tt1", "p",
                                "us-west1", "tt1", "DATA_CATALOG")],
                              "resourceName string, projectId string, location string, "
                              "tagTemplateId string, managingSystem string")
    base = "projects/p/locations/global/aspectTypes/"
    no_status = spark.createDataFrame([(base + "tt1", None, "A"),
                                       (base + "tt1_us-west1", "MIGRATED", "A")], TARGET)
    assert names.match_tag_templates(u, no_status).first()["dataplexResourceName"] == \
        base + "tt1_us-west1"
    none = spark.createDataFrame([(base + "tt1", None, "A")], TARGET)
    assert names.match_tag_templates(u, none).count() == 0


PROJECTS = ("projectId string, projectNumber bigint, "
            "ancestry array<struct<type:string,id:string>>")


def projects(spark):
    return spark.createDataFrame([
        ("p111", 111, [("FOLDER", "1"), ("ORGANIZATION", "1")]),
        ("p222", 222, [("FOLDER", "1"), ("ORGANIZATION", "1")]),
        ("p333", 333, [("ORGANIZATION", "1")]),
        ("p444", 444, []),
    ], PROJECTS)


def test_projects_in_scope(spark):
    p = projects(spark)

    def ids(s):
        return sorted(r["projectId"] for r in scope.projects_in_scope(p, s).collect())
    assert ids("organizations/1") == ["p111", "p222", "p333"]
    assert ids("folders/1") == ["p111", "p222"]
    assert ids("projects/222") == ["p222"]
    assert ids("projects/444") == []


def test_bad_scope_fails(spark):
    import pytest
    with pytest.raises(ValueError):
        scope.projects_in_scope(projects(spark), "org/1")


def test_private_templates_in_scope(spark):
    d = dt.date(2026, 12, 29)
    rows = [("TAG_TEMPLATE", f"projects/{p}/locations/l/tagTemplates/t{i}", p, "l", f"t{i}",
             "DATA_CATALOG", flag, d)
            for p, i, flag in [("p111", 1, False), ("p222", 2, False), ("p222", 3, False),
                               ("p333", 4, False), ("p333", 5, None), ("p111", 6, True)]]
    snaps = spark.createDataFrame(rows, "resourceType string, resourceName string, "
                                        "projectId string, location string, resourceId string, "
                                        "managingSystem string, isPubliclyReadable boolean, "
                                        "createdAt date")
    p = projects(spark)

    def count(s):
        return scope.private_templates_in_scope(snaps, scope.projects_in_scope(p, s), d).count()
    assert count("organizations/1") == 4
    assert count("folders/1") == 3
    assert count("projects/222") == 2
