"""Policies and audit semantics: newest read wins, grants diff, principals and check counts."""

import datetime as dt

from pyspark.sql import functions as F

from catshift.functions.audit import ALLOWED_METHODS, DENIED_METHODS
from catshift.operators import audit, policies

READS = ("resourceName string, system string, readAt timestamp, "
         "bindings array<struct<role:string,members:array<string>>>")
T0 = dt.datetime(2026, 12, 1, 10, 0)
T1 = dt.datetime(2026, 12, 2, 10, 0)


def test_latest_policy_newest_read_then_more_bindings(spark):
    reads = spark.createDataFrame([
        ("r1", "DATA_CATALOG", T0, [("role/a", ["user:x"])]),
        ("r1", "DATA_CATALOG", T1, []),
        ("r2", "DATA_CATALOG", T1, [("role/a", ["user:x"])]),
        ("r2", "DATA_CATALOG", T1, [("role/a", ["user:x"]), ("role/b", ["user:y"])]),
        ("r3", "DATAPLEX", T0, None),
        ("r3", "DATAPLEX", T0, None),
    ], READS)
    got = {(r["resourceName"], r["system"]): r["bindings"]
           for r in policies.latest_policies(reads).collect()}
    assert got[("r1", "DATA_CATALOG")] == []
    assert len(got[("r2", "DATA_CATALOG")]) == 2
    assert got[("r3", "DATAPLEX")] is None


COMPARISON = ("resourceType string, resourceName string, dataplexResourceName string, "
              "dataCatalogBindings array<struct<role:string,members:array<string>>>, "
              "dataplexBindings array<struct<role:string,members:array<string>>>")


def test_policy_diff_and_access_loss(spark):
    comparison = spark.createDataFrame([
        ("ENTRY_GROUP", "s1", "t1",
         [("r/a", ["user:x ", "user:y", "user:y"]), ("r/old", ["user:z"])],
         [("r/a", ["user:x"]), ("r/new", ["user:z"])]),
        ("ENTRY_GROUP", "s2", "t2", [("r/a", ["user:w"])], None),
        ("ENTRY_GROUP", "s3", "t3", [("r/a", ["user:y"])], []),
    ], COMPARISON)
    diff = policies.policy_diff(comparison)
    got = sorted((r["resourceName"], r["role"], r["member"], r["change"]) for r in diff.collect())
    assert got == [("s1", "r/a", "user:x", "KEPT"), ("s1", "r/a", "user:y", "LOST"),
                   ("s1", "r/new", "user:z", "GAINED"), ("s1", "r/old", "user:z", "LOST"),
                   ("s3", "r/a", "user:y", "LOST")]
    loss = {r["member"]: (r["resourcesLost"], r["lostGrants"])
            for r in policies.principal_access_loss(diff).collect()}
    assert loss == {"user:y": (2, 2)}


AUDIT = ("insertId string, timestamp timestamp, receiveTimestamp timestamp, severity string, "
         "logName string, protoPayload struct<serviceName:string, methodName:string, "
         "resourceName:string, authenticationInfo:struct<principalEmail:string, "
         "principalSubject:string>, authorizationInfo:array<struct<resource:string, "
         "permission:string, granted:boolean, permissionType:string>>, status:struct<code:int>>")
PREFIX = "catalog.v1.DataCatalog."
SERVICE = "datacatalog.apis.example"


def entry(i, method, email=None, subject=None, checks=(), service=SERVICE, late=0):
    ts = dt.datetime(2026, 12, 1, 12, 0)
    return (f"id{i}", ts, ts + dt.timedelta(hours=late), "INFO", "log",
            (service, method, f"projects/p/locations/l/entryGroups/g{i}", (email, subject),
             [("r", "perm", True, c) for c in checks], (0,)))


def test_filter_keeps_allowed_methods_only(spark):
    rows = [entry(i, PREFIX + m, "a@x", None, ["DATA_READ"])
            for i, m in enumerate(ALLOWED_METHODS + DENIED_METHODS)]
    rows.append(entry(100, "catalog.v2.DataCatalog.GetEntry", "a@x", None, ["DATA_READ"]))
    rows.append(entry(101, PREFIX + "GetEntry", "a@x", None, ["DATA_READ"], service="other"))
    rows.append(rows[0])
    landed = audit.ingest_audit_log(spark.createDataFrame(rows, AUDIT))
    assert landed.count() == len(ALLOWED_METHODS)


def test_resource_types_and_principals(spark):
    rows = [
        entry(1, PREFIX + "GetTagTemplate", "a@x", None, ["ADMIN_READ", "DATA_READ"]),
        entry(2, PREFIX + "ListEntries", None, "serviceAccount:s", ["DATA_WRITE"]),
        entry(3, PREFIX + "SearchEntries", None, None, ["DATA_READ"]),
        entry(4, PREFIX + "LookupEntry", "b@x", None, []),
        entry(5, PREFIX + "ListTags", "a@x", None, [None]),
    ]
    landed = audit.ingest_audit_log(spark.createDataFrame(rows, AUDIT))
    inter = audit.resource_interactions(landed)
    got = sorted((r["insertId"], r["resourceType"], r["principal"], r["permissionType"])
                 for r in inter.collect())
    assert got == [("id1", "TAG_TEMPLATE", "user:a@x", "ADMIN_READ"),
                   ("id1", "TAG_TEMPLATE", "user:a@x", "DATA_READ"),
                   ("id2", "ENTRY_GROUP", "serviceAccount:s", "DATA_WRITE"),
                   ("id3", "", None, "DATA_READ"),
                   ("id5", "TAG", "user:a@x", None)]
    summary = {r["principal"]: tuple(r)[1:]
               for r in audit.resource_interactions_summary(inter).collect()}
    assert summary[None] == (0, 0, 1, 0, 0, 0, 0)
    assert summary["user:a@x"] == (3, 1, 1, 0, 2, 0, 0)


def test_late_arrivals_and_daily_activity(spark):
    rows = [entry(1, PREFIX + "GetEntry", "a@x", None, ["DATA_READ"], late=30),
            entry(2, PREFIX + "GetEntry", "a@x", None, [], late=1)]
    landed = audit.ingest_audit_log(spark.createDataFrame(rows, AUDIT))
    late = audit.late_audit_arrivals(landed).first()
    assert (late["entries"], late["lateEntries"], late["maxDelaySeconds"]) == (2, 1, 30 * 3600)
    day = audit.daily_principal_activity(landed).first()
    assert (day["entries"], day["checks"], day["resources"]) == (2, 1, 2)


def test_approx_distinct_is_exact_for_small_groups(spark):
    rows = [(f"r{i % 50}", f"p{j}") for i in range(50) for j in range(i % 11)]
    inter = spark.createDataFrame(rows, "resourceName string, principal string")
    approx = audit.approx_principals_per_resource(inter)
    exact = inter.groupBy("resourceName").agg(F.count_distinct("principal").alias("e"))
    joined = approx.join(exact, "resourceName")
    assert joined.where(F.col("approxPrincipals") != F.col("e")).count() == 0


def test_approximate_reports_within_their_bounds(spark):
    from catshift.plans import queries
    from helpers import data_dir
    tables = data_dir("sf0.01")
    interactions = queries.resource_interactions(spark, tables)
    exact = interactions.groupBy("resourceName").agg(
        F.count_distinct("principal").alias("exact"), F.count("*").alias("n"))
    approx = queries.approx_principals_per_resource(spark, tables).join(exact, "resourceName")
    rows = approx.collect()
    assert all(r["checks"] == r["n"] for r in rows)
    assert all(r["approxPrincipals"] == r["exact"] for r in rows if r["exact"] <= 10)
    close = sum(abs(r["approxPrincipals"] - r["exact"]) <= 0.05 * r["exact"] for r in rows)
    assert close >= 0.95 * len(rows)
    landed = queries.ingest_audit_log(spark, tables)
    principal = F.coalesce(F.col("protopayload_auditlog.authenticationInfo.principalSubject"),
                           F.concat(F.lit("user:"),
                                    F.col("protopayload_auditlog.authenticationInfo.principalEmail")))
    daily_exact = landed.groupBy("day").agg(F.count_distinct(principal).alias("exact"),
                                            F.count("*").alias("n"))
    daily = queries.approx_daily_active_principals(spark, tables).join(daily_exact, "day")
    for r in daily.collect():
        assert r["entries"] == r["n"]
        assert abs(r["approxPrincipals"] - r["exact"]) <= 0.05 * r["exact"]
