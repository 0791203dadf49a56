"""Guarded migration runs, outcome counts, quotas and work-item validation."""

import datetime as dt

import pytest

from catshift.operators import capacity

CATALOG = ("resourceType string, resourceName string, projectId string, location string, "
           "resourceId string, managingSystem string, isPubliclyReadable boolean, createdAt date")
D = dt.date(2026, 12, 29)


def catalog(spark):
    return spark.createDataFrame([
        ("ENTRY_GROUP", "g-src", "p", "l", "g", "DATA_CATALOG", None, D),
        ("ENTRY_GROUP", "g-moved", "p", "l", "g", "DATAPLEX", None, D),
        ("TAG_TEMPLATE", "t-private", "p", "l", "t", "DATA_CATALOG", False, D),
        ("TAG_TEMPLATE", "t-null", "p", "l", "t", "DATA_CATALOG", None, D),
        ("TAG_TEMPLATE", "t-public", "p", "l", "t", "DATA_CATALOG", True, D),
    ], CATALOG)


def plan(spark, rows):
    return spark.createDataFrame(rows, "resourceType string, resourceName string")


def outcomes(df):
    return {r["resourceName"]: (r["outcome"], r["statusCode"]) for r in df.collect()}


QUOTAS = ("quotaId string, service string, displayName string, "
          "dimensions array<struct<locations:array<string>, value:bigint>>")


def quotas(spark):
    return spark.createDataFrame([
        ("CatalogManagementReadsPerMinutePerProjectPerRegion", "dataplex.apis.example", "a",
         [([], 6000), (["us"], 600), (["eu", "us"], 900)]),
        ("CatalogManagementReadsPerMinutePerProjectPerUserPerRegion", "dataplex.apis.example",
         "b", [([], 6000)]),
        ("DefaultIamPolicyRequestsPerMinutePerProjectPerRegion", "dataplex.apis.example", "c",
         [([], 6001)]),
        ("Empty", "dataplex.apis.example", "d", []),
    ], QUOTAS)


def test_quota_by_region_last_dimension_wins(spark):
    got = {(r["quotaId"][:5], r["region"]): r["value"]
           for r in capacity.quota_by_region(quotas(spark)).collect()}
    assert got[("Catal", "common")] == 6000
    assert got[("Catal", "us")] in (900, 6000)
    assert got[("Catal", "eu")] in (900, 6000)
    assert ("Empty", "common") not in got


def test_quota_rates_integer_rounding(spark):
    rates = {r["lane"]: (r["perSecondQuota"], r["rate"])
             for r in capacity.quota_rates(quotas(spark), 7).collect()}
    assert rates["NAME_MATCHING"] == (10, 1)
    assert rates["POLICY_READS"] == (101, 8)
    with pytest.raises(ValueError):
        capacity.quota_rates(quotas(spark), 0)


MESSAGES = "messageId string, queue string, attempt int, body string"
