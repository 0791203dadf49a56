"""Capacity: per-region quotas, request budgets and the time each dispatch lane needs.

Only integer arithmetic is used, so a rate never depends on floating-point rounding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catshift import SOURCE_SYSTEM, TAG_TEMPLATE, TARGET_SYSTEM
from catshift.sources.ordering import number_rows

TARGET_SERVICE = "dataplex.apis.example"
# Quotas that bound name matching (the lesser of the two) and target policy reads.
NAME_MATCHING_QUOTAS = ("CatalogManagementReadsPerMinutePerProjectPerRegion",
                        "CatalogManagementReadsPerMinutePerProjectPerUserPerRegion")
POLICY_READ_QUOTA = "DefaultIamPolicyRequestsPerMinutePerProjectPerRegion"
SOURCE_LANE_RATE = 2  # policy reads of the source catalog share one lane at 2 per second
DEFAULT_REGION = "us-central1"


def quota_by_region(quotas: DataFrame) -> DataFrame:
    """One value per (service, quota, region); no locations means ``common``, and the last
    dimension naming a region wins."""
    dims = quotas.select("service", "quotaId", F.posexplode("dimensions").alias("pos", "d"))
    regions = dims.select(
        "service", "quotaId", "pos", F.col("d.value").alias("value"),
        F.explode(F.when(F.coalesce(F.size("d.locations"), F.lit(0)) > 0, F.col("d.locations"))
                  .otherwise(F.array(F.lit("common")))).alias("region"))
    return regions.groupBy("service", "quotaId", "region").agg(
        F.max_by("value", "pos").alias("value"))


def _per_second(quotas: DataFrame) -> DataFrame:
    """ceil(least dimension value / 60) per quota, in integers."""
    least = quotas.select("service", "quotaId",
                          F.array_min(F.transform("dimensions", lambda d: d["value"])).alias("m"))
    return least.select("service", "quotaId", F.expr("(m + 59) div 60").alias("perSecond"))


def quota_rates(quotas: DataFrame, percent: int = 20) -> DataFrame:
    """Per-second budgets of the NAME_MATCHING and POLICY_READS lanes at ``percent``%."""
    if not isinstance(percent, int) or isinstance(percent, bool) or not 1 <= percent <= 100:
        raise ValueError(f"percent must be an integer from 1 to 100, got {percent!r}")
    per = _per_second(quotas.where(F.col("service") == F.lit(TARGET_SERVICE)))
    lane = (F.when(F.col("quotaId").isin(*NAME_MATCHING_QUOTAS), F.lit("NAME_MATCHING"))
            .when(F.col("quotaId") == F.lit(POLICY_READ_QUOTA), F.lit("POLICY_READS")))
    lanes = (per.select(lane.alias("lane"), "perSecond").where(F.col("lane").isNotNull())
             .groupBy("lane").agg(F.min("perSecond").alias("perSecondQuota")))
    rate = F.expr(f"(perSecondQuota * {int(percent)} + 99) div 100")
    return lanes.select("lane", "perSecondQuota", rate.alias("rate"))


def dispatch_items(unmapped: DataFrame, policy_plan: DataFrame, rates: DataFrame, *keep: str) -> DataFrame:
    """One row per name lookup and policy read: ``stage, lane, rate`` and the columns to ``keep``.

    ``unmapped`` holds the resources still to match (``location``); ``policy_plan`` the planned
    policy reads (``resourceType, system, location``).  Source reads share the ``source`` lane at
    2 per second; target templates use ``us-central1``; target groups their location, with
    ``global`` folded into ``us-central1``.
    """
    matching = unmapped.select(F.lit("NAME_MATCHING").alias("stage"), F.col("location").alias("lane"), *keep)
    policy_lane = (F.when(F.col("system") == F.lit(SOURCE_SYSTEM), F.lit("source"))
                   .when(F.col("resourceType") == F.lit(TAG_TEMPLATE), F.lit(DEFAULT_REGION))
                   .when(F.col("location") == F.lit("global"), F.lit(DEFAULT_REGION))
                   .otherwise(F.col("location")))
    reads = policy_plan.where(F.col("system").isin(SOURCE_SYSTEM, TARGET_SYSTEM)).select(
        F.lit("POLICY_READS").alias("stage"), policy_lane.alias("lane"), *keep)
    lane_rate = F.broadcast(rates.select(F.col("lane").alias("stage"),
                                         F.col("rate").alias("_quota_rate")))
    rate = F.when(F.col("lane") == F.lit("source"), F.lit(SOURCE_LANE_RATE)).otherwise(
        F.col("_quota_rate")).cast("bigint")
    return (matching.unionByName(reads).join(lane_rate, "stage", "left")
            .select("stage", "lane", rate.alias("rate"), *keep))


def regional_workload(unmapped: DataFrame, policy_plan: DataFrame,
                      rates: DataFrame) -> DataFrame:
    """Items, rate and minimum seconds per (stage, lane); see :func:`dispatch_items`."""
    counts = dispatch_items(unmapped, policy_plan, rates).groupBy("stage", "lane", "rate").agg(
        F.count("*").alias("items"))
    return counts.select("stage", "lane", "items", "rate",
                         F.expr("(items + rate - 1) div rate").alias("seconds"))


def schedule_dispatch(items: DataFrame) -> DataFrame:
    """Give each of ``items`` (stage, lane, rate, resourceType, resourceName, system) the second in
    which it starts, from 0: every lane works at its full rate and never above it.

    Items are numbered over all lanes at once, so a lane with most of them is not sorted in one task.
    """
    line = number_rows(items, "stage", "lane", "resourceType", "resourceName", "system")
    lanes = line.groupBy("stage", "lane").agg(F.min("number").alias("first"))
    return line.join(lanes, ["stage", "lane"]).select(
        "stage", "lane", "resourceType", "resourceName", "system",
        F.expr("(number - first) div rate").alias("startSecond"))
