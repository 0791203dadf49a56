"""Snapshot reports: which export date a reader uses, what changed between dates, export
quality, and migration progress over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catshift import ENTRY_GROUP, TAG_TEMPLATE, TARGET_SYSTEM
from catshift.functions.names import parse_name
from catshift.operators.discovery import _date


def latest_catalog_snapshot(source_catalog: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Per table (ENTRY_GROUP, TAG_TEMPLATE): the greatest search date on or before ``as_of``
    and its row count, repeats included; a null date and 0 when there is none."""
    kind = (F.when(F.col("searchResultType") == 3, F.lit(ENTRY_GROUP))
            .when(F.col("searchResultType") == 2, F.lit(TAG_TEMPLATE)))
    rows = (source_catalog.where(F.col("searchResultType").isin(2, 3)
                                 & (F.col("searchDate") <= _date(as_of)))
            .select(kind.alias("resourceType"), "searchDate"))
    per_date = rows.groupBy("resourceType", "searchDate").agg(F.count("*").alias("_n"))
    latest = per_date.groupBy("resourceType").agg(
        F.max_by(F.struct("searchDate", "_n"), "searchDate").alias("_l"))
    kinds = rows.sparkSession.createDataFrame([(ENTRY_GROUP,), (TAG_TEMPLATE,)],
                                              "resourceType string")
    return (F.broadcast(kinds).join(latest, "resourceType", "left")
            .select("resourceType", F.col("_l.searchDate").alias("snapshotDate"),
                    F.coalesce(F.col("_l._n"), F.lit(0)).cast("bigint").alias("rowCount")))


def snapshot_changes(snapshots: DataFrame, from_date: str | dt.date,
                     to_date: str | dt.date) -> DataFrame:
    """ADDED, REMOVED, TRANSFERRED, RETURNED, PUBLISHED and UNPUBLISHED resources between two
    snapshot dates; one row per change."""
    def side(day, tag):
        return (snapshots.where(F.col("createdAt") == _date(day))
                .groupBy("resourceType", "resourceName")
                .agg(F.max(F.col("managingSystem") == F.lit(TARGET_SYSTEM)).alias(f"{tag}_moved"),
                     F.max("isPubliclyReadable").alias(f"{tag}_public"),
                     F.lit(True).alias(f"{tag}_here")))
    joined = side(from_date, "a").join(side(to_date, "b"), ["resourceType", "resourceName"],
                                       "full")
    a, b = F.col("a_here").isNotNull(), F.col("b_here").isNotNull()
    both = a & b
    changes = F.array(
        F.when(b & ~a, F.lit("ADDED")),
        F.when(a & ~b, F.lit("REMOVED")),
        F.when(both & ~F.col("a_moved") & F.col("b_moved"), F.lit("TRANSFERRED")),
        F.when(both & F.col("a_moved") & ~F.col("b_moved"), F.lit("RETURNED")),
        F.when(both & ~F.coalesce(F.col("a_public"), F.lit(False))
               & F.coalesce(F.col("b_public"), F.lit(False)), F.lit("PUBLISHED")),
        F.when(both & (F.col("a_public") == F.lit(True)) & (F.col("b_public") == F.lit(False)),
               F.lit("UNPUBLISHED")))
    return (joined.select("resourceType", "resourceName",
                          F.explode(F.filter(changes, lambda c: c.isNotNull())).alias("change")))


def duplicate_search_rows(source_catalog: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Per search date: rows, distinct rows, names repeated on that date, malformed group or
    template names, and whether the date lies after ``as_of``.

    All columns are grouped once; every later count works on that reduced table.
    """
    columns = source_catalog.columns
    exact = source_catalog.groupBy(*columns).agg(F.count("*").alias("_copies"))
    kind = (F.when(F.col("searchResultType") == 2, F.lit(TAG_TEMPLATE))
            .when(F.col("searchResultType") == 3, F.lit(ENTRY_GROUP)))
    flagged = exact.select(
        "searchDate", "relativeResourceName", "_copies",
        (F.col("searchResultType").isin(2, 3)
         & ~parse_name(F.col("relativeResourceName"), kind)["ok"]).alias("_bad"))
    per_date = flagged.groupBy("searchDate").agg(
        F.sum("_copies").cast("bigint").alias("rows"),
        F.count("*").alias("distinctRows"),
        F.sum(F.when(F.col("_bad"), F.col("_copies")).otherwise(F.lit(0))).cast("bigint")
        .alias("malformed"))
    names = (flagged.groupBy("searchDate", "relativeResourceName")
             .agg(F.sum("_copies").alias("_n"))
             .groupBy("searchDate").agg(F.count_if(F.col("_n") > 1).alias("repeatedNames")))
    return per_date.join(names, "searchDate", "left").select(
        "searchDate", "rows", "distinctRows",
        F.coalesce("repeatedNames", F.lit(0)).cast("bigint").alias("repeatedNames"),
        "malformed", (F.col("searchDate") > _date(as_of)).alias("future"))


def migration_progress(snapshots: DataFrame, name_mappings: DataFrame,
                       as_of: str | dt.date) -> DataFrame:
    """Per snapshot date and kind: totals, mapped, private, transferred and the change in
    transferred since the kind's previous date."""
    rows = (snapshots.where(F.col("createdAt") <= _date(as_of))
            .groupBy("createdAt", "resourceType", "resourceName")
            .agg(F.bool_or(F.col("managingSystem") == F.lit(TARGET_SYSTEM)).alias("_moved"),
                 F.bool_or(F.col("isPubliclyReadable") == F.lit(False)).alias("_private")))
    mapped = (name_mappings.select("resourceType",
                                   F.col("dataCatalogResourceName").alias("resourceName"))
              .distinct().withColumn("_mapped", F.lit(True)))
    joined = rows.join(mapped, ["resourceType", "resourceName"], "left")
    counts = joined.groupBy("createdAt", "resourceType").agg(
        F.count("*").alias("total"),
        F.count_if(F.col("_mapped").isNotNull()).alias("mapped"),
        F.count_if((F.col("resourceType") == F.lit(TAG_TEMPLATE))
                   & F.coalesce(F.col("_private"), F.lit(False))).alias("private"),
        F.count_if(F.col("_moved")).alias("transferred"))
    previous = Window.partitionBy("resourceType").orderBy("createdAt")
    return counts.select(
        F.col("createdAt").alias("snapshotDate"), "resourceType", "total", "mapped", "private",
        "transferred",
        (F.col("transferred") - F.lag("transferred").over(previous)).alias("transferredChange"))
