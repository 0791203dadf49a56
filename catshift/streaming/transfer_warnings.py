"""Live warnings about calls that still reach a resource's source copy after its transfer.

Two streams feed the warnings: audit entries, and exports of the source catalog that tell when a
resource was first seen under the target.  Either may be late, so each batch first stores what it
brings and then meets all that the other stream has stored.  Whichever of a call and a transfer is
stored later finds the other.  A repeated batch writes its own partition again, and an entry that both
sides report counts once, so restarts and the order of arrival leave the result as it is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catshift.functions.audit import AuditFilter, principal_of, utc_midnight
from catshift.operators.audit import DEFAULT_FILTER, attributed, ingest_audit_log, transfer_dates
from catshift.operators.discovery import catalog_resources
from catshift.sources.sinks import read_if_exists
from catshift.streaming.audit_stream import _append, _not_yet_stored, raw_audit_stream

WARNING_COLUMNS = ("insertId", "resourceType", "resourceName", "principal", "methodName", "calledAt", "checks")


class TransferWarnings:
    """The stored calls, transfers and warnings of one folder, and the streams' checkpoints."""

    def __init__(self, spark: SparkSession, folder: str, projects: DataFrame, as_of: dt.date | str,
                 audit_filter: AuditFilter = DEFAULT_FILTER):
        self.spark, self.folder, self.projects = spark, folder.rstrip("/"), projects
        self.as_of, self.audit_filter = as_of, audit_filter

    def _warn(self, calls: DataFrame | None, transfers: DataFrame | None, source: str, batch_id: int) -> None:
        if calls is None or transfers is None:
            return
        first = transfers.groupBy("resourceType", "resourceName").agg(F.min("transferDate").alias("transferDate"))
        (calls.join(first, ["resourceType", "resourceName"])
         .where(F.col("calledAt") >= utc_midnight(F.col("transferDate"))).select(*WARNING_COLUMNS)
         .write.mode("overwrite").parquet(f"{self.folder}/warnings/source={source}/batch={batch_id}"))

    def add_calls(self, entries: DataFrame, batch_id: int) -> None:
        """One batch of raw audit entries."""
        payload = F.col("protopayload_auditlog")
        calls = ingest_audit_log(entries, self.audit_filter).select(
            "insertId", "day", F.col("timestamp").alias("calledAt"), payload["resourceName"].alias("resourceName"),
            payload["methodName"].alias("methodName"), principal_of(payload["authenticationInfo"]).alias("principal"),
            F.array_size(payload["authorizationInfo"]).cast("bigint").alias("checks")).where("checks > 0")
        calls = (attributed(calls).where(F.col("parentName").isNotNull()).drop("resourceName")
                 .withColumnsRenamed({"parentType": "resourceType", "parentName": "resourceName"}))
        table = f"{self.folder}/calls"
        _append(_not_yet_stored(self.spark, calls, table), table)
        self._warn(calls, read_if_exists(self.spark, f"{self.folder}/transfers"), "calls", batch_id)

    def add_exports(self, exports: DataFrame, batch_id: int) -> None:
        """One batch of search results of the source catalog."""
        moved = transfer_dates(catalog_resources(exports, self.projects)[0], self.as_of)
        part = f"{self.folder}/transfers/batch={batch_id}"
        moved.write.mode("overwrite").parquet(part)
        moved = self.spark.read.schema(moved.schema).parquet(part)
        earliest = moved.agg(F.min("transferDate")).first()[0]
        calls = read_if_exists(self.spark, f"{self.folder}/calls") if earliest else None
        if calls is not None:
            self._warn(calls.where(F.col("day") >= F.lit(earliest)), moved, "exports", batch_id)

    def run(self, table: tuple[str, str | None], add, name: str) -> None:
        """Pass the files that ``table`` (folder, file name) gained since the last run to ``add``."""
        (raw_audit_stream(self.spark, *table).writeStream.foreachBatch(add)
         .option("checkpointLocation", f"{self.folder}/checkpoints/{name}")
         .trigger(availableNow=True).start().awaitTermination())

    def warnings(self) -> DataFrame:
        """All warnings so far, one for each audit entry."""
        found = read_if_exists(self.spark, f"{self.folder}/warnings")
        if found is None:
            columns = "insertId string, resourceType string, resourceName string, principal string, methodName string"
            return self.spark.createDataFrame([], f"{columns}, calledAt timestamp, checks bigint")
        return found.select(*WARNING_COLUMNS).dropDuplicates(["insertId"])
