"""Structured Streaming over the raw audit log.

Landing works one micro-batch at a time through ``foreachBatch``:

* the batch is filtered and de-duplicated on insertId;
* rows whose insertId the landed table already holds for the same UTC days are dropped with a
  semi join on (day, insertId), so the landed table itself is the de-duplication state - it
  needs no unbounded state store and stays a plain day-partitioned table that a batch backfill
  may rewrite;
* a replayed batch (after a crash between the write and the checkpoint commit) finds its rows
  already landed and writes nothing, so a restart neither loses nor repeats rows.

The interactions stream checks its interactions table the same way.  The summary is
additive, so each batch writes a new summary version equal to the
previous version plus the batch's own summary.  A version is written once per batch id and then
kept, which makes the summary exactly equal to a batch summary over the same entries, whatever
the triggers, restarts or arrival order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from catshift.functions.audit import AuditFilter, resource_type_of_method, utc_day
from catshift.operators.audit import (DEFAULT_FILTER, SUMMARY_COLUMNS, ingest_audit_log,
                                      interactions_with_time, merge_summaries,
                                      resource_interactions_summary)

LANDED_COLUMNS = ("insertId", "timestamp", "receiveTimestamp", "severity", "logName",
                  "protopayload_auditlog", "day")
INTERACTION_COLUMNS = ("insertId", "timestamp", "resourceName", "resourceType", "methodName",
                       "principal", "permissionType", "day")


def raw_audit_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of raw audit files arriving in ``folder`` (schema from the files present)."""
    reader = spark.read
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    schema = reader.parquet(folder).schema
    stream = spark.readStream.schema(schema)
    if file_glob:
        stream = stream.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return stream.parquet(folder)


def arrivals(spark: SparkSession, table: str) -> tuple[str, str | None]:
    """The folder to stream a table from, and the file name to keep if the table is one file."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return table, None
    folder, _, name = table.rpartition("/")
    return folder, name


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _not_yet_stored(spark: SparkSession, rows: DataFrame, table: str) -> DataFrame:
    """Rows whose (day, insertId) the table does not hold.

    Only the day partitions the batch touches are read: the batch's distinct days (a short
    list of dates) become a partition filter, so the check never scans the whole history.
    """
    stored = _read_or_none(spark, table)
    if stored is None:
        return rows
    days = [r["day"] for r in rows.select("day").distinct().collect()]
    if not days:
        return rows
    seen = (stored.where(F.col("day").isin(days)).select("day", "insertId")
            .join(rows.select("day", "insertId").distinct(), ["day", "insertId"], "left_semi"))
    return rows.join(seen, ["day", "insertId"], "left_anti")


def _append(rows: DataFrame, table: str) -> None:
    """Append to a day-partitioned table.  The rebalance lets AQE coalesce small days into few
    files and split a day that holds most of a batch, so neither file count nor skew grows."""
    rows.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(table)


def land_batch(batch: DataFrame, landed_table: str,
               audit_filter: AuditFilter = DEFAULT_FILTER) -> None:
    """Land one micro-batch of raw entries into the day-partitioned table, idempotently."""
    spark = batch.sparkSession
    kept = ingest_audit_log(batch, audit_filter)
    _append(_not_yet_stored(spark, kept, landed_table).select(*LANDED_COLUMNS), landed_table)


def ingest_audit_stream(spark: SparkSession, raw_folder: str, landed_table: str,
                        checkpoint: str, file_glob: str | None = None,
                        audit_filter: AuditFilter = DEFAULT_FILTER,
                        available_now: bool = True):
    """Continuously land kept audit entries in a day-partitioned table; returns the query."""
    stream = raw_audit_stream(spark, raw_folder, file_glob)
    writer = (stream.writeStream
              .foreachBatch(lambda df, _id: land_batch(df, landed_table, audit_filter))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# ------------------------------------------------------------------------ interactions

def _summary_versions(folder: str) -> str:
    return f"{folder.rstrip('/')}/summary"


def read_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The newest complete summary version written by :func:`maintain_interactions`."""
    versions = _read_or_none(spark, _summary_versions(folder))
    if versions is None:
        empty = "principal string, " + ", ".join(f"{c} bigint" for c in SUMMARY_COLUMNS[1:])
        return spark.createDataFrame([], empty)
    newest = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == F.lit(newest)).select(*SUMMARY_COLUMNS)


def _marker(folder: str, batch_id: int) -> str:
    return f"{_summary_versions(folder)}/version={batch_id}"


def update_interactions(batch: DataFrame, batch_id: int, folder: str,
                        audit_filter: AuditFilter = DEFAULT_FILTER) -> None:
    """Apply one micro-batch: the summary version first (once), then the new interactions.

    The order makes every replay safe: a kept summary version is never recomputed, and the
    interactions table skips entries it already holds.  An entry without checks adds no
    interaction and nothing to the summary, so the interactions table alone is enough to
    recognise repeated deliveries.
    """
    spark = batch.sparkSession
    interactions_table = f"{folder.rstrip('/')}/interactions"
    kept = ingest_audit_log(batch, audit_filter).select(*LANDED_COLUMNS)
    new_interactions = _not_yet_stored(spark, interactions_with_time(kept), interactions_table)
    new_interactions = new_interactions.select(*INTERACTION_COLUMNS).persist()
    try:
        if _read_or_none(spark, _marker(folder, batch_id)) is None:
            previous = read_summary(spark, folder)
            delta = resource_interactions_summary(new_interactions)
            (merge_summaries(previous, delta).withColumn("version", F.lit(batch_id))
             .write.mode("overwrite").partitionBy("version")
             .option("partitionOverwriteMode", "dynamic")
             .parquet(_summary_versions(folder)))
        _append(new_interactions, interactions_table)
    finally:
        new_interactions.unpersist()


def maintain_interactions(spark: SparkSession, raw_folder: str, folder: str,
                          file_glob: str | None = None,
                          audit_filter: AuditFilter = DEFAULT_FILTER,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Process newly arrived raw audit files only, and return the current summary.

    ``folder`` holds the checkpoint, the interactions table and the summary versions;
    rerunning with the same folder resumes where the last run stopped.
    """
    stream = raw_audit_stream(spark, raw_folder, file_glob, max_files_per_trigger)
    query = (stream.writeStream
             .foreachBatch(lambda df, batch_id: update_interactions(df, batch_id, folder,
                                                                    audit_filter))
             .option("checkpointLocation", f"{folder.rstrip('/')}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return read_summary(spark, folder)


# -------------------------------------------------------------------------- live counts

def hourly_calls(stream: DataFrame, lateness: str = "6 hours",
                 audit_filter: AuditFilter = DEFAULT_FILTER) -> DataFrame:
    """Streaming hourly entries and checks per resource type by event time.

    The watermark bounds state: an hour's window is final once events ``lateness`` past its end
    have been seen, and later entries for it are dropped.  A redelivered entry repeats its event
    time, so de-duplicating on insertId within the same watermark drops every copy that is not
    itself too late.
    """
    kept = (stream.where(audit_filter.condition(F.col("protoPayload")))
            .withWatermark("timestamp", lateness)
            .dropDuplicatesWithinWatermark(["insertId"]))
    rows = kept.select(
        "timestamp",
        resource_type_of_method(F.col("protoPayload.methodName")).alias("resourceType"),
        F.coalesce(F.array_size("protoPayload.authorizationInfo"), F.lit(0)).alias("_checks"))
    return (rows
            .groupBy(F.window("timestamp", "1 hour").alias("window"), "resourceType")
            .agg(F.count("*").alias("entries"), F.sum("_checks").cast("bigint").alias("checks"))
            .select(F.col("window.start").alias("hourStart"),
                    F.col("window.end").alias("hourEnd"), "resourceType", "entries", "checks"))


def run_hourly_calls(spark: SparkSession, raw_folder: str, out_table: str, checkpoint: str,
                     file_glob: str | None = None, lateness: str = "6 hours") -> DataFrame:
    """Run :func:`hourly_calls` over the files present and return the finalized hours."""
    stream = raw_audit_stream(spark, raw_folder, file_glob)
    query = (hourly_calls(stream, lateness).writeStream.outputMode("append").format("parquet")
             .option("path", out_table).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(out_table)


# ----------------------------------------------------------------------------- backfill

def backfill_audit_days(raw: DataFrame, landed_table: str, from_day: str | dt.date | None = None,
                        to_day: str | dt.date | None = None,
                        audit_filter: AuditFilter = DEFAULT_FILTER) -> DataFrame:
    """Rebuild the landed table's day partitions in ``[from_day, to_day]`` from the raw log.

    Every day of the range is replaced, also one that no longer has entries; other days and any
    streaming checkpoint are left as they are, and a rerun writes the same rows.  The range
    limits the scan, before repeats are removed: repeats carry the same timestamp.
    Returns ``day, entries`` of the rebuilt days.
    """
    def in_range(day):
        inside = F.lit(True)
        if from_day is not None:
            inside &= day >= F.lit(str(from_day)).cast("date")
        if to_day is not None:
            inside &= day <= F.lit(str(to_day)).cast("date")
        return inside

    spark = raw.sparkSession
    rows = ingest_audit_log(raw.where(in_range(utc_day(F.col("timestamp")))), audit_filter)
    before = _read_or_none(spark, landed_table)
    old = set() if before is None else {
        row["day"] for row in before.where(in_range(F.col("day"))).select("day").distinct().collect()}
    (rows.select(*LANDED_COLUMNS).hint("rebalance", "day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(landed_table))
    new = {row["day"] for row in rows.select("day").distinct().collect()} if old else set()
    for day in sorted(old - new):
        (rows.limit(0).select(*LANDED_COLUMNS).drop("day").write.mode("overwrite")
         .parquet(f"{landed_table.rstrip('/')}/day={day}"))
    landed = spark.read.parquet(landed_table).where(in_range(F.col("day")))
    return landed.groupBy("day").agg(F.count_distinct("insertId").alias("entries"))
