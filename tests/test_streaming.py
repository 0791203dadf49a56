"""Streaming and backfill: resumed streams equal batch results; backfills replace only their days."""

import os

from pyspark.sql import functions as F

from catshift.operators import audit
from catshift.streaming import audit_stream
from helpers import data_dir, spark_rows


def raw_log(spark):
    return spark.read.parquet(os.path.join(data_dir("odd"), "raw_audit_log.parquet"))


def test_resumed_stream_equals_batch_summary(spark, scratch):
    raw = raw_log(spark)
    bucket = F.abs(F.hash("insertId")) % 3
    source = os.path.join(scratch, "arrivals")
    # Arrival 1 and 2 first; arrival 3 repeats part of arrival 1 (a redelivery) and comes later.
    raw.where(bucket == 0).coalesce(1).write.parquet(os.path.join(source, "arrival=1"))
    raw.where(bucket == 1).coalesce(1).write.parquet(os.path.join(source, "arrival=2"))
    folder = os.path.join(scratch, "interactions")
    audit_stream.maintain_interactions(spark, source, folder, max_files_per_trigger=1)
    raw.where((bucket == 2) | (F.abs(F.hash("insertId")) % 7 == 0)).coalesce(1).write.parquet(
        os.path.join(source, "arrival=3"))
    resumed = audit_stream.maintain_interactions(spark, source, folder, max_files_per_trigger=1)
    batch = audit.resource_interactions_summary(
        audit.interactions_with_time(audit.ingest_audit_log(raw)))
    assert spark_rows(resumed) == spark_rows(batch)
    stored = spark.read.parquet(os.path.join(folder, "interactions"))
    assert stored.count() == audit.interactions_with_time(audit.ingest_audit_log(raw)).count()


def test_backfill_replaces_only_its_days(spark, scratch):
    raw = raw_log(spark)
    table = os.path.join(scratch, "landed")
    full = {r["day"]: r["entries"] for r in audit_stream.backfill_audit_days(raw, table).collect()}
    days = sorted(full)
    middle = days[len(days) // 2]
    again = audit_stream.backfill_audit_days(raw, table, middle, middle).collect()
    assert [(r["day"], r["entries"]) for r in again] == [(middle, full[middle])]
    landed = spark.read.parquet(table).groupBy("day").agg(F.count("*").alias("n"))
    assert {r["day"]: r["n"] for r in landed.collect()} == full


def test_landing_stream_restarts_without_repeats(spark, scratch):
    raw = raw_log(spark)
    bucket = F.abs(F.hash("insertId")) % 2
    source = os.path.join(scratch, "arrivals")
    raw.where(bucket == 0).coalesce(1).write.parquet(os.path.join(source, "arrival=1"))
    landed = os.path.join(scratch, "landed")
    checkpoint = os.path.join(scratch, "checkpoint")
    audit_stream.ingest_audit_stream(spark, source, landed, checkpoint).awaitTermination()
    # The second arrival redelivers every entry of the first one as well.
    raw.coalesce(1).write.parquet(os.path.join(source, "arrival=2"))
    audit_stream.ingest_audit_stream(spark, source, landed, checkpoint).awaitTermination()
    got = spark.read.parquet(landed)
    assert got.count() == audit.ingest_audit_log(raw).count()
    assert got.select("insertId").distinct().count() == got.count()


def test_hourly_stream_emits_final_hours_without_copies(spark, scratch):
    tables = data_dir("odd")
    hourly = audit_stream.run_hourly_calls(spark, tables, os.path.join(scratch, "hourly"),
                                           os.path.join(scratch, "checkpoint"),
                                           "raw_audit_log.parquet", "6 hours")
    landed = audit.ingest_audit_log(raw_log(spark))
    last = landed.agg(F.max("timestamp")).first()[0]
    hour = F.date_trunc("hour", "timestamp")
    cutoff = F.lit(last) - F.expr("INTERVAL 7 HOURS")
    final = (landed.where(hour <= cutoff).groupBy(hour.alias("hourStart"))
             .agg(F.count("*").alias("entries")))
    emitted = hourly.groupBy("hourStart").agg(F.sum("entries").alias("entries"))
    assert spark_rows(emitted.join(final.select("hourStart"), "hourStart", "left_semi")) == \
        spark_rows(final)
