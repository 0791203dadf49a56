"""Resource history: the states of catalog resources as dated intervals.

An interval table grows with what changes, not with the number of exports, and still gives back
the snapshot of every past date.  Intervals that ended never change; they lie in one partition for
each date on which they ended.  Those still open are stored anew for each date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catshift.sources.sinks import materialize, stored_dates, write_snapshot

STATE = ("resourceType", "resourceName", "managingSystem", "isPubliclyReadable")
_OPEN = "resourceType string, resourceName string, managingSystem string, isPubliclyReadable boolean, validFrom date"


class ResourceHistory:
    """The interval table in one folder.  One writer at a time may extend it."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.closed, self.open = (f"{folder.rstrip('/')}/{part}" for part in ("closed", "open"))

    def last_date(self) -> dt.date | None:
        """The newest date that the history covers."""
        return max(stored_dates(self.spark, self.open, "asOf"), default=None)

    def _open_rows(self) -> DataFrame:
        last = self.last_date()
        if last is None:
            return self.spark.createDataFrame([], _OPEN)
        return self.spark.read.schema(_OPEN).parquet(f"{self.open}/asOf={last}")

    def extend(self, snapshot: DataFrame, date: dt.date) -> None:
        """Bring the history to ``date``, whose resources are the rows of ``snapshot``.

        States that the snapshot lacks are closed at ``date`` and new ones opened.  The open rows are
        written last, so a run that broke off is simply repeated.  Dates must come in order; one
        that is covered already changes nothing.
        """
        last = self.last_date()
        if last is not None and date <= last:
            return
        now = snapshot.select(*STATE).distinct().withColumn("_now", F.lit(True))
        before = self._open_rows()
        same = [now[name].eqNullSafe(before[name]) for name in STATE]
        met = materialize(before.join(now, same, "full").select(
            *(F.coalesce(before[name], now[name]).alias(name) for name in STATE), "validFrom", "_now"), "intervals")
        write_snapshot(met.where("_now IS NULL").drop("_now").withColumn("validTo", F.lit(date)), self.closed, date, "validTo")
        opened = met.where("_now").drop("_now").withColumn("validFrom", F.coalesce("validFrom", F.lit(date)))
        write_snapshot(opened.withColumn("asOf", F.lit(date)), self.open, date, "asOf")

    def intervals(self) -> DataFrame:
        """All intervals: the state's columns, ``validFrom`` and ``validTo``, null while it lasts."""
        last, rows = self.last_date(), self._open_rows().withColumn("validTo", F.lit(None).cast("date"))
        if last is None:
            return rows
        closed = self.spark.read.schema(f"{_OPEN}, validTo date").parquet(self.closed)
        return closed.where(F.col("validTo") <= F.lit(last)).unionByName(rows)

    def snapshot(self, date: dt.date) -> DataFrame:
        """The distinct resources and states of ``date``, which must be covered."""
        day = F.lit(date)
        return self.intervals().where((F.col("validFrom") <= day) & (
            F.col("validTo").isNull() | (F.col("validTo") > day))).select(*STATE)


def grant_history(policy_reads: DataFrame) -> DataFrame:
    """Who held which role on which resource and when: one row for each grant and unbroken run of
    reads that show it, with the time of the run's first read (``heldFrom``) and of the first read
    after it (``goneAt``, null if there is none).

    Rows of one resource, system and time are one read.  Null bindings say nothing, ``[]`` is a read
    without grants.  Members lose surrounding white space; a null role or member is no grant.
    """
    read = ["resourceName", "system", "readAt"]
    rows = policy_reads.where(F.col("bindings").isNotNull())
    in_time = Window.partitionBy("resourceName", "system").orderBy("readAt")
    reads = rows.select(*read).distinct().select(
        *read, F.row_number().over(in_time).alias("number"), F.lead("readAt").over(in_time).alias("next"))
    grants = (rows.select(*read, F.explode("bindings").alias("binding"))
              .select(*read, "binding.role", F.explode("binding.members").alias("member"))
              .withColumn("member", F.regexp_replace("member", r"^\s+|\s+$", ""))
              .where(F.col("role").isNotNull() & F.col("member").isNotNull()).distinct())
    grant = ["resourceName", "system", "role", "member"]
    run = F.col("number") - F.row_number().over(Window.partitionBy(*grant).orderBy("number"))
    return (grants.join(reads, read).withColumn("run", run).groupBy(*grant, "run")
            .agg(F.min("readAt").alias("heldFrom"), F.max_by("next", "number").alias("goneAt")).drop("run"))
