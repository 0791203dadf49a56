"""Writing snapshots, ledgers, versioned tables and JSON work items.

Every write is idempotent, so a task or job retry after a lost executor leaves the same table:
snapshots replace only their date partitions, ledgers append only rows they lack, and versioned
tables are written as a new version, never over the one being read.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.errors import AnalysisException

from catshift.session import work_folder


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder that the cluster shares and reread it: later plans start
    from stored rows, and a lost executor never reaches back further."""
    path = work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_snapshot(df: DataFrame, path: str, date: dt.date | str,
                   date_col: str = "createdAt") -> DataFrame:
    """Replace the partition of ``date`` by the rows of ``df``, all of that date.

    A run that finds nothing leaves an empty partition, never the rows of an earlier run; other
    dates stay untouched.  Returns the partition.
    """
    df.drop(date_col).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{date_col}={date}")
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored.where(F.col(date_col) == F.lit(str(date)).cast("date"))


def required_nulls(df: DataFrame, required: list[str]) -> DataFrame:
    """Rows with a null in any required column, with ``reason`` naming the first one."""
    reason = None
    for c in required:
        test = F.col(c).isNull()
        reason = (F.when(test, F.lit(f"null_{c}")) if reason is None
                  else reason.when(test, F.lit(f"null_{c}")))
    return df.withColumn("reason", reason)


def append_new(df: DataFrame, path: str, keys: list[str],
               required: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Append rows whose key the ledger at ``path`` lacks; return ``(appended, rejects)``.

    Rows breaking the ledger schema (a null required column) are rejected, not fatal.  Each
    append lands in its own ``appendId`` partition, so the appended rows can be read back
    exactly, and a rerun appends nothing already recorded.
    """
    spark = df.sparkSession
    marked = required_nulls(df, required or keys)
    good = marked.where(F.col("reason").isNull()).drop("reason").dropDuplicates(keys)
    rejects = marked.where(F.col("reason").isNotNull())
    existing = read_if_exists(spark, path)
    if existing is not None:
        good = good.join(existing.select(*keys).distinct(), keys, "left_anti")
    append_id = uuid.uuid4().hex
    (good.withColumn("appendId", F.lit(append_id)).write.mode("append")
     .partitionBy("appendId").parquet(path))
    schema = StructType(list(good.schema.fields) + [StructField("appendId", StringType())])
    appended = (spark.read.schema(schema).parquet(path)
                .where(F.col("appendId") == F.lit(append_id)).drop("appendId"))
    return appended.select(*good.columns), rejects


def read_ledger(spark: SparkSession, path: str) -> DataFrame | None:
    """All rows of an append-only ledger, without its append bookkeeping."""
    ledger = read_if_exists(spark, path)
    return None if ledger is None else ledger.drop("appendId")


def _parts(spark: SparkSession, folder: str, key: str) -> dict[str, bool]:
    """The values of ``key`` among the partition folders of a table, and whether each was written
    completely.  Only the folder is listed; no file is opened."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    path = hadoop.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path):
        return {}
    found = [entry.getPath() for entry in files.listStatus(path)]
    return {entry.getName().removeprefix(f"{key}="): files.exists(hadoop.Path(entry, "_SUCCESS"))
            for entry in found if entry.getName().startswith(f"{key}=")}


def stored_dates(spark: SparkSession, folder: str, date_col: str = "createdAt") -> list[dt.date]:
    """The dates that ``write_snapshot`` completed in a table, in order."""
    return sorted(dt.date.fromisoformat(date) for date, done in _parts(spark, folder, date_col).items() if done)


def read_snapshot(spark: SparkSession, path: str, schema: str, as_of: dt.date | str | None = None,
                  date_col: str = "createdAt") -> DataFrame | None:
    """The rows of a table's newest date on or before ``as_of``, or None if there is no such date.

    The date comes from the names of the partitions; only that one is read, as ``schema`` declares.
    """
    limit = dt.date.fromisoformat(str(as_of)) if as_of else dt.date.max
    dates = [date for date in stored_dates(spark, path, date_col) if date <= limit]
    if not dates:
        return None
    return spark.read.schema(schema).parquet(f"{path.rstrip('/')}/{date_col}={dates[-1]}").withColumn(
        date_col, F.lit(dates[-1]))


def _versions(spark: SparkSession, folder: str) -> dict[int, bool]:
    """The versions of a table, and whether each was written completely."""
    return {int(version): done for version, done in _parts(spark, folder, "version").items()}


def read_version(spark: SparkSession, folder: str) -> DataFrame | None:
    """The newest complete version of a versioned table, or None before the first one."""
    complete = [version for version, done in _versions(spark, folder).items() if done]
    return spark.read.parquet(f"{folder.rstrip('/')}/version={max(complete)}") if complete else None


def write_version(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as the next version of a versioned table and return it read back.

    ``df`` may be derived from the present version, which stays.  Two writers that race for one
    version fail rather than replace each other's rows.
    """
    version = max(_versions(df.sparkSession, folder), default=0) + 1
    path = f"{folder.rstrip('/')}/version={version}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_json_lines(df: DataFrame, column: str, path: str) -> None:
    """One JSON work item per line, as a new text file set (an existing path is an error)."""
    df.select(F.col(column).alias("value")).write.mode("errorifexists").text(path)
