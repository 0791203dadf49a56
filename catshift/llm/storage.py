"""Stored intermediate tables and bounded batches for operators that run Python on texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catshift.session import session_settings, work_folder

#: Rows and bytes that Spark hands to a Python task at once.  Texts may be very long, so both
#: are set; a single longer row still travels alone.
BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(16 << 20),
}


def bounded_batches(spark: SparkSession):
    """Run actions inside with small Arrow batches, then restore the session's settings."""
    return session_settings(spark, BATCH_SETTINGS)


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under the cluster's shared checkpoint folder and reread it.

    This cuts the lineage: a lost executor costs the tasks it ran, never earlier stages, and
    later reads see the same rows.  The folder is left to the checkpoint folder's own clean-up.
    """
    spark = df.sparkSession
    path = work_folder(spark, purpose)
    with bounded_batches(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_columns(spark: SparkSession, tables_dir: str, table: str, *columns: str) -> DataFrame:
    """The named columns of one table of an export folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{table}.parquet").select(*columns)
