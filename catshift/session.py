"""Session settings and the shared work folder."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "catshift",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings these jobs assume: AQE on, UTC, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.sources.partitionOverwriteMode", "dynamic"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    """Run actions inside with these settings, then restore those of the session."""
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``, if any."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir()


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder that the whole cluster shares, for one run's outputs.

    It lies under ``spark.checkpoint.dir``.  A session without that setting uses the warehouse
    folder, which driver and executors share as well.  The folder is never reused, so reruns
    never read and overwrite the same path.
    """
    base = checkpoint_dir(spark)
    if not base:
        base = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work"
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/catshift-{purpose}-{uuid.uuid4().hex[:12]}"
