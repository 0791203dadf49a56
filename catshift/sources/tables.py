"""Reading the exported input tables.

An export folder holds one Parquet dataset per table, named ``<table>.parquet``.  Every reader
is lazy, so Catalyst prunes columns and pushes filters into the scan of each query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException

# The input tables of an export and what each stands in for.
INPUT_TABLES = {
    "folder_tree": "organizations and folders of the resource manager",
    "project_parents": "the direct parent of each project",
    "service_assets": "asset-inventory rows of enabled services",
    "source_catalog": "daily search exports of the source catalog",
    "target_catalog": "entry groups and aspect types of the target catalog",
    "name_mappings": "ledger of source-to-target names found by earlier matching runs",
    "policy_reads": "access policies read from either catalog, appended at each read",
    "raw_audit_log": "data-access audit entries in arrival order",
    "quotas": "quota values of the two catalog services",
    "task_messages": "work items delivered to the job handlers",
}


class MissingInputs(RuntimeError):
    """Raised before any write when input tables are absent; names every missing one."""

    def __init__(self, missing: list[str]):
        super().__init__("missing input tables: " + ", ".join(missing))
        self.missing = missing


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


class Export:
    """Lazy access to the tables of one export folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.tables_dir, name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUT_TABLES:
            return self.table(name)
        raise AttributeError(name)

    def missing(self, names: list[str] | tuple[str, ...]) -> list[str]:
        """The given tables that cannot be read, in the order asked."""
        absent = []
        for name in names:
            try:
                self.table(name).schema
            except AnalysisException:
                absent.append(name)
        return absent

    def require(self, names: list[str] | tuple[str, ...]) -> None:
        absent = self.missing(names)
        if absent:
            raise MissingInputs(absent)
