"""Report refresh: every missing input is named before anything is written."""

import os
import shutil

import pytest

from catshift.plans import jobs
from catshift.plans.context import MigrationContext
from catshift.sources.tables import MissingInputs
from helpers import data_dir


def test_refresh_names_every_missing_input(spark, scratch):
    partial = os.path.join(scratch, "export")
    os.makedirs(partial)
    for name in ("raw_audit_log", "source_catalog"):
        shutil.copy(os.path.join(data_dir("sf0.001"), f"{name}.parquet"), partial)
    out = os.path.join(scratch, "reports")
    with pytest.raises(MissingInputs) as failure:
        jobs.refresh_analytics_reports(MigrationContext(spark, partial), out)
    assert failure.value.missing == ["name_mappings", "policy_reads", "service_assets",
                                     "project_parents", "folder_tree"]
    assert not os.path.exists(out)


def test_refresh_counts_what_it_wrote(spark, scratch):
    counts = {r["report"]: r["rowCount"] for r in jobs.refresh_analytics_reports(
        MigrationContext(spark, data_dir("sf0.001")), os.path.join(scratch, "reports")).collect()}
    assert set(counts) == {"resource_interactions", "resource_interactions_summary",
                           "iam_policies_comparison"}
    for name, n in counts.items():
        assert spark.read.parquet(os.path.join(scratch, "reports", name)).count() == n
