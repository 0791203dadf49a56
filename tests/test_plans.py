"""Plan checks: filters and column selections reach the scans, and no Python runs per row."""

import contextlib
import io
import os

import pytest

from catshift.operators import audit
from catshift.plans import queries
from helpers import data_dir


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_audit_filter_and_columns_reach_the_scan(spark):
    raw = spark.read.parquet(os.path.join(data_dir("sf0.001"), "raw_audit_log.parquet"))
    summary = audit.resource_interactions_summary(
        audit.interactions_with_time(audit.ingest_audit_log(raw)))
    text = plan_text(summary)
    assert "EqualTo(protoPayload.serviceName,datacatalog.apis.example)" in text
    scan_schema = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "logName" not in scan_schema and "receiveTimestamp" not in scan_schema


def test_search_export_filter_is_pushed(spark):
    text = plan_text(queries.parse_resource_names(spark, data_dir("sf0.001")))
    assert "In(searchResultType, [2,3])" in text
    assert "description" not in [line for line in text.splitlines()
                                 if line.startswith("ReadSchema")][0]


@pytest.mark.parametrize("name", ["resource_usage", "transfer_readiness", "validate_work_items",
                                  "policy_diff", "resolve_ancestry", "regional_workload"])
def test_no_python_evaluation(spark, name):
    text = plan_text(getattr(queries, name)(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


@pytest.mark.parametrize("name", ["resource_interactions_summary", "policy_members",
                                  "daily_principal_activity", "resource_usage"])
def test_aggregations_combine_before_the_shuffle(spark, name):
    # A principal or resource holding a third of all rows must be combined map-side.
    text = plan_text(getattr(queries, name)(spark, data_dir("sf0.001")))
    assert "partial_" in text
