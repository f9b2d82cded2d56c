"""Physical plans: work stays in the JVM, scans read only what they need."""

from __future__ import annotations

import pytest

from twinscope.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
PLANNED = [
    "data_quality_run", "duplicate_check", "duplicate_groups", "key_duplicate_check",
    "row_reconciliation", "key_reconciliation", "changed_values", "daily_order_reconciliation",
    "approx_distinct_rows", "approx_distinct_customers", "mirror_verify", "table_row_count_compare",
    "schema_drift", "drift_summary", "column_drift", "rule_table_validation", "quality_compare",
    "column_profile_compare",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_in_plans(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_scans_read_only_needed_columns(spark, sf001):
    keys = plan_of(jobs.key_reconciliation(spark, sf001))
    assert "ReadSchema: struct<order_id:bigint>" in keys
    daily = plan_of(jobs.daily_order_reconciliation(spark, sf001))
    assert "struct<order_ts:timestamp_ntz,amount:decimal(18,2)>" in daily


def test_quality_scans_each_table_once(spark, sf001):
    plan = plan_of(jobs.quality_checks_clone(spark, sf001))
    assert plan.count("FileScan parquet") == 2


def test_drift_reads_only_the_catalog(spark, sf001):
    for job in (jobs.column_drift, jobs.type_drift, jobs.table_drift):
        plan = plan_of(job(spark, sf001))
        scanned = [line for line in plan.splitlines() if "FileScan parquet" in line]
        assert scanned and all("catalog_" in line for line in scanned)
