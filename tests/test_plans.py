"""Physical plans: no Cartesian products or Python UDFs, pruned and pushed-down scans."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from tidemark.plans import report_jobs, source_jobs, staged_jobs

JOBS = [report_jobs.churn_by_state, report_jobs.check_key_integrity,
        report_jobs.current_customer_profile, report_jobs.scd2_history_check,
        staged_jobs.star_join_staging, staged_jobs.unresolved_staged_rows,
        staged_jobs.detect_attribute_changes, source_jobs.profile_landing_columns,
        source_jobs.late_row_report, source_jobs.schema_drift_by_batch]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_cartesian_product_or_python(spark, job):
    plan = plan_text(job(spark, data_dir("sf0.001")))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan, node


def test_rollup_reads_only_needed_fact_columns(spark):
    plan = plan_text(report_jobs.churn_by_state(spark, data_dir("sf0.001")))
    fact_scan = [line for line in plan.splitlines() if "fact_churn.parquet" in line][0]
    assert "churn_key" not in fact_scan and "churn_reason" not in fact_scan


def test_as_of_filter_reaches_the_scan(spark):
    plan = plan_text(report_jobs.customer_versions_as_of(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(effectivedate), IsNotNull(enddate), LessThanOrEqual(effectivedate" in plan
