"""Physical plans stay on the JVM and avoid all-pairs joins; top-k listings
use TakeOrderedAndProject; scans read only the columns they need."""

import contextlib
import io

import pytest

from ratioflow.plans import jobs
from tests.conftest import data_dir

READ_ONLY_JOBS = [
    "premiums_by_policy", "claims_by_policy", "premiums_by_month", "claims_by_month", "dq_summary",
    "raw_row_counts", "staging_row_counts", "mart_row_count", "top_loss_ratios", "top_paying_policies",
    "latest_months", "latest_flagged_payments", "latest_flagged_claims", "loss_ratio_by_state_product",
    "cumulative_monthly_loss_ratio", "policyholder_exposure", "claims_by_cause_month", "claim_reporting_lag",
    "premiums_by_method_month", "approx_claim_severity_quantiles", "approx_paying_policies_by_month",
    "mart_reconciliation", "policy_conflicting_versions", "duplicate_payments", "orphan_payments",
    "payments_before_issue", "dq_by_load", "raw_duplicate_audit", "repeated_claims", "status_title_case_map",
    "check_landing_files", "read_policies_csv", "read_payments_csv", "read_claims_json",
    "ultimate_claims_by_loss_month", "synth_payment_schedules", "inject_payment_faults", "inject_claim_faults",
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_or_all_pairs(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


@pytest.mark.parametrize("name", ["top_loss_ratios", "top_paying_policies", "latest_flagged_payments",
                                  "latest_flagged_claims", "latest_months"])
def test_top_k_without_global_sort(spark, name):
    assert "TakeOrderedAndProject" in plan_of(getattr(jobs, name)(spark, data_dir("sf0.001")))


def test_payment_scan_is_pruned(spark):
    plan = plan_of(jobs.premiums_by_month(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<payment_date:date,amount:decimal(18,2)>" in plan


def test_claims_are_summed_before_they_meet_policies(spark):
    """With no side small enough to broadcast, each side of the join is an aggregate."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tree = plan_of(jobs.claims_by_policy(spark, data_dir("sf0.001"))).split("\n\n")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    below_join = tree.split("Join", 1)[1]
    assert below_join.index("HashAggregate") < below_join.index("Scan parquet")
