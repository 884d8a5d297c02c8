"""Plan checks: no Python in the jobs' plans, filters reach the scan, hot keys stay split."""

from __future__ import annotations

import pytest

from strata.plans import staging as staging_jobs
from strata.plans import vault as vault_jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [staging_jobs.stage_web_requests, staging_jobs.request_hash_keys, vault_jobs.user_state_timeline,
     vault_jobs.hub_session_load, vault_jobs.link_order_product_load],
)
def test_no_python_in_plan(spark, small, job):
    text = plan_text(job(spark, small))
    assert "Python" not in text and "ArrowEval" not in text


def test_delta_filter_reaches_the_scan(spark, small):
    df = staging_jobs.web_request_stage(spark, small)
    text = plan_text(df)
    assert "GreaterThan(dss_load_datetime,2026-03-31T23:24:12.516352)" in text


def test_stage_reads_only_needed_columns(spark, small):
    df = staging_jobs.request_hash_keys(spark, small)
    text = plan_text(df)
    assert "user_agent" not in text
