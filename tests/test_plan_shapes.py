"""Physical plans keep the properties that matter at scale."""

import pytest

from vaultweave.plans import report_jobs, stage_jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_content_limits_per_task_before_the_exchange(spark, sf001):
    df = report_jobs.top_content(spark, sf001)
    df.collect()
    assert "WindowGroupLimit" in plan(df)


def test_stage_scan_reads_only_needed_columns(spark, sf001):
    p = plan(stage_jobs.hash_keys(spark, sf001))
    scan = [line for line in p.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert scan and all("load_dts" not in s and "batch_id" not in s for s in scan)


def test_pending_filter_reaches_the_scan(spark, sf001):
    p = plan(stage_jobs.stage_pending(spark, sf001))
    assert "PushedFilters: [IsNotNull(is_processed), Not(EqualTo(is_processed,true))]" in p
