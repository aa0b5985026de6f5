"""Physical plan shapes the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest

from adlens.plans import jobs

BAD = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["enriched", "tag_events", "region_funnel_totals", "trade_area_lookup"])
def test_no_nested_loops_or_python(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for op in BAD:
        assert op not in plan, op
    if name in ("enriched", "tag_events"):
        assert "BroadcastHashJoin" in plan


def test_identified_filter_reaches_the_scan(spark, sf0001):
    pushed = re.search(r"PushedFilters: \[([^\]]*)", _plan(jobs.identified_rows(spark, sf0001)))[1]
    assert "imei" in pushed and "idfa" in pushed


@pytest.mark.parametrize("name", ["identified_devices", "app_daily_devices"])
def test_device_queries_scan_ids_only(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert "Join" not in plan and "keywords" not in plan
