"""Funnel rule sets on the four-event worked example, and the group filter."""

from __future__ import annotations

import pytest

from adlens.functions.funnel import APP_BASIC, CITY_BASIC, DIMENSION, REGION
from adlens.operators import reports
from tests.rows import log_frame

BASE = dict(iseffective=1, isbilling=1, adplatformproviderid=100000, adcreativeid=200001,
            winprice=2000.0, adpayment=3000.0, provincename="p", cityname="c")
EVENTS = [dict(requestmode=1, processnode=3, isbid=1, iswin=1, adorderid=200001),
          dict(requestmode=2, processnode=1, isbid=0, iswin=1, adorderid=200001),
          dict(requestmode=3, processnode=2, isbid=1, iswin=1, adorderid=0),
          dict(requestmode=1, processnode=4, isbid=1, iswin=0, adorderid=5)]

EXPECTED = {
    "R": (REGION, dict(raw_requests=2, valid_requests=2, ad_requests=1, bids=2, wins=3, impressions=1, clicks=1,
                       win_amount=4.0, payment_amount=6.0)),
    "D": (DIMENSION, dict(raw_requests=1, valid_requests=3, ad_requests=1, bids=2, wins=2, impressions=1,
                          clicks=0, win_amount=4.0, payment_amount=3.0)),
    "C": (CITY_BASIC, dict(valid_requests=2, ad_requests=1, bids=2, wins=3, impressions=1, clicks=1,
                           win_amount=6.0, payment_amount=9.0)),
    "V": (APP_BASIC, dict(raw_requests=1, valid_requests=1, ad_requests=1, bids=2, wins=2, impressions=1,
                          clicks=1, win_amount=4.0, payment_amount=6.0)),
}


@pytest.mark.parametrize("rules", sorted(EXPECTED))
def test_worked_example(spark, rules):
    rs, want = EXPECTED[rules]
    df = log_frame(spark, [{**BASE, **e} for e in EVENTS])
    got = reports.funnel_totals(df, ["provincename"], rs).first().asDict()
    for k, v in want.items():
        assert got[k] == pytest.approx(v), k
    if rules != "C":
        assert "raw_requests" in got
    else:
        assert "raw_requests" not in got


def test_group_filter_keeps_only_groups_with_bids_and_impressions(spark):
    bid = dict(iseffective=1, isbilling=1, isbid=1, adorderid=5, adplatformproviderid=100000)
    imp = dict(iseffective=1, requestmode=2)
    rows = ([{**bid, "provincename": "a"}] + [{**imp, "provincename": "b"}]
            + [{**bid, "provincename": "c"}, {**imp, "provincename": "c"}])
    df = log_frame(spark, rows)
    kept = {r.provincename for r in reports.region_funnel(df).collect()}
    assert kept == {"c"}
    assert reports.region_funnel_totals(df).count() == 3


def test_device_report_groups_on_label(spark):
    df = log_frame(spark, [dict(client=c, device="m", requestmode=2, iseffective=1, isbilling=1, isbid=1,
                                adorderid=5, adplatformproviderid=100000) for c in (0, 4, 9, 1, 2)])
    got = {(r.os, r.bids) for r in reports.device_funnel(df).collect()}
    assert got == {("OTHERS", 3), ("ios", 1), ("android", 1)}


def test_rollup_equals_individual_reports(spark, sf001):
    from adlens.plans import jobs
    roll = jobs.funnel_dimension_rollup(spark, sf001)
    app = jobs.reports.app_funnel(jobs.enriched(spark, sf001))
    a = sorted(tuple(r) for r in roll.where("dimension = 'app'").drop("dimension").collect())
    b = sorted(tuple(r) for r in app.collect())
    assert a == b
