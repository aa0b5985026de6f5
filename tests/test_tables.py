"""Stored tables and reports: reruns, missing keys, unfinished runs, odd text."""

from __future__ import annotations

import datetime as dt
import os

from adlens import session
from adlens.operators import geo, profiles, reports
from adlens.plans import daily
from adlens.sources import exports
from adlens.sources import tables as store


def test_upsert_matches_missing_keys(spark):
    root = session.run_dir(spark, "upsert_nulls")
    batch = spark.createDataFrame([(None, 1), ("a", 2)], "k string, n long")
    for _ in range(2):
        store.upsert_keyed(batch, root, ["k"])
    assert sorted(store.read_latest(spark, root).collect(), key=str) == sorted(batch.collect(), key=str)


def test_an_unfinished_run_hides_nothing(spark):
    root = session.run_dir(spark, "dated")
    day = dt.date(2026, 3, 1)
    store.write_dated(spark.createDataFrame([(1, day)], "n long, day date"), root, "day")
    os.makedirs(f"{root}/day=2026-03-01/run=2")  # a run that died before it was marked
    os.makedirs(f"{root}/day=2026-03-02/run=2")
    schema = spark.createDataFrame([], "n long").schema
    assert [tuple(r) for r in store.read_dated(spark, root, "day", schema).collect()] == [(1, day)]
    assert store.stored_days(spark, root, "day") == ["2026-03-01"]


def test_reading_snapshots_leaves_their_schemas_alone(spark):
    before = daily.TAGS_SCHEMA.simpleString(), daily.IDS_SCHEMA.simpleString()
    for _ in range(2):
        daily.read_snapshot(spark, session.run_dir(spark, "none"), "2026-03-01")
    assert (daily.TAGS_SCHEMA.simpleString(), daily.IDS_SCHEMA.simpleString()) == before


def test_csv_reports_keep_their_text(spark):
    rows = [(" a ", 1), ('say "x", y', 2), ("back\\slash", 3), ("two\nlines", 4), ("", 5)]
    report = spark.createDataFrame(rows, "name string, n long")
    path = session.run_dir(spark, "csv")
    exports.export_report_csv(report, path)
    assert sorted(tuple(r) for r in exports.read_report_csv(spark, path, report.schema).collect()) == sorted(rows)


def test_expired_tags_leave_the_snapshot(spark):
    merged = spark.createDataFrame([("p", "a", 0.92), ("p", "b", 1.84), ("q", "a", 0.5), ("r", "a", 1 - 1e-12)],
                                   daily.TAGS_SCHEMA)
    pairs = spark.createDataFrame([("p", "1"), ("q", "2"), ("r", "3")], daily.IDS_SCHEMA)
    alive, ids = profiles.drop_expired(merged, pairs, 1.0)
    assert {(r.profile_id, r.tag) for r in alive.collect()} == {("p", "b"), ("r", "a")}
    assert {r.id for r in ids.collect()} == {"1", "3"}


def test_hourly_funnel_takes_the_written_hour(spark):
    codes = dict(iseffective=1, isbilling=1, isbid=1, iswin=1, adorderid=300000, adcreativeid=300000,
                 adplatformproviderid=200000, winprice=2000.0, adpayment=1000.0, processnode=3,
                 provincename="p", cityname="c")
    times = ["2026-03-01 23:59:59", "2026-03-01 23:00:00", "2026-03-01", "2026-02-30 10:00:00", None]
    rows = [dict(codes, requestdate=t or "", requestmode=m) for t in times for m in (1, 2, 3)]
    found = {(r.request_day, r.request_hour): (r.impressions, r.clicks)
             for r in reports.region_funnel_by_hour(spark.createDataFrame(rows)).collect()}
    assert found == {(dt.date(2026, 3, 1), 23): (2, 2), (None, None): (3, 3)}


def test_trade_area_names_of_both_geocoders(spark):
    at = dt.datetime(2026, 3, 1)
    # Made-up geocoder replies.
    json_body = '{"regeocode":{"addressComponent":{"businessAreas":[{"name":"West"},[],{"name":" "},{"name":"East"}]}}}'
    jsonp = 'renderReverse&&renderReverse({"result":{"business":"Old Town,,Port"},"pois":[]})'
    schema = "long string, lat string, status long, body string, fetched_at timestamp"
    plain = geo.extract_trade_areas(spark.createDataFrame([("1", "2", 200, json_body, at), ("1", "2", 500, "", at)], schema))
    assert [r.areas for r in plain.collect()] == [["West", "East"], None]
    other = geo.extract_trade_areas_jsonp(spark.createDataFrame([("1", "2", 200, jsonp, at), ("1", "2", 200, "{}", at)], schema))
    assert [r.areas for r in other.collect()] == [["Old Town", "Port"], None]
