"""Profiles carried from day to day, and the daily job run again."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile

import pytest

from adlens.operators import reports
from adlens.plans import daily, jobs
from tests.rows import log_frame

DAYS = [dt.date(2026, 3, d) for d in (13, 14, 15, 17)]


@pytest.fixture
def folder(spark):
    """A stored snapshot of the day before the first: two profiles."""
    path = tempfile.mkdtemp(dir=os.path.dirname(spark.conf.get("spark.adlens.workDir")))
    rows = [("(B,0)(X,0)", "(news,2.0)(old,1.0)", DAYS[0]), ("(Z,0)", "(rare,1.0)", DAYS[0])]
    spark.createDataFrame(rows, "userids string, tags string, snapshot_day date").write.parquet(f"{path}/profile_history.parquet")
    return path


def _tagged(spark):
    rows = [(DAYS[0], "B", ["B"], ["before"]), (DAYS[1], "B", ["B", "C"], ["news"]), (DAYS[1], "B", ["B", "C"], ["news"]),
            (DAYS[2], "A", ["A", "C"], ["news", "late"]), (DAYS[3], "D", ["D"], ["new"])]
    return spark.createDataFrame(rows, "log_day date, primary_id string, ids array<string>, tags array<string>")


def _weights(df):
    return {(r.profile_id, r.tag): pytest.approx(r.weight) for r in df.collect()}


def test_profiles_age_day_by_day(spark, folder):
    root = f"{folder}/profiles"
    got = _weights(daily.continue_profiles(spark, folder, _tagged(spark), root, "2026-03-14"))
    a = 0.92
    assert got == {("A", "news"): 2 * a ** 4 + 2 * a ** 3 + a ** 2, ("A", "old"): a ** 4, ("A", "late"): a ** 2,
                   ("D", "new"): 1.0, ("Z", "rare"): a ** 4}
    assert daily.stored_snapshots(spark, root) == {f"2026-03-{d}" for d in (14, 15, 16, 17)}
    # a stored day run again starts from the day before it, not from itself or the imported snapshot
    day = _tagged(spark).where("log_day = '2026-03-15'")
    before = _weights(daily.read_snapshot(spark, root, "2026-03-15")[0])
    assert _weights(daily.advance_profiles(spark, folder, day, root, "2026-03-15")) == before


def test_expired_tags_are_gone_the_next_day(spark, folder):
    got = _weights(daily.continue_profiles(spark, folder, _tagged(spark), f"{folder}/pruned", "2026-03-14", floor=1.0))
    # "old" and "rare" expire on the first day, "late" on the third; "news" never falls below 1
    assert set(got) == {("A", "news"), ("D", "new")}


def test_running_a_day_again_changes_nothing(spark, sf0001):
    out = tempfile.mkdtemp(dir=os.path.dirname(spark.conf.get("spark.adlens.workDir")))
    first = sorted(map(tuple, daily.daily_run(spark, sf0001, "2026-03-14", out).collect()))
    profiles = sorted(map(str, daily.read_snapshot(spark, f"{out}/profiles", "2026-03-14")[0].select("profile_id", "tag").collect()))
    assert sorted(map(tuple, daily.daily_run(spark, sf0001, "2026-03-14", out).collect())) == first
    assert sorted(map(str, daily.read_snapshot(spark, f"{out}/profiles", "2026-03-14")[0].select("profile_id", "tag").collect())) == profiles


def test_joint_reports_equal_the_single_ones(spark):
    event = dict(requestmode=2, processnode=3, iseffective=1, isbilling=1, isbid=1, iswin=1, adorderid=200005, adplatformproviderid=100001,
                 adcreativeid=200007, winprice=500.0, adpayment=20.0)
    log = log_frame(spark, [dict(event, appid=f"A{i % 3}", client=i % 5, device="d", networkmannerid=i % 2, networkmannername="4G",
                                 ispname="移动", channelid=str(i % 4), provincename="P", cityname=f"C{i % 2}") for i in range(40)])
    single = {"region_counts": reports.region_counts, "region_funnel": reports.region_funnel, "app_funnel": reports.app_funnel,
              "device_funnel": reports.device_funnel, "network_funnel": reports.network_funnel, "carrier_funnel": reports.carrier_funnel,
              "channel_funnel": reports.channel_funnel}
    joint = reports.daily_reports(log)
    assert joint.keys() == single.keys()
    for name, report in single.items():
        got, want = joint[name][0], report(log)
        assert got.dtypes == want.dtypes, name
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect())), name


@pytest.mark.parametrize("job", [jobs.province_city_counts_export, jobs.city_funnel_basic])
def test_appending_twice_doubles_the_table(spark, sf0001, job):
    name = f"{job.__name__}_{dt.datetime.now():%H%M%S%f}"
    once = job(spark, sf0001, name).count()
    assert once and job(spark, sf0001, name).count() == 2 * once


def test_a_new_json_report_takes_the_place_of_the_old(spark, sf0001):
    report = tempfile.mkdtemp(dir=os.path.dirname(spark.conf.get("spark.adlens.workDir")))
    first = sorted(map(str, jobs.region_counts_json_export(spark, sf0001, report).collect()))
    assert first and sorted(map(str, jobs.region_counts_json_export(spark, sf0001, report).collect())) == first


def test_stored_profiles_merge_when_a_later_day_links_them(spark, folder):
    rows = [(DAYS[0], "D", ["D", "E"], ["x"]), (DAYS[0], "F", ["F", "G"], ["x"]), (DAYS[0], "Q", ["Q"], ["q"]),
            (DAYS[1], "E", ["E", "G"], ["y"]), (DAYS[2], "G", ["G", "A"], ["y"])]
    tagged = spark.createDataFrame(rows, "log_day date, primary_id string, ids array<string>, tags array<string>")
    root = f"{folder}/backfill"
    a = 0.92
    assert _weights(daily.backfill_profiles(tagged, root)) == {("A", "x"): 2 * a ** 2, ("A", "y"): a + 1, ("Q", "q"): a ** 2}
    ids = [{(r.id, r.profile_id) for r in daily.read_snapshot(spark, root, f"2026-03-{d}")[1].collect()} for d in (14, 15)]
    assert ids == [{(i, "D") for i in "DEFG"} | {("Q", "Q")}, {(i, "A") for i in "ADEFG"} | {("Q", "Q")}]


def test_a_day_is_read_without_the_other_days(spark):
    tagged = jobs._tagged_by_day(_tagged(spark))
    assert tagged.count() == 5
    day = tagged.where("log_day = '2026-03-14'")
    assert day.count() == 2
    assert re.search(r"PartitionFilters: \[[^\]]*log_day", day._jdf.queryExecution().toString())
