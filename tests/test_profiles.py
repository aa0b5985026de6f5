"""Profile text form, decay, merges and documents."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from adlens.operators import profiles as P

D13, D14 = dt.date(2026, 3, 13), dt.date(2026, 3, 14)


def _stored(spark, rows):
    return spark.createDataFrame([(u, t, D13) for u, t in rows], "userids string, tags string, snapshot_day date")


def test_decode_example_and_dirt(spark):
    rows = [("(MAC:M,0)(IDFA:F,0)", "(Ktea,1.0)(BAx:y,2.5)"),
            ("(IMEI:A,0)", "(Ka,1)(Ka,3e-1)(K,b,2.0)(Kbad,x)(trunc"),
            ("(IMEI:B,0)", "")]
    got = {r.profile_id: r for r in P.decode_profiles(_stored(spark, rows)).collect()}
    assert got["MAC:M"].ids == ["MAC:M", "IDFA:F"]
    assert got["MAC:M"].tags == {"Ktea": 1.0, "BAx:y": 2.5}
    assert got["IMEI:A"].tags == {"Ka": 0.3, "K,b": 2.0}
    assert got["IMEI:B"].tags == {}
    rej = {r.userids: (r.bad_items, r.empty_tags) for r in P.profile_history_rejects(_stored(spark, rows)).collect()}
    assert rej == {"(IMEI:A,0)": (2, False), "(IMEI:B,0)": (0, True)}


def test_encode_decode_round_trip(spark, sf001):
    from adlens.plans.tables import table
    decoded = P.decode_profiles(table(spark, sf001, "profile_history"))
    tags = P.long_tags(decoded).drop("snapshot_day")
    ids = P.long_ids(decoded).drop("snapshot_day")
    enc = P.encode_profiles(tags, ids).withColumn("snapshot_day", F.lit(D13))
    back = P.decode_profiles(enc)
    a = {r.profile_id: (sorted(r.ids), {k: round(v, 6) for k, v in r.tags.items()}) for r in decoded.collect()}
    b = {r.profile_id: (sorted(r.ids), r.tags) for r in back.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k][0] == b[k][0]
        assert a[k][1] == pytest.approx(b[k][1], abs=1e-6)


def test_encode_rejects_separator(spark):
    tags = spark.createDataFrame([("p", "K)(x", 1.0)], "profile_id string, tag string, weight double")
    ids = spark.createDataFrame([("p", "p")], "profile_id string, id string")
    with pytest.raises(ValueError):
        P.encode_profiles(tags, ids)


def test_aggregate_counts_every_row_of_a_profile(spark):
    tagged = spark.createDataFrame([("a", ["x", "y"]), ("a", ["x", "y"]), ("b", ["x", None]), ("c", []), ("d", None),
                                    ("unlinked", ["x"]), (None, ["x"])], "primary_id string, tags array<string>")
    users = spark.createDataFrame([("a", "a"), ("b", "a"), ("c", "c"), ("d", "d"), (None, "n")], "id string, profile_id string")
    got = {(r.profile_id, r.tag): r.weight for r in P.aggregate_profiles(tagged, users).collect()}
    assert got == {("a", "x"): 3.0, ("a", "y"): 2.0, ("a", None): 1.0}


def test_aggregate_shuffles_single_tags_once(spark):
    tagged = spark.createDataFrame([("a", ["x", "y"])], "primary_id string, tags array<string>")
    users = spark.createDataFrame([("a", "a")], "id string, profile_id string")
    plan = P.aggregate_profiles(tagged, users)._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    assert sorted(re.sub(r"#\d+", "", k) for k in keys) == ["id", "primary_id", "profile_id, tag"]
    assert "ShuffledHashJoin" in plan and "Sort " not in plan


def test_merge_example(spark):
    today = spark.createDataFrame([("a1", ["a1"], ["a", "c"]), ("a1", ["a1"], ["c"])],
                                  "primary_id string, ids array<string>, tags array<string>")
    hist_tags = spark.createDataFrame([("a1", D13, "a", 1.0), ("a1", D13, "b", 1.0)],
                                      "profile_id string, snapshot_day date, tag string, weight double")
    hist_ids = spark.createDataFrame([("a1", "a1")], "profile_id string, id string")
    merged, pairs = P.daily_profiles(today, hist_tags, hist_ids, "2026-03-14")
    got = {(r.profile_id, r.tag): r.weight for r in merged.collect()}
    assert got == pytest.approx({("a1", "a"): 1.92, ("a1", "b"): 0.92, ("a1", "c"): 2.0})


def test_daily_links_history_ids(spark):
    today = spark.createDataFrame([("Z", ["Z", "M"], ["t"])], "primary_id string, ids array<string>, tags array<string>")
    hist_tags = spark.createDataFrame([("M", D13, "h", 1.0), ("Q", D13, "q", 2.0)],
                                      "profile_id string, snapshot_day date, tag string, weight double")
    hist_ids = spark.createDataFrame([("M", "M"), ("M", "N"), ("Q", "Q")], "profile_id string, id string")
    merged, pairs = P.daily_profiles(today, hist_tags, hist_ids, "2026-03-14")
    got = {(r.profile_id, r.tag): r.weight for r in merged.collect()}
    assert got == pytest.approx({("M", "t"): 1.0, ("M", "h"): 0.92, ("Q", "q"): 1.84})
    assert {(r.profile_id, r.id) for r in pairs.collect()} == {("M", "M"), ("M", "N"), ("M", "Z"), ("Q", "Q")}
    churn = {r.profile_id: r.status for r in P.profile_churn(today, hist_ids, pairs).collect()}
    assert churn == {"M": "returning", "Q": "lapsed"}


def test_documents_example(spark):
    prof = spark.createDataFrame([("p", "D00010001", 2.0), ("p", "APPchat", 1.0), ("p", "AGE38", 1.0),
                                  ("p", "XYZ", 5.0)], "profile_id string, tag string, weight double")
    doc = P.profile_documents(prof).first().asDict(recursive=True)
    assert doc["os"] == [{"value": "android", "weight": 2.0}]
    assert doc["app"] == [{"value": "chat", "weight": 1.0}]
    assert doc["age"] == [{"value": "38", "weight": 1.0}]
    assert all(doc[f] == [] for f in P.DOC_FIELDS if f not in ("os", "app", "age"))
    line = P.bulk_lines(P.profile_documents(prof)).first().value.split("\n")
    assert line[0] == '{"index":{"_id":"p"}}' and '"os":[{"value":"android","weight":2.0}]' in line[1]


def test_top_tags_and_audience(spark):
    prof = spark.createDataFrame([("p", t, w) for t, w in [("a", 1.0), ("b", 3.0), ("c", 3.0), ("d", 2.0),
                                                           ("e", 0.5), ("f", 9.0)]] + [("q", "a", 1.0)],
                                 "profile_id string, tag string, weight double")
    top = [(r.rank, r.tag) for r in P.top_tags(prof, 5).where("profile_id = 'p'").orderBy("rank").collect()]
    assert top == [(1, "f"), (2, "b"), (3, "c"), (4, "d"), (5, "a")]
    aud = {r.profile_id: r.score for r in P.audience_by_tags(prof, ["b", "d"], 1.0).collect()}
    assert aud == {"p": 5.0}
