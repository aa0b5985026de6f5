"""Table-scale properties of jobs that SQL cannot state directly."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from adlens.plans import jobs
from adlens.plans.tables import table
from tests.compare import duck


def test_lines_parse_and_rejects_partition_input(spark, sf001):
    lines = [r.line for r in table(spark, sf001, "bid_lines").collect()]
    kept = jobs.lines_to_parquet(spark, sf001).collect()
    rejected = jobs.bid_lines_rejects(spark, sf001).collect()
    assert len(kept) + len(rejected) == len(lines)
    want = collections.Counter()
    for ln in lines:
        f = ln.split(",")
        if len(f) < 85:
            continue
        s = f[8].strip()
        mode = int(s) if s.lstrip("+-").isdigit() and s[:1] != " " and -2**63 <= int(s) < 2**63 else 0
        want[(f[0], mode, f[24], f[25], f[84].strip() if f[84].strip().lstrip("+-").isdigit() else "0")] += 1
    got = collections.Counter((r.sessionid, r.requestmode, r.provincename, r.cityname, str(r.mediatype))
                              for r in kept)
    assert got == want
    assert all(r.fields == len(r.line.split(",")) and r.fields < 85 for r in rejected)


def test_approx_devices_within_five_percent(spark, sf001):
    exact = {(r.log_day, r.appid): (r.devices, r.events) for r in jobs.app_daily_devices(spark, sf001).collect()}
    approx = {(r.log_day, r.appid): (r.devices, r.events) for r in jobs.approx_distinct_devices_by_app(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for k, (d, e) in exact.items():
        assert approx[k][1] == e
        assert abs(approx[k][0] - d) <= 0.05 * d


def test_winprice_quantiles_within_two_percent(spark, sf001):
    rows = duck(sf001, "SELECT coalesce(appid, ''), winprice FROM bid_events WHERE coalesce(iswin, 0) = 1 AND winprice > 0")
    by_app = collections.defaultdict(list)
    for a, w in rows:
        by_app[a].append(w)
    got = {r.appid: r for r in jobs.winprice_quantiles_by_app(spark, sf001).collect()}
    assert got.keys() == by_app.keys()
    for a, vals in by_app.items():
        vals.sort()
        assert got[a].n == len(vals)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = vals[max(0, math.ceil(q * len(vals)) - 1)]
            assert abs(getattr(got[a], name) - exact) <= 0.02 * exact, (a, name)


def test_backfill_equals_closed_form(spark, sf0001):
    got = {(r.profile_id, r.tag): r.weight for r in jobs.daily_profiles_backfill(spark, sf0001).collect()}
    tagged = jobs.tagged_events(spark, sf0001).collect()
    last = max(r.log_day for r in tagged)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in tagged:
        for i in r.ids:
            a, b = find(r.ids[0]), find(i)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = collections.defaultdict(list)
    for x in list(parent):
        members[find(x)].append(x)
    label = {x: min(m) for m in members.values() for x in m}
    want = collections.defaultdict(float)
    for r in tagged:
        for t in r.tags:
            want[(label[r.primary_id], t)] += 0.92 ** (last - r.log_day).days
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-9)


def test_resolve_identities_laws(spark, sf001):
    tagged = jobs.tagged_events(spark, sf001).collect()
    mapping = {r.id: r.profile_id for r in jobs.resolve_identities(spark, sf001).collect()}
    for r in tagged:
        assert len({mapping[i] for i in r.ids}) == 1
    for i, p in mapping.items():
        assert mapping[p] == p and p <= i


def test_upsert_is_idempotent_and_rejects_repeats(spark):
    from adlens.sources import tables as store
    root = tempfile.mkdtemp(prefix="upsert-", dir=spark.conf.get("spark.adlens.workDir").rsplit("/", 1)[0])
    old = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v bigint")
    batch = spark.createDataFrame([("b", 20), ("c", 30)], "k string, v bigint")
    store.write_version(old, root)
    store.upsert_keyed(batch, root, ["k"])
    first = sorted(tuple(r) for r in store.read_latest(spark, root).collect())
    store.upsert_keyed(batch, root, ["k"])
    assert sorted(tuple(r) for r in store.read_latest(spark, root).collect()) == first == [("a", 1), ("b", 20), ("c", 30)]
    with pytest.raises(ValueError):
        store.upsert_keyed(spark.createDataFrame([("x", 1), ("x", 2)], "k string, v bigint"), root, ["k"])


def test_dated_rerun_replaces_one_day(spark):
    from adlens.sources import tables as store
    from pyspark.sql.types import LongType, StructField, StructType
    root = tempfile.mkdtemp(prefix="dated-", dir=spark.conf.get("spark.adlens.workDir").rsplit("/", 1)[0])
    d1, d2 = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    schema = StructType([StructField("v", LongType())])
    store.write_dated(spark.createDataFrame([(1, d1), (2, d2)], "v bigint, day date"), root, "day")
    store.write_dated(spark.createDataFrame([(5, d2), (6, d2)], "v bigint, day date"), root, "day")
    got = sorted(tuple(r) for r in store.read_dated(spark, root, "day", schema).collect())
    assert got == [(1, d1), (5, d2), (6, d2)]


def test_trade_area_lookup_keeps_rows(spark, sf001):
    looked = jobs.trade_area_lookup(spark, sf001)
    assert looked.count() == jobs.enriched(spark, sf001).count()
    cells = {r.geohash: r.areas for r in jobs.trade_area_table(spark, sf001).collect()}
    for r in looked.where(F.col("geohash").isNotNull()).collect():
        assert r.areas == cells.get(r.geohash)
