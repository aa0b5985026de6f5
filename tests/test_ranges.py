"""Range lookups against a brute-force floor search."""

from __future__ import annotations

import random

import pytest

from adlens.operators.ranges import range_lookup
from adlens.operators.enrich import ip_region_lookup


def brute(ranges, x):
    if x is None:
        return None
    cands = [r for r in ranges if r[0] <= x]
    if not cands:
        return None
    best = max(cands, key=lambda r: r[0])
    return best[2] if x <= best[1] else None


@pytest.mark.parametrize("most_bytes", [10**9, 0])
def test_floor_lookup_matches_brute_force(spark, most_bytes):
    rnd = random.Random(7)
    ranges = []
    for i in range(300):
        s = rnd.randrange(0, 1 << 32)
        e = s + rnd.choice([0, 1, 255, 70000, 1 << 20, 1 << 26])
        ranges.append((s, min(e, (1 << 32) - 1), f"p{i}"))
    ranges.append(ranges[5])  # an exact repeat
    ranges.append((100, 200, "edge"))
    facts = [(x,) for x in [None, 99, 100, 200, 201, 0, (1 << 32) - 1]]
    facts += [(r[0],) for r in ranges[:50]] + [(r[1],) for r in ranges[:50]] + [(r[1] + 1,) for r in ranges[:50]]
    facts += [(rnd.randrange(0, 1 << 32),) for _ in range(300)]
    dim = spark.createDataFrame(ranges, "start_ip bigint, end_ip bigint, place string")
    df = spark.createDataFrame(facts, "n bigint")
    got = range_lookup(df, "n", dim, ["place"], most_bytes=most_bytes).collect()
    assert len(got) == len(facts)
    uniq = sorted(set(ranges))
    assert sorted((r.n if r.n is not None else -1, r.place or "") for r in got) == sorted(
        (x if x is not None else -1, brute(uniq, x) or "") for (x,) in facts)


def test_region_lookup_edges_and_conflicts(spark):
    dim = spark.createDataFrame([(100, 200, "北京市", " CZ88.NET "), (300, 400, "x", "电信")],
                                "start_ip bigint, end_ip bigint, place string, carrier string")
    ips = spark.createDataFrame([("0.0.0.99",), ("0.0.0.100",), ("0.0.0.200",), ("0.0.0.201",), ("bad",)], "ip string")
    got = {r.ip: (r.place, r.carrier) for r in ip_region_lookup(ips, dim).collect()}
    assert got["0.0.0.99"] == ("未知国家", "未知地区")
    assert got["0.0.0.100"] == ("北京市", "本机或本网络") == got["0.0.0.200"]
    assert got["0.0.0.201"] == ("未知国家", "未知地区") == got["bad"]
    bad = spark.createDataFrame([(100, 200, "a", "b"), (100, 250, "a", "b")],
                                "start_ip bigint, end_ip bigint, place string, carrier string")
    with pytest.raises(ValueError):
        ip_region_lookup(ips, bad)
