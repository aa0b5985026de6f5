"""Connected components: the two friend-group graphs and union-find."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from adlens.operators import identity
from adlens.operators.identity import connected_components, hub_ids, link_ids, resolve_identities


def _labels(spark, edges, vertices):
    e = spark.createDataFrame([(str(a).zfill(4), str(b).zfill(4)) for a, b in edges], "src string, dst string")
    v = spark.createDataFrame([(str(x).zfill(4),) for x in vertices], "id string")
    return {r.id: r.component for r in connected_components(e, v).collect()}


def test_friend_graph_one(spark):
    edges = [(1, 136), (2, 136), (3, 136), (4, 136), (5, 136), (4, 158), (5, 158), (6, 158), (7, 158),
             (9, 177), (10, 177), (11, 177)]
    got = _labels(spark, edges, [1, 2, 3, 4, 5, 6, 7, 9, 10, 11])
    for x in (1, 2, 3, 4, 5, 6, 7, 136, 158):
        assert got[str(x).zfill(4)] == "0001"
    for x in (9, 10, 11, 177):
        assert got[str(x).zfill(4)] == "0009"


def test_friend_graph_two(spark):
    edges = [(1, 133), (2, 133), (6, 133), (9, 133), (6, 138), (16, 138), (21, 138), (44, 138), (5, 158), (7, 158)]
    got = _labels(spark, edges, [1, 2, 5, 6, 7, 9, 16, 18, 21, 44, 133, 138])
    assert {k for k, v in got.items() if v == "0001"} == {str(x).zfill(4) for x in (1, 2, 6, 9, 16, 21, 44, 133, 138)}
    assert got["0005"] == got["0007"] == got["0158"] == "0005"
    assert got["0018"] == "0018"


def test_random_graph_matches_union_find(spark):
    rnd = random.Random(3)
    n = 400
    edges = [(rnd.randrange(n), rnd.randrange(n)) for _ in range(300)]
    edges += [(i, i + 1) for i in range(0, 120)]  # a long chain
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        parent[find(a)] = find(b)
    groups = {}
    for x in range(n):
        groups.setdefault(find(x), []).append(str(x).zfill(4))
    want = {m: min(g) for g in groups.values() for m in g}
    assert _labels(spark, edges, range(n)) == want


def test_any_link_merges_through_shared_ids(spark):
    rows = spark.createDataFrame([(["IMEI:A", "MAC:M"],), (["IMEI:B", "MAC:M"],), (["MAC:M"],), (["IDFA:Z"],)],
                                 "ids array<string>")
    got = {r.id: r.profile_id for r in resolve_identities(rows).collect()}
    assert got == {"IMEI:A": "IMEI:A", "IMEI:B": "IMEI:A", "MAC:M": "IMEI:A", "IDFA:Z": "IDFA:Z"}


def test_hub_ids_brute_force(spark):
    rnd = random.Random(5)
    lists = [[f"id{rnd.randrange(60)}" for _ in range(rnd.randrange(1, 5))] for _ in range(300)]
    lists = [sorted(set(x)) for x in lists]
    lists += [["HUB"] + [f"x{i}"] for i in range(30)]
    df = spark.createDataFrame([(x,) for x in lists], "ids array<string>")
    got = {(r.id, r.linked, r.rows) for r in hub_ids(df, min_linked=10).collect()}
    linked, rows = {}, {}
    for ids in lists:
        for i in ids:
            rows[i] = rows.get(i, 0) + 1
            linked.setdefault(i, set()).update(x for x in ids if x != i)
    want = {(i, len(v), rows[i]) for i, v in linked.items() if len(v) >= 10}
    assert got == want


def test_a_hub_joins_like_any_other_id(spark):
    rng = random.Random(4)
    pairs = [(0, i) for i in range(1, 300)] + [(rng.randrange(300, 900), rng.randrange(300, 900)) for _ in range(400)]
    edges = spark.createDataFrame([(f"{a:04d}", f"{b:04d}") for a, b in pairs], "src string, dst string")
    plain = sorted(connected_components(edges).collect())
    assert sorted(connected_components(edges, hub_edges=20).collect()) == plain
    assert {r.component for r in plain if r.id < "0300"} == {"0000"}


def test_profiles_are_named_by_their_smallest_id(spark):
    pairs = [("d", "d"), ("d", "c"), ("c", "x"), ("b", "b"), ("z", "y")] + [("m", f"m{i}") for i in range(100)]
    frame = spark.createDataFrame(pairs, "src string, dst string")
    want = {"d": "c", "c": "c", "x": "c", "b": "b", "z": "y", "y": "y", "m": "m"} | {f"m{i}": "m" for i in range(100)}
    for hub_edges in (1000, 20):
        got = link_ids(frame, hub_edges).collect()
        assert len(got) == len(want) and {r.id: r.profile_id for r in got} == want


def test_ids_with_the_same_code_stay_apart(spark, monkeypatch):
    code = identity._code
    # the first seed gives every id the same code
    monkeypatch.setattr(identity, "_code", lambda id_, seed: code(id_, seed) if seed else F.lit(7).cast("bigint"))
    frame = spark.createDataFrame([("a", "b"), ("c", "c")], "src string, dst string")
    assert {r.id: r.profile_id for r in link_ids(frame).collect()} == {"a": "a", "b": "a", "c": "c"}
