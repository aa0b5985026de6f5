"""Audience changes and lookalikes: worked examples, plain versions and laws."""

from __future__ import annotations

import math
import random

from adlens.operators import audiences


def test_stored_audience_takes_every_listed_tag(spark):
    rows = [(["a", "b"], {"x": 1.0, "y": 2.0}), (["c"], {"x": 1.0}), (["d", ""], {"x": 0.9, "y": 2.0}), (["a", "e"], {}), (["f"], None)]
    decoded = spark.createDataFrame(rows, "ids array<string>, tags map<string,double>")
    assert {r.id for r in audiences.stored_audience(decoded, ["x", "y"], 1.0).collect()} == {"a", "b"}


def test_changes_turn_the_old_audience_into_the_new(spark):
    rng = random.Random(2)
    old, new = ([rng.choice(["", *"abcdefghijklmnopqrst"]) for _ in range(15)] for _ in range(2))
    frame = lambda ids: spark.createDataFrame([(i,) for i in ids], "id string")
    got = audiences.audience_changes(frame(old), frame(new)).collect()
    added, removed = ({r.id for r in got if r.action == a} for a in ("add", "remove"))
    assert (set(old) - {""} | added) - removed == set(new) - {""} and len(got) == len(added) + len(removed)
    assert not added & set(old) and removed <= set(old)


def _scores(rows, seed, ignored):
    vectors: dict[str, dict[str, float]] = {}
    for profile, tag, weight in rows:
        vectors.setdefault(profile, {})
        if tag not in ignored:
            vectors[profile][tag] = weight
    units = {p: {t: w / math.hypot(*v.values()) for t, w in v.items()} if any(v.values()) else {} for p, v in vectors.items()}
    centre: dict[str, float] = {}
    for p in seed:
        for t, w in units[p].items():
            centre[t] = centre.get(t, 0) + w / len(seed)
    length = math.hypot(*centre.values()) if centre else 0
    return {p: sum(w * centre.get(t, 0) for t, w in u.items()) / length if length else 0 for p, u in units.items() if p not in seed}


def test_lookalikes_equal_a_plain_computation(spark):
    rng = random.Random(6)
    rows = [(f"p{p}", f"t{t}", rng.choice([0.0, 0.5, 3.0, 40.0])) for p in range(60) for t in rng.sample(range(12), rng.randrange(1, 6))]
    rows += [("only ignored", "t0", 2.0), ("apart", "elsewhere", 1.0), ("twin", "t1", 1.0), ("twin's double", "t1", 7.0)]
    seed = [f"p{p}" for p in range(0, 60, 7)]
    profiles = spark.createDataFrame(rows, "profile_id string, tag string, weight double")
    frame = lambda ids: spark.createDataFrame([(i,) for i in ids], "profile_id string")
    got = {r.profile_id: r.score for r in audiences.lookalikes(profiles, frame(seed + seed[:2]), ["t0"]).collect()}
    want = _scores(rows, seed, ["t0"])
    assert got.keys() == want.keys() and all(math.isclose(got[p], want[p], abs_tol=1e-12) for p in want)
    assert got["only ignored"] == got["apart"] == 0 and math.isclose(got["twin"], got["twin's double"]) and max(got.values()) <= 1
    for none in ([], ["only ignored"]):
        assert {r.score for r in audiences.lookalikes(profiles, frame(none), ["t0"]).collect()} == {0.0}
