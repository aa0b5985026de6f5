"""The spend stream against a plain sum: repeats, late and undated records, restarts."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from collections import defaultdict

import pytest

from adlens.schema import LANDED_LOG_SCHEMA
from adlens.streaming import spend


def _records(n: int = 120) -> list[dict]:
    rng = random.Random(5)
    paid = dict(adplatformproviderid=100_000, iseffective=1, isbilling=1, iswin=1, adcreativeid=200_001)
    return [dict(paid, sessionid=f"s{i}", ip=None, adorderid=rng.choice([200_000, 200_001, 200_002]), iswin=rng.choice([0, 1, 1, 1, None]),
                 winprice=rng.choice([None, 250.0, 1000.0]), log_day=dt.date(2026, 3, 1 + i % 3),
                 requestdate=rng.choice(["2026-03-01 05:00:00", "2026-03-01 23:59:59", "2026-03-02 00:00:00", "2026-03-02", None])) for i in range(n)]


def _land(spark, landing: str, rows: list[dict]) -> None:
    for day in {r["log_day"] for r in rows}:
        data = [tuple(r.get(c) for c in LANDED_LOG_SCHEMA.fieldNames()) for r in rows if r["log_day"] == day]
        spark.createDataFrame(data, LANDED_LOG_SCHEMA).drop("log_day").write.mode("append").parquet(f"{landing}/log_day={day}")


def test_totals_follow_late_and_repeated_records(spark):
    base = os.path.dirname(spark.conf.get("spark.adlens.workDir"))
    landing, root = tempfile.mkdtemp(dir=base), tempfile.mkdtemp(dir=base)
    rows = _records()
    _land(spark, landing, rows[60:] + rows[60:70])
    spend.order_spend_landed(spark, landing, root)
    _land(spark, landing, rows[:60] + rows[55:90])  # late ones, and some that the first run has counted
    got = {tuple(r)[:3]: (r.win_amount, r.day_total) for r in spend.order_spend_landed(spark, landing, root).collect()}

    hours: dict[tuple, float] = defaultdict(float)
    undated = 0
    for r in rows:
        if r["iswin"] == 1 and r["adorderid"] > 200_000:
            if r["requestdate"] and len(r["requestdate"]) == 19:
                at = dt.datetime.fromisoformat(r["requestdate"])
                hours[r["adorderid"], at.date(), at.hour] += (r["winprice"] or 0) / 1000
            else:
                undated += 1
    want = {k: (pytest.approx(v), pytest.approx(sum(w for (o, d, h), w in hours.items() if (o, d) == k[:2] and h <= k[2])))
            for k, v in hours.items()}
    assert got == want and len(got) == 6
    assert spark.read.parquet(f"{root}/undated").count() == undated > 0
    # nothing new has landed: the report stays
    assert spend.order_spend_landed(spark, landing, root).count() == 6
