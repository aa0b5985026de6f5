"""Linked users, click credits and reach against plain versions over made-up events."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from adlens.operators import identity, tags
from tests.rows import log_frame

PLACEHOLDER = "02:00:00:00:00:00"


def _events(n: int = 600) -> list[dict]:
    """Few seconds and many events of one user, so that ties are common."""
    rng = random.Random(8)
    times = [f"2026-03-{13 + d} 2{h}:59:5{s}" for d in range(2) for h in range(4) for s in range(4)]
    rows = []
    for i in range(n):
        user = rng.choice([0, 0, 0, *range(20)])
        ids = {"imei": f"u{user}"} if rng.random() < 0.7 else {"androidid": f"a{user}"}
        if rng.random() < 0.2:
            ids = {"imei": f"u{user}", "androidid": f"a{user}"}
        if rng.random() < 0.3:
            ids["mac"] = PLACEHOLDER
        if rng.random() < 0.05:
            ids = {}
        when = rng.choice([*times * 2, None, "2026-03-13", "2026-02-30 10:00:00", "2026-03-13 24:00:00", "2026/03/13 10:00:00"])
        rows.append(dict(ids, sessionid=f"s{rng.randrange(n)}", requestmode=rng.choice([1, 2, 2, 3]), adorderid=rng.choice([0, 7, 7, 8]),
                         iseffective=int(rng.random() < 0.9), requestdate=when, log_day=dt.date(2026, 3, 13 + i % 2)))
    return rows + rows[:30]


def _user_of(rows: list[dict], stored: list[list[str]]) -> dict[str, str]:
    groups: dict[str, set[str]] = {}
    for ids in [*map(_ids, rows), *stored]:
        merged = set(ids).union(*[groups.get(i, {i}) for i in ids])
        groups.update(dict.fromkeys(merged, merged))
    return {i: min(g) for i, g in groups.items()}


def _ids(row: dict) -> list[str]:
    return [f"{c.upper()}:{row[c].upper()}" for c in ("imei", "mac", "androidid") if row.get(c) and row[c] != PLACEHOLDER]


def _linked(spark, rows, stored):
    log = identity.without_placeholders(tags.extract_user_ids(log_frame(spark, rows)))
    old = identity.without_placeholders(spark.createDataFrame([(s + ["", f"MAC:{PLACEHOLDER}"],) for s in stored], "ids array<string>"))
    return log, identity.linked_users(log, old)


STORED = [["IMEI:U1", "AAA:OLD", "IMEI:U2"], ["IDFA:ONLY STORED"]]


def test_members_are_log_ids_with_their_activity(spark):
    rows = _events()
    got = {r.profile_id: [tuple(m) for m in r.members] for r in identity.identity_members(*_linked(spark, rows, STORED)).collect()}
    user, activity = _user_of(rows, STORED), defaultdict(list)
    for r in rows:
        for i in _ids(r):
            activity[i].append(r["log_day"])
    want = defaultdict(list)
    for i, days in sorted(activity.items()):
        want[user[i]].append((i, len(days), min(days), max(days)))
    assert got == want and "AAA:OLD" in got


def _order_events(rows):
    return [r for r in rows if r["iseffective"] == 1 and r["adorderid"] and r["requestmode"] in (2, 3)]


def _clock(text):
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S") if text else None
    except ValueError:
        return None
