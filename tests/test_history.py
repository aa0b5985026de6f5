"""Per-user tag history: one cell per user and day, shown wide."""

from __future__ import annotations

import tempfile

from adlens.operators.tags import pivot_history, tag_history_cells
from adlens.sources import tables as store


def test_history_keeps_other_days_and_pivots(spark):
    root = tempfile.mkdtemp(prefix="history-", dir=spark.conf.get("spark.adlens.workDir").rsplit("/", 1)[0])
    counts = spark.createDataFrame([("u1", "Kb", 2), ("u1", "Ka", 1), ("u2", "LC01", 3)],
                                   "primary_id string, tag string, n bigint")
    store.write_dated(tag_history_cells(counts, "2026-03-13"), root, "day")
    later = spark.createDataFrame([("u1", "Kz", 5)], "primary_id string, tag string, n bigint")
    store.write_dated(tag_history_cells(later, "2026-03-14"), root, "day")
    # a rerun of the later day replaces only that day
    store.write_dated(tag_history_cells(later, "2026-03-14"), root, "day")
    wide = {r.user_id: r.asDict() for r in pivot_history(spark, root).collect()}
    assert wide["u1"]["day20260313"] == "Ka:1,Kb:2" and wide["u1"]["day20260314"] == "Kz:5"
    assert wide["u2"]["day20260313"] == "LC01:3" and wide["u2"]["day20260314"] is None
