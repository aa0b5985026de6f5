"""Building small landed-log frames for tests."""

from __future__ import annotations

import datetime as dt

from adlens.schema import LANDED_LOG_SCHEMA
from adlens.sources.logs import fill_log_defaults


def log_frame(spark, rows: list[dict]):
    """A landed log with the given fields set; everything else missing."""
    names = LANDED_LOG_SCHEMA.fieldNames()
    data = []
    for r in rows:
        r = dict(r)
        r.setdefault("log_day", dt.date(2026, 3, 14))
        r.setdefault("sessionid", "s")
        data.append(tuple(r.get(n) for n in names))
    return fill_log_defaults(spark.createDataFrame(data, LANDED_LOG_SCHEMA))
