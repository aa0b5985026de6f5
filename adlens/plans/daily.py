"""The daily pipeline and the profile snapshot store.

A snapshot is two dated tables under one folder: ``tags`` (profile_id, tag,
weight) and ``ids`` (profile_id, id), each partitioned by ``snapshot_day``.
Writing day D never alters another day, and a rerun of D replaces it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from adlens import session
from adlens.operators import dictionaries as dicts
from adlens.operators import enrich as enr
from adlens.operators import geo, profiles, reports
from adlens.operators import tags as tagging
from adlens.plans.tables import bid_log, table
from adlens.schema import DAY, LOG_SCHEMA
from adlens.sources import exports
from adlens.sources import tables as store

SNAP = "snapshot_day"
TAGS_SCHEMA = StructType([StructField("profile_id", StringType()), StructField("tag", StringType()),
                          StructField("weight", DoubleType())])
IDS_SCHEMA = StructType([StructField("profile_id", StringType()), StructField("id", StringType())])


def store_snapshot(merged: DataFrame, pairs: DataFrame, root: str, day: str) -> None:
    d = F.lit(day).cast("date")
    store.write_dated(merged.select("profile_id", "tag", "weight").withColumn(SNAP, d), f"{root}/tags", SNAP)
    store.write_dated(pairs.select("profile_id", "id").withColumn(SNAP, d), f"{root}/ids", SNAP)


def read_snapshot(spark: SparkSession, root: str, day: str) -> tuple[DataFrame, DataFrame]:
    """(tags with snapshot_day, ids) stored for ``day``; empty if none."""
    tags = store.read_dated(spark, f"{root}/tags", SNAP, TAGS_SCHEMA, days=[day])
    ids = store.read_dated(spark, f"{root}/ids", SNAP, IDS_SCHEMA, days=[day]).drop(SNAP)
    return tags, ids


def history_before(spark: SparkSession, folder: str, root: str, day: str) -> tuple[DataFrame, DataFrame, bool]:
    """The profiles that day ``day`` starts from: the snapshot stored under
    ``root`` for the day before (True), else the imported ``profile_history``."""
    before = (dt.date.fromisoformat(day) - dt.timedelta(days=1)).isoformat()
    if before in stored_snapshots(spark, root):
        return *read_snapshot(spark, root, before), True
    decoded = profiles.decode_profiles(table(spark, folder, "profile_history"))
    return (decoded.select("profile_id", SNAP, F.explode("tags").alias("tag", "weight")),
            decoded.select("profile_id", F.explode("ids").alias("id")), False)


def stored_snapshots(spark: SparkSession, root: str) -> set[str]:
    """Days whose tags and ids are both stored."""
    return set(store.stored_days(spark, f"{root}/tags", SNAP)) & set(store.stored_days(spark, f"{root}/ids", SNAP))


def advance_profiles(spark: SparkSession, folder: str, today: DataFrame, root: str, day: str, floor: float | None = None) -> DataFrame:
    """Merge ``day``'s tagged rows with the profiles it starts from (see
    ``history_before``) and store the result under ``root``; returns it.

    With ``floor``, tags that have decayed below it are left out of what is
    stored, so the next day starts without them.  Storing a day again gives the
    same profiles, as it starts from the day before.
    """
    tags, ids, stored = history_before(spark, folder, root, day)
    merged, pairs = profiles.daily_profiles(today, tags, ids, day, disjoint=stored)
    if floor is not None:
        merged, pairs = profiles.drop_expired(merged, pairs, floor)
    store_snapshot(merged, pairs, root, day)
    return read_snapshot(spark, root, day)[0]


def continue_profiles(spark: SparkSession, folder: str, tagged: DataFrame, root: str, first: str, floor: float | None = None) -> DataFrame:
    """Carry profiles forward from day ``first`` to the last landing day; a day
    without rows still ages them.  Returns the last day's profiles."""
    last = tagged.agg(F.max(DAY)).first()[0]
    start = dt.date.fromisoformat(first)
    for day in _days(start, max(start, last or start)):
        latest = advance_profiles(spark, folder, tagged.where(F.col(DAY) == F.lit(day).cast("date")), root, day, floor)
    return latest.drop(SNAP)


def _days(first: dt.date, last: dt.date) -> list[str]:
    return [(first + dt.timedelta(days=i)).isoformat() for i in range((last - first).days + 1)]


def backfill_profiles(tagged: DataFrame, root: str) -> DataFrame:
    """Run the daily merge for every day from the first to the last landing
    day, each day's snapshot feeding the next.  Days already stored under
    ``root`` are skipped, so a stopped backfill resumes where it stopped.
    Returns the last day's profiles."""
    spark = tagged.sparkSession
    bounds = tagged.agg(F.min(DAY).alias("lo"), F.max(DAY).alias("hi")).first()
    if bounds["lo"] is None:
        return spark.createDataFrame([], TAGS_SCHEMA)
    days = _days(bounds["lo"], bounds["hi"])
    done = stored_snapshots(spark, root)
    prev = None
    for day in days:
        if day in done:
            prev = day
            continue
        if prev is None:
            hist_tags = spark.createDataFrame([], TAGS_SCHEMA).withColumn(SNAP, F.lit(None).cast("date"))
            hist_ids = spark.createDataFrame([], IDS_SCHEMA)
        else:
            hist_tags, hist_ids = read_snapshot(spark, root, prev)
        today = tagged.where(F.col(DAY) == F.lit(day).cast("date"))
        merged, pairs = profiles.daily_profiles(today, hist_tags, hist_ids, day, disjoint=True)
        store_snapshot(merged, pairs, root, day)
        prev = day
    return read_snapshot(spark, root, days[-1])[0].drop(SNAP)


def daily_run(spark: SparkSession, folder: str, day: str, out_root: str, floor: float | None = None) -> DataFrame:
    """The whole daily job for landing day ``day``, writing under ``out_root``:

    enriched log (dated), region counts and six funnel reports (keyed,
    upserted), the trade-area table (new version), profiles merged with the
    stored history (dated snapshot, without tags below ``floor`` if given) and
    their bulk-load documents.  Returns one row per output with its row count.
    """
    session.checkpoint_dir(spark)
    d = F.lit(day).cast("date")
    log = bid_log(spark, folder).where(F.col(DAY) == d)
    enriched = enr.enrich_log(log, table(spark, folder, "ip_ranges"), table(spark, folder, "ip_blocks"))
    store.write_dated(enriched, f"{out_root}/enriched", DAY)
    ods = store.read_dated(spark, f"{out_root}/enriched", DAY, LOG_SCHEMA, days=[day])

    outputs: dict[str, DataFrame] = {}
    for name, (rep, keys) in reports.daily_reports(ods).items():
        store.upsert_keyed(rep, f"{out_root}/reports/{name}", keys)
        outputs[name] = store.read_latest(spark, f"{out_root}/reports/{name}", rep.schema)

    areas_root = f"{out_root}/trade_areas"
    built = geo.build_trade_areas(ods, table(spark, folder, "area_replies"))
    store.write_version(built, areas_root)
    areas = store.read_latest(spark, areas_root, built.schema)
    outputs["trade_areas"] = areas

    apps = dicts.load_app_dictionary(table(spark, folder, "app_dictionary"))
    codes = dicts.load_device_dictionary(table(spark, folder, "device_dictionary"))
    tagged = tagging.tag_events(ods, apps, codes, areas).checkpoint(eager=True)
    snap_tags = advance_profiles(spark, folder, tagged, f"{out_root}/profiles", day, floor)
    outputs["profiles"] = snap_tags

    docs_path = store.next_version_path(spark, f"{out_root}/documents/{day}")
    exports.write_bulk_documents(profiles.profile_documents(snap_tags.drop(SNAP)), docs_path)
    outputs["documents"] = spark.read.text(docs_path)
    outputs["enriched"] = ods

    summary = None
    for name, df in outputs.items():
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output"), "rows")
        summary = part if summary is None else summary.unionByName(part)
    return summary
