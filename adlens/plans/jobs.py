"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables (``<folder>/<table>.parquet``) and returns the job's result.

Jobs that store results (enriched log, keyed reports, snapshots, exports)
write under a fresh folder from ``adlens.session.run_dir`` and return what
they stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens import session
from adlens.functions.funnel import REGION
from adlens.functions.text import non_empty
from adlens.operators import dictionaries as dicts
from adlens.operators import enrich as enr
from adlens.operators import analytics, attribution, audiences, geo, identity, profiles, quality, reports
from adlens.operators import tags as tagging
from adlens.plans.tables import bid_log, table
from adlens.schema import DAY, LOG_SCHEMA
from adlens.sources import exports, logs
from adlens.sources import tables as store

ENRICHED_VIEW = ["sessionid", "ip", "requestdate", "appname", "provincename", "cityname",
                 "long", "lat", "winprice", "keywords", DAY]


def enriched(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched log computed from the landed log and both IP databases."""
    return enr.enrich_log(bid_log(spark, folder), table(spark, folder, "ip_ranges"),
                          table(spark, folder, "ip_blocks"))


# ------------------------------------------------------------------ ingest

INGEST_VIEW = ["ip", "sessionid", "requestdate", "callbackdate", "appname", "device", "client", "iswin",
               "winprice", "keywords", "sex", DAY]


def ingest_json_log(spark: SparkSession, folder: str) -> DataFrame:
    """The landed log with defaults; the shown columns of all 90."""
    return bid_log(spark, folder).select(*INGEST_VIEW)


def identified_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with a device id; the filter runs on the landed columns, so that
    the Parquet reader applies it."""
    landed = logs.read_landed_log(spark, f"{folder.rstrip('/')}/bid_events.parquet")
    return logs.fill_log_defaults(tagging.filter_identified_rows(landed)).select(
        "sessionid", DAY, "imei", "mac", "idfa", "openudid", "androidid")


def identified_devices(spark: SparkSession, folder: str, keep: list[str] | None = None) -> DataFrame:
    """``ids`` and ``primary_id`` of the rows that tagging keeps, from a scan of
    the id columns alone; ``keep`` names further columns."""
    landed = logs.read_landed_log(spark, f"{folder.rstrip('/')}/bid_events.parquet").where(F.col("ip").isNotNull())
    known = logs.fill_log_defaults(tagging.filter_identified_rows(landed))
    return tagging.extract_user_ids(known).select(*(keep or []), DAY, "ids", "primary_id")


def assign_day(spark: SparkSession, folder: str) -> DataFrame:
    return quality.assign_day(bid_log(spark, folder)).select(
        "sessionid", DAY, "requestdate", "request_day", "day_label")


def late_events(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_events(quality.assign_day(bid_log(spark, folder)))


def duplicate_events(spark: SparkSession, folder: str) -> DataFrame:
    """Copies are compared as landed, before empty defaults are filled in."""
    session.tune(spark)
    return quality.duplicate_events(logs.read_landed_log(spark, f"{folder.rstrip('/')}/bid_events.parquet"))


def funnel_flags(spark: SparkSession, folder: str) -> DataFrame:
    return reports.funnel_flags(bid_log(spark, folder), REGION, keep=["sessionid", DAY])


# ------------------------------------------------------------- dictionaries

def load_app_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return dicts.load_app_dictionary(table(spark, folder, "app_dictionary"))


def load_device_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return dicts.load_device_dictionary(table(spark, folder, "device_dictionary"))


def load_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    return dicts.load_stop_words(table(spark, folder, "stop_words"))


def backfill_app_name(spark: SparkSession, folder: str) -> DataFrame:
    apps = dicts.load_app_dictionary(table(spark, folder, "app_dictionary"))
    return dicts.backfill_app_name(bid_log(spark, folder), apps).select("sessionid", DAY, "appid", "appname")


def app_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    apps = dicts.load_app_dictionary(table(spark, folder, "app_dictionary"))
    return dicts.app_name_conflicts(bid_log(spark, folder), apps)


# -------------------------------------------------------------- IP lookups

def index_ip_addresses(spark: SparkSession, folder: str) -> DataFrame:
    return enr.index_ip_addresses(bid_log(spark, folder))


def ip_region_lookup(spark: SparkSession, folder: str) -> DataFrame:
    ips = bid_log(spark, folder).select("ip").where(F.col("ip").isNotNull()).distinct()
    return enr.ip_region_lookup(ips, table(spark, folder, "ip_ranges")).select("ip", "place", "carrier")


def ip_coordinate_lookup(spark: SparkSession, folder: str) -> DataFrame:
    ips = bid_log(spark, folder).select("ip").where(F.col("ip").isNotNull()).distinct()
    return enr.ip_coordinate_lookup(ips, table(spark, folder, "ip_blocks")).select("ip", "lat", "long")


def split_province_city(spark: SparkSession, folder: str) -> DataFrame:
    places = table(spark, folder, "ip_ranges").select("place").distinct()
    return enr.split_province_city(places).select("place", "provincename", "cityname")


def ip_range_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    return quality.ip_range_overlaps(table(spark, folder, "ip_ranges"))


def enrich_log(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich the landed log and store it by landing day; a rerun of a day
    replaces that day.  Returns the stored rows."""
    root = session.run_dir(spark, "enriched_log")
    store.write_dated(enriched(spark, folder), root, DAY)
    data_schema = LOG_SCHEMA
    return store.read_dated(spark, root, DAY, data_schema).select(*ENRICHED_VIEW)


def location_miss_rate(spark: SparkSession, folder: str) -> DataFrame:
    return enr.location_miss_rate(enriched(spark, folder))


# ----------------------------------------------------------------- reports

def _upserted(report: DataFrame, name: str, keys: list[str]) -> DataFrame:
    spark = report.sparkSession
    root = session.run_dir(spark, name)
    store.upsert_keyed(report, root, keys)
    return store.read_latest(spark, root, report.schema)


def region_count_report(spark: SparkSession, folder: str) -> DataFrame:
    keys = [DAY, "provincename", "cityname"]
    return _upserted(reports.region_counts(enriched(spark, folder)), "region_count_report", keys)


def region_funnel_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.region_funnel_totals(enriched(spark, folder))


def region_funnel_report(spark: SparkSession, folder: str) -> DataFrame:
    return _upserted(reports.region_funnel(enriched(spark, folder)), "region_funnel_report",
                     [DAY, "provincename", "cityname"])


def app_funnel_report(spark: SparkSession, folder: str) -> DataFrame:
    return _upserted(reports.app_funnel(enriched(spark, folder)), "app_funnel_report",
                     [DAY, "appid", "appname"])


def device_funnel_report(spark: SparkSession, folder: str) -> DataFrame:
    return _upserted(reports.device_funnel(enriched(spark, folder)), "device_funnel_report",
                     [DAY, "os", "device"])


def network_funnel_report(spark: SparkSession, folder: str) -> DataFrame:
    return _upserted(reports.network_funnel(enriched(spark, folder)), "network_funnel_report",
                     [DAY, "networkmannerid", "networkmannername"])


def carrier_funnel_report(spark: SparkSession, folder: str) -> DataFrame:
    return _upserted(reports.carrier_funnel(enriched(spark, folder)), "carrier_funnel_report",
                     [DAY, "ispname"])


def channel_funnel_report(spark: SparkSession, folder: str) -> DataFrame:
    return _upserted(reports.channel_funnel(enriched(spark, folder)), "channel_funnel_report",
                     [DAY, "channelid"])


def app_region_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return reports.app_region_funnel(enriched(spark, folder))


def funnel_dimension_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return reports.funnel_dimension_rollup(enriched(spark, folder))


def carrier_share_by_province(spark: SparkSession, folder: str) -> DataFrame:
    return quality.carrier_share_by_province(enriched(spark, folder))


# --------------------------------------------------------------- geo

def _replies(spark: SparkSession, folder: str) -> DataFrame:
    """The landed replies; their zoneless times are taken in the session's zone."""
    return _with_instant(table(spark, folder, "area_replies"))


def _with_instant(replies: DataFrame) -> DataFrame:
    return replies.withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))


def distinct_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    return geo.distinct_coordinates(enriched(spark, folder))


def geohash_cells(spark: SparkSession, folder: str) -> DataFrame:
    return geo.geohash_cells(bid_log(spark, folder))


def extract_trade_areas(spark: SparkSession, folder: str) -> DataFrame:
    return geo.extract_trade_areas(_replies(spark, folder)).select("long", "lat", "fetched_at", "status", "areas")


def extract_trade_areas_jsonp(spark: SparkSession, folder: str) -> DataFrame:
    return geo.extract_trade_areas_jsonp(_with_instant(table(spark, folder, "area_replies_jsonp"))).select(
        "long", "lat", "fetched_at", "status", "areas")


def trade_area_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the cell -> trade areas lookup and store it as a new version."""
    built = geo.build_trade_areas(enriched(spark, folder), _replies(spark, folder))
    root = session.run_dir(spark, "trade_areas")
    store.write_version(built, root)
    return store.read_latest(spark, root, built.schema)


def trade_area_lookup(spark: SparkSession, folder: str) -> DataFrame:
    log = enriched(spark, folder)
    areas = geo.build_trade_areas(log, _replies(spark, folder))
    return geo.trade_area_lookup(log, areas).select("sessionid", DAY, "geohash", "areas")


def points_to_geocode(spark: SparkSession, folder: str) -> DataFrame:
    return geo.points_to_geocode(enriched(spark, folder), _replies(spark, folder))


# --------------------------------------------------------------- tags

def extract_user_ids(spark: SparkSession, folder: str) -> DataFrame:
    return tagging.extract_user_ids(bid_log(spark, folder)).select("sessionid", DAY, "ids", "primary_id")


def _tag_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    log = enriched(spark, folder)
    apps = dicts.load_app_dictionary(table(spark, folder, "app_dictionary"))
    codes = dicts.load_device_dictionary(table(spark, folder, "device_dictionary"))
    located = enr.enrich_log(bid_log(spark, folder).select("ip", "long", "lat", "provincename", "cityname"),
                             table(spark, folder, "ip_ranges"), table(spark, folder, "ip_blocks"))
    areas = geo.build_trade_areas(located, _replies(spark, folder))
    return log, apps, codes, areas


def tagged_events(spark: SparkSession, folder: str, keep: list[str] | None = None) -> DataFrame:
    log, apps, codes, areas = _tag_inputs(spark, folder)
    return tagging.tag_events(log, apps, codes, areas, keep=keep)


def tag_events(spark: SparkSession, folder: str) -> DataFrame:
    return tagged_events(spark, folder).select(DAY, "sessionid", "primary_id", "ids", "tags")


def top_tags_by_province(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_tags_by_province(tagged_events(spark, folder, keep=["provincename"]))


def app_daily_devices(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.app_daily_devices(identified_devices(spark, folder, ["appid"]))


def approx_distinct_devices_by_app(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_distinct_devices_by_app(identified_devices(spark, folder, ["appid"]))


def keyword_tag_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.keyword_tag_frequency(tagged_events(spark, folder))


def trade_area_traffic(spark: SparkSession, folder: str) -> DataFrame:
    log = enriched(spark, folder)
    areas = geo.build_trade_areas(log, _replies(spark, folder))
    looked = geo.trade_area_lookup(log, areas)
    return analytics.trade_area_traffic(tagging.extract_user_ids(looked))


def winprice_quantiles_by_app(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.winprice_quantiles_by_app(bid_log(spark, folder))


# --------------------------------------------------------------- identity

def resolve_identities(spark: SparkSession, folder: str) -> DataFrame:
    return identity.resolve_identities(identified_devices(spark, folder))


def resolve_identities_primary(spark: SparkSession, folder: str) -> DataFrame:
    return identity.resolve_identities_primary(identified_devices(spark, folder))


def identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    rows = identified_devices(spark, folder)
    return identity.identity_groups(rows, identity.resolve_identities(rows))


def component_sizes(spark: SparkSession, folder: str) -> DataFrame:
    rows = identified_devices(spark, folder)
    return identity.component_sizes(rows, identity.resolve_identities(rows))


def hub_ids(spark: SparkSession, folder: str) -> DataFrame:
    return identity.hub_ids(identified_devices(spark, folder), min_linked=100)


def _users(spark: SparkSession, folder: str, log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The log with its id lists cleared of placeholders, and each id's user,
    linked through the log and the stored profiles."""
    rows = identity.without_placeholders(tagging.extract_user_ids(log))
    return rows, identity.linked_users(rows, identity.without_placeholders(_decoded(spark, folder)))


def identity_members(spark: SparkSession, folder: str) -> DataFrame:
    """Every user's device ids with their activity."""
    return identity.identity_members(*_users(spark, folder, bid_log(spark, folder)))


def _order_events(spark: SparkSession, folder: str) -> DataFrame:
    rows, users = _users(spark, folder, bid_log(spark, folder))
    return attribution.with_user(attribution.order_events(rows).select(
        "sessionid", "adorderid", "requestmode", "requestdate", "ids"), users)


def click_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """The impression that each ad click is credited to, and the delay."""
    return attribution.click_attribution(_order_events(spark, folder))


def order_reach_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """How often each ad order was shown to its users, to set frequency caps."""
    return attribution.order_reach_frequency(_order_events(spark, folder))


# --------------------------------------------------------------- profiles

RUN_DAY = "2026-03-14"
#: The campaign's audience: Android devices on Wi-Fi.
AUDIENCE_TAGS, AUDIENCE_WEIGHT = ["D00010001", "D00020001"], 1.0


def aggregate_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Tag weights per user.  Users are linked from the id columns alone, so the
    tagged rows are counted as they are made and never stored."""
    users = resolve_identities(spark, folder)
    return profiles.aggregate_profiles(tagged_events(spark, folder), users)


def _decoded(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.decode_profiles(table(spark, folder, "profile_history"))


def decode_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return _decoded(spark, folder)


def profile_history_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.profile_history_rejects(table(spark, folder, "profile_history"))


def decay_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.decay_profiles(profiles.long_tags(_decoded(spark, folder)), RUN_DAY)


def merge_profile_history(spark: SparkSession, folder: str) -> DataFrame:
    today = tagged_events(spark, folder).where(F.col(DAY) == F.lit(RUN_DAY).cast("date"))
    return profiles.merge_profile_history(today, _decoded(spark, folder), RUN_DAY)


def _daily(spark: SparkSession, folder: str, day: str = RUN_DAY):
    """Today's tagged rows, the decoded history and the merged result."""
    session.checkpoint_dir(spark)
    today = (tagged_events(spark, folder).where(F.col(DAY) == F.lit(day).cast("date"))
             .checkpoint(eager=True))
    decoded = _decoded(spark, folder)
    hist_tags = decoded.select("profile_id", "snapshot_day", F.explode("tags").alias("tag", "weight"))
    hist_ids = decoded.select("profile_id", F.explode("ids").alias("id"))
    merged, pairs = profiles.daily_profiles(today, hist_tags, hist_ids, day)
    return today, hist_ids, merged, pairs


def _tagged_on(spark: SparkSession, folder: str, day: str) -> DataFrame:
    """Tagged rows of landing day ``day``, materialised once."""
    session.checkpoint_dir(spark)
    return tagged_events(spark, folder).where(F.col(DAY) == F.lit(day).cast("date")).checkpoint(eager=True)


def _tagged_by_day(tagged: DataFrame) -> DataFrame:
    """Tagged rows stored by landing day, so that a day's merge reads that day alone."""
    root = session.run_dir(tagged.sparkSession, "tagged_events")
    store.write_dated(tagged, root, DAY)
    return store.read_dated(tagged.sparkSession, root, DAY, tagged.drop(DAY).schema)


def _snapshot(spark: SparkSession, folder: str, name: str, floor: float | None = None) -> tuple[DataFrame, DataFrame]:
    """The run day's profiles and their ids, stored as its snapshot and read back."""
    from adlens.plans import daily
    root = session.run_dir(spark, name)
    daily.advance_profiles(spark, folder, _tagged_on(spark, folder, RUN_DAY), root, RUN_DAY, floor)
    tags, ids = daily.read_snapshot(spark, root, RUN_DAY)
    return tags.drop(daily.SNAP), ids


def daily_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Merge today's profiles with the stored snapshot and store the new
    snapshot (weights and id pairs) as day D."""
    return _snapshot(spark, folder, "profiles")[0]


def profile_decay_expiry(spark: SparkSession, folder: str, floor: float = 1.0) -> DataFrame:
    """The day's snapshot without tags that have decayed below ``floor``, stored
    as the next day's history."""
    return _snapshot(spark, folder, "profiles_pruned", floor)[0]


def daily_profiles_continued(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles carried forward from the imported snapshot to the last landed day."""
    from adlens.plans import daily
    tagged = _tagged_by_day(tagged_events(spark, folder).where(F.col(DAY) >= F.lit(RUN_DAY).cast("date")))
    return daily.continue_profiles(spark, folder, tagged, session.run_dir(spark, "profiles_continued"), RUN_DAY)


def profile_churn(spark: SparkSession, folder: str) -> DataFrame:
    today, hist_ids, _, pairs = _daily(spark, folder)
    return profiles.profile_churn(today, hist_ids, pairs)


def profile_top_tags(spark: SparkSession, folder: str) -> DataFrame:
    _, _, merged, _ = _daily(spark, folder)
    return profiles.top_tags(merged, 5)


def audience_by_tags(spark: SparkSession, folder: str) -> DataFrame:
    _, _, merged, _ = _daily(spark, folder)
    return profiles.audience_by_tags(merged, AUDIENCE_TAGS, AUDIENCE_WEIGHT)


def audience_sync(spark: SparkSession, folder: str) -> DataFrame:
    """What has changed in the audience since the stored snapshot, by device id."""
    tags, ids = _snapshot(spark, folder, "audience")
    chosen = profiles.audience_by_tags(tags, AUDIENCE_TAGS, AUDIENCE_WEIGHT)
    old = audiences.stored_audience(_decoded(spark, folder), AUDIENCE_TAGS, AUDIENCE_WEIGHT)
    return audiences.audience_changes(old, ids.join(chosen, "profile_id", "left_semi"))


def lookalike_audience(spark: SparkSession, folder: str) -> DataFrame:
    """How much each profile outside the audience resembles those in it."""
    tags, _ = _snapshot(spark, folder, "audience")
    return audiences.lookalikes(tags, profiles.audience_by_tags(tags, AUDIENCE_TAGS, AUDIENCE_WEIGHT), AUDIENCE_TAGS)


def encode_profiles(spark: SparkSession, folder: str) -> DataFrame:
    _, _, merged, pairs = _daily(spark, folder)
    return profiles.encode_profiles(merged, pairs)


def profile_documents_export(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of the merged profiles, written as bulk-load text."""
    from adlens.sources import exports
    _, _, merged, _ = _daily(spark, folder)
    docs = profiles.profile_documents(merged)
    root = session.run_dir(spark, "profile_documents")
    exports.write_bulk_documents(docs, root)
    return docs


def daily_profiles_backfill(spark: SparkSession, folder: str) -> DataFrame:
    from adlens.plans import daily
    tagged = _tagged_by_day(tagged_events(spark, folder))
    return daily.backfill_profiles(tagged, session.run_dir(spark, "profiles_backfill"))


def daily_run(spark: SparkSession, folder: str) -> DataFrame:
    from adlens.plans import daily
    return daily.daily_run(spark, folder, RUN_DAY, session.run_dir(spark, "daily_run"))


# --------------------------------------------------------------- delimited log

LINES_VIEW = ["sessionid", "advertisersid", "requestmode", "adprice", "requestdate", "ip", "appname",
              "provincename", "cityname", "winprice", "keywords", "mediatype"]


def parsed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return logs.parse_delimited_lines(table(spark, folder, "bid_lines"))


def lines_to_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the raw lines, write them partitioned by province and city, and
    return the stored table read back."""
    path = session.run_dir(spark, "lines_parquet")
    logs.write_partitioned_log(parsed_lines(spark, folder), path, codec="zstd")
    return logs.scan_partitioned_log(spark, path).select(*LINES_VIEW)


def bid_lines_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return logs.reject_delimited_lines(table(spark, folder, "bid_lines"))


def extract_user_ids_basic(spark: SparkSession, folder: str) -> DataFrame:
    return tagging.extract_user_ids(parsed_lines(spark, folder), tagging.BASIC_ID_ORDER).select(
        "sessionid", "ids", "primary_id")


def _sql_table(df: DataFrame, name: str, sql_table: str | None) -> DataFrame:
    """Append to the catalog's table ``sql_table``, or to a new one of this run."""
    path = session.run_dir(df.sparkSession, name)
    return exports.append_to_table(df, sql_table or f"{name}_{path.rsplit('-', 1)[-1]}", path)


def province_city_counts_export(spark: SparkSession, folder: str, sql_table: str | None = None) -> DataFrame:
    """Append per province and city counts to a SQL table; returns the table."""
    counts = reports.region_counts(parsed_lines(spark, folder), ["provincename", "cityname"], "ct")
    return _sql_table(counts, "province_city_counts", sql_table)


def region_counts_json_export(spark: SparkSession, folder: str, report: str | None = None) -> DataFrame:
    """Write the counts as a JSON report and return it read back.

    In the folder ``report`` it takes the place of the report before; by default
    the folder is a new one.
    """
    counts = reports.region_counts(parsed_lines(spark, folder), ["provincename", "cityname"], "ct")
    root = report or session.run_dir(spark, "region_counts_json")
    exports.export_report_json(counts, root)
    return exports.read_report_json(spark, root, counts.schema)


def city_funnel_basic(spark: SparkSession, folder: str, sql_table: str | None = None) -> DataFrame:
    """City funnel of the delimited log appended to a SQL table."""
    rep = reports.city_funnel_basic(parsed_lines(spark, folder))
    return _sql_table(rep, "city_funnel", sql_table)


def app_funnel_basic(spark: SparkSession, folder: str) -> DataFrame:
    """App funnel of the delimited log written as headerless CSV."""
    apps = dicts.load_app_dictionary(table(spark, folder, "app_dictionary"))
    rep = reports.app_funnel_basic(parsed_lines(spark, folder), apps)
    path = session.run_dir(spark, "app_funnel_csv")
    exports.export_report_csv(rep, path)
    return exports.read_report_csv(spark, path, rep.schema)


def trade_area_table_basic(spark: SparkSession, folder: str) -> DataFrame:
    built = geo.build_trade_areas_basic(parsed_lines(spark, folder), table(spark, folder, "area_replies_jsonp"))
    root = session.run_dir(spark, "trade_areas_basic")
    store.write_version(built, root)
    return store.read_latest(spark, root, built.schema)


def tagged_basic(spark: SparkSession, folder: str) -> DataFrame:
    log = parsed_lines(spark, folder)
    areas = geo.build_trade_areas_basic(log, table(spark, folder, "area_replies_jsonp"))
    apps = dicts.load_app_dictionary(table(spark, folder, "app_dictionary"))
    stops = dicts.load_stop_words(table(spark, folder, "stop_words"))
    return tagging.tag_events_basic(log, apps, stops, areas)


def tag_events_basic(spark: SparkSession, folder: str) -> DataFrame:
    return tagged_basic(spark, folder)


def user_tag_counts_basic(spark: SparkSession, folder: str) -> DataFrame:
    return tagging.user_tag_counts(tagged_basic(spark, folder))


HISTORY_SCHEMA_FIELDS = (("user_id", "string"), ("tags", "string"))


def _history_schema():
    from pyspark.sql.types import StringType, StructField, StructType
    return StructType([StructField(n, StringType()) for n, _ in HISTORY_SCHEMA_FIELDS])


def _write_history(spark: SparkSession, folder: str, root: str, day: str) -> None:
    cells = tagging.tag_history_cells(tagging.user_tag_counts(tagged_basic(spark, folder)), day)
    store.write_dated(cells, root, "day")


def tag_history_basic(spark: SparkSession, folder: str) -> DataFrame:
    """Store the run day's tag counts per user in the dated history."""
    root = session.run_dir(spark, "tag_history")
    _write_history(spark, folder, root, RUN_DAY)
    return store.read_dated(spark, root, "day", _history_schema(), days=[RUN_DAY]).select("user_id", "day", "tags")


def tag_history_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """The history wide: one column per stored day."""
    root = session.run_dir(spark, "tag_history")
    _write_history(spark, folder, root, RUN_DAY)
    return tagging.pivot_history(spark, root)


def funnel_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """The regional funnel per request hour, upserted into its keyed report."""
    report = reports.region_funnel_by_hour(enriched(spark, folder))
    root = session.run_dir(spark, "funnel_by_hour")
    store.upsert_keyed(report, root, reports.HOUR_KEYS)
    return store.read_latest(spark, root, report.schema)


def id_type_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return quality.id_type_coverage(bid_log(spark, folder))
