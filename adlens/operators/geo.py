"""GPS points, geohash cells and trade areas.

Geocoder replies arrive landed as a table (one row per request), so the
lookup from cell to trade areas is built with joins and aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.geohash import add_geohash
from adlens.functions.text import decimal_number, present
from adlens.operators.joins import left_lookup

# The box of China used by the trade-area jobs: latitude 3..54, longitude
# west bound..136.  Points are collected east of 63 but looked up east of 73.
LAT_MIN, LAT_MAX, LONG_MAX = 3.0, 54.0, 136.0
COLLECT_WEST, LOOKUP_WEST = 63.0, 73.0
PRECISION = 8
AREA_SEPARATOR = ":"
JSONP_PREFIX = "renderReverse&&renderReverse("


def in_box(long_num: Column, lat_num: Column, west: float) -> Column:
    return ((lat_num > LAT_MIN) & (lat_num < LAT_MAX) & (long_num > west) & (long_num < LONG_MAX))


def with_numbers(df: DataFrame) -> DataFrame:
    return df.withColumns({"_lon": decimal_number(F.col("long")), "_lat": decimal_number(F.col("lat"))})


def distinct_coordinates(log: DataFrame, west: float = COLLECT_WEST) -> DataFrame:
    """Distinct (long, lat) texts inside the box; texts compare as stored."""
    pts = log.select("long", "lat").distinct()
    return with_numbers(pts).where(in_box(F.col("_lon"), F.col("_lat"), west)).select("long", "lat")


def geohash_cells(log: DataFrame, precision: int = PRECISION) -> DataFrame:
    """Each distinct valid GPS point of the log with its geohash cell."""
    pts = with_numbers(log.select("long", "lat").distinct())
    ok = (F.col("_lat").between(-90.0, 90.0) & F.col("_lon").between(-180.0, 180.0))
    return add_geohash(pts.where(ok), "_lat", "_lon", "geohash", precision).select("long", "lat", "geohash")


def _is_json_object(text: Column) -> Column:
    return F.json_object_keys(text).isNotNull()


def area_names(body: Column) -> Column:
    """Non-blank ``name`` values of ``regeocode.addressComponent.businessAreas``
    in list order; elements that are not objects are skipped; [] when the
    list is missing or empty.  Caller checks the body is an object."""
    parsed = F.from_json(body, "struct<regeocode:struct<addressComponent:struct<businessAreas:array<string>>>>")
    items = F.coalesce(parsed["regeocode"]["addressComponent"]["businessAreas"], F.array().cast("array<string>"))
    names = F.transform(items, lambda e: F.get_json_object(e, "$.name"))
    return F.filter(names, lambda n: present(n))


def extract_trade_areas(replies: DataFrame) -> DataFrame:
    """Add ``areas``: names of a successful JSON reply; NULL when the status is
    not 200 or the body is not a JSON object."""
    ok = (F.col("status") == 200) & _is_json_object(F.col("body"))
    return replies.withColumn("areas", F.when(ok, area_names(F.col("body"))))


def jsonp_payload(body: Column) -> Column:
    """Text between the JSONP wrapper and the last ')' when it is a JSON
    object, else NULL."""
    inner = F.regexp_extract(body, r"(?s)^renderReverse&&renderReverse\((.*)\)[^)]*$", 1)
    wrapped = body.startswith(JSONP_PREFIX) & body.rlike(r"(?s)\)[^)]*$")
    return F.when(wrapped & _is_json_object(inner), inner)


def jsonp_area_names(inner: Column) -> Column:
    """``result.business`` or, when missing or empty, the first POI's tag,
    split on commas; blank pieces dropped."""
    business = F.get_json_object(inner, "$.result.business")
    tag = F.get_json_object(inner, "$.pois[0].tag")
    text = F.when(business.isNull() | (business == ""), tag).otherwise(business)
    pieces = F.coalesce(F.split(text, ",", -1), F.array().cast("array<string>"))
    return F.filter(pieces, lambda p: present(p))


def extract_trade_areas_jsonp(replies: DataFrame) -> DataFrame:
    inner = jsonp_payload(F.col("body"))
    ok = (F.col("status") == 200) & inner.isNotNull()
    return replies.withColumn("areas", F.when(ok, jsonp_area_names(inner)))


def latest_success(replies: DataFrame) -> DataFrame:
    """One successful reply per point: latest ``fetched_at``, ties to the
    smallest body."""
    ok = replies.where(F.col("status") == 200).select("long", "lat", "fetched_at", "body")
    latest = ok.groupBy("long", "lat").agg(F.max("fetched_at").alias("fetched_at"))
    return ok.join(latest, ["long", "lat", "fetched_at"]).groupBy("long", "lat").agg(F.min("body").alias("body"))


def _cells_from_points(points: DataFrame, named: DataFrame, precision: int) -> DataFrame:
    j = points.join(named, ["long", "lat"]).where(F.size("areas") > 0)
    j = add_geohash(with_numbers(j), "_lat", "_lon", "geohash", precision)
    return j.groupBy("geohash").agg(
        F.min_by("areas", F.struct("_lon", "_lat", "long", "lat")).alias("areas"))


def build_trade_areas(log: DataFrame, replies: DataFrame, west: float = COLLECT_WEST,
                      precision: int = PRECISION) -> DataFrame:
    """Cell -> names from the log's in-box points and their JSON replies; the
    numerically smallest point (long first) of a cell wins."""
    pts = distinct_coordinates(log, west)
    best = latest_success(replies)
    ok = _is_json_object(F.col("body"))
    named = best.select("long", "lat", F.when(ok, area_names(F.col("body"))).alias("areas"))
    return _cells_from_points(pts, named.where(F.col("areas").isNotNull()), precision)


def build_trade_areas_basic(log: DataFrame, replies: DataFrame, west: float = LOOKUP_WEST,
                            precision: int = PRECISION) -> DataFrame:
    """The same lookup from the second geocoder's JSONP replies."""
    pts = distinct_coordinates(log, west)
    best = latest_success(replies)
    inner = jsonp_payload(F.col("body"))
    named = best.select("long", "lat", F.when(inner.isNotNull(), jsonp_area_names(inner)).alias("areas"))
    return _cells_from_points(pts, named.where(F.col("areas").isNotNull()), precision)


def trade_area_lookup(log: DataFrame, areas: DataFrame, west: float = LOOKUP_WEST,
                      precision: int = PRECISION) -> DataFrame:
    """Add ``geohash`` and ``areas`` for in-box rows; NULL elsewhere or when
    the cell is not listed.  Row count is preserved."""
    df = with_numbers(log)
    df = add_geohash(df, "_lat", "_lon", "geohash", precision,
                     when=in_box(F.col("_lon"), F.col("_lat"), west)).drop("_lon", "_lat")
    return left_lookup(df, "geohash", areas.select("geohash", "areas"), "geohash")


def points_to_geocode(log: DataFrame, replies: DataFrame, west: float = COLLECT_WEST) -> DataFrame:
    """In-box points without any successful reply of equal text."""
    done = replies.where(F.col("status") == 200).select("long", "lat")
    return distinct_coordinates(log, west).join(done, ["long", "lat"], "left_anti")
