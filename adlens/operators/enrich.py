"""Locating events by IP address and producing the enriched log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.ip import ip_number
from adlens.functions.text import split_drop_trailing, strip_ws
from adlens.operators.joins import BROADCAST_BYTES
from adlens.operators.ranges import range_lookup
from adlens.schema import DAY

UNKNOWN_PLACE = "未知国家"     # place given when an address is not found
UNKNOWN_CARRIER = "未知地区"   # carrier given when an address is not found
LOCAL_NETWORK_CARRIER = "CZ88.NET"  # carrier text of local and reserved networks
LOCAL_NETWORK_LABEL = "本机或本网络"  # what that carrier text is reported as
PROVINCE_MARK = "省"


def index_ip_addresses(log: DataFrame) -> DataFrame:
    """Distinct non-NULL ip texts with their unsigned number (NULL if invalid)."""
    return (log.select("ip").where(F.col("ip").isNotNull()).distinct()
               .select("ip", ip_number(F.col("ip")).alias("ip_num")))


def split_province_city(df: DataFrame, place: str = "place") -> DataFrame:
    """Add ``provincename`` and ``cityname`` split from the place text.

    Split on the province mark, dropping trailing empty pieces: two or more
    pieces give (piece 1 + mark, piece 2); otherwise both are the whole text.
    """
    pieces = split_drop_trailing(F.col(place), PROVINCE_MARK)
    two = F.size(pieces) >= 2
    return df.withColumns({
        "provincename": F.when(two, F.concat(pieces.getItem(0), F.lit(PROVINCE_MARK))).otherwise(F.col(place)),
        "cityname": F.when(two, pieces.getItem(1)).otherwise(F.col(place)),
    })


def ip_region_lookup(ips: DataFrame, ranges: DataFrame, validate: bool = True,
                     most_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Place and carrier of each ``ip`` row (``ip_num`` added if missing)."""
    df = ips if "ip_num" in ips.columns else ips.withColumn("ip_num", ip_number(F.col("ip")))
    out = range_lookup(df, "ip_num", ranges.select("start_ip", "end_ip", "place", "carrier"),
                       ["place", "carrier"], most_bytes=most_bytes, validate=validate)
    carrier = (F.when(F.col("place").isNull(), F.lit(UNKNOWN_CARRIER))
               .when(strip_ws(F.col("carrier")) == LOCAL_NETWORK_CARRIER, F.lit(LOCAL_NETWORK_LABEL))
               .otherwise(F.col("carrier")))
    return out.withColumns({"place": F.coalesce(F.col("place"), F.lit(UNKNOWN_PLACE)),
                            "carrier": carrier})


def ip_coordinate_lookup(ips: DataFrame, blocks: DataFrame,
                         most_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``lat`` and ``long`` texts of each ``ip`` row from the coordinate
    database; NULL on a miss or an invalid address."""
    df = ips if "ip_num" in ips.columns else ips.withColumn("ip_num", ip_number(F.col("ip")))
    return range_lookup(df, "ip_num", blocks.select("start_ip", "end_ip", "lat", "long"),
                        ["lat", "long"], most_bytes=most_bytes)


def enrich_log(log: DataFrame, ranges: DataFrame, blocks: DataFrame, validate: bool = True,
               most_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Drop rows without an ip and replace province, city, long and lat from
    the IP databases; every other column passes through in order.

    Both databases are fixed-size dimensions: each lookup is one broadcast
    equi-join on the address's /16 block, so the log is scanned once and never
    shuffled.  A miss gives the unknown place for province and city and NULL
    coordinates.
    """
    places = split_province_city(ranges.select("start_ip", "end_ip", "place"))
    places = places.select("start_ip", "end_ip",
                           F.col("provincename").alias("_prov"), F.col("cityname").alias("_city"))
    coords = blocks.select("start_ip", "end_ip", F.col("lat").alias("_lat"), F.col("long").alias("_long"))
    df = log.where(F.col("ip").isNotNull()).withColumn("_ipn", ip_number(F.col("ip")))
    df = range_lookup(df, "_ipn", places, ["_prov", "_city"], most_bytes=most_bytes, validate=validate)
    df = range_lookup(df, "_ipn", coords, ["_lat", "_long"], most_bytes=most_bytes)
    replaced = {
        "provincename": F.coalesce(F.col("_prov"), F.lit(UNKNOWN_PLACE)),
        "cityname": F.coalesce(F.col("_city"), F.lit(UNKNOWN_PLACE)),
        "lat": F.col("_lat"),
        "long": F.col("_long"),
    }
    cols = [replaced[c].alias(c) if c in replaced else F.col(c) for c in log.columns]
    return df.select(*cols)


def location_miss_rate(enriched: DataFrame) -> DataFrame:
    """Per landing day: events, events without a place, without coordinates."""
    return (enriched.groupBy(DAY).agg(
                F.count(F.lit(1)).alias("events"),
                F.sum(F.when(F.col("provincename") == UNKNOWN_PLACE, 1).otherwise(0)).cast("bigint").alias("place_misses"),
                F.sum(F.when(F.col("lat").isNull(), 1).otherwise(0)).cast("bigint").alias("coord_misses"))
            .withColumn("place_miss_rate", F.col("place_misses") / F.col("events")))
