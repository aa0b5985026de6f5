"""Funnel and count reports.

Every report is one hash aggregation: Spark computes partial sums per task
before the shuffle, so a hot key (one app with a tenth of the traffic) costs
one partial row per task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.funnel import (APP_BASIC, CITY_BASIC, DIMENSION, REGION,
                                     REPORT_COUNTS, RuleSet)
from adlens.functions.text import non_empty
from adlens.schema import DAY
from adlens.session import checkpoint_dir

RATE_REPORT_COLUMNS = list(REPORT_COUNTS) + ["win_rate", "click_rate", "win_amount", "payment_amount"]

# Operating-system labels of the device report, by client code.
OS_LABELS = {1: "ios", 2: "android", 3: "wp"}
OS_OTHER = "OTHERS"


def os_label(client: Column, labels: dict[int, str] = OS_LABELS, other: str = OS_OTHER) -> Column:
    expr = None
    for code, label in labels.items():
        expr = (F.when(client == code, F.lit(label)) if expr is None
                else expr.when(client == code, F.lit(label)))
    return expr.otherwise(F.lit(other))


def funnel_flags(log: DataFrame, rules: RuleSet = REGION, keep: list[str] | None = None) -> DataFrame:
    """Each event's 0/1 contribution to every measure and its amounts."""
    keep = keep or []
    return log.select(*keep, *rules.flag_columns())


def funnel_totals(log: DataFrame, keys: list, rules: RuleSet) -> DataFrame:
    """All measures of ``rules`` per group; every group kept, no rates."""
    return log.groupBy(*keys).agg(*rules.sum_columns())


def with_rates(totals: DataFrame, keys: list[str]) -> DataFrame:
    """Drop groups without bids or impressions, add win and click rates."""
    return (totals.where((F.col("bids") != 0) & (F.col("impressions") != 0))
                  .withColumns({"win_rate": F.col("wins") / F.col("bids"),
                                "click_rate": F.col("clicks") / F.col("impressions")})
                  .select(*keys, *RATE_REPORT_COLUMNS))


def region_counts(log: DataFrame, keys: list[str] | None = None, name: str = "num") -> DataFrame:
    """Events per (day,) province and city."""
    keys = keys or [DAY, "provincename", "cityname"]
    return log.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def region_funnel_totals(enriched: DataFrame) -> DataFrame:
    keys = [DAY, "provincename", "cityname"]
    return funnel_totals(enriched, keys, REGION).select(
        *keys, *REPORT_COUNTS, "media_impressions", "media_clicks", "win_amount", "payment_amount")


def region_funnel(enriched: DataFrame) -> DataFrame:
    """Funnel, rates and spend per day, province and city (regional rules)."""
    keys = [DAY, "provincename", "cityname"]
    return with_rates(funnel_totals(enriched, keys, REGION), keys)


HOUR_KEYS = ["request_day", "request_hour", "provincename", "cityname"]


def region_funnel_by_hour(enriched: DataFrame) -> DataFrame:
    """The regional funnel per hour of the request time as written.

    Times that aren't a valid ``yyyy-MM-dd HH:mm:ss`` form a group without day
    and hour."""
    written = F.when(F.col("requestdate").rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$"),
                     F.col("requestdate").try_cast("timestamp_ntz"))
    timed = enriched.withColumns({"request_day": written.cast("date"), "request_hour": F.hour(written)})
    return with_rates(funnel_totals(timed, HOUR_KEYS, REGION), HOUR_KEYS)


def _dimension_report(enriched: DataFrame, keys: list[str]) -> DataFrame:
    return with_rates(funnel_totals(enriched, keys, DIMENSION), keys)


def app_funnel(enriched: DataFrame) -> DataFrame:
    return _dimension_report(enriched, [DAY, "appid", "appname"])


def device_funnel(enriched: DataFrame) -> DataFrame:
    """Grouped on the OS label, so every unlisted client code is one group."""
    return _dimension_report(enriched.withColumn("os", os_label(F.col("client"))), [DAY, "os", "device"])


def network_funnel(enriched: DataFrame) -> DataFrame:
    return _dimension_report(enriched, [DAY, "networkmannerid", "networkmannername"])


def carrier_funnel(enriched: DataFrame) -> DataFrame:
    return _dimension_report(enriched, [DAY, "ispname"])


def channel_funnel(enriched: DataFrame) -> DataFrame:
    return _dimension_report(enriched, [DAY, "channelid"])


def app_region_funnel(enriched: DataFrame) -> DataFrame:
    return _dimension_report(enriched, [DAY, "provincename", "appid"])


def rollup_dimensions() -> list[tuple[str, Column, Column]]:
    """(dimension, key1, key2) of the five per-dimension reports."""
    return [
        ("app", F.col("appid"), F.col("appname")),
        ("device", F.col("os"), F.col("device")),
        ("network", F.col("networkmannerid").cast("string"), F.col("networkmannername")),
        ("carrier", F.col("ispname"), F.lit(None).cast("string")),
        ("channel", F.col("channelid"), F.lit(None).cast("string")),
    ]


def funnel_dimension_rollup(enriched: DataFrame) -> DataFrame:
    """The five per-dimension reports in one output from one scan.

    Each event is expanded to one row per dimension (an in-task ``explode``
    of five small structs, no shuffle), then one aggregation over
    (day, dimension, key1, key2) produces all groups at once.
    """
    df = enriched.withColumn("os", os_label(F.col("client")))
    dims = F.array(*[F.struct(F.lit(n).alias("dimension"), k1.alias("key1"), k2.alias("key2"))
                     for n, k1, k2 in rollup_dimensions()])
    cols = ["requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin",
            "adorderid", "adplatformproviderid", "adcreativeid", "winprice", "adpayment"]
    exploded = df.select(DAY, *cols, F.explode(dims).alias("_d")).select(
        DAY, "_d.dimension", "_d.key1", "_d.key2", *cols)
    keys = [DAY, "dimension", "key1", "key2"]
    return with_rates(funnel_totals(exploded, keys, DIMENSION), keys)


def daily_reports(enriched: DataFrame) -> dict[str, tuple[DataFrame, list[str]]]:
    """All seven daily reports with their keys, from two passes over the log: one
    for the dimensions and one for the regions.  What the passes return is as
    small as the reports, and is checkpointed.
    """
    checkpoint_dir(enriched.sparkSession)
    rolled = funnel_dimension_rollup(enriched).checkpoint()
    place = [DAY, "provincename", "cityname"]
    regions = enriched.groupBy(*place).agg(F.count(F.lit(1)).alias("num"), *REGION.sum_columns()).checkpoint()
    out = {"region_counts": (regions.select(*place, "num"), place), "region_funnel": (with_rates(regions, place), place)}
    names = {"app": ["appid", "appname"], "device": ["os", "device"], "network": ["networkmannerid", "networkmannername"],
             "carrier": ["ispname"], "channel": ["channelid"]}
    for dimension, columns in names.items():
        keys = [F.col(f"key{k}").cast(enriched.schema[c].dataType if c in enriched.columns else "string").alias(c)
                for k, c in enumerate(columns, 1)]
        own = rolled.where(F.col("dimension") == dimension).select(DAY, *keys, *RATE_REPORT_COLUMNS)
        out[f"{dimension}_funnel"] = (own, [DAY, *columns])
    return out


def city_funnel_basic(log: DataFrame) -> DataFrame:
    """Delimited-log city report: eight measures, all groups, no rates."""
    keys = ["provincename", "cityname"]
    return funnel_totals(log, keys, CITY_BASIC)


def app_funnel_basic(log: DataFrame, apps: DataFrame) -> DataFrame:
    """Delimited-log app report by back-filled app name; all groups kept.

    Rows need a non-empty app id or name.  The dictionary is a small
    broadcast side.
    """
    from adlens.operators.dictionaries import backfill_app_name
    rows = log.where(non_empty(F.col("appid")) | non_empty(F.col("appname")))
    named = backfill_app_name(rows, apps).withColumnRenamed("appname", "app_name")
    return funnel_totals(named, ["app_name"], APP_BASIC)
