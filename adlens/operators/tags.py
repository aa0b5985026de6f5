"""Device ids and audience tags of log rows.

A row's tags form a set (a repeat counts once) held as a sorted array of
prefixed strings; every tag weighs 1 per row.  All tags of a row are built
in one projection, so tagging is a single scan of the log plus broadcast
lookups of small dictionaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.text import non_empty, present, strip_ws
from adlens.operators.geo import AREA_SEPARATOR, LOOKUP_WEST, trade_area_lookup
from adlens.operators.joins import left_lookup, sized_broadcast
from adlens.schema import ID_COLUMNS, ID_FAMILIES

# Device-code fallbacks for an OS, network or carrier not in the dictionary.
OS_FALLBACK, NETWORK_FALLBACK, CARRIER_FALLBACK = "D00010004", "D00020005", "D00030004"

# Codes of the delimited-log rules, which do not read the dictionary.
BASIC_OS_CODES = {1: "D00010001", 2: "D00010002", 3: "D00010003"}
BASIC_NETWORK_CODES = {"WIFI": "D00020001", "4G": "D00020002", "3G": "D00020003", "2G": "D00020004"}
BASIC_CARRIER_CODES = {"移动": "D00030001", "联通": "D00030002", "电信": "D00030003"}

# Id prefixes of the delimited-log rules, in priority order of the raw ids.
BASIC_ID_PREFIXES = (("imei", "IM"), ("idfa", "DF"), ("mac", "MC"), ("androidid", "AD"), ("openudid", "OU"))

SEX_MALE, SEX_FEMALE = "SEX男", "SEX女"


def filter_identified_rows(log: DataFrame) -> DataFrame:
    """Rows where any of the fifteen device-id columns is non-empty.

    Plain comparisons, so the filter reaches the Parquet reader."""
    cond = None
    for c in ID_COLUMNS:
        e = non_empty(F.col(c))
        cond = e if cond is None else (cond | e)
    return log.where(cond)


def _compact(items: list[Column]) -> Column:
    """The non-NULL items in order (``array_except`` with [NULL] is
    code-generated, unlike a lambda filter); items are distinct here."""
    return F.array_except(F.array(*items), F.array(F.lit(None).cast("string")))


def user_ids(columns: list[tuple[str, str]]) -> Column:
    """Non-empty ids as PREFIX:UPPER(value), in the given (column, prefix) order."""
    return _compact([F.when(non_empty(F.col(c)), F.concat(F.lit(p + ":"), F.upper(F.col(c))))
                     for c, p in columns])


FULL_ID_ORDER = [(c, c.upper()) for c in ID_COLUMNS]
BASIC_ID_ORDER = ([(c, p) for c, p in BASIC_ID_PREFIXES]
                  + [(c + "md5", p + "M") for c, p in BASIC_ID_PREFIXES]
                  + [(c + "sha1", p + "S") for c, p in BASIC_ID_PREFIXES])


def extract_user_ids(log: DataFrame, order: list[tuple[str, str]] = FULL_ID_ORDER) -> DataFrame:
    """Add ``ids`` (priority order) and ``primary_id`` (first, or NULL)."""
    ids = user_ids(order)
    return log.withColumn("ids", ids).withColumn("primary_id", F.get(F.col("ids"), 0))


def _tag(prefix: str, value: Column, cond: Column | None = None) -> Column:
    cond = present(value) if cond is None else cond
    return F.when(cond, F.concat(F.lit(prefix), value))


def _code_lookup(df: DataFrame, key: Column, codes: DataFrame, out: str) -> DataFrame:
    d = codes.select(F.col("value").alias(f"_v_{out}"), F.col("code").alias(out))
    return df.join(d, key == d[f"_v_{out}"], "left").drop(f"_v_{out}")


def tag_events(enriched: DataFrame, apps: DataFrame, codes: DataFrame, areas: DataFrame,
               keep: list[str] | None = None) -> DataFrame:
    """Identified rows with ``primary_id``, ``ids`` and the set of tags.

    Tags (each only for a non-blank value): LC + slot type 1-3; APP + app
    name or dictionary name; CN + channel; K + each comma-separated keyword
    piece (untrimmed); PZ + province; CZ + city; SEX; AGE + age; three
    device codes looked up in the whole device dictionary with fallbacks;
    BA + the cell's trade areas joined by ':' for in-box points.
    """
    keep = keep or []
    df = extract_user_ids(filter_identified_rows(enriched))
    a = sized_broadcast(apps.select(F.col("appid").alias("_aid"), F.col("name").alias("_dict_app")))
    df = df.join(a, df["appid"] == a["_aid"], "left").drop("_aid")
    c = sized_broadcast(codes.select("value", "code"))
    df = _code_lookup(df, F.col("client").cast("string"), c, "_os_code")
    df = _code_lookup(df, F.upper(F.col("networkmannername")), c, "_net_code")
    df = _code_lookup(df, F.upper(F.col("ispname")), c, "_isp_code")
    df = trade_area_lookup(df, areas, west=LOOKUP_WEST)

    app_name = F.when(present(F.col("appname")), F.col("appname")).otherwise(F.col("_dict_app"))
    keywords = F.transform(
        F.filter(F.split(F.col("keywords"), ",", -1), lambda k: present(k)),
        lambda k: F.concat(F.lit("K"), k))
    sex = F.col("sex")
    singles = [
        _tag("LC", F.col("adspacetype").cast("string"), F.col("adspacetype").isin(1, 2, 3)),
        _tag("APP", app_name),
        _tag("CN", F.col("channelid")),
        _tag("PZ", F.col("provincename")),
        _tag("CZ", F.col("cityname")),
        F.when(present(sex), F.when(sex == "0", F.lit(SEX_MALE)).otherwise(F.lit(SEX_FEMALE))),
        _tag("AGE", F.col("age")),
        F.coalesce(F.col("_os_code"), F.lit(OS_FALLBACK)),
        F.coalesce(F.col("_net_code"), F.lit(NETWORK_FALLBACK)),
        F.coalesce(F.col("_isp_code"), F.lit(CARRIER_FALLBACK)),
        F.when(F.col("areas").isNotNull(),
               F.concat(F.lit("BA"), F.array_join(F.col("areas"), AREA_SEPARATOR))),
    ]
    tags = F.array_sort(F.array_distinct(F.concat(_compact(singles), keywords)))
    return df.select(*keep, "log_day", "sessionid", "primary_id", "ids", tags.alias("tags"))


def keyword_tags(log: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``_keywords`` and ``keyword_tags`` for each distinct keyword text:
    trimmed words of 3 to 8 characters that are not in the stop list."""
    words = F.explode(F.array_distinct(F.transform(F.split(F.col("keywords"), r"\|", -1), lambda k: strip_ws(k))))
    listed = log.select("keywords").distinct().select(F.col("keywords").alias("_keywords"), words.alias("word"))
    return (listed.where(F.length("word").between(3, 8)).join(stop_words.select("word"), "word", "left_anti")
            .groupBy("_keywords").agg(F.collect_list(F.concat(F.lit("K"), F.col("word"))).alias("keyword_tags")))


def _basic_code(value: Column, table: dict, fallback: str) -> Column:
    expr = None
    for k, code in table.items():
        expr = F.when(value == k, F.lit(code)) if expr is None else expr.when(value == k, F.lit(code))
    return expr.otherwise(F.lit(fallback))


def tag_events_basic(log: DataFrame, apps: DataFrame, stop_words: DataFrame, areas: DataFrame) -> DataFrame:
    """Delimited-log tagging: identified rows with ``primary_id`` and tags.

    LC + slot type padded to two digits if > 0; LN + slot name; CN + platform
    provider if > 0; App + name or dictionary name; fixed OS, network and
    carrier codes; DN + device; ZP + province; CP + city; K + each trimmed
    pipe-separated keyword of 3-8 characters not in the stop list; BS + each
    trade area of the row's cell.
    """
    df = extract_user_ids(filter_identified_rows(log), BASIC_ID_ORDER)
    a = sized_broadcast(apps.select(F.col("appid").alias("_aid"), F.col("name").alias("_dict_app")))
    df = df.join(a, df["appid"] == a["_aid"], "left").drop("_aid")
    df = trade_area_lookup(df, areas, west=LOOKUP_WEST)
    df = left_lookup(df, "keywords", keyword_tags(df, stop_words), "_keywords")
    app_name = F.when(non_empty(F.col("appname")), F.col("appname")).otherwise(F.col("_dict_app"))
    words = F.coalesce(F.col("keyword_tags"), F.array().cast("array<string>"))
    area_tags = F.transform(F.coalesce(F.col("areas"), F.array().cast("array<string>")),
                            lambda x: F.concat(F.lit("BS"), x))
    singles = [
        F.when(F.col("adspacetype") > 0, F.format_string("LC%02d", F.col("adspacetype"))),
        _tag("LN", F.col("adspacetypename"), non_empty(F.col("adspacetypename"))),
        F.when(F.col("adplatformproviderid") > 0,
               F.concat(F.lit("CN"), F.col("adplatformproviderid").cast("string"))),
        _tag("App", app_name, non_empty(app_name)),
        _basic_code(F.col("client"), BASIC_OS_CODES, OS_FALLBACK),
        _basic_code(F.upper(F.col("networkmannername")), BASIC_NETWORK_CODES, NETWORK_FALLBACK),
        _basic_code(F.col("ispname"), BASIC_CARRIER_CODES, CARRIER_FALLBACK),
        _tag("DN", F.col("device"), non_empty(F.col("device"))),
        _tag("ZP", F.col("provincename"), non_empty(F.col("provincename"))),
        _tag("CP", F.col("cityname"), non_empty(F.col("cityname"))),
    ]
    tags = F.array_sort(F.array_distinct(F.concat(_compact(singles), words, area_tags)))
    return df.select("sessionid", "primary_id", tags.alias("tags"))


def user_tag_counts(tagged: DataFrame, key: str = "primary_id") -> DataFrame:
    """Rows per (id, tag): partial counts per task, then one shuffle."""
    return (tagged.select(key, F.explode("tags").alias("tag"))
                  .groupBy(key, "tag").agg(F.count(F.lit(1)).alias("n")))


def tag_history_cells(counts: DataFrame, day: str) -> DataFrame:
    """One text cell per user: 'tag:n' items sorted by tag, joined by ','."""
    items = F.array_sort(F.collect_list(F.struct("tag", "n")))
    text = F.array_join(F.transform(items, lambda s: F.concat(s["tag"], F.lit(":"), s["n"].cast("string"))), ",")
    return (counts.groupBy("primary_id").agg(text.alias("tags"))
                  .select(F.col("primary_id").alias("user_id"), F.lit(day).cast("date").alias("day"), "tags"))


def pivot_history(spark, root: str) -> DataFrame:
    """The dated tag history wide: ``user_id`` and one ``dayYYYYMMDD`` column
    per stored day (NULL where a user has no entry that day).  The day list
    comes from the folder listing, so the pivot needs no extra scan."""
    from pyspark.sql.types import StringType, StructField, StructType

    from adlens.sources import tables as store
    days = store.stored_days(spark, root, "day")
    schema = StructType([StructField("user_id", StringType()), StructField("tags", StringType())])
    hist = store.read_dated(spark, root, "day", schema)
    labels = ["day" + d.replace("-", "") for d in days]
    labelled = hist.withColumn("_label", F.concat(F.lit("day"), F.date_format("day", "yyyyMMdd")))
    return labelled.groupBy("user_id").pivot("_label", labels).agg(F.first("tags"))
