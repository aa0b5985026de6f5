"""Lookup files: app names, device codes and keyword stop words.

The files arrive as raw lines (``line_no``, ``line``).  They are small
dimensions; joins against them broadcast only after their size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.text import non_empty, split_drop_trailing
from adlens.operators.joins import sized_broadcast

DICTIONARY_SEPARATOR = "##"


def load_pairs(lines: DataFrame, key: str, value: str, sep: str = DICTIONARY_SEPARATOR) -> DataFrame:
    """First two fields of each line split on ``sep`` (trailing empty fields
    dropped; lines with fewer than two are skipped); the greatest ``line_no``
    wins for a repeated key.  Nothing is trimmed."""
    f = split_drop_trailing(F.col("line"), sep)
    parts = (lines.select("line_no", f.alias("_f")).where(F.size("_f") >= 2)
                  .select("line_no", F.col("_f").getItem(0).alias(key), F.col("_f").getItem(1).alias(value)))
    return parts.groupBy(key).agg(F.max_by(value, "line_no").alias(value))


def load_app_dictionary(lines: DataFrame, sep: str = DICTIONARY_SEPARATOR) -> DataFrame:
    return load_pairs(lines, "appid", "name", sep)


def load_device_dictionary(lines: DataFrame) -> DataFrame:
    return load_pairs(lines, "value", "code")


def load_stop_words(words: DataFrame) -> DataFrame:
    """Distinct entries exactly as stored (untrimmed, empty entry included)."""
    return words.select("word").distinct()


def backfill_app_name(log: DataFrame, apps: DataFrame) -> DataFrame:
    """Fill a NULL or empty ``appname`` with the dictionary name of ``appid``;
    a miss stays NULL.  Column order is kept."""
    d = sized_broadcast(apps.select(F.col("appid").alias("_aid"), F.col("name").alias("_aname")))
    joined = log.join(d, log["appid"] == d["_aid"], "left")
    filled = F.when(non_empty(F.col("appname")), F.col("appname")).otherwise(F.col("_aname"))
    return joined.select(*[filled.alias(c) if c == "appname" else log[c] for c in log.columns])


def app_name_conflicts(log: DataFrame, apps: DataFrame) -> DataFrame:
    """App ids whose log names disagree among themselves or with the
    dictionary: sorted distinct non-empty names and the dictionary name."""
    names = (log.where(non_empty(F.col("appid")) & non_empty(F.col("appname")))
                .select("appid", "appname").distinct()
                .groupBy("appid").agg(F.sort_array(F.collect_list("appname")).alias("names")))
    d = apps.select("appid", F.col("name").alias("dict_name"))
    j = names.join(d, "appid", "left")
    differs = F.col("dict_name").isNotNull() & (F.col("names").getItem(0) != F.col("dict_name"))
    return j.where((F.size("names") >= 2) | differs).select("appid", "names", "dict_name")
