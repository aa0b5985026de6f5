"""Loading raw files: the delimited log and the lookup files that its jobs use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import dictionaries as dicts
from adlens.session import tune
from adlens.sources import logs
from adlens.sources import tables as store


def import_raw_files(spark: SparkSession, log_path: str, apps_path: str, devices_path: str, stops_path: str, root: str,
                     codec: str = "zstd") -> DataFrame:
    """Turn raw text files into typed tables under the new folder ``root``.

    ``log_path`` is a file or folder of comma-separated log lines; the other paths
    are the app dictionary, the device dictionary and the stop-word list.  Written
    are ``log`` (85 typed columns by province and city), ``apps``, ``devices`` and
    ``stop_words``.  Returns the stored log with ``app_name``: the name in the log or
    else the dictionary's, NULL if neither has one.
    """
    tune(spark)
    apps = dicts.load_app_dictionary(logs.read_ordered_lines(spark, apps_path))
    store.write_version(apps, f"{root}/apps")
    store.write_version(dicts.load_device_dictionary(logs.read_ordered_lines(spark, devices_path)), f"{root}/devices")
    store.write_version(dicts.load_stop_words(logs.read_ordered_lines(spark, stops_path, "word")), f"{root}/stop_words")
    logs.write_partitioned_log(logs.parse_delimited_lines(logs.read_lines(spark, log_path)), f"{root}/log", codec)
    log = logs.scan_partitioned_log(spark, f"{root}/log")
    return dicts.backfill_app_name(log, store.read_latest(spark, f"{root}/apps", apps.schema)).withColumnRenamed("appname", "app_name")
