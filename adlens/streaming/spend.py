"""Hourly spend of every ad order, kept current while the log streams in.

A record that is delivered again counts once, however late: the stream keeps a
digest of every spend record it has counted.  Hourly sums live in the query's
state and replace their rows in a keyed table after each micro-batch, so a
repeated micro-batch changes nothing.  Spend without a valid request time
belongs to no hour and is kept in a table of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.functions.times import request_day, request_hour
from adlens.schema import LANDED_LOG_SCHEMA
from adlens.sources import tables as store
from adlens.streaming.jobs import log_stream

KEYS = ["adorderid", "request_day", "request_hour"]
HOURLY_SCHEMA = "adorderid bigint, request_day date, request_hour int, win_amount double"
#: Keeps a stream's state on the executors' disks, so it may outgrow their memory.
STATE_STORE = ("spark.sql.streaming.stateStore.providerClass",
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def spend_rule() -> Column:
    """Won and billed events of orders and creatives that are paid for."""
    return ((F.col("adplatformproviderid") >= 100_000) & (F.col("iseffective") == 1) & (F.col("isbilling") == 1)
            & (F.col("iswin") == 1) & (F.col("adorderid") > 200_000) & (F.col("adcreativeid") > 200_000))


def spend_records(log: DataFrame) -> DataFrame:
    """Each spend record once, with its request day and hour; missing numbers are 0."""
    numbers = [f.name for f in LANDED_LOG_SCHEMA.fields if f.dataType.simpleString() in ("bigint", "double")]
    known = log.fillna(0, numbers).where(spend_rule())
    record = F.sha2(F.to_json(F.struct(*[F.col(c) for c in LANDED_LOG_SCHEMA.fieldNames()])), 256)
    timed = known.withColumns({"record": record, "request_day": request_day(F.col("requestdate")),
                               "request_hour": request_hour(F.col("requestdate"))})
    return timed.dropDuplicates(["record"])


def hourly_spend(records: DataFrame) -> DataFrame:
    """Spend per order and request hour, in currency units."""
    dated = records.where(F.col("request_day").isNotNull())
    return dated.groupBy(*KEYS).agg((F.sum("winprice") / 1000).alias("win_amount"))


def with_day_totals(hourly: DataFrame) -> DataFrame:
    """Add ``day_total``: the order's spend of the day up to and including the hour."""
    so_far = Window.partitionBy("adorderid", "request_day").orderBy("request_hour").rowsBetween(Window.unboundedPreceding, 0)
    return hourly.select(*KEYS, "win_amount", F.sum("win_amount").over(so_far).alias("day_total"))


def start_order_spend(spark: SparkSession, landing: str, root: str, available_now: bool = True) -> list:
    """Start both queries: hourly sums into ``root/hourly`` and undated spend into
    ``root/undated``.  Started again with the same ``root``, they go on where they
    stopped."""
    def upsert(batch: DataFrame, _batch_id: int) -> None:
        store.upsert_keyed(batch, f"{root}/hourly", KEYS)

    before = spark.conf.get(STATE_STORE[0])
    spark.conf.set(*STATE_STORE)
    try:
        records = spend_records(log_stream(spark, landing))
        hourly = hourly_spend(records).writeStream.outputMode("update").foreachBatch(upsert)
        undated = records.where(F.col("request_day").isNull()).drop("record", "request_day", "request_hour")
        writers = [hourly.option("checkpointLocation", f"{root}/hourly_progress"),
                   undated.writeStream.format("parquet").option("path", f"{root}/undated").option("checkpointLocation", f"{root}/undated_progress")]
        return [(w.trigger(availableNow=True) if available_now else w).start() for w in writers]
    finally:
        spark.conf.set(STATE_STORE[0], before)


def order_spend(spark: SparkSession, root: str) -> DataFrame:
    """The current report: hourly spend with the day's running total."""
    empty = spark.createDataFrame([], HOURLY_SCHEMA)
    return with_day_totals(store.read_latest(spark, f"{root}/hourly", empty.schema))


def order_spend_landed(spark: SparkSession, landing: str, root: str) -> DataFrame:
    """Bring the report up to date with everything landed, and return it."""
    for query in start_order_spend(spark, landing, root):
        query.awaitTermination()
    return order_spend(spark, root)
