"""Data-quality checks on the landed log and the lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.operators.ranges import BLOCK_BITS
from adlens.schema import DAY

# A request time is exactly 'yyyy-MM-dd HH:mm:ss'.
REQUEST_TIME_RE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def assign_day(log: DataFrame, col: str = "requestdate") -> DataFrame:
    """Add ``request_day`` (calendar date of a well-formed, valid request
    time, else NULL) and its ``day_label`` 'yyyyMMdd'."""
    ts = F.try_to_timestamp(F.col(col), F.lit("yyyy-MM-dd HH:mm:ss"))
    day = F.when(F.col(col).rlike(REQUEST_TIME_RE), F.to_date(ts))
    return (log.withColumn("request_day", day)
               .withColumn("day_label", F.date_format("request_day", "yyyyMMdd")))


def late_events(dated: DataFrame) -> DataFrame:
    """Per landing day: rows, late, undated and early rows, greatest lateness."""
    lag = F.datediff(F.col(DAY), F.col("request_day"))
    late = F.col("request_day") < F.col(DAY)
    return dated.groupBy(DAY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(late, 1).otherwise(0)).cast("bigint").alias("late"),
        F.sum(F.when(F.col("request_day").isNull(), 1).otherwise(0)).cast("bigint").alias("undated"),
        F.coalesce(F.max(F.when(late, lag)), F.lit(0)).cast("bigint").alias("max_days_late"),
        F.sum(F.when(F.col("request_day") > F.col(DAY), 1).otherwise(0)).cast("bigint").alias("early"),
    )


def duplicate_events(log: DataFrame, key: str = "sessionid") -> DataFrame:
    """Request ids seen on two or more rows, with whether all copies match.

    Only the key is shuffled to find repeated ids; whole rows are compared
    only for that small subset.
    """
    counts = log.groupBy(key).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    repeated = log.join(counts.select(key), key, "left_semi")
    variants = (repeated.groupBy(key)
                .agg(F.count_distinct(F.struct(*[F.col(c) for c in log.columns])).alias("_variants")))
    return (counts.join(variants, key)
                  .select(key, F.col("copies").cast("bigint"), (F.col("_variants") == 1).alias("identical")))


def ip_range_overlaps(ranges: DataFrame) -> DataFrame:
    """Pairs of distinct ranges (a, b) with a.start < b.start <= a.end.

    Each range a is listed per /16 block it spans and b is keyed by the block
    of its start, so the pair search is an equi-join, not a nested loop.
    """
    r = ranges.select("start_ip", "end_ip").distinct()
    a = r.select(F.col("start_ip").alias("a_start"), F.col("end_ip").alias("a_end"),
                 F.explode(F.sequence(F.shiftright("start_ip", BLOCK_BITS),
                                      F.shiftright(F.greatest("start_ip", "end_ip"), BLOCK_BITS))).alias("_blk"))
    b = r.select(F.col("start_ip").alias("b_start"), F.col("end_ip").alias("b_end"),
                 F.shiftright("start_ip", BLOCK_BITS).alias("_blk"))
    pairs = a.join(b, "_blk").where((F.col("a_start") < F.col("b_start")) & (F.col("b_start") <= F.col("a_end")))
    return pairs.select("a_start", "a_end", "b_start", "b_end")


def carrier_share_by_province(enriched: DataFrame) -> DataFrame:
    """Events per carrier within each province and day, and their share."""
    from pyspark.sql import Window
    counts = enriched.groupBy(DAY, "provincename", "ispname").agg(F.count(F.lit(1)).alias("events"))
    total = F.sum("events").over(Window.partitionBy(DAY, "provincename"))
    return counts.withColumn("share", F.col("events") / total)


def id_type_coverage(log: DataFrame) -> DataFrame:
    """Per landing day and device-id column: rows carrying a non-empty value
    and their share of the day's rows.  One aggregation, then the fifteen sums
    are unpivoted in-task."""
    from adlens.functions.text import non_empty
    from adlens.schema import ID_COLUMNS
    sums = [F.sum(F.when(non_empty(F.col(c)), 1).otherwise(0)).cast("bigint").alias(c) for c in ID_COLUMNS]
    per_day = log.groupBy(DAY).agg(F.count(F.lit(1)).alias("_rows"), *sums)
    stacked = per_day.select(DAY, "_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("id_type"), F.col(c).alias("events")) for c in ID_COLUMNS])).alias("_s"))
    return stacked.select(DAY, "_s.id_type", "_s.events",
                          (F.col("_s.events") / F.col("_rows")).alias("share"))
