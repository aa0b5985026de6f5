"""Range lookup: for a number, the range with the greatest start at or
below it, matching only if the number is within that range's end.

Spark has no range join; a bare ``between`` condition plans as a nested
loop.  Instead the ranges are first cut into disjoint *effective intervals*
``[start, min(end, next_start - 1)]``: a number falls in an effective
interval exactly when that range is the greatest start at or below it and
covers it.  The intervals are then listed once per /16 block (2^16
addresses) they touch, so a lookup is an equi-join on ``number >> 16`` with
a ``between`` residual that can match at most one row.  Disjointness bounds
the listed rows by ranges + 65,536, whatever the range widths.

The listed table is prepared once (one window pass) and persisted; it is
broadcast when its measured size is within ``most_bytes``, and the fact side is
then never shuffled.  Above that the distinct numbers are joined by shuffle and joined
back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.operators.joins import BROADCAST_BYTES, cached_bytes

BLOCK_BITS = 16


def _dedupe_with_next(ranges: DataFrame, start: str, end: str, payload: list[str]) -> DataFrame:
    """Distinct starts with the next greater start in the same /16 block and a
    flag for rows sharing a start but differing elsewhere; one shuffle."""
    vals = [end, *payload]
    r = ranges.withColumn("_blk", F.shiftright(F.col(start), BLOCK_BITS))
    order = [F.col(start)] + [F.col(c).asc_nulls_first() for c in vals]
    w = Window.partitionBy("_blk").orderBy(*order)
    after = Window.partitionBy("_blk").orderBy(F.col(start)).rangeBetween(1, Window.unboundedFollowing)
    prev = F.lag(F.struct(F.col(start), *[F.col(c) for c in vals])).over(w)
    same_start = prev[start] == F.col(start)
    differs = F.lit(False)
    for c in vals:
        differs = differs | ~prev[c].eqNullSafe(F.col(c))
    r = r.select(start, *vals, "_blk",
                 F.coalesce(same_start, F.lit(False)).alias("_repeat"),
                 F.coalesce(same_start & differs, F.lit(False)).alias("_conflict"),
                 F.min(start).over(after).alias("_next_in_blk"))
    return r


def prepare_ranges(ranges: DataFrame, payload: list[str], start: str = "start_ip", end: str = "end_ip",
                   validate: bool = False) -> DataFrame:
    """The listed effective intervals (``_rblk``, ``_rs``, ``_re`` and
    ``_p_<payload>``), persisted.

    With ``validate``, rows with equal start but different values raise.
    The next start across blocks comes from per-block first starts (at most
    65,536 rows, so that small window may run in a single task).
    """
    r = _dedupe_with_next(ranges, start, end, payload)
    firsts = r.groupBy("_blk").agg(F.min(start).alias("_first"))
    nxt_blk = firsts.select("_blk", F.lead("_first").over(Window.orderBy("_blk")).alias("_next_blk_first"))
    r = r.join(F.broadcast(nxt_blk), "_blk", "left")
    next_start = F.coalesce(F.col("_next_in_blk"), F.col("_next_blk_first"))
    eff_end = F.when(next_start.isNull(), F.col(end)).otherwise(F.least(F.col(end), next_start - 1))
    eff = r.withColumn("_re", eff_end)
    listed = eff.select(
        F.explode(F.when(~F.col("_repeat") & (F.col("_re") >= F.col(start)),
                         F.sequence(F.shiftright(F.col(start), BLOCK_BITS), F.shiftright(F.col("_re"), BLOCK_BITS)))
                   .otherwise(F.array().cast("array<bigint>"))).alias("_rblk"),
        F.col(start).alias("_rs"), "_re", *[F.col(p).alias(f"_p_{p}") for p in payload], "_conflict")
    # rows of a conflicting start list nothing, but keep a marker row for the check
    marker = eff.where(F.col("_conflict")).select(
        F.lit(None).cast("bigint").alias("_rblk"), F.col(start).alias("_rs"), "_re",
        *[F.col(p).alias(f"_p_{p}") for p in payload], "_conflict")
    listed = listed.unionByName(marker).persist()
    if validate and listed.agg(F.max(F.col("_conflict").cast("int"))).first()[0]:
        listed.unpersist()
        raise ValueError("range table has rows with equal start but different values")
    return listed.where(F.col("_rblk").isNotNull()).drop("_conflict")


def check_equal_starts_agree(ranges: DataFrame, start: str = "start_ip") -> None:
    """Raise if two rows share a start but differ elsewhere."""
    cols = [c for c in ranges.columns if c not in (start, "end_ip")]
    prepare_ranges(ranges, cols, start, validate=True).unpersist()


def range_lookup(facts: DataFrame, number_col: str, ranges: DataFrame, payload: list[str],
                 start: str = "start_ip", end: str = "end_ip",
                 most_bytes: int = BROADCAST_BYTES, validate: bool = False) -> DataFrame:
    """Left-join ``payload`` columns of the matching range onto every fact row.

    A NULL number or a miss gives NULL payload.  Row count is preserved.
    """
    listed = prepare_ranges(ranges.select(start, end, *payload), payload, start, end, validate)
    key = F.col(number_col)
    renames = [F.col(f"_p_{p}").alias(p) for p in payload]
    if cached_bytes(listed) <= most_bytes:
        cond = ((F.shiftright(facts[number_col], BLOCK_BITS) == F.col("_rblk"))
                & facts[number_col].between(F.col("_rs"), F.col("_re")))
        joined = facts.join(F.broadcast(listed), cond, "left")
        return joined.select(*[facts[c] for c in facts.columns], *renames)
    # Large dimension: look up each distinct number once, then join back.
    keys = facts.select(key.alias("_num")).where(key.isNotNull()).distinct()
    found = keys.join(listed, (F.shiftright(keys["_num"], BLOCK_BITS) == F.col("_rblk"))
                      & keys["_num"].between(F.col("_rs"), F.col("_re")), "inner")
    found = found.select("_num", *[F.col(f"_p_{p}") for p in payload])
    joined = facts.join(found, key == found["_num"], "left")
    return joined.select(*[facts[c] for c in facts.columns], *renames)
