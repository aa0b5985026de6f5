"""Intermediate tables and membership filters shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens import session

#: Slots of the membership filter; each holds 64 bits, so its table has a fixed largest size.
FILTER_SLOTS = 1 << 18


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared work folder and read it back.

    Later steps then start from files that outlive any executor.
    """
    path = session.run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def maybe_member(df: DataFrame, key: Column, members: DataFrame, member_key: Column) -> tuple[DataFrame, DataFrame]:
    """Cut ``df`` in two: rows whose 64-bit hash ``key`` may be among
    ``member_key``, and rows whose hash certainly isn't.

    The members become a bitmap of ``64 * FILTER_SLOTS`` bits, at most
    ``FILTER_SLOTS`` small rows, which is broadcast.  Every member is in the
    first part; some other rows are too, more of them the more members there
    are, so the caller decides on that part exactly.
    """
    def slot(h: Column) -> Column:
        return F.pmod(F.shiftright(h, 6), F.lit(FILTER_SLOTS)).cast("int")

    def bit(h: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), h.bitwiseAND(F.lit(63)).cast("int"))

    bits = (members.select(slot(member_key).alias("_slot"), bit(member_key).alias("_bit"))
            .groupBy("_slot").agg(F.bit_or("_bit").alias("_bits")))
    whole = F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("_row")
    marked = df.select(whole, slot(key).alias("_slot"), bit(key).alias("_bit")).join(F.broadcast(bits), "_slot", "left")
    found = F.coalesce(F.col("_bits").bitwiseAND(F.col("_bit")) != 0, F.lit(False))
    return marked.where(found).select("_row.*"), marked.where(~found).select("_row.*")


def without(df: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``key`` isn't in the table ``dropped``.

    Only rows that the filter can't clear take part in the join, so the others
    don't move.  Rows with a null key stay.
    """
    maybe, clear = maybe_member(df, F.xxhash64(key), dropped, F.xxhash64(key))
    return clear.unionByName(maybe.join(dropped.select(key), key, "left_anti").select(*[F.col(f"`{c}`") for c in df.columns]))


def sampled(docs: DataFrame, key: str, candidates: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` rows of ``docs``: those among ``candidates`` (column
    ``key``) whose key hashes lowest.

    The choice is made on keys alone, so no text moves but the chosen ones'.
    """
    keys = [r[0] for r in candidates.select(key).orderBy(F.xxhash64(key), key).limit(rows).collect()]
    return docs.where(F.col(key).isin(keys)).limit(rows)
