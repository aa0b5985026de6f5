"""Lookup joins against dimensions that grow with the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest dimension that is broadcast, in the bytes it takes when cached.
BROADCAST_BYTES = 64 << 20
_NO_MATCH = "\u0001"


def cached_bytes(df: DataFrame) -> int:
    """Size of a persisted frame, as Spark measured it when it was filled."""
    df.count()
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def sized_broadcast(df: DataFrame, most_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` if its measured size is within ``most_bytes``, else
    ``df``, which is then joined by a shuffle.  Either way it is persisted."""
    df = df.persist()
    return F.broadcast(df) if cached_bytes(df) <= most_bytes else df


def left_lookup(facts: DataFrame, fact_key: str, dim: DataFrame, dim_key: str,
                most_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Left-join ``dim`` (unique on ``dim_key``) onto ``facts``.

    Within ``most_bytes`` the dimension is broadcast and the facts are not
    shuffled.  Above it both sides shuffle on the key, and fact rows with a NULL
    key, which can be most of them, get a spread-out key that matches nothing,
    so they do not pile into one task.
    """
    other = [c for c in dim.columns if c != dim_key]
    d = dim.select(F.col(dim_key).alias("_dk"), *other).persist()
    if cached_bytes(d) <= most_bytes:
        return facts.join(F.broadcast(d), facts[fact_key] == d["_dk"], "left").drop("_dk")
    salted = F.coalesce(F.col(fact_key),
                        F.concat(F.lit(_NO_MATCH), F.xxhash64(*[F.col(c) for c in facts.columns]).cast("string")))
    f = facts.withColumn("_fk", salted)
    return f.join(d, f["_fk"] == d["_dk"], "left").drop("_fk", "_dk")
