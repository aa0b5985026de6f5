"""Mixing sources to target weights by systematic sampling.

A source's target is shared out over its documents as expected copies.  The
documents stand in order of size, the expected copies are summed along that
order from one random offset, and a document is emitted once for each whole
number its step crosses.  Neighbours in the order have about the same size,
so the words taken differ from the target by about one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Documents that one task puts in order, about.
GROUP_ROWS = 200_000
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """Words between white space; a null text has none."""
    words = F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(WORD), F.lit(0))
    return F.size(words).cast("bigint")


def share_targets(sizes: DataFrame, share: float, most: float) -> DataFrame:
    """``target`` for each row of ``source``, ``size`` and ``weight``.

    The targets sum to ``share`` of all sizes and are in proportion to the
    weights, except that none is above ``most`` times its size; what such a
    source can't take goes to the others by weight, until none is above.
    """
    if share > most:
        raise ValueError("the share asked for is more than the sources may give")
    room = F.col("size") * F.lit(float(most))
    order = Window.orderBy(room / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    full = F.coalesce(F.sum(room).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weights_left = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    # The amount for each unit of weight if all sources before this one are full; the largest is the one that fits.
    level = (F.sum("size").over(everything) * F.lit(float(share)) - full) / weights_left
    return (sizes.withColumn("_level", level).withColumn("_level", F.max("_level").over(everything))
            .withColumn("target", F.least(room, F.col("_level") * F.col("weight"))).drop("_level"))


def cycling_weights(sizes: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Add ``weight``: the given weights in turn, sources by code point, null last."""
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    return sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place + 1))


def mix(docs: DataFrame, targets: DataFrame, key: str = "doc_id", seed: int = 11) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to every row of ``docs``.

    ``docs`` has ``source`` and ``size``; ``targets`` has a row of ``source``,
    ``size`` and ``target`` for each source.  ``copies`` is how often the mix
    takes the document, 0 included: one of the two whole numbers beside target
    / source size.  The same rows and seed give the same copies, but rows that
    repeat key and size may swap theirs.  A null source is a source like any
    other; a source of no words is taken 0 times.  Existing columns of the three
    names are replaced.
    """
    docs = docs.drop("source_size", "target", "copies")
    parts = 1 + docs.count() // GROUP_ROWS
    group = ["source", "_class", "_part"]
    placed = (docs.withColumn("_class", F.floor(F.log2(F.col("size") + 1) * 8).cast("int"))
              .withColumn("_part", F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(parts)).cast("int")))
    earlier = Window.partitionBy("source").orderBy("_class", "_part").rowsBetween(Window.unboundedPreceding, -1)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.col("source"), F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    plan = (placed.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
            .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).alias("p")
            .join(targets.select(F.col("source").alias("_source"), F.col("size").alias("source_size"), "target"),
                  F.col("source").eqNullSafe(F.col("_source")))
            .select(*[F.col(c).alias(f"_{c}_") for c in group], "_before", "source_size", "target",
                    rate.alias("_rate"), offset.alias("_offset")))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}_")) for c in group]
    place = F.col("_before") + F.row_number().over(Window.partitionBy(*group).orderBy("size", key))
    upto = F.floor(F.col("_offset") + F.col("_rate") * F.col("_place"))
    upto_last = F.floor(F.col("_offset") + F.col("_rate") * (F.col("_place") - 1))
    return (placed.join(plan, same[0] & same[1] & same[2]).withColumn("_place", place)
            .select(*[F.col(f"`{c}`") for c in docs.columns], "source_size", "target",
                    (upto - upto_last).cast("int").alias("copies")))


def source_targets(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Each source's ``size`` and ``target`` from the documents' sizes."""
    sizes = docs.groupBy("source").agg(F.sum("size").alias("size"))
    return share_targets(cycling_weights(sizes, weights), share, most)
