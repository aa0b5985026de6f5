"""Audiences for campaigns: keeping a platform's copy current, and finding more of the same."""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.operators.joins import sized_broadcast


def stored_audience(decoded: DataFrame, tags: list[str], min_weight: float) -> DataFrame:
    """Ids (``id``) of the stored profiles whose weights, as stored, reach
    ``min_weight`` on every listed tag."""
    reached = [F.coalesce(F.try_element_at("tags", F.lit(t)) >= min_weight, F.lit(False)) for t in tags]
    return decoded.where(reduce(and_, reached, F.lit(True))).select(F.explode("ids").alias("id"))


def audience_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Ids to ``add`` to the old audience or to ``remove`` from it to get the new one.

    Both are tables with the column ``id``, in which ids may repeat; empty ids
    don't count.
    """
    both = old.select("id", F.lit(False).alias("_new")).unionByName(new.select("id", F.lit(True).alias("_new")))
    sides = both.where(F.col("id") != "").groupBy("id").agg(F.min("_new").alias("_all_new"), F.max("_new").alias("_any_new"))
    return (sides.where(F.col("_all_new") == F.col("_any_new"))
            .select("id", F.when(F.col("_any_new"), "add").otherwise("remove").alias("action")))


def lookalikes(profiles: DataFrame, seed: DataFrame, ignored: list[str]) -> DataFrame:
    """How closely every profile outside ``seed`` resembles those in it.

    ``profiles`` has ``profile_id``, ``tag`` and ``weight``; ``seed`` lists profile
    ids.  Without the ``ignored`` tags, a profile is the vector of its weights,
    brought to length 1.  ``score`` is the cosine between it and the mean of the
    seed's vectors; 0 if either has no weight left.

    Only the seed's mean, one row for each of its tags, meets the profiles.
    """
    weight = F.when(F.col("tag").isin(*ignored), 0.0).otherwise(F.col("weight"))
    length = F.sqrt(F.sum(weight * weight).over(Window.partitionBy("profile_id")))
    units = profiles.select("profile_id", "tag", F.when(length > 0, weight / length).otherwise(0.0).alias("_part"))
    seed = seed.select("profile_id").distinct()
    total = units.join(seed, "profile_id", "left_semi").groupBy("tag").agg(F.sum("_part").alias("_centre"))
    total = sized_broadcast(total)  # the mean but for its length, which a cosine doesn't depend on
    reach = math.sqrt(total.agg(F.sum(F.col("_centre") * F.col("_centre"))).first()[0] or 0.0)
    shared = F.sum(F.col("_part") * F.coalesce("_centre", F.lit(0.0)))
    cosine = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), shared / reach)) if reach else F.lit(0.0)
    return (units.join(seed, "profile_id", "left_anti").join(total, "tag", "left")
            .groupBy("profile_id").agg(cosine.alias("score")))
