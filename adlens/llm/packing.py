"""Best-fit packing of documents into fixed-length training sequences.

Documents go, longest first, into the open bin with the least room that still
holds them.  A bin carries two bitmaps: the duplicate clusters it has, and how
many documents it has of each source.  If the tightest bin conflicts, the
search goes on to the next tighter one until a compatible bin is found; a new
bin is opened only when there is none.

Documents are dealt at random into groups that are packed side by side, so the
work spreads whatever the sources or clusters look like.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Hashable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Documents packed together, about; a few thousand fill bins nearly as well as all would.
GROUP_ROWS = 5_000


def pack_group(sizes: Sequence[int], sources: Sequence[Hashable], clusters: Sequence[Hashable], capacity: int,
               per_source: int) -> list[tuple[int, int]]:
    """Bin and offset of each document; sizes are from 1 to ``capacity``.

    A bin has at most one document of a cluster and ``per_source`` of a source.
    """
    shared = [c for c, n in Counter(clusters).items() if n > 1 and c is not None]
    cluster_bit = {c: 1 << i for i, c in enumerate(shared)}
    source_at = {s: i * per_source for i, s in enumerate(dict.fromkeys(sources))}
    full = (1 << per_source) - 1
    open_bins: list[tuple[int, int]] = []  # room and number, in order
    in_clusters: list[int] = []
    in_sources: list[int] = []
    placed = [(0, 0)] * len(sizes)
    for d in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size, at, bit = sizes[d], source_at[sources[d]], cluster_bit.get(clusters[d], 0)
        k = bisect_left(open_bins, (size, -1))
        while k < len(open_bins):
            b = open_bins[k][1]
            if not in_clusters[b] & bit and (in_sources[b] >> at) & full != full:
                break
            k += 1
        if k < len(open_bins):
            room, b = open_bins.pop(k)
        else:
            room, b = capacity, len(in_clusters)
            in_clusters.append(0)
            in_sources.append(0)
        placed[d] = (b, capacity - room)
        in_clusters[b] |= bit
        used = (in_sources[b] >> at) & full
        in_sources[b] |= (used << 1 | 1) << at  # used slots are a run of ones
        if room > size:
            insort(open_bins, (room - size, b))
    return placed


def pack(docs: DataFrame, capacity: int = 4096, per_source: int = 4, key: str = "doc_id") -> DataFrame:
    """Place every document of ``docs`` (``key``, ``source``, ``cluster``, ``size``).

    Returns ``key``, ``first`` (the piece's first unit within the document),
    ``size``, ``bin`` and ``offset``.  A document above ``capacity`` is cut into
    pieces that fill bins of their own and a last one that is packed with
    others; the pieces hold all of it.  A document of size 0 takes no room and
    gets a row with a null bin.  A null cluster conflicts with nothing; a null
    source is a source.
    """
    groups = 1 + docs.count() // GROUP_ROWS
    pieces = F.sequence(F.lit(0).cast("bigint"), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(capacity).cast("bigint"))
    cut = docs.select(F.col(key), "source", "cluster", "size",
                      F.pmod(F.xxhash64(key), F.lit(groups)).alias("_group"), F.explode(pieces).alias("first"))
    cut = cut.withColumn("size", F.least(F.col("size") - F.col("first"), F.lit(capacity)))
    rows = cut.select(key, "first", "size", "source", "cluster", "_group")
    types = dict(rows.dtypes)

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["size", key, "first"], kind="stable", ascending=[False, True, True])
        some = group[group["size"] > 0]
        values = [[None if pd.isna(v) else v for v in some[c]] for c in ("source", "cluster")]
        placed = pack_group(some["size"].tolist(), *values, capacity, per_source)
        out = group[[key, "first", "size"]].copy()
        first_bin = int(group["_group"].iloc[0]) << 32
        out["bin"] = pd.Series([first_bin + b for b, _ in placed], index=some.index, dtype="Int64")
        out["offset"] = pd.Series([o for _, o in placed], index=some.index, dtype="Int64")
        return out

    return rows.groupBy("_group").applyInPandas(
        run, f"`{key}` {types[key]}, first bigint, size bigint, bin bigint, offset bigint")
