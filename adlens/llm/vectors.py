"""Tables of vectors as whole-number arrays, for tasks that score many at once.

A component x counts as ``floor(scale * x)``, held within ±``MOST``: scores and
squared distances are then exact in 64-bit floats, for up to 128 components or
for any number of them in vectors of about unit length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST = 1 << 23
#: Queries that are sent to all tasks at once.
WAVE_ROWS = 20_000
#: Pairs of a row and a query that a task scores at once.
TILE = 4_000_000


def usable_rows(vectors: DataFrame, key: str, vector: str, keep: tuple[str, ...] = (), parts: int = 1) -> tuple[DataFrame, int]:
    """``id``, the columns ``keep`` and ``vector`` (of doubles) of the rows that
    take part, and the vectors' length.

    These have an id and a vector without null or non-finite components, of
    the table's most common length that is a multiple of ``parts``.  Without
    any such row the length is 0.
    """
    rows = vectors.select(F.col(key).cast("bigint").alias("id"), *keep, F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: F.abs(x) < float("inf"))
    rows = rows.where(F.col("id").isNotNull() & finite)
    size = F.size("vector")
    common = (rows.where((size > 0) & (size % parts == 0)).groupBy(size.alias("size")).count()
              .orderBy(F.desc("count"), "size").first())
    length = common["size"] if common else 0
    return rows.where(size == length), length


def whole_numbers(column: pa.Array | pa.ChunkedArray, length: int, scale: int) -> np.ndarray:
    """The vectors of ``usable_rows`` as a matrix of whole numbers."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return np.clip(np.floor(column.flatten().to_numpy(zero_copy_only=False) * scale), -MOST, MOST).reshape(-1, length)


def waves(rows: DataFrame, wave_rows: int = WAVE_ROWS) -> Iterator[pa.Table]:
    """The rows in parts of about ``wave_rows``, cut by the hash of their id.

    Each part is small enough for the driver and for every task, however many
    parts there are.  Of rows that share an id one is taken.
    """
    others = [c for c in rows.columns if c != "id"]
    single = rows.groupBy("id").agg(F.min(F.struct(*others)).alias("_row")).select("id", "_row.*")
    n = math.ceil(single.count() / wave_rows)
    for k in range(n):
        yield single.where(F.pmod(F.xxhash64("id"), F.lit(n)) == k).orderBy("id").toArrow()


def tiles(rows: int, queries: int) -> Iterator[slice]:
    """Ranges of queries of which each makes about ``TILE`` pairs with ``rows``."""
    width = max(1, TILE // max(1, rows))
    return (slice(k, k + width) for k in range(0, queries, width))


def leading(group: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of each group's first ``k`` entries, by greater score, then
    smaller id; the groups and their entries come in order."""
    order = np.lexsort((ids, -score, group))
    return order[places(group[order]) < k]


def places(group: np.ndarray) -> np.ndarray:
    """Each entry's place within its group, from 0, where groups stand together."""
    new = np.ones(len(group), bool)
    new[1:] = group[1:] != group[:-1]
    starts = np.flatnonzero(new)
    return np.arange(len(group)) - np.repeat(starts, np.diff(np.append(starts, len(group))))
