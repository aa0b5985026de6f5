"""Exact nearest vectors by a vector-approximation file.

Every vector is stored beside a coarse copy: for each component the number of
the cell that holds it, in one byte.  A first pass reads the cells alone and
bounds all scores from below, which gives every query a score that its last
result reaches at least.  The second pass bounds the scores from above and
reads exact vectors, the most promising ones first, until no other vector can
be among a query's results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.stored import stored
from adlens.llm.vectors import WAVE_ROWS, leading, places, tiles, usable_rows, waves, whole_numbers

CELLS = 64
#: Rows whose cells share one set of borders.
BLOCK_ROWS = 16_384
#: Exact vectors read at once.
READ_ROWS = 100_000

FILE = "ids binary, cells binary, borders binary, vectors binary"


def cells_of(x: np.ndarray, cells: int = CELLS) -> tuple[np.ndarray, np.ndarray]:
    """Each component's cell, and the cells' borders by component.

    Cell c holds the whole numbers from border c to below border c + 1; the
    cells of a component hold about equally many rows.
    """
    ordered = np.sort(x, axis=0)
    inner = ordered[np.arange(1, cells) * len(x) // cells]
    borders = np.concatenate([ordered[:1], inner, ordered[-1:] + 1]).T
    return np.stack([np.searchsorted(b[1:-1], column, side="right") for b, column in zip(borders, x.T)], axis=1), borders


def write_file(rows: DataFrame, length: int, scale: int) -> DataFrame:
    """The approximation file of ``usable_rows``: blocks of rows, by column."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in (*batches, None):
            if batch is not None and batch.num_rows:
                held.append((batch["id"].to_numpy(), whole_numbers(batch["vector"], length, scale)))
            if held and (batch is None or sum(len(ids) for ids, _ in held) >= BLOCK_ROWS):
                ids, x = (np.concatenate(part) for part in zip(*held))
                cells, borders = cells_of(x)
                block = (ids, cells.astype(np.uint8), borders.astype(np.int32), x.astype(np.int32))
                yield pa.RecordBatch.from_arrays([pa.array([part.tobytes()], pa.binary()) for part in block],
                                                 names=["ids", "cells", "borders", "vectors"])
                held = []

    return stored(rows.select("id", "vector").mapInArrow(run, FILE), "vector_cells")


def _blocks(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple]:
    """Each block's ids, its cells' middles and half widths, and exact vectors if read."""
    for batch in batches:
        for row in batch.to_pylist():
            borders = np.frombuffer(row["borders"], np.int32).reshape(length, -1)
            cells = np.frombuffer(row["cells"], np.uint8).reshape(-1, length)
            of = np.arange(length)
            low, high = borders[of, cells], borders[of, cells.astype(np.int64) + 1] - 1
            exact = np.frombuffer(row["vectors"], np.int32).reshape(-1, length) if "vectors" in row else None
            yield np.frombuffer(row["ids"], np.int64), (low + high) / 2, (high - low) / 2, exact


def read_exact(ids: np.ndarray, x: np.ndarray, q: np.ndarray, upper: np.ndarray, least: np.ndarray,
               k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, id and score of every query's ``k`` best rows that reach
    ``least``, reading rows by their upper bounds until none can follow."""
    row, query = np.nonzero(upper >= least)
    bound = upper[row, query]
    order = np.lexsort((-bound, query))
    row, query, bound = row[order], query[order], bound[order]
    least, found, reach = least.copy(), (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)), 4 * k
    while len(row):
        near = places(query) < reach
        for part in np.array_split(np.flatnonzero(near), near.sum() // READ_ROWS + 1):
            score = np.einsum("ij,ij->i", x[row[part]].astype(float), q[query[part]])
            new = [np.concatenate(both) for both in zip(found, (query[part], ids[row[part]], score))]
            best = leading(new[0], new[2], new[1], k)
            found = tuple(column[best] for column in new)
        last = places(found[0]) == k - 1
        least[found[0][last]] = np.maximum(least[found[0][last]], found[2][last])
        on = ~near & (bound >= least[query])
        row, query, bound, reach = row[on], query[on], bound[on], 4 * reach
    return found


def search(vectors: DataFrame, queries: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding",
           scale: int = 256, wave_rows: int = WAVE_ROWS) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of the ``k`` rows
    with the greatest inner product with each row that meets ``queries``.

    A query's own row is no result, nor is any row with its id; equal scores
    come by smaller id.  Rows that ``vectors.usable_rows`` leaves out neither
    ask nor answer.  With fewer rows than ``k``, all are returned; an empty
    table gives none.
    """
    spark = vectors.sparkSession
    rows, length = usable_rows(vectors.withColumn("_asks", queries), key, vector, ("_asks",))
    result = spark.createDataFrame([], "query_id bigint, vec_id bigint, score bigint")
    if length:
        file = write_file(rows, length, scale)
        for wave in waves(rows.where("_asks").drop("_asks"), wave_rows):
            asking = spark.sparkContext.broadcast((wave["id"].to_numpy(), whole_numbers(wave["vector"], length, scale)))
            found = stored(_answers(file, asking, _least_scores(file, asking, length, k), length, k), "nearest_vectors")
            asking.destroy()
            result = result.unionByName(found)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (result.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _least_scores(file: DataFrame, asking, length: int, k: int) -> np.ndarray:
    """For each query a score that ``k`` rows reach: the best ``k``-th lower
    bound of any task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        qids, q = asking.value
        best = np.full((k, len(q)), -np.inf)
        for ids, middle, half, _ in _blocks(batches, length):
            for part in tiles(len(ids), len(q)):
                lower = middle @ q[part].T - half @ np.abs(q[part]).T
                lower[ids[:, None] == qids[part]] = -np.inf
                both = np.concatenate([best[:, part], lower])
                best[:, part] = np.partition(both, len(both) - k, axis=0)[-k:]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(q))), pa.array(best.min(axis=0))], names=["query", "least"])

    bounds = file.select("ids", "cells", "borders").mapInArrow(run, "query bigint, least double")
    found = bounds.groupBy("query").agg(F.max("least").alias("least")).toArrow()
    least = np.full(len(asking.value[0]), -np.inf)
    least[found["query"].to_numpy()] = found["least"].to_numpy()
    return least


def _answers(file: DataFrame, asking, least: np.ndarray, length: int, k: int) -> DataFrame:
    """Each task's best rows for each query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (qids, q), reached = asking.value, least.copy()
        best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        for ids, middle, half, exact in _blocks(batches, length):
            new = [best]
            for part in tiles(len(ids), len(q)):
                upper = middle @ q[part].T + half @ np.abs(q[part]).T
                upper[ids[:, None] == qids[part]] = -np.inf
                query, answer, score = read_exact(ids, exact, q[part], upper, np.maximum(reached[part], -1e300), k)
                new.append((query + part.start, answer, score))
            all_found = [np.concatenate(column) for column in zip(*new)]
            best = tuple(column[leading(all_found[0], all_found[2], all_found[1], k)] for column in all_found)
            last = places(best[0]) == k - 1
            reached[best[0][last]] = np.maximum(reached[best[0][last]], best[2][last])
        yield pa.RecordBatch.from_arrays([pa.array(qids[best[0]]), pa.array(best[1]), pa.array(best[2].astype(np.int64))],
                                         names=["query_id", "vec_id", "score"])

    return file.mapInArrow(run, "query_id bigint, vec_id bigint, score bigint")
