"""Hard negatives for embedding training, by a threshold join on inner products.

Only rows that can reach a score are looked at.  An index of each batch of rows
holds their leading components; it leaves out a row's trailing ones when their
norm is too small to lift any query to its threshold.  Partial scores are summed
a few components at a time, and a row is dropped once the norms of what remains
can't close the gap.

A query's threshold starts high and is lowered until its windows are full, so
hardly any pair is scored that isn't returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.stored import stored
from adlens.llm.vectors import WAVE_ROWS, leading, places, tiles, usable_rows, waves, whole_numbers

#: Components whose products are summed before rows are pruned.
STEP = 8
#: Thresholds for positives, as shares of the query's product with itself, and
#: for negatives, as shares of the positive's score; the last search has none.
POSITIVE_STEPS, NEGATIVE_STEPS = (0.5, 0.35, 0.25), (0.75, 0.6, 0.45)


def reaching(x: np.ndarray, q: np.ndarray, least: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, query and inner product of all ``allowed`` pairs whose product is at
    least the query's ``least``."""
    weight = np.argsort(-np.abs(x).sum(axis=0), kind="stable")
    x, q = x[:, weight], q[:, weight]
    cuts = np.arange(0, x.shape[1], STEP)

    def trailing(a: np.ndarray) -> np.ndarray:
        """Norms of each row from every cut on; the last is 0."""
        squares = np.add.reduceat(a * a, cuts, axis=1)[:, ::-1].cumsum(axis=1)[:, ::-1]
        return np.sqrt(np.hstack([squares, np.zeros((len(a), 1))])) * (1 + 1e-9)

    rest_x, rest_q = trailing(x), trailing(q)
    with np.errstate(divide="ignore", invalid="ignore"):
        needed = np.where(least[:, None] > 0, least[:, None] / rest_q, 0)[:, :-1].min(axis=0, initial=np.inf)
    depth = (rest_x[:, :-1] >= needed).sum(axis=1)
    live = np.flatnonzero(depth)
    total, found = np.zeros((len(live), len(q))), []
    for k, cut in enumerate(cuts, 1):
        total += x[live, cut:cut + STEP] @ q[:, cut:cut + STEP].T
        possible = (total + np.outer(rest_x[live, k], rest_q[:, k]) >= least) & allowed[live]
        done = depth[live] == k
        row, query = np.nonzero(possible & done[:, None])
        score = total[row, query]
        if cut + STEP < x.shape[1] and len(row):  # add what the index left out
            for part in np.array_split(np.arange(len(row)), len(row) // 100_000 + 1):
                score[part] += np.einsum("ij,ij->i", x[live[row[part]], cut + STEP:], q[query[part], cut + STEP:])
        enough = score >= least[query]
        found.append((live[row[enough]], query[enough], score[enough]))
        on = ~done & possible.any(axis=1)
        if not on.all():
            live, total = live[on], total[on]
    return tuple(np.concatenate(column) for column in zip(*found))


def _hits(rows: DataFrame, asking, length: int, scale: int, same: bool, k: int) -> DataFrame:
    """Each task's ``k`` best rows for every window.

    A window is a range of scores that one query asks for, among rows with the
    query's label (``same``) or with others.  Query i has the windows, or slots,
    from ``i`` times their number on.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, qids, qlabels, q, low, high = asking.value
        n, wide = low.shape
        least = low.min(axis=1)
        best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        for batch in batches:
            ids, labels, x = batch["id"].to_numpy(), batch["label"].to_numpy(), whole_numbers(batch["vector"], length, scale)
            new = [best]
            for part in tiles(len(ids), n):
                allowed = ((labels[:, None] == qlabels[part]) == same) & (ids[:, None] != qids[part])
                row, query, score = reaching(x, q[part], least[part], allowed)
                query += part.start
                for w in range(wide):
                    inside = (score >= low[query, w]) & (score <= high[query, w])
                    new.append((query[inside] * wide + w, ids[row[inside]], score[inside]))
            found = [np.concatenate(column) for column in zip(*new)]
            first = leading(found[0], found[2], found[1], k)
            best = tuple(column[first] for column in found)
            # once all windows of a query are full, only better rows count
            last, full = np.where(low <= high, -np.inf, np.inf).ravel(), places(best[0]) == k - 1
            last[best[0][full]] = best[2][full]
            least = np.maximum(least, last.reshape(n, wide).min(axis=1))
        slot = numbers[best[0] // wide] * wide + best[0] % wide
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(best[1]), pa.array(best[2].astype(np.int64))],
                                         names=["slot", "id", "score"])

    return rows.mapInArrow(run, "slot bigint, id bigint, score bigint")


def fill_windows(rows: DataFrame, wave: tuple, low: np.ndarray, high: np.ndarray, steps: list[np.ndarray], length: int,
                 scale: int, same: bool, k: int) -> DataFrame:
    """``slot``, ``rank`` from 1, ``id`` and ``score`` of the first ``k`` rows of
    every window, all if fewer; a window has the scores from ``low`` to ``high``.

    ``steps`` are the thresholds to try before ``low`` itself.  Only windows that
    one leaves short are searched again.
    """
    spark = rows.sparkSession
    order = Window.partitionBy("slot").orderBy(F.desc("score"), "id")
    open_, results = low <= high, []
    for step in (*steps, low):
        at = np.flatnonzero(open_.any(axis=1))
        if not len(at) and results:
            break
        bottom = np.where(open_, np.maximum(low, np.minimum(step, high)), np.inf)
        asking = spark.sparkContext.broadcast((at, *[a[at] for a in (*wave, bottom, np.where(open_, high, -np.inf))]))
        hits = _hits(rows, asking, length, scale, same, k).withColumn("rank", F.row_number().over(order))
        found = stored(hits.where(F.col("rank") <= k).select("slot", "rank", "id", "score"), "window_hits")
        asking.destroy()
        if step is low:
            results.append(found)
            break
        full = found.where(F.col("rank") == k).select("slot")
        results.append(found.join(full, "slot", "left_semi").select(*found.columns))
        open_ = open_.copy()
        open_.ravel()[full.toArrow()["slot"].to_numpy()] = False
    return reduce(DataFrame.unionByName, results)


def mine(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
         key: str = "vec_id", vector: str = "embedding", label: str = "label", scale: int = 256,
         wave_rows: int = WAVE_ROWS) -> DataFrame:
    """Rows that look like an anchor's positives but have another label.

    A score is the inner product with the anchor; greater ones come first, equal
    ones by smaller id.  An anchor is a row that meets ``anchors``; its positives
    are the first other rows with its label.  For each positive this returns the
    first ``negatives`` rows of other labels that score from ``low`` to ``high``
    percent of it: ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without a label and rows that ``vectors.usable_rows`` leaves out are
    neither.  Where fewer rows qualify, all are returned, or none.
    """
    spark = vectors.sparkSession
    given = vectors.select(F.col(key).alias("_id"), F.col(label).cast("bigint").alias("label"), F.col(vector).alias("_vector"),
                           anchors.alias("_asks")).where(F.col("label").isNotNull())
    rows, length = usable_rows(given, "_id", "_vector", ("label", "_asks"))
    result = spark.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, "
                                       "negative_score bigint")
    for part in waves(rows.where("_asks").drop("_asks"), wave_rows) if length else ():
        q = whole_numbers(part["vector"], length, scale)
        wave = (part["id"].to_numpy(), part["label"].to_numpy(), q)
        own, every = (q * q).sum(axis=1)[:, None], np.full((len(q), 1), np.inf)
        like = fill_windows(rows, wave, -every, every, [np.ceil(f * own) for f in POSITIVE_STEPS], length, scale, True, positives)
        like = like.withColumnRenamed("score", "positive_score").toArrow()
        at, score = like["slot"].to_numpy() * positives + like["rank"].to_numpy() - 1, like["positive_score"].to_numpy()
        bottom, top, scored = np.ones((len(q), positives)), np.zeros((len(q), positives)), np.zeros((len(q), positives))
        bottom.ravel()[at], top.ravel()[at], scored.ravel()[at] = -(-low * score // 100), high * score // 100, score
        steps = [np.ceil(f * scored) for f in NEGATIVE_STEPS]
        unlike = fill_windows(rows, wave, bottom, top, steps, length, scale, False, negatives)
        pairs = pa.table({"slot": at, "anchor_id": wave[0][like["slot"].to_numpy()], "positive_id": like["id"], "positive_score": score})
        named = unlike.join(F.broadcast(spark.createDataFrame(pairs)), "slot").select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
        result = result.unionByName(stored(named, "hard_negatives"))
    return result
