"""A quality classifier from two views that teach each other.

One view reads a document's text, the other only its metadata.  Both start from
the labelled documents.  In each round either view labels the unlabelled ones it
is surest of, and the other learns from them.  At the end each view's scores are
calibrated on labelled documents kept apart, and both are weighed into one
probability, so a view that tells little counts little.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from adlens.llm.arrow_text import Hasher, pieces, text_bytes, word_spans
from adlens.llm.stored import sampled

TEXT_BITS, META_SLOTS, VARIETY = 16, 4096, 16
#: Shares of single triples are small; this brings them to the size of the other features.
SHARP = 30.0

#: Probability from which a view's own label may teach the other view.
SURE = 0.95

#: Row, feature and value of every entry that isn't 0.
Sparse = tuple[np.ndarray, np.ndarray, np.ndarray]


def text_parts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document and feature of every hashed byte triple, and each document's
    feature for its share of distinct words, in sixteenths."""
    data, offsets = text_bytes(texts)
    n = len(texts)
    hasher = Hasher(data)
    grams = (hasher.every(3) >> np.uint64(64 - TEXT_BITS)).astype(np.int64)
    starts, ends, of = word_spans(data, offsets)
    kinds = np.unique((hasher.spans(starts, ends) >> np.uint64(24)) | (of.astype(np.uint64) << np.uint64(40)))
    distinct = np.bincount((kinds >> np.uint64(40)).astype(np.int64), minlength=n)
    variety = np.minimum(distinct * VARIETY // np.maximum(np.bincount(of, minlength=n), 1), VARIETY - 1)
    return np.repeat(np.arange(n), np.diff(offsets))[:len(grams)], grams, (1 << TEXT_BITS) + variety


def text_matrix(texts: pa.Array) -> Sparse:
    """The text view's features: triples as shares of the document's, one for its variety.

    Built piece by piece in narrow types: the sample's texts are many times
    smaller than their positions would be.
    """
    parts, start = [], 0
    for piece in pieces([pa.RecordBatch.from_arrays([texts], names=["text"])]):
        doc, feature, value = _piece_matrix(piece.column(0))
        parts.append(((doc + start).astype(np.int32), feature.astype(np.int32), value.astype(np.float32)))
        start += piece.num_rows
    return tuple(np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))


def _piece_matrix(texts: pa.Array) -> Sparse:
    doc, grams, variety = text_parts(texts)
    pair, counts = np.unique((doc << TEXT_BITS) | grams, return_counts=True)
    doc, n = pair >> TEXT_BITS, len(texts)
    share = SHARP * counts / np.maximum(np.bincount(doc, counts, n), 1)[doc]
    return (np.concatenate([doc, np.arange(n)]), np.concatenate([pair & ((1 << TEXT_BITS) - 1), variety]),
            np.concatenate([share, np.ones(n)]))


def text_logits(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    doc, grams, variety = text_parts(texts)
    n = len(texts)
    sums, counts = np.bincount(doc, weights[grams], n), np.bincount(doc, minlength=n)
    return SHARP * sums / np.maximum(counts, 1) + weights[variety] + weights[-1]


def metadata_slots(names: list[str], length: str | None = None) -> Column:
    """The metadata view's features: a slot for each column's value, and one
    for the size class of the ``length`` column.  Null is a value."""
    parts = [F.concat(F.lit(f"{c}="), F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("\0"))) for c in names]
    if length:
        size = F.floor(F.log2(F.greatest(F.coalesce(F.col(f"`{length}`"), F.lit(0)), F.lit(0)) + 1) * 2)
        parts.append(F.concat(F.lit(f"{length}~"), size.cast("string")))
    return F.array(*[F.pmod(F.xxhash64(p), F.lit(META_SLOTS)).cast("int") for p in parts])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def regress(x: Sparse, rows: np.ndarray, y: np.ndarray, slots: int, steps: int = 150, decay: float = 1e-4) -> np.ndarray:
    """Logistic regression on the given rows, both classes weighing the same;
    the last weight is the constant."""
    place = np.full(int(max(x[0].max(initial=0), rows.max(initial=0))) + 1, -1)
    place[rows] = np.arange(len(rows))
    mine = place[x[0]] >= 0
    doc, feature, value = place[x[0][mine]], x[1][mine], x[2][mine]
    share = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1))
    w, past = np.zeros(slots + 1), np.full(slots + 1, 1e-8)
    for _ in range(steps):
        error = (y - _sigmoid(np.bincount(doc, w[feature] * value, len(rows)) + w[-1])) * share
        g = np.append(np.bincount(feature, error[doc] * value, slots), error.sum()) - decay * w
        past += g * g
        w += 0.5 * g / np.sqrt(past)
    return w


def logits(x: Sparse, n: int, w: np.ndarray) -> np.ndarray:
    return np.bincount(x[0], w[x[1]] * x[2], n) + w[-1]


@dataclass
class TwoViews:
    """Weights of both views, and scale, shift and share of each in the sum."""

    text: np.ndarray
    meta: np.ndarray
    scales: np.ndarray
    constant: float


def _calibrated(scores: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic weights (none below 0) and constant for columns of scores."""
    w, b = np.zeros(scores.shape[1]), 0.0
    spread = np.maximum(scores.std(axis=0), 1e-6)
    for _ in range(2000):
        error = y - _sigmoid(scores / spread @ w + b)
        w = np.maximum(w + 0.5 * (error @ (scores / spread) / len(y) - 0.001 * w), 0)
        b += 0.5 * error.mean()
    return w / spread, b


def cotrain(text: Sparse, meta: Sparse, labels: np.ndarray, rounds: int = 3, confident: float = 0.1) -> TwoViews:
    """Learn from ``labels``: 1 good, 0 poor, -1 unknown.

    In each round a view hands over up to ``confident`` of the unlabelled rows,
    half from either end of its scores, if it is ``SURE`` of them.  A quarter of the labelled rows is kept apart
    to calibrate.  Labels of one kind only give a model that says so for all.
    """
    n, known = len(labels), np.flatnonzero(labels >= 0)
    if len(set(labels[known])) < 2:
        sure = 0.0 if not len(known) else (4.0 if labels[known[0]] else -4.0)
        return TwoViews(np.zeros((1 << TEXT_BITS) + VARIETY + 1), np.zeros(META_SLOTS + 1), np.zeros(2), sure)
    apart, taught = known[::4], np.setdiff1d(known, known[::4])
    if len(set(labels[apart])) < 2 or len(set(labels[taught])) < 2:
        apart = taught = known
    views, slots = (text, meta), ((1 << TEXT_BITS) + VARIETY, META_SLOTS)
    given = [dict(zip(taught, labels[taught])) for _ in views]
    free = labels < 0
    for r in range(rounds + 1):
        weights = [regress(x, np.array(list(g)), np.array(list(g.values())), s) for x, g, s in zip(views, given, slots)]
        if r == rounds:
            break
        for teacher, pupil in ((0, 1), (1, 0)):
            scores = logits(views[teacher], n, weights[teacher])
            left = np.array([i for i in np.flatnonzero(free) if i not in given[pupil]], int)
            order, k = left[np.argsort(scores[left], kind="stable")], int(len(left) * confident / 2)
            sure = _sigmoid(scores)
            given[pupil].update({i: 0 for i in order[:k] if sure[i] < 1 - SURE})
            given[pupil].update({i: 1 for i in order[len(order) - k:] if sure[i] > SURE})
    both = np.stack([logits(x, n, w) for x, w in zip(views, weights)], axis=1)
    scales, constant = _calibrated(both[apart], labels[apart])
    return TwoViews(*weights, scales, constant)


def fit_on_sample(docs: DataFrame, labels: DataFrame, metadata: Column, rows: int = 3000, max_chars: int = 20_000,
                  key: str = "doc_id", text: str = "text") -> TwoViews:
    """Co-train on at most ``rows`` labelled and ``rows`` unlabelled documents.

    ``labels`` has ``key`` and ``good``: 1, 0 or null.  The documents are those
    whose key hashes lowest, without texts above ``max_chars``; only they reach
    the driver.
    """
    short = docs.where(F.length(text) <= max_chars).select(key)
    known = labels.where(F.col("good").isNotNull()).select(key, F.col("good").cast("int").alias("good"))
    taught = sampled(docs, key, short.join(known, key, "left_semi"), rows)
    others = sampled(docs, key, short.join(known, key, "left_anti"), rows)
    chosen = taught.unionByName(others).select(key, F.col(text).alias("_text"), metadata.alias("_meta")).toPandas()
    good = known.where(F.col(key).isin(chosen[key].tolist())).toPandas().drop_duplicates(key)
    sample = chosen.merge(good, on=key, how="left").sort_values(key, ignore_index=True)
    slots = sample["_meta"].tolist()
    doc = np.repeat(np.arange(len(slots)), [len(s) for s in slots]).astype(int)
    meta = (doc, np.concatenate(slots).astype(int) if slots else doc, np.ones(len(doc)))
    found = sample["good"].astype("float").fillna(-1).to_numpy().astype(int)
    return cotrain(text_matrix(pa.array(sample["_text"], pa.string())), meta, found)


def score(docs: DataFrame, model: TwoViews, metadata: Column, text: str = "text") -> DataFrame:
    """Every row of ``docs`` with ``text_score``, ``meta_score``, ``score`` and
    ``kept`` in place of its text.

    The first two are the views' own probabilities that the document is good,
    ``score`` is the joint one, and ``kept`` means it is a half or more.  A null
    text counts as empty; the metadata still speaks for it.  Existing columns
    of these names are replaced.
    """
    names = ["text_score", "meta_score", "score"]
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rest = [c for c in docs.columns if c not in (*names, "kept", "_meta", text)]
    given = docs.select(*[F.col(f"`{c}`") for c in rest], F.col(f"`{text}`"), metadata.alias("_meta"))
    schema = StructType([*given.select(*[f"`{c}`" for c in rest]).schema.fields,
                         *[StructField(c, DoubleType()) for c in names]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in pieces(batches, text):
            slots = batch.column("_meta")
            doc = np.repeat(np.arange(len(slots)), slots.value_lengths().to_numpy(zero_copy_only=False))
            feature = slots.flatten().to_numpy(zero_copy_only=False)
            views = np.stack([text_logits(batch.column(text), m.text),
                              logits((doc, feature, np.ones(len(doc))), len(slots), m.meta)], axis=1)
            found = [*_sigmoid(views).T, _sigmoid(views @ m.scales + m.constant)]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in rest], *[pa.array(f) for f in found]],
                                             names=schema.names)

    return given.mapInArrow(run, schema).withColumn("kept", F.col("score") >= 0.5)
