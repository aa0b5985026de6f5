"""Language identification with a linear-chain conditional random field.

Every word gets a label.  Its score comes from hashed features of the word
(the word itself, its first and last letters and its letter triples) plus a
learned weight for the step from the previous word's label, and the forward-
backward algorithm turns the scores into exact label probabilities.  Text that
switches language inside a line is therefore cut where it switches, and a
document's language is the label with most of its words' probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from adlens.llm.arrow_text import LOWER, Hasher, pieces, text_bytes, word_spans

#: Bytes between words: every ASCII character but the letters.
NOT_LETTER = np.zeros(256, bool)
NOT_LETTER[:128] = [not chr(i).isalpha() for i in range(128)]

FEATURE_BITS = 18
#: Words scored at once, and how many more on either side: over so many words
#: the chain forgets what came before, so the stretches of a long text fit together.
STRETCH_WORDS, MARGIN_WORDS = 400_000, 2_000
UNDETERMINED = "und"
RUN = StructType([StructField("lang", StringType()), StructField("first_word", LongType()),
                  StructField("last_word", LongType())])


@dataclass
class LanguageModel:
    """``weights``: feature by label; ``steps``: previous by next label."""

    labels: list[str]
    weights: np.ndarray
    steps: np.ndarray


def word_features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all words, and where each word's features start."""
    hasher = Hasher(LOWER[data])
    last = len(data)
    kinds = [hasher.spans(starts, ends)]
    for n in (1, 2, 3):
        kinds += [hasher.spans(starts, np.minimum(starts + n, ends)) + np.uint64(n),
                  hasher.spans(np.maximum(ends - n, starts), ends) + np.uint64(8 + n)]
    inside = np.zeros(last + 3, bool)
    inside[:last] = ~NOT_LETTER[data]
    triple = np.flatnonzero(inside[:-3] & inside[1:-2] & inside[2:-1])
    triples = np.maximum(ends - starts - 2, 0)
    bounds = np.concatenate([[0], np.cumsum(triples + len(kinds))])
    out = np.empty(bounds[-1], np.uint64)
    for k, values in enumerate(kinds):
        out[bounds[:-1] + k] = values
    place = np.arange(len(triple)) + np.repeat(np.arange(1, len(starts) + 1) * len(kinds), triples)
    out[place] = hasher.every(3)[triple] + np.uint64(16)
    return (out >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), bounds[:-1]


def word_scores(weights: np.ndarray, features: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Sum of the weights of each word's features, a row for each word."""
    if not len(firsts):
        return np.zeros((0, weights.shape[1]))
    return np.add.reduceat(weights[features], firsts, axis=0)


def probabilities(scores: np.ndarray, steps: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Forward-backward: each word's label probabilities given its whole text.

    ``first`` marks the words that begin a text; nothing passes across them.
    The chain is cut into equal blocks that advance side by side.  One pass
    finds how each block turns any incoming message into an outgoing one, a
    short one carries the messages from block to block, and a last one fills
    them in, so the result is exact.
    """
    n, k = scores.shape
    if not n:
        return scores
    length = max(1, int(np.sqrt(n)))
    blocks = -(-n // length)
    local = np.ones((blocks * length, k))
    local[:n] = np.exp(scores - scores.max(axis=1, keepdims=True))
    fresh = np.ones(blocks * length, bool)
    fresh[:n] = first
    local = np.ascontiguousarray(local.reshape(blocks, length, k).transpose(1, 2, 0))
    fresh = np.ascontiguousarray(fresh.reshape(blocks, length).T)
    step = np.exp(steps - steps.max())
    even = 1.0 / k

    def onward(v: np.ndarray, t: int) -> np.ndarray:
        v = np.where(fresh[t], even, step.T @ v) * local[t]
        return v / v.sum(axis=0)

    # Column c * blocks + b: what block b makes of a message that is all on label c.
    whole, scale = np.repeat(np.eye(k), blocks, axis=1), np.zeros(k * blocks)
    for t in range(length):
        whole = np.where(np.tile(fresh[t], k), even, step.T @ whole) * np.tile(local[t], k)
        total = whole.sum(axis=0)
        whole /= total
        scale += np.log(total)
    scale = scale.reshape(k, blocks)
    passed = whole.reshape(k, k, blocks).transpose(2, 1, 0) * np.exp(scale - scale.max(axis=0)).T[:, :, None]
    ahead, behind = np.full((k, blocks), even), np.full((k, blocks), even)
    for b in range(1, blocks):
        v = ahead[:, b - 1] @ passed[b - 1]
        ahead[:, b] = v / v.sum()
        v = passed[-b] @ behind[:, -b]
        behind[:, -b - 1] = v / v.sum()
    forward = np.empty_like(local)
    for t in range(length):
        forward[t] = ahead = onward(ahead, t)
    for t in reversed(range(length)):
        forward[t] *= behind
        v = step @ (local[t] * behind)
        behind = np.where(fresh[t], even, v / v.sum(axis=0))
    out = forward.transpose(2, 0, 1).reshape(-1, k)[:n]
    return out / out.sum(axis=1, keepdims=True)


def judge_words(model: LanguageModel, weights: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                first: np.ndarray, stretch: int = STRETCH_WORDS, margin: int = MARGIN_WORDS) -> Iterator[tuple[slice, np.ndarray]]:
    """Label probabilities of all words, a stretch at a time."""
    for begin in range(0, len(starts), stretch):
        end = min(begin + stretch, len(starts))
        low, high = max(begin - margin, 0), min(end + margin, len(starts))
        base = starts[low]
        scores = word_scores(weights, *word_features(data[base:ends[high - 1]], starts[low:high] - base, ends[low:high] - base))
        found = probabilities(scores, model.steps, first[low:high])
        yield slice(begin, end), found[begin - low:end - low]


def fit(texts: list[str], langs: list[str], passes: int = 4, rate: float = 0.3, switch_every: int = 25,
        seed: int = 7) -> LanguageModel:
    """Learn feature and step weights by gradient ascent on the likelihood.

    The labelled texts are cut into stretches of about ``switch_every`` words
    and dealt in random order, so the chain meets switches between languages.
    """
    labels = sorted(set(langs))
    data, offsets = text_bytes(pa.array(texts, pa.string()))
    starts, ends, text = word_spans(data, offsets, NOT_LETTER)
    model = LanguageModel(labels, np.zeros((1 << FEATURE_BITS, len(labels))), np.zeros((len(labels), len(labels))))
    if len(labels) < 2 or not len(starts):
        return model
    truth = np.searchsorted(labels, np.array(langs, dtype=object)[text].astype(str))
    features, firsts = word_features(data, starts, ends)
    counts = np.diff(np.append(firsts, len(features)))
    stretch = np.flatnonzero((np.arange(len(starts)) % switch_every == 0) | (np.diff(text, prepend=-1) != 0))
    sizes = np.diff(np.append(stretch, len(starts)))
    rng = np.random.default_rng(seed)
    past, past_steps = np.full(model.weights.shape, 1e-6), np.full(model.steps.shape, 1e-6)
    for _ in range(passes):
        order = rng.permutation(len(stretch))
        for part in np.array_split(order, max(1, len(starts) // 5000)):
            if not len(part):
                continue
            words = np.concatenate([np.arange(stretch[i], stretch[i] + sizes[i]) for i in part])
            own = counts[words]
            at = np.concatenate([[0], np.cumsum(own)[:-1]])
            chosen = features[np.repeat(firsts[words] - at, own) + np.arange(own.sum())]
            first = np.arange(len(words)) == 0
            scores = word_scores(model.weights, chosen, at)
            found = probabilities(scores, model.steps, first)
            wanted = np.eye(len(labels))[truth[words]]
            error = (wanted - found) / len(words) * 100
            for y in range(len(labels)):
                g = np.bincount(chosen, np.repeat(error[:, y], own), 1 << FEATURE_BITS)
                past[:, y] += g * g
                model.weights[:, y] += rate * g / np.sqrt(past[:, y])
            pair = found[:-1, :, None] * np.exp(model.steps) * found[1:, None, :]
            pair /= pair.sum(axis=(1, 2), keepdims=True)
            g = (wanted[:-1].T @ wanted[1:] - pair.sum(axis=0)) / len(words) * 100
            past_steps += g * g
            model.steps += rate * g / np.sqrt(past_steps)
    return model


def fit_on_sample(docs: DataFrame, labelled: Column, rows_per_language: int = 300, max_chars: int = 20_000,
                  text: str = "text", lang: str = "lang", key: str = "doc_id") -> LanguageModel:
    """Fit on at most ``rows_per_language`` labelled rows of each language.

    The rows are those whose key hashes lowest; texts of more than ``max_chars``
    characters come after all others and teach by their first ``max_chars`` alone.
    Only these rows reach the driver.
    """
    known = docs.where(labelled & F.col(lang).isNotNull() & F.col(text).isNotNull())
    order = Window.partitionBy(lang).orderBy(F.length(text) > max_chars, F.xxhash64(key), key)
    keys = [r[0] for r in known.select(key, lang, F.row_number().over(order).alias("_n"))
            .where(F.col("_n") <= rows_per_language).select(key).collect()]
    rows = (known.where(F.col(key).isin(keys)).orderBy(F.xxhash64(key), text)
            .select(F.substring(text, 1, max_chars), lang).collect())
    return fit([r[0] for r in rows], [r[1] for r in rows])


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", runs: bool = True) -> DataFrame:
    """Every row of ``docs`` with ``lang_pred``, ``score`` and ``runs`` in
    place of its text.

    ``score`` is the predicted language's share of the words' probability.
    ``runs`` lists the stretches of words with one label, in order, words
    counted from 0; ``runs=False`` leaves it out.  A text that is null or has
    no letter gets ``und``, score 0 and no runs, as does every text when the
    model has no label.  Existing columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    added += [StructField("runs", ArrayType(RUN))] if runs else []
    names = {f.name for f in added} | {"_letters"}
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in names],
                       F.coalesce(F.col(f"`{text}`").rlike(r"\p{L}"), F.lit(False)).alias("_letters"))
    rest = [f for f in kept.schema.fields if f.name not in (text, "_letters")]
    schema = StructType([*rest, *added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        weights = m.weights.astype(np.float32)
        labels = np.array([*m.labels, UNDETERMINED], dtype=object)
        for batch in pieces(batches, text):
            data, offsets = text_bytes(batch.column(text))
            starts, ends, doc = word_spans(data, offsets, NOT_LETTER)
            first = np.diff(doc, prepend=-1) != 0
            n = batch.num_rows
            share, label = np.zeros((n, max(len(m.labels), 1))), np.zeros(len(starts), np.int32)
            for part, found in judge_words(m, weights, data, starts, ends, first) if m.labels else ():
                share += np.stack([np.bincount(doc[part], p, n) for p in found.T], axis=1)
                label[part] = found.argmax(axis=1)
            total = share.sum(axis=1)
            known = batch.column("_letters").to_numpy(zero_copy_only=False) & (total > 0)
            best = np.where(known, share.argmax(axis=1), len(m.labels))
            score = np.where(known, share.max(axis=1) / np.maximum(total, 1e-9), 0.0)
            columns = [batch.column(f.name) for f in rest]
            columns += [pa.array(labels[best], pa.string()), pa.array(np.clip(score, 0, 1))]
            if runs:
                columns.append(_runs(label, doc, first, known, labels, n))
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return kept.mapInArrow(run, schema)


def _runs(label: np.ndarray, doc: np.ndarray, first: np.ndarray, known: np.ndarray, labels: np.ndarray,
          n: int) -> pa.Array:
    begins = np.flatnonzero(first | (np.diff(label, prepend=-1) != 0))
    begins = begins[known[doc[begins]]] if len(begins) else begins
    stops = np.flatnonzero(np.append(first[1:], True) | (np.diff(label, append=-1) != 0)) if len(doc) else begins
    stops = stops[known[doc[stops]]] if len(stops) else stops
    origin = np.searchsorted(doc, np.arange(n))
    of = doc[begins]
    structs = pa.StructArray.from_arrays(
        [pa.array(labels[label[begins]], pa.string()), pa.array(begins - origin[of], pa.int64()),
         pa.array(stops - origin[of], pa.int64())], names=RUN.names)
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(n + 1)), pa.int32()), structs)
