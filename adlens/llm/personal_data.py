"""Personal data in texts: strict patterns, and a skip-chain field around them.

Strict patterns find e-mail addresses, IPv4 addresses, payment cards and phone
numbers.  Other text that holds digits or an at sign is judged by a conditional
random field over all such mentions of the document.  A mention's form and the
word before it speak for a label, neighbours are linked in a chain, and mentions
that repeat or resemble each other are linked over any distance.  Loopy message
passing then settles the labels together, so a number recognised once is
recognised everywhere in the document, however it is written.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from adlens.llm.stored import sampled

KINDS = ["email", "ip", "card", "phone"]
#: Labels of the field: none, the strict kinds, and credentials.
LABELS = ["", *KINDS, "secret"]
SPAN = StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType()),
                   StructField("strict", BooleanType())])

_SOME = re.compile("[0-9@]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMBERS = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SECRET = re.compile(r"(?i)\b(?:token|secret|password|passwd|api[_-]?key|access[_-]?key)\b[\"']?\s{0,3}[:=]\s{0,3}[\"']?"
                     r"([A-Za-z0-9+/_-]{16,})")
_VALUE = re.compile("[A-Za-z0-9+/_-]{16,}")
#: It begins where letters or digits do, so a long run without a digit is read once.
_MENTION = re.compile(r"(?:(?<![^\W_])[^\W_]*[0-9@]|@)(?:[^\s\"'<>|,;]*[^\W_])?")
#: A number in groups, between which spaces and brackets may stand.
_GROUPED = re.compile(r"(?<![^\W_])\(?[0-9]{2,5}(?:\)[ ]?|[ ]\(?|[./-])[0-9]{2,5}(?:[ ./-][0-9]{2,5}){1,4}(?![^\W_]|[.@/-][^\W_])")

FEATURE_SLOTS = 1 << 12
#: Probability from which the field's own finds are reported.
SURE = 0.9

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def strict_spans(text: str) -> list[Span]:
    """Start, end and kind of what the strict patterns find, by start and kind.

    Each kind is searched from left to right without overlaps; a match that
    fails its check is dropped and its text isn't searched again.
    """
    found: list[Span] = []
    done, at = 0, text.find("@")
    while at >= 0:
        local = at
        while local > done and _is_local(text[local - 1]):
            local -= 1
        domain = _DOMAIN.match(text, at + 1) if local < at else None
        if domain:
            done = domain.end()
            found.append((local, done, "email"))
        at = text.find("@", max(done, at + 1))
    for m in _NUMBERS.finditer(text):
        parts, start = m[0].split("."), m.start()
        for k in range(0, len(parts) - 3, 4):
            end = start + sum(map(len, parts[k:k + 4])) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in parts[k:k + 4]):
                found.append((start, end, "ip"))
            start = end + 1
    for m in _CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), m.end(), "card"))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= sum("0" <= c <= "9" for c in m[0]) <= 15:
                found.append((m.start(), m.end(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _is_local(char: str) -> bool:
    return char.isascii() and (char.isalnum() or char in "._%+-")


def mentions(text: str, strict: list[Span]) -> list[Span]:
    """All mentions in order, with their label as far as it is known.

    Known are the strict finds and values assigned to a name for credentials;
    the others have the label "?".
    """
    taken = [(s, e, k) for s, e, k in strict]
    secrets = [(m.start(1), m.end(1), "secret") for m in _SECRET.finditer(text)]
    taken += secrets
    if secrets:
        values = {text[s:e] for s, e, _ in secrets}
        taken = _with_others(taken, (m for m in _VALUE.finditer(text) if m[0] in values))
    for pattern in (_GROUPED, _MENTION):
        taken = _with_others(taken, pattern.finditer(text))
    return taken


def _with_others(taken: list[Span], matches: Iterator[re.Match]) -> list[Span]:
    """The spans and, with the label "?", all matches that overlap none of them."""
    taken = sorted(taken)
    out, k, reach = list(taken), 0, 0
    for m in matches:
        while k < len(taken) and taken[k][0] < m.end():
            reach = max(reach, taken[k][1])
            k += 1
        if reach <= m.start():
            out.append((m.start(), m.end(), "?"))
    return sorted(out)


def features(text: str, start: int, end: int) -> list[int]:
    """Slots of a mention's form, length, symbols and the word before it."""
    value = text[start:end]
    shape = re.sub("[^\\W\\d_]+", "a", re.sub("[0-9]+", "9", value))
    before = re.findall(r"\w+|[=:]", text[max(0, start - 40):start].lower())[-2:]
    digits = sum(c.isdigit() for c in value)
    named = [f"shape {shape[:24]}", f"digits {min(digits, 24)}", f"length {min(len(value), 64) // 4}",
             f"symbols {''.join(sorted(set(re.findall('[^a9]', shape))))}", f"all digits {digits == len(value)}",
             *[f"before {w}" for w in before]]
    return [zlib.crc32(n.encode("utf-8", "replace")) % FEATURE_SLOTS for n in named]


def similar_pairs(text: str, spans: list[Span]) -> list[tuple[int, int]]:
    """Each mention with the one before it that has the same letters and
    digits, or the same digits if they are seven or more."""
    last: dict[str, int] = {}
    pairs = set()
    for i, (start, end, _) in enumerate(spans):
        value = text[start:end].lower()
        digits = re.sub("[^0-9]", "", value)
        keys = {re.sub(r"[\W_]", "", value), f"#{digits[-10:]}" if len(digits) >= 7 else ""} - {""}
        for key in keys:
            if key in last and last[key] != i:
                pairs.add((last[key], i))
            last[key] = i
    return sorted(pairs)


@dataclass
class SkipChain:
    """Weights of features by label, of chain steps and of long links."""

    nodes: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def marginals(model: SkipChain, scores: np.ndarray, pairs: list[tuple[int, int]], rounds: int = 12) -> np.ndarray:
    """Loopy belief propagation: each mention's label probabilities."""
    n = len(scores)
    links = np.array([(i, i + 1) for i in range(n - 1)] + pairs, int).reshape(-1, 2)
    chain, skip = np.exp(model.chain), np.exp(model.skip)
    source, target = np.concatenate([links[:, 0], links[:, 1]]), np.concatenate([links[:, 1], links[:, 0]])
    # links of one kind stand together and share a table: chain, skip, then both backwards
    cuts = np.cumsum([max(n - 1, 0), len(pairs), max(n - 1, 0)])
    back = np.roll(np.arange(len(source)), len(links))
    messages = np.zeros((len(source), scores.shape[1]))
    for _ in range(rounds if len(links) else 0):
        belief = scores.copy()
        np.add.at(belief, target, messages)
        outgoing = belief[source] - messages[back]
        outgoing = np.exp(outgoing - outgoing.max(axis=1, keepdims=True))
        fresh = np.concatenate([part @ step for part, step in zip(np.split(outgoing, cuts), (chain, skip, chain.T, skip.T))])
        fresh = np.log(fresh + 1e-300)
        messages = 0.5 * messages + 0.5 * (fresh - fresh.max(axis=1, keepdims=True))
    belief = scores.copy()
    np.add.at(belief, target, messages)
    belief = np.exp(belief - belief.max(axis=1, keepdims=True))
    return belief / belief.sum(axis=1, keepdims=True)


def fit(texts: list[str], steps: int = 200) -> SkipChain:
    """Learn from texts whose strict finds and assigned credentials are the
    labels.  Mentions that repeat or resemble a known one have its label, over
    any number of links; all other mentions count as none.

    Each mention is predicted from its features and its neighbours' labels,
    which is the field's pseudo-likelihood.
    """
    k = len(LABELS)
    own, truth, chain, skip = [], [], [], []
    for text in texts:
        spans = mentions(text, strict_spans(text))
        base = len(truth)
        own += [features(text, s, e) for s, e, _ in spans]
        pairs = similar_pairs(text, spans)
        labels = [label for _, _, label in spans]
        before = None
        while labels != before:
            before = list(labels)
            for i, j in pairs + pairs[::-1]:
                if "?" in (labels[i], labels[j]):
                    labels[i] = labels[j] = labels[j] if labels[i] == "?" else labels[i]
        truth += [LABELS.index("" if label == "?" else label) for label in labels]
        chain += [(base + i, base + i + 1) for i in range(len(spans) - 1)]
        skip += [(base + i, base + j) for i, j in pairs]
    model = SkipChain(np.zeros((FEATURE_SLOTS, k)), np.zeros((k, k)), np.zeros((k, k)))
    if not truth:
        return model
    y = np.array(truth)
    of, slot = np.repeat(np.arange(len(y)), [len(f) for f in own]), np.concatenate(own)
    links = [np.array(x, int).reshape(-1, 2) for x in (chain, skip)]
    wanted = np.eye(k)[y]
    past = [np.full(w.shape, 1e-6) for w in (model.nodes, model.chain, model.skip)]
    for _ in range(steps):
        scores = np.zeros((len(y), k))
        np.add.at(scores, of, model.nodes[slot])
        for w, at in zip((model.chain, model.skip), links):
            np.add.at(scores, at[:, 1], w[y[at[:, 0]]])
            np.add.at(scores, at[:, 0], w.T[y[at[:, 1]]])
        p = np.exp(scores - scores.max(axis=1, keepdims=True))
        error = (wanted - p / p.sum(axis=1, keepdims=True)) / len(y)
        grads = [np.zeros_like(w) for w in (model.nodes, model.chain, model.skip)]
        np.add.at(grads[0], slot, error[of])
        for g, at in zip(grads[1:], links):
            np.add.at(g, y[at[:, 0]], error[at[:, 1]])
            np.add.at(g.T, y[at[:, 1]], error[at[:, 0]])
        for w, g, h in zip((model.nodes, model.chain, model.skip), grads, past):
            g -= 1e-5 * w
            h += g * g
            w += 0.2 * g / np.sqrt(h)
    return model


def fit_on_sample(docs: DataFrame, rows: int = 2000, max_chars: int = 20_000, key: str = "doc_id",
                  text: str = "text") -> SkipChain:
    """Fit on at most ``rows`` documents that hold a digit or an at sign: those
    whose key hashes lowest, without texts above ``max_chars``."""
    some = docs.where(F.col(text).rlike("[0-9@]") & (F.length(text) <= max_chars))
    return fit([r[0] for r in sampled(docs, key, some, rows).select(text, key).orderBy(key).collect()])


def find(text: str, model: SkipChain) -> list[tuple[str, int, int, bool]]:
    """Kind, start, end and whether it is strict, of all spans by start and kind."""
    if not _SOME.search(text) and not _SECRET.search(text):
        return []
    strict = strict_spans(text)
    spans = mentions(text, strict)
    out = [(kind, s, e, True) for s, e, kind in strict]
    if any(label in ("?", "secret") for _, _, label in spans):
        scores = np.array([model.nodes[features(text, s, e)].sum(axis=0) for s, e, _ in spans])
        for i, (_, _, label) in enumerate(spans):
            if label != "?":  # known labels are evidence
                scores[i] = -30
                scores[i, LABELS.index(label)] = 0
        found = marginals(model, scores, similar_pairs(text, spans))
        for (s, e, label), p in zip(spans, found):
            best = int(p.argmax())
            if label in ("?", "secret") and best and p[best] >= SURE:
                out.append((LABELS[best], s, e, False))
    return sorted(out, key=lambda s: (s[1], LABELS.index(s[0]), s[2]))


def find_personal_data(docs: DataFrame, model: SkipChain, text: str = "text") -> DataFrame:
    """Every row of ``docs`` with ``spans`` in place of its text.

    A span has its kind, start and end (code points, the end exclusive) and
    whether a strict pattern found it.  They come by start, then kind.  A null
    or empty text has none.  An existing column ``spans`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rest = [c for c in docs.columns if c not in ("spans", text)]
    given = docs.select(*[F.col(f"`{c}`") for c in (*rest, text)])
    schema = StructType([*[f for f in given.schema.fields if f.name != text], StructField("spans", ArrayType(SPAN))])
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("strict", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(SPAN.names, s)) for s in find(t.as_py() or "", shared.value)] for t in batch.column(text)]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in rest], pa.array(spans, kind)], names=schema.names)

    return given.mapInArrow(run, schema)
