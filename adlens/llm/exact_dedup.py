"""Exact duplicates through an exchange of Golomb-coded fingerprints.

Each block of documents sends the owners of the fingerprint ranges its
distinct fingerprints as sorted, Golomb-coded differences: little more than
the information they hold.  An owner answers every block with a bitmap of the
fingerprints that occur more than once.  Only the documents marked there move
with their text, and only equal bytes make them duplicates.

Fingerprints have ten bits more than it takes to number the documents, so one
document in a thousand is suspected for nothing and then cleared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.stored import maybe_member, stored

#: Fingerprints that one owner receives, about; the number of owners follows from it.
OWNER_ROWS = 2_000_000
SPARE_BITS = 10


def golomb_encode(values: np.ndarray, span: int) -> tuple[int, bytes]:
    """Golomb-Rice code of sorted distinct values below ``span``.

    A difference is a quotient in unary and ``shift`` low bits, where
    2**shift is near the mean difference.  The quotients come first, then the
    low bits.  Returns shift and code.
    """
    n = len(values)
    shift = max(0, (span // max(n, 1)).bit_length() - 1)
    gaps = np.diff(values.astype(np.int64), prepend=0)
    ends = np.cumsum((gaps >> shift) + 1)
    unary = np.zeros(int(ends[-1]) if n else 0, np.uint8)
    unary[ends - 1] = 1
    low = (gaps[:, None] >> np.arange(shift)[::-1]) & 1
    return shift, np.packbits(unary).tobytes() + np.packbits(low.astype(np.uint8)).tobytes()


def golomb_decode(code: bytes, n: int, shift: int) -> np.ndarray:
    """The values that ``golomb_encode`` was given."""
    tail = (n * shift + 7) // 8
    data = np.frombuffer(code, np.uint8)
    ones = np.flatnonzero(np.unpackbits(data[:len(data) - tail]))
    low = np.unpackbits(data[len(data) - tail:])[:n * shift].reshape(n, shift).astype(np.int64)
    gaps = ((np.diff(ones, prepend=-1) - 1) << shift) + (low << np.arange(shift)[::-1]).sum(axis=1)
    return np.cumsum(gaps)


def _fingerprint(text: str, bits: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.coalesce(F.col(text), F.lit(""))), 64 - bits)


def repeated_fingerprints(docs: DataFrame, text: str, bits: int, owners: int) -> DataFrame:
    """Column ``fingerprint``: those that two documents or more have."""
    span = -(-(1 << bits) // owners)

    def send(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [f["f"].to_numpy() for f in frames]
        values, counts = np.unique(np.concatenate(parts) if parts else np.zeros(0, np.int64), return_counts=True)
        bounds = np.searchsorted(values // span, np.arange(owners + 1))
        rows = []
        for owner in np.flatnonzero(np.diff(bounds)):
            mine = slice(bounds[owner], bounds[owner + 1])
            shift, code = golomb_encode(values[mine] - owner * span, span)
            rows.append((TaskContext.get().partitionId(), owner, mine.stop - mine.start, shift, code,
                         np.packbits(counts[mine] > 1).tobytes()))
        yield pd.DataFrame(rows, columns=["block", "owner", "n", "shift", "code", "repeats"])

    def answer(messages: pd.DataFrame) -> pd.DataFrame:
        """One owner: which of each block's fingerprints occur more than once."""
        sent = [golomb_decode(m.code, m.n, m.shift) for m in messages.itertuples()]
        values, of, blocks = np.unique(np.concatenate(sent), return_inverse=True, return_counts=True)
        again = blocks > 1
        inside = np.concatenate([np.unpackbits(np.frombuffer(m.repeats, np.uint8))[:m.n] for m in messages.itertuples()])
        again[of[inside == 1]] = True
        marks = np.split(again[of], np.cumsum(messages["n"])[:-1])
        return messages[["block", "owner"]].assign(marked=[np.packbits(m).tobytes() for m in marks])

    def receive(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            found = [golomb_decode(m.code, m.n, m.shift)[np.unpackbits(np.frombuffer(m.marked, np.uint8))[:m.n] == 1]
                     + m.owner * span for m in f.itertuples()]
            yield pd.DataFrame({"fingerprint": np.concatenate(found) if found else np.zeros(0, np.int64)})

    messages = stored(docs.select(_fingerprint(text, bits).alias("f")).mapInPandas(
        send, "block int, owner int, n int, shift int, code binary, repeats binary"), "fingerprint_messages")
    answers = messages.groupBy("owner").applyInPandas(answer, "block int, owner int, marked binary")
    return messages.drop("repeats").join(answers, ["block", "owner"]).mapInPandas(receive, "fingerprint long")


def suspects(docs: DataFrame, text: str = "text") -> tuple[DataFrame, DataFrame]:
    """``docs`` cut in two: rows whose text may occur again, and rows whose
    text certainly doesn't."""
    count = docs.count()
    bits = min(62, count.bit_length() + SPARE_BITS)
    repeated = stored(repeated_fingerprints(docs, text, bits, 1 + count // OWNER_ROWS).distinct(), "fingerprints")
    key = F.xxhash64(_fingerprint(text, bits))
    return maybe_member(docs, key, repeated, F.xxhash64("fingerprint"))


def mark_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its ``key``, ``keep_id``, ``group_size``, ``kept``
    and ``text_sha256``.

    Texts are equal when their bytes are; a null text counts as empty.  Of
    equal texts the row with the largest key stays (a null key is smallest).
    Rows that share both key and text are all marked as kept.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    digest = F.unhex(F.sha2(body, 256)).alias("_digest")
    maybe, _ = suspects(docs, text)
    groups = (maybe.select(F.col(key).alias("_key"), body.alias("_text"))
              .groupBy("_text").agg(F.max("_key").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .where("group_size > 1")
              .select(F.unhex(F.sha2("_text", 256)).alias("_digest"), "keep_id", "group_size"))
    one = F.col("group_size").isNull()
    keep = F.when(one, F.col(key)).otherwise(F.col("keep_id"))
    return (docs.select(key, digest).join(groups, "_digest", "left")
            .select(key, keep.alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("bigint")).alias("group_size"),
                    F.col(key).eqNullSafe(keep).alias("kept"), F.lower(F.hex("_digest")).alias("text_sha256")))


def drop_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each text: the one with the largest key.

    Whole repeated rows leave one row too.  Other columns stay as they are.
    """
    maybe, clear = suspects(docs, text)
    columns = [F.col(f"`{c}`") for c in docs.columns]
    order = F.struct(F.col(key), F.xxhash64(*columns))
    best = (maybe.groupBy(F.coalesce(F.col(text), F.lit("")).alias("_text"))
            .agg(F.max_by(F.struct(*columns), order).alias("_row")))
    return clear.unionByName(best.select("_row.*"))
