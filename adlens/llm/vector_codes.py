"""Short codes for vectors: product quantisation with an active-entry Lloyd.

Vectors are cut into equal parts, and each part becomes the number of the
nearest entry in its position's codebook.  Codebooks are refined in rounds:
parts go to their nearest entries, then each entry moves to its parts' mean.

A part whose entry stayed where it was compares only the entries that moved with
its stored distance, which is still exact; every other part is compared with all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from adlens.llm.stored import stored
from adlens.llm.vectors import usable_rows, whole_numbers
from adlens.operators.joins import sized_broadcast

#: Entries of a codebook; a part's code is one byte.
ENTRIES = 256


def nearest(x: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest entry, the first of equally near ones, and the squared distance."""
    apart = (x * x).sum(axis=1)[:, None] - 2 * (x @ book.T) + (book * book).sum(axis=1)
    entry = apart.argmin(axis=1)
    return entry, apart[np.arange(len(x)), entry]


def reassign(x: np.ndarray, book: np.ndarray, moved: np.ndarray, entry: np.ndarray, apart: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``nearest(x, book)``, given the entry and distance of each row before the
    entries ``moved`` changed their place."""
    entry, apart = entry.copy(), apart.copy()
    lost = moved[entry]
    entry[lost], apart[lost] = nearest(x[lost], book)
    if moved.any() and not lost.all():
        active = np.flatnonzero(moved)
        other, distance = nearest(x[~lost], book[active])
        other = active[other]
        closer = (distance < apart[~lost]) | ((distance == apart[~lost]) & (other < entry[~lost]))
        at = np.flatnonzero(~lost)[closer]
        entry[at], apart[at] = other[closer], distance[closer]
    return entry, apart


def _assign(rows: DataFrame, books: np.ndarray, moved: np.ndarray | None, length: int, scale: int) -> DataFrame:
    """``rows`` with ``code`` (a byte for each part) and ``apart`` (each part's
    squared distance) found anew.  Without ``moved`` all entries are compared."""
    schema = StructType([*[f for f in rows.schema.fields if f.name not in ("code", "apart")],
                         StructField("code", BinaryType()), StructField("apart", ArrayType(LongType()))])
    kept = schema.names[:-2]
    n_parts = len(books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.split(whole_numbers(batch["vector"], length, scale), n_parts, axis=1)
            if moved is None:
                found = [nearest(part, book) for part, book in zip(x, books)]
            else:
                entry, apart = _state(batch, n_parts)
                found = [reassign(*given) for given in zip(x, books, moved, entry.T, apart.T)]
            entry, apart = (np.stack(side, axis=1) for side in zip(*found))
            code = pa.FixedSizeBinaryArray.from_buffers(pa.binary(n_parts), len(entry), [None, pa.py_buffer(entry.astype(np.uint8).tobytes())])
            ends = pa.array(np.arange(len(entry) + 1, dtype=np.int32) * n_parts)
            distances = pa.ListArray.from_arrays(ends, pa.array(apart.astype(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in kept], code.cast(pa.binary()), distances], names=schema.names)

    return rows.mapInArrow(run, schema)


def _state(batch: pa.RecordBatch, n_parts: int) -> tuple[np.ndarray, np.ndarray]:
    entry = np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8).reshape(-1, n_parts)
    return entry.astype(np.int64), batch["apart"].flatten().to_numpy().reshape(-1, n_parts).astype(float)


def _means(assigned: DataFrame, books: np.ndarray, length: int, scale: int) -> np.ndarray:
    """The codebooks with every used entry at its parts' mean, rounded down.

    Each task sends one sum for each entry and component, however many rows it has.
    """
    n_parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_parts, entries, width + 1), np.int64)
        for batch in batches:
            x = whole_numbers(batch["vector"], length, scale).astype(np.int64).reshape(-1, n_parts, width)
            entry = _state(batch, n_parts)[0]
            for part in range(n_parts):
                order = np.argsort(entry[:, part], kind="stable")
                used, first = np.unique(entry[order, part], return_index=True)
                if len(used):
                    total[part, used, :width] += np.add.reduceat(x[order, part], first, axis=0)
                    total[part, used, width] += np.diff(np.append(first, len(order)))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel()[at])], names=["at", "total"])

    sums = assigned.select("vector", "code", "apart").mapInArrow(run, "at bigint, total bigint")
    found = sums.groupBy("at").agg(F.sum("total").alias("total")).toArrow()
    total = np.zeros((n_parts, entries, width + 1), np.int64)
    total.ravel()[found["at"].to_numpy()] = found["total"].to_numpy()
    count = total[:, :, width:]
    return np.where(count > 0, total[:, :, :width] // np.maximum(count, 1), books)


def compress(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", parts: int = 4,
             rounds: int = 4, scale: int = 1024) -> DataFrame:
    """A code for each vector, with what it loses.

    Returns ``vec_id``, ``code`` (two hexadecimal digits for each part), ``error``
    (squared distance between the vector and what its code stands for),
    ``label_error`` (the errors of all rows with the same label; null is a label
    too) and ``codebooks_sha256`` of the final codebooks.

    Codebooks start as the ``ENTRIES`` vectors with the smallest ids, fewer if the
    table is smaller, and are refined ``rounds`` times.  An entry that no part
    uses stays.  Rows that ``vectors.usable_rows`` leaves out have no code.
    """
    spark = vectors.sparkSession
    given = vectors.select(F.col(key).alias("_id"), F.col(label).alias("_label"), F.col(vector).alias("_vector"))
    rows, length = usable_rows(given, "_id", "_vector", ("_label",), parts)
    if not length:
        return spark.createDataFrame([], "vec_id bigint, code string, error bigint, label_error bigint, codebooks_sha256 string")
    first = rows.orderBy("id", "vector").limit(ENTRIES).select("vector").toArrow()
    books = whole_numbers(first["vector"], length, scale).astype(np.int64).reshape(-1, parts, length // parts).transpose(1, 0, 2)
    assigned = _assign(rows, books, None, length, scale).persist()
    for _ in range(rounds):
        better = _means(assigned, books, length, scale)
        moved = (better != books).any(axis=2)
        before, books = assigned, better
        assigned = _assign(before, books, moved, length, scale).persist()
        assigned.count()
        before.unpersist()
    errors = F.aggregate("apart", F.lit(0).cast("bigint"), lambda total, x: total + x)
    coded = stored(assigned.select(F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), errors.alias("error"), "_label"),
                   "vector_codes")
    assigned.unpersist()
    by_label = sized_broadcast(coded.groupBy(F.col("_label").alias("_of")).agg(F.sum("error").alias("label_error")))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (coded.join(by_label, F.col("_label").eqNullSafe(F.col("_of")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
