"""Near-duplicate documents through an LSH forest.

A document is its set of word shingles, reduced to a signature of minimum hash
values.  Each tree of the forest is one sorted order of the signatures, by
another choice of their values.  The longer the common prefix of two signatures,
the closer they stand, so a document's candidates are its nearest neighbours in
every order: in crowded regions they share a deep prefix, in sparse ones a
shallow one.  Edited copies of one text may be close to it alone, and crowd it
out of each other's neighbourhoods; so the most central signature of a crowded
region is a candidate of all others there.  Candidates become links only after a
comparison of the full sets.

The forest is searched twice.  The first search takes next neighbours in a few
trees and joins the bulk of every group.  The second looks further, in all
trees, but only at pairs that aren't joined yet.  A group of any size so costs a
few comparisons for each of its documents.

Pages of one template may be more alike than chance and still no duplicates, and
so many that they stand between real copies in every order.  Regions with more
documents than a neighbourhood holds are therefore searched exactly as well: two
similar sets share one of their rarest shingles, which a template's aren't.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from adlens.llm.arrow_text import LOWER, Hasher, mix, pieces, text_bytes, word_spans
from adlens.llm.stored import maybe_member, stored, without
from adlens.operators.identity import connected_components

HASHES = 96
TREES = 24
#: Signature values that candidates share at least, and those a tree compares first.
LEAST_DEPTH, DEPTH = 4, 8
#: Trees and neighbours of the first search, and neighbours of the second.
FIRST_TREES, FIRST_REACH, REACH = 4, 1, 8
#: Rows of a sorted order that one task goes through, about.
ORDER_ROWS = 500_000
#: Slots in which the exact search counts shingles, and documents of a common one compared at once.
COUNT_SLOTS, BLOCK = 1 << 20, 2000

_BITS = np.uint64(50)
_MASK = (np.uint64(1) << _BITS) - np.uint64(1)
_random = np.random.default_rng(3)
_MULTIPLY = _random.integers(0, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_FLIP = _random.integers(0, 1 << 32, HASHES, dtype=np.uint32)
_ORDERS = np.stack([_random.permutation(HASHES)[:DEPTH] for _ in range(TREES)])


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, and where each text's begin.

    Words stand between white space, A-Z in lower case.  A text of fewer than
    ``width`` words has all of them as its one shingle; one of no words, none.
    """
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    starts, ends, of = word_spans(data, offsets)
    words, n = Hasher(data).spans(starts, ends), np.bincount(of, minlength=len(texts))
    joined = np.zeros(len(words), np.uint64)
    for j in range(min(width, len(words))):
        same = of[j:] == of[:len(of) - j]
        joined[:len(of) - j] += np.where(same, mix(words[j:] + np.uint64(2 * j + 1)), np.uint64(0))
    place = np.arange(len(words)) - (np.cumsum(n) - n)[of]
    chosen = place < np.maximum(n - width + 1, 1)[of]
    keys = np.unique((of[chosen].astype(np.uint64) << _BITS) | (mix(joined[chosen]) >> np.uint64(14)))
    bounds = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << _BITS)
    return keys & _MASK, bounds


def signatures(hashes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """``HASHES`` one-byte minimum hash values of each (not empty) set."""
    short = (hashes & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    out = np.empty((len(firsts), HASHES), np.uint8)
    for k in range(HASHES):
        least = np.minimum.reduceat((short ^ _FLIP[k]) * _MULTIPLY[k], firsts) if len(firsts) else short[:0]
        out[:, k] = (least * np.uint32(0x9E3779B1) ^ (least >> np.uint32(7))) >> np.uint32(24)
    return out


def central(values: np.ndarray) -> int:
    """The row of signatures that agrees most with each column's commonest value."""
    counts = np.bincount((values + np.arange(HASHES) * 256).ravel(), minlength=HASHES * 256)
    return int((values == counts.reshape(HASHES, 256).argmax(axis=1)).sum(axis=1).argmax())


def _centres(region: np.ndarray, group: np.ndarray, values: np.ndarray, reach: int) -> tuple[np.ndarray, int | None]:
    """Each row's most central row of its region, and that of the last region.

    ``region`` numbers the rows' regions in order.  Rows are their own centre
    where neighbours cover the region already or it is one group.
    """
    starts = np.flatnonzero(np.diff(region, prepend=-1))
    ends = np.append(starts[1:], len(region))
    crowded = ends - starts > reach + 1
    mixed = np.minimum.reduceat(group, starts) != np.maximum.reduceat(group, starts)
    centres = np.arange(len(region))
    for start, end in zip(starts[crowded & mixed], ends[crowded & mixed]):
        centres[start:end] = start + central(values[start:end])
    return centres, starts[-1] + central(values[starts[-1]:]) if crowded[-1] else None


def _describe(docs: DataFrame, width: int, key: str, text: str) -> DataFrame:
    """Key, set size, 128-bit hash of the set, and signature."""
    kind = docs.schema[key]
    schema = StructType([kind, StructField("n", LongType()), StructField("set_a", LongType()),
                         StructField("set_b", LongType()), StructField("signature", BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            hashes, bounds = shingle_sets(batch.column(text), width)
            full = np.flatnonzero(np.diff(bounds))
            firsts = bounds[:-1][full]
            columns = [np.diff(bounds).astype(np.int64)]
            for seed in (1, 2):
                sums = np.zeros(batch.num_rows, np.uint64)
                sums[full] = np.add.reduceat(mix(hashes * np.uint64(2 * seed + 1)), firsts) if len(full) else 0
                columns.append(sums.view(np.int64))
            signed = np.full(batch.num_rows, None, object)
            signed[full] = [s.tobytes() for s in signatures(hashes, firsts)]
            yield pa.RecordBatch.from_arrays([batch.column(key), *map(pa.array, columns), pa.array(signed, pa.binary())],
                                             names=schema.names)

    return docs.select(key, text).mapInArrow(run, schema)


def _sets(docs: DataFrame, ids: DataFrame, width: int, key: str, text: str) -> DataFrame:
    """``id`` and ``hashes`` of the shingle sets of (at least) the given ids."""
    some, _ = maybe_member(docs.select(key, text), F.xxhash64(key), ids, F.xxhash64("id"))
    schema = StructType([StructField("id", docs.schema[key].dataType), StructField("hashes", ArrayType(LongType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            hashes, bounds = shingle_sets(batch.column(text), width)
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(key), lists], names=schema.names)

    return some.mapInArrow(run, schema)


def _candidates(signed: DataFrame, trees: int, reach: int, similarity: float, partitions: int) -> DataFrame:
    """Pairs ``a``, ``b`` of neighbours in the sorted orders, and of each crowded
    region's central entry with the others.

    ``signed`` has ``id``, ``joined`` (its group so far) and ``signature``.
    Pairs of one group are left out, as are those whose signatures agree far
    less than ``similarity`` asks: five standard deviations.
    """
    kind, carried = signed.schema["id"].dataType, signed.columns
    entry = StructType([StructField("tree", IntegerType()), StructField("prefix", LongType()), *signed.schema.fields])
    least = similarity - 5 * (similarity * (1 - similarity) / HASHES) ** 0.5

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint8).reshape(-1, HASHES)
            for tree in range(trees):
                prefix = np.ascontiguousarray(values[:, _ORDERS[tree]]).view(">i8").astype(np.int64).ravel()
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(prefix), tree, np.int32)), pa.array(prefix),
                                                  *[batch.column(c) for c in carried]], names=entry.names)

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[pa.Table] = []  # the last rows gone through, and the centre of their region
        for batch in batches:
            if not batch.num_rows:
                continue
            old = sum(t.num_rows for t in kept)
            rows = pa.concat_tables([*kept, pa.Table.from_batches([batch])]).combine_chunks()
            tree, prefix = (rows.column(c).to_numpy() for c in ("tree", "prefix"))
            top = prefix >> (64 - 8 * LEAST_DEPTH)
            region = np.cumsum(np.append(True, (tree[1:] != tree[:-1]) | (top[1:] != top[:-1])))
            group = rows.column("joined").combine_chunks().dictionary_encode().indices.to_numpy()
            values = np.frombuffer(b"".join(rows.column("signature").to_pylist()), np.uint8).reshape(-1, HASHES)
            centres, last = _centres(region, group, values, reach)
            kept = [rows.slice(max(0, rows.num_rows - reach))] + ([] if last is None else [rows.slice(last, 1)])
            left, right = [centres], [np.arange(len(centres))]
            for step in range(1, min(reach, len(tree) - 1) + 1):
                a = np.arange(max(0, old - step), len(tree) - step)
                a = a[region[a] == region[a + step]]
                left.append(a)
                right.append(a + step)
            a, b = np.concatenate(left), np.concatenate(right)
            a, b = a[group[a] != group[b]], b[group[a] != group[b]]
            close = (values[a] == values[b]).mean(axis=1) >= least
            ids = rows.column("id").combine_chunks()
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(i[close])) for i in (a, b)], names=["a", "b"])

    # Where a prefix is shared, all other values decide, from another one on in each tree.
    begin = F.col("tree") * (HASHES // TREES)
    order = ["tree", "prefix", F.concat(F.substring("signature", begin + 1, HASHES), F.substring("signature", F.lit(1), begin)), "id"]
    rows = signed.mapInArrow(plant, entry).repartitionByRange(partitions, *order)
    pairs = rows.sortWithinPartitions(*order).mapInArrow(
        neighbours, StructType([StructField("a", kind), StructField("b", kind)]))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _crowd(signed: DataFrame, reach: int) -> DataFrame:
    """``id`` of (at least) all entries in a region of several groups that holds
    more than neighbours cover."""
    schema = StructType([signed.schema["id"], StructField("joined", signed.schema["id"].dataType),
                         StructField("region", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint8).reshape(-1, HASHES)
            for tree in range(TREES):
                top = np.ascontiguousarray(values[:, _ORDERS[tree][:LEAST_DEPTH]]).view(f">u{LEAST_DEPTH}").ravel()
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("joined"),
                                                  pa.array(top.astype(np.int64) + (tree << 8 * LEAST_DEPTH))], names=schema.names)

    places = signed.mapInArrow(run, schema)
    wide = (places.groupBy("region").agg(F.count(F.lit(1)).alias("n"), F.min("joined").alias("a"), F.max("joined").alias("b"))
            .where((F.col("n") > reach + 1) & (F.col("a") != F.col("b"))))
    inside, _ = maybe_member(places, F.xxhash64("region"), wide, F.xxhash64("region"))
    return inside.select("id").distinct()


def _rarest(docs: DataFrame, ids: DataFrame, width: int, share: int, key: str, text: str) -> DataFrame:
    """``id``, set size ``n`` and the rarest shingles, rarest first, of (at
    least) the given ids.

    Two sets share ``share`` percent of the larger one at least, so the first
    shingle they share, in an order common to all sets, has that many from it on.
    Any such order is right; counts that several shingles share make it no worse.
    """
    some, _ = maybe_member(docs.select(key, text), F.xxhash64(key), ids, F.xxhash64("id"))
    schema = StructType([StructField("id", docs.schema[key].dataType), StructField("n", LongType()),
                         StructField("shingles", ArrayType(LongType()))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNT_SLOTS, np.int64)
        for batch in pieces(batches, text):
            total += np.bincount((shingle_sets(batch.column(text), width)[0] % COUNT_SLOTS).astype(np.int64), minlength=COUNT_SLOTS)
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total[slots])], names=["slot", "n"])

    counted = some.mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNT_SLOTS, np.int64)
    counts[counted["slot"].to_numpy()] = counted["n"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            hashes, bounds = shingle_sets(batch.column(text), width)
            n = np.diff(bounds)
            of = np.repeat(np.arange(len(n)), n)
            hashes = hashes[np.lexsort((hashes, shared.value[(hashes % COUNT_SLOTS).astype(np.int64)], of))]
            rest = bounds[1:][of] - np.arange(len(of))
            first = 100 * rest >= share * n[of]
            ends = np.concatenate([[0], np.cumsum(np.bincount(of[first], minlength=len(n)))])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashes[first].view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(n.astype(np.int64)), lists], names=schema.names)

    return some.mapInArrow(run, schema)


def _crowd_pairs(docs: DataFrame, joined: DataFrame, width: int, similarity: float, key: str, text: str) -> DataFrame:
    """Pairs ``a``, ``b`` of different groups in crowded regions: all that can
    be as similar as asked by their sizes and the place of a shared shingle.

    Of a shingle that many documents have, blocks of them are compared with
    blocks, each pair of blocks on its own.
    """
    share = round(100 * similarity)
    crowd = stored(_crowd(joined, REACH), "near_crowd")
    sets = stored(_rarest(docs, crowd, width, share, key, text)
                  .join(joined.select("id", F.xxhash64("joined").alias("group")), "id"), "near_rarest")
    entries = (sets.select("id", "group", "n", F.posexplode("shingles").alias("place", "shingle"))
               .select("id", "group", "n", (F.col("n") - F.col("place")).alias("rest"), "shingle",
                       F.pmod("shingle", F.lit(COUNT_SLOTS)).alias("slot")))
    mixed = (entries.groupBy("slot").agg(F.count(F.lit(1)).alias("rows"), F.min("group").alias("x"), F.max("group").alias("y"))
             .where(F.col("x") != F.col("y")).select("slot", F.ceil(F.col("rows") / BLOCK).alias("blocks")))
    entries = entries.join(F.broadcast(mixed), "slot")
    own, every = F.pmod(F.xxhash64("id"), F.col("blocks")), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    # The smaller set shares even more of its shingles, so fewer of them can be the first.
    small = (entries.where((100 + share) * F.col("rest") >= 2 * share * F.col("n"))
             .select("shingle", own.alias("i"), every.alias("j"), *[F.col(c).alias(f"{c}_a") for c in ("id", "group", "n", "rest")]))
    large = entries.select("shingle", every.alias("i"), own.alias("j"), *[F.col(c).alias(f"{c}_b") for c in ("id", "group", "n", "rest")])
    fits = ((F.struct("n_a", "id_a") < F.struct(F.col("n_b").alias("n_a"), F.col("id_b").alias("id_a")))
            & (F.col("group_a") != F.col("group_b"))
            & ((100 + share) * F.least("rest_a", "rest_b") >= share * (F.col("n_a") + F.col("n_b"))))
    pairs = small.join(large, ["shingle", "i", "j"]).where(fits)
    return pairs.select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct()


def _links(docs: DataFrame, pairs: DataFrame, width: int, similarity: float, key: str, text: str) -> DataFrame:
    """The pairs whose full shingle sets are as similar as asked."""
    pairs = stored(pairs, "near_candidates")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = stored(_sets(docs, ids, width, key, text), "near_sets")
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("hashes").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("hashes").alias("y")), "b"))
    shared = F.size(F.array_intersect("x", "y"))
    share = round(100 * similarity)
    return (both.select("a", "b", shared.alias("s"), (F.size("x") + F.size("y")).alias("n"))
            .where(100 * F.col("s") >= share * (F.col("n") - F.col("s"))).select("a", "b"))


def near_duplicates(docs: DataFrame, width: int = 5, similarity: float = 0.8, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``n_shingles``, ``component_id``, ``kept``.

    Documents whose sets of ``width``-word shingles have at least this Jaccard
    similarity are linked; ``component_id`` is the smallest key that links lead
    to, and its document is the one kept.  A null, empty or blank text is linked
    with nothing, as is a row without a key.
    """
    described = stored(_describe(docs, width, key, text), "near_signatures")
    usable = described.where(F.col("n").isNotNull() & (F.col("n") > 0) & F.col(key).isNotNull())
    # Equal sets are one entry from here on, under their smallest key.
    sets = stored(usable.groupBy("set_a", "set_b").agg(F.min(F.struct(F.col(key).alias("id"), "signature")).alias("_s"))
                  .select("set_a", "set_b", "_s.id", "_s.signature"), "near_sets_distinct")
    slots = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    count = sets.count()
    joined = sets.select("id", F.col("id").alias("joined"), "signature")
    for trees, reach in ((FIRST_TREES, FIRST_REACH), (TREES, REACH), (0, 0)):
        pairs = (_candidates(joined, trees, reach, similarity, max(slots, count * trees // ORDER_ROWS)) if trees
                 else _crowd_pairs(docs, joined, width, similarity, key, text))
        links = _links(docs, pairs, width, similarity, key, text)
        groups = joined.select("id", "joined")
        edges = (links.join(groups.toDF("a", "ga"), "a").join(groups.toDF("b", "gb"), "b")
                 .select(F.col("ga").alias("src"), F.col("gb").alias("dst")))
        merged = connected_components(edges).toDF("joined", "component")
        joined = stored(joined.join(merged, "joined", "left").select(
            "id", F.coalesce("component", "joined").alias("joined"), "signature"), "near_groups")
    groups = sets.select("id", "set_a", "set_b").join(joined.select("id", "joined"), "id").drop("id")
    component = F.when((F.col("n") > 0) & F.col(key).isNotNull(), F.col("joined")).otherwise(F.col(key))
    return (described.drop("signature").join(groups, ["set_a", "set_b"], "left")
            .select(key, F.col("n").alias("n_shingles"), component.alias("component_id"))
            .withColumn("kept", F.col(key).eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(docs: DataFrame, width: int = 5, similarity: float = 0.8, key: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates."""
    marked = near_duplicates(docs, width, similarity, key, text)
    return without(docs, key, stored(marked.where(~F.col("kept")).select(key), "near_dropped"))
