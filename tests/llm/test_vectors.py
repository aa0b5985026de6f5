"""Vector search, codes and negatives against plain versions over small tables.

The vectors are made up: few distinct values, so that ties are common, with
copies of one vector for a third of the rows, and rows that can't take part.
"""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from adlens.llm import hard_negatives, vector_codes, vector_search

SCHEMA = "vec_id bigint, embedding array<float>, label int, id string, score string, vector int"


def _rows(n: int, seed: int, length: int = 8, values: int = 5) -> list[tuple]:
    rng = random.Random(seed)
    hot = [rng.randrange(-values, values + 1) / 16 for _ in range(length)]
    rows = []
    for i in range(n):
        v = hot if i % 3 == 0 else [rng.randrange(-values, values + 1) / 16 for _ in range(length)]
        rows.append((i, v, rng.randrange(4), "x", None, 1))
    odd = [None, [], [0.5] * (length - 1), [0.5, None] + [0.0] * (length - 2), [float("nan")] + [0.0] * (length - 1),
           [float("inf")] * length]
    return rows + [(10 * i, v, 1, None, None, None) for i, v in enumerate(odd, n)] + [(None, hot, 1, "", "", 0)]


def _usable(rows: list[tuple], length: int = 8) -> list[tuple]:
    return [r for r in rows if r[0] is not None and r[1] is not None and len(r[1]) == length
            and all(x is not None and np.isfinite(x) for x in r[1])]


def _table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.mark.parametrize("n, wave", [(700, 20_000), (700, 7), (4, 20_000)])
def test_search_finds_the_exact_nearest(spark, n, wave):
    rows = _rows(n, n)
    got = vector_search.search(_table(spark, rows), F.col("vec_id") % 20 == 0, k=5, wave_rows=wave).collect()
    usable = [(r[0], np.floor(np.array(r[1]) * 256).astype(int)) for r in _usable(rows)]
    want = []
    for i, q in usable:
        if i % 20 == 0:
            best = sorted((-int(q @ x), j) for j, x in usable if j != i)[:5]
            want += [(i, rank, j, -s) for rank, (s, j) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_cells_hold_their_rows():
    x = np.floor(np.random.default_rng(1).normal(0, 40, (3000, 6)))
    x[:1000] = x[0]
    cells, borders = vector_search.cells_of(x)
    of = np.arange(6)
    assert (borders[of, cells] <= x).all() and (x < borders[of, cells + 1]).all()
    assert cells.min() >= 0 and cells.max() < vector_search.CELLS


def _plain_codes(x: np.ndarray, parts: int, rounds: int):
    cut = np.split(x, parts, axis=1)
    books = [c[:256].copy() for c in cut]
    for k in range(rounds + 1):
        apart = [((c[:, None] - b[None]) ** 2).sum(axis=2) for c, b in zip(cut, books)]
        code = [a.argmin(axis=1) for a in apart]
        for c, b, entry in zip(cut, books, code) if k < rounds else ():
            for e in set(entry):
                b[e] = c[entry == e].sum(axis=0) // (entry == e).sum()
    return code, sum(a.min(axis=1) for a in apart), hashlib.sha256(",".join(str(v) for b in books for v in b.ravel()).encode())


@pytest.mark.parametrize("n", [900, 30])
def test_codes_equal_complete_rescans(spark, n):
    rows = [(*r[:2], None if r[0] and r[0] % 5 == 0 else r[2], *r[3:]) for r in _rows(n, n, values=40)]
    usable = _usable(rows)
    code, error, digest = _plain_codes(np.floor(np.array([r[1] for r in usable]) * 1024).astype(int), 4, 4)
    of_label = {label: sum(int(e) for r, e in zip(usable, error) if r[2] == label) for label in {r[2] for r in usable}}
    want = [(r[0], "".join(f"{c[k]:02x}" for c in code), int(error[k]), of_label[r[2]], digest.hexdigest())
            for k, r in enumerate(usable)]
    assert sorted(map(tuple, vector_codes.compress(_table(spark, rows)).collect())) == sorted(want)


def test_only_moved_entries_are_compared():
    rng = np.random.default_rng(3)
    x, book = rng.integers(-9, 9, (400, 2)).astype(float), rng.integers(-9, 9, (30, 2)).astype(float)
    entry, apart = vector_codes.nearest(x, book)
    moved = rng.random(30) < 0.3
    book[moved] += rng.integers(-2, 3, (moved.sum(), 2))
    again = vector_codes.reassign(x, book, moved, entry, apart)
    assert all((a == b).all() for a, b in zip(again, vector_codes.nearest(x, book)))


@pytest.mark.parametrize("n, wave", [(600, 20_000), (600, 4), (12, 20_000)])
def test_negatives_equal_a_full_comparison(spark, n, wave):
    rows = [(*r[:2], None if r[0] == 7 else r[2], *r[3:]) for r in _rows(n, n + 1)]
    got = hard_negatives.mine(_table(spark, rows), F.col("vec_id") % 30 == 0, positives=5, negatives=10, wave_rows=wave).collect()
    usable = [(r[0], np.floor(np.array(r[1]) * 256).astype(int), r[2]) for r in _usable(rows) if r[2] is not None]
    want = []
    for i, q, label in usable:
        if i % 30:
            continue
        ranked = sorted((-int(q @ x), j, other) for j, x, other in usable if j != i)
        for s, j, _ in [r for r in ranked if r[2] == label][:5]:
            inside = [(t, other) for t, other, its in ranked if its != label and -30 * s <= -100 * t <= -90 * s][:10]
            want += [(i, j, rank, other, -s, -t) for rank, (t, other) in enumerate(inside, 1)]
    assert sorted(map(tuple, got)) == sorted(want) and (n < 100 or len(want) > 100)


@pytest.mark.parametrize("seed", range(4))
def test_pruned_join_finds_every_pair(seed):
    rng = np.random.default_rng(seed)
    x, q = (np.round(rng.normal(0, 30, (size, 20)) * rng.random(20) ** 3) for size in (300, 40))
    least = rng.choice([-np.inf, 0.0, 500.0, 4000.0, 1e9], 40)
    allowed = rng.random((300, 40)) < 0.7
    row, query, score = hard_negatives.reaching(x, q, least, allowed)
    product = x @ q.T
    want = {(r, c, product[r, c]) for r, c in zip(*np.nonzero((product >= least) & allowed))}
    assert set(zip(row, query, score)) == want and len(row) == len(want)


@pytest.mark.parametrize("rows", [[], [(1, None, 1, "", "", 0), (2, [], None, "", "", 0)]])
def test_tables_without_vectors_give_nothing(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    assert vector_search.search(table, F.lit(True)).collect() == []
    assert vector_codes.compress(table).collect() == []
    assert hard_negatives.mine(table, F.lit(True)).collect() == []
