"""The operators on small tables with odd rows, and on empty ones."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from adlens.llm import (cotraining, exact_dedup, language_id, license_scan, mixing, near_dedup, packing, personal_data,
                        quality_rules, token_count)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, spans string, kept string"
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _texts() -> list[str | None]:
    rng = random.Random(8)
    words = ["lake", "hill", "tree", "sun", "boat", "road", "wind", "stone", "river", "cloud"]
    body = [" ".join(rng.choice(words) + str(rng.randrange(90)) for _ in range(80)) for _ in range(6)]
    near = body[0].split(" ")
    near[40] = "changed"
    return [None, "", " \n\t ", "...", "one", *body, body[1], body[1], " ".join(near), body[2].upper(), " ".join(body * 400),
            "Released under the MIT License.", None, ""]


@pytest.fixture(scope="module")
def docs(spark):
    """Extra columns have names that the operators use themselves."""
    rows = [(i, t, [None, "en", "de"][i % 3], [None, "a", "a", "b"][i % 4], None if i % 5 == 0 else len(t or ""), 7, "x", "y")
            for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _by_id(df):
    rows = {r.doc_id: r for r in df.collect()}
    assert len(rows) == len(_texts())
    return rows


def test_exact_duplicates(docs, empty):
    texts = [t or "" for t in _texts()]
    for i, r in _by_id(exact_dedup.mark_duplicates(docs)).items():
        same = [k for k, t in enumerate(texts) if t == texts[i]]
        assert (r.keep_id, r.group_size, r.kept) == (same[-1], len(same), i == same[-1])
    kept = exact_dedup.drop_duplicates(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({t: i for i, t in enumerate(texts)}.values())
    assert exact_dedup.mark_duplicates(empty).count() == exact_dedup.drop_duplicates(empty).count() == 0


def test_near_duplicates(docs, empty):
    rows = _by_id(near_dedup.near_duplicates(docs, width=2))
    groups = {i: r.component_id for i, r in rows.items() if r.component_id != i}
    assert groups == {11: 6, 12: 6, 13: 5, 14: 7}
    assert [rows[i].n_shingles for i in range(5)] == [0, 0, 0, 1, 1]
    kept = near_dedup.drop_near_duplicates(docs, width=2)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(rows) - set(groups)
    assert near_dedup.near_duplicates(empty).count() == 0


def test_edits_that_only_the_original_links(spark):
    """Every copy is close to the original and none to most of the others."""
    rng = random.Random(5)
    original = [f"w{rng.randrange(10**6)}" for _ in range(300)]
    copies = []
    for _ in range(400):
        at = rng.randrange(272)
        copies.append(original[:at] + [f"e{rng.randrange(10**6)}" for _ in range(28)] + original[at + 28:])
    texts = [*copies[:200], original, *copies[200:]]
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.component_id for r in near_dedup.near_duplicates(table).collect()} == {0}


def test_copies_among_pages_of_one_template(spark):
    """Thousands of pages are 0.74 alike; some have a copy that is 0.82 alike."""
    rng = random.Random(12)
    template = [f"t{i}" for i in range(170)]
    pages = [template + [f"w{rng.randrange(10**9)}" for _ in range(30)] for _ in range(6000)]
    copies = [page[:180] + [f"w{rng.randrange(10**9)}" for _ in range(20)] for page in pages[:300]]
    rows = [(i, " ".join(page)) for i, page in enumerate(pages + copies)]
    rng.shuffle(rows)
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=1).collect()
    assert {r.doc_id: r.component_id for r in found if not r.kept} == {6000 + i: i for i in range(300)}


def test_neighbours_in_a_crowd_are_the_closest(spark):
    """All entries share the values that an order compares first; each has one twin."""
    rng = np.random.default_rng(4)
    values = rng.integers(0, 256, (2000, near_dedup.HASHES), dtype=np.uint8)
    values[:, near_dedup._ORDERS[0]] = 7
    ids = rng.permutation(4000).reshape(2000, 2).tolist()
    rows = [(i, i, bytearray(v.tobytes())) for pair, v in zip(ids, values) for i in pair]
    signed = spark.createDataFrame(rows, "id long, joined long, signature binary")
    found = {(r.a, r.b) for r in near_dedup._candidates(signed, 1, 1, 0.8, 1).collect()}
    assert found == {(min(pair), max(pair)) for pair in ids}


def test_near_duplicates_find_every_link(spark):
    rng = random.Random(9)
    rows = []
    for group in range(40):
        base = [f"w{rng.randrange(3000)}" for _ in range(120)]
        for _ in range(rng.randrange(1, 12)):
            copy = list(base)
            for _ in range(rng.randrange(0, 9)):
                copy[rng.randrange(120)] = f"w{rng.randrange(3000)}"
            rows.append((len(rows), " ".join(copy)))
    sets = [set(zip(t.split(), t.split()[1:])) for _, t in rows]
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=2).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(label))


def test_mixing(spark, docs, empty):
    rng = random.Random(4)
    sizes = {"a": 3000, "b": 400, "c": 300, None: 300}
    rows = [(i, s, min(5000, int(rng.lognormvariate(5, 1)))) for i, s in enumerate([s for s, n in sizes.items() for _ in range(n)])]
    table = spark.createDataFrame(rows, "doc_id long, source string, size long")
    targets = mixing.source_targets(table)
    found = mixing.mix(table, targets).collect()
    assert len(found) == len(rows)
    assert sorted(found) == sorted(mixing.mix(table, targets).collect())
    for source in sizes:
        mine = [r for r in found if r.source == source]
        taken = sum(r["copies"] * r["size"] for r in mine)
        assert abs(taken - mine[0].target) <= max(r["size"] for r in mine) * 1.5
        assert {r["copies"] for r in mine} <= {0, 1, 2}
    totals = {r.source: r for r in targets.collect()}
    assert sum(r["target"] for r in totals.values()) == pytest.approx(1.5 * sum(r[2] for r in rows))
    assert totals["b"]["target"] == 2 * totals["b"]["size"]
    assert mixing.mix(docs, mixing.source_targets(docs)).count() == docs.count()
    assert mixing.mix(empty, mixing.source_targets(empty)).count() == 0


def test_packing(docs, empty):
    sized = docs.withColumn("size", mixing.word_count()).withColumn("cluster", F.col("lang"))
    rows = packing.pack(sized, capacity=100).collect()
    for r in sized.collect():
        mine = sorted((p["first"], p["size"]) for p in rows if p.doc_id == r.doc_id)
        assert sum(s for _, s in mine) == r["size"] and [f for f, _ in mine] == list(range(0, max(r["size"], 1), 100))
    assert all((p["bin"] is None) == (p["size"] == 0) for p in rows)
    assert packing.pack(empty.withColumn("cluster", F.col("lang"))).count() == 0


def test_quality_rules(spark, docs, empty):
    statistics = quality_rules.text_statistics(docs)
    for i, r in _by_id(statistics).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", _texts()[i] or "")
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
    repeated = spark.createDataFrame([(1, "a b c a b c x\n\na b\na b\n # a|b\n#")], "doc_id long, text string")
    assert quality_rules.text_statistics(repeated).first()[1:6] == (14, 16, 3, 1, 6)
    rng = random.Random(1)
    rows = [(i, poor, 200 if rng.random() < 0.9 else 60, 900, 80 if poor else rng.randrange(3), 0, 0, 0, 0)
            for i in range(600) for poor in [rng.random() < 0.2]]
    table = spark.createDataFrame(rows, "doc_id long, poor boolean, " + ", ".join(f"{c} long" for c in quality_rules.COUNTS))
    rules = quality_rules.learn(table)
    assert [c.feature for rule in rules for c in rule] == ["symbols_per_word"]
    assert all(r.kept != r.poor for r in quality_rules.judge(table, rules).collect())
    assert quality_rules.learn(quality_rules.text_statistics(empty).withColumn("poor", F.lit(True))) == []
    assert _by_id(quality_rules.judge(statistics, []))[10].kept


def test_license_scan(spark, empty):
    texts = ["Licensed under the Apache License, Version 2.0 (the License)", "cc by nc cc by nc 4.0",
             "GNU Lesser General Public License version 3", "nothing under the sun", None,
             "Released under\nthe MIT license; all rights reserved", "submitted under the mit licenses"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in license_scan.scan(table).collect()}
    found = {i: [(d["label"], d["first"], d["last"], d["fixed"]) for d in r.licenses] for i, r in rows.items()}
    assert ("apache-2", 3, 6, True) in found[0] and {label for label, *_ in found[0]} == {"apache-2"}
    assert [f for f in found[1] if f[3]] == [("cc-by-nc", 0, 2, True), ("cc-by-nc", 3, 5, True)]
    assert {label for label, *_ in found[2]} == {"lgpl-3"}
    assert found[3] == found[4] == [] and rows[4].n_words == 0
    assert {label for label, *_ in found[5]} == {"mit", "all-rights-reserved"}
    assert not [f for f in found[6] if f[3]]
    assert license_scan.scan(empty).count() == 0


def test_token_counts(docs, empty):
    rows = _by_id(token_count.count_tokens(docs, MODEL))
    assert [rows[i].n_tokens for i in (0, 1)] == [0, 0] and rows[15].over_limit and rows[4].n_bytes == 3
    assert "spans" in token_count.count_tokens(empty, MODEL).columns


def test_languages(docs, empty):
    model = language_id.fit_on_sample(docs, F.lit(True))
    rows = _by_id(language_id.identify(docs, model))
    assert {i for i, r in rows.items() if r.lang_pred == "und"} == {0, 1, 2, 3, 17, 18}
    assert all(0 <= r.score <= 1 and (r.runs == []) == (r.lang_pred == "und") for r in rows.values())
    for r in rows.values():
        assert all(a.last_word + 1 == b.first_word and a.lang != b.lang for a, b in zip(r.runs, r.runs[1:]))
    nothing = language_id.fit_on_sample(empty, F.lit(True))
    assert {r.lang_pred for r in language_id.identify(docs, nothing).collect()} == {"und"}


def test_personal_data(docs, empty):
    # Made-up addresses.
    more = docs.withColumn("text", F.when(F.col("doc_id") == 4, "write to me@mail.example or 10.0.0.7").otherwise(F.col("text")))
    rows = _by_id(personal_data.find_personal_data(more, personal_data.fit_on_sample(more)))
    assert [(s.kind, s.start, s.end) for s in rows[4].spans if s.strict] == [("email", 9, 24), ("ip", 28, 36)]
    assert rows[0].spans == rows[1].spans == []
    assert personal_data.find_personal_data(empty, personal_data.fit_on_sample(empty)).count() == 0


def test_quality_scores(docs, empty):
    metadata = cotraining.metadata_slots(["source", "lang"], "n_chars")
    labels = docs.select("doc_id", F.when(F.col("doc_id") < 14, (F.col("doc_id") > 4).cast("int")).alias("good"))
    for table, model in ((docs, cotraining.fit_on_sample(docs, labels, metadata)),
                         (docs, cotraining.fit_on_sample(empty, labels.limit(0), metadata))):
        assert all(0 <= r.score <= 1 and r.kept == (r.score >= 0.5) for r in _by_id(cotraining.score(table, model, metadata)).values())
    assert cotraining.score(empty, model, metadata).count() == 0
