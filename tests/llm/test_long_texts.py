"""Very long texts take time and memory in proportion."""

from __future__ import annotations

import time

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from adlens.llm import language_id, license_scan, personal_data


def test_a_long_run_of_letters_is_read_once():
    labels = len(personal_data.LABELS)
    model = personal_data.SkipChain(np.zeros((personal_data.FEATURE_SLOTS, labels)), np.zeros((labels, labels)), np.zeros((labels, labels)))
    began = time.perf_counter()
    assert personal_data.find("x" * 1_000_000 + " write to a@b.org 7", model) == [("email", 1_000_010, 1_000_017, True)]
    assert time.perf_counter() - began < 10


def test_many_licence_statements_in_one_text(spark):
    n = 5_000
    text = spark.createDataFrame([(1, "under the mit license " * n)], "doc_id long, text string")
    found = [d for d in license_scan.scan(text).first().licenses if d["fixed"]]
    assert [(d["first"], d["last"]) for d in found] == [(4 * i, 4 * i + 3) for i in range(n)]


def test_stretches_of_a_long_text_fit_together():
    texts = ["der Hund und die Katze schlafen " * 20, "the dog and the cat are asleep " * 20]
    model = language_id.fit(texts, ["de", "en"])
    data, offsets = language_id.text_bytes(pa.array([" ".join(texts * 40), "the cat", None]))
    starts, ends, text = language_id.word_spans(data, offsets, language_id.NOT_LETTER)
    first = np.diff(text, prepend=-1) != 0
    whole, cut = (np.concatenate([p for _, p in language_id.judge_words(model, model.weights, data, starts, ends, first, n, 300)])
                  for n in (len(starts), 1000))
    assert len(starts) > 9000 and np.allclose(whole, cut, atol=1e-9)


def test_a_language_with_long_texts_alone_is_learned(spark):
    rows = [(i, "der Hund und die Katze schlafen " * 30, "de") for i in range(4)] + [(i, "the dog and the cat are asleep " * 3, "en") for i in range(4, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_on_sample(docs, F.lit(True), max_chars=200)
    assert model.labels == ["de", "en"]
