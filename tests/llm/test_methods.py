"""The methods themselves, without Spark: each against a plain version."""

from __future__ import annotations

import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from adlens.llm import cotraining, license_rules
from adlens.llm import personal_data as personal
from adlens.llm.arrow_text import text_bytes, word_spans
from adlens.llm.exact_dedup import golomb_decode, golomb_encode
from adlens.llm.language_id import fit, probabilities
from adlens.llm.near_dedup import shingle_sets, signatures
from adlens.llm.packing import pack_group
from adlens.llm.token_count import PieceCounter, read_pieces


@pytest.fixture(scope="module")
def pieces():
    from sentencepiece import SentencePieceProcessor
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return SentencePieceProcessor(model_proto=model), PieceCounter(read_pieces(model))


def test_token_counts_equal_the_library(pieces):
    library, counter = pieces
    rng = random.Random(1)
    texts = ["", " ", "  a", "a  b ", "\n", "a\tb", "<s> </s>", "▁a", "a\x00b", "日本𠀀", "\r\n\r\n", " " * 40 + "x", "a" * 5000]
    texts += ["".join(rng.choice('ab theinglyé,. \n日𠀀▁ 012=-"') for _ in range(rng.randrange(60))) for _ in range(3000)]
    assert [counter.count(t) for t in texts] == [len(library.encode(t)) for t in texts]


def test_a_piece_across_words_is_refused():
    with pytest.raises(ValueError):
        PieceCounter({"a▁b": 1.0})


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(0)
    for n in (1, 2, 7):
        scores, steps = rng.normal(size=(n, 3)), rng.normal(size=(3, 3))
        first = rng.random(n) < 0.3
        first[0] = True
        want = np.zeros((n, 3))
        for labels in itertools.product(range(3), repeat=n):
            weight = np.exp(sum(scores[i, labels[i]] + (0 if first[i] else steps[labels[i - 1], labels[i]]) for i in range(n)))
            want[range(n), labels] += weight
        assert np.allclose(probabilities(scores, steps, first), want / want.sum(axis=1, keepdims=True))


def test_language_changes_inside_a_text():
    # Made-up sentences in two languages.
    english = "the weather is nice and we walk through the quiet town with our friends"
    german = "das wetter ist schön und wir gehen durch die ruhige stadt mit unseren freunden"
    rng = random.Random(2)
    texts = [" ".join(rng.sample(s.split(), 9)) for s in (english, german) for _ in range(60)]
    model = fit(texts, ["en"] * 60 + ["de"] * 60)
    from adlens.llm.language_id import NOT_LETTER, word_features, word_scores
    data, offsets = text_bytes(pa.array([english + " " + german]))
    starts, ends, of = word_spans(data, offsets, NOT_LETTER)
    found = probabilities(word_scores(model.weights, *word_features(data, starts, ends)), model.steps, np.diff(of, prepend=-1) != 0)
    assert [model.labels[i] for i in found.argmax(axis=1)] == ["en"] * 14 + ["de"] * 14


@pytest.mark.parametrize("n", [0, 1, 2, 1000])
def test_golomb_codes_round_trip(n):
    values = np.sort(np.random.default_rng(n).choice(1 << 20, n, replace=False)).astype(np.int64)
    shift, code = golomb_encode(values, 1 << 20)
    assert (golomb_decode(code, n, shift) == values).all()
    assert len(code) <= n * (20 - max(n, 1).bit_length() + 4) / 8 + 2


def test_packing_is_compatible_and_tight():
    rng = random.Random(5)
    sizes = [rng.randrange(1, 101) for _ in range(800)]
    sources, clusters = [rng.choice([None, *"aab"]) for _ in sizes], [rng.choice([None, *range(400)]) for _ in sizes]
    placed = pack_group(sizes, sources, clusters, 100, 3)
    bins: dict[int, list[int]] = {}
    for d, (b, _) in enumerate(placed):
        bins.setdefault(b, []).append(d)
    for members in bins.values():
        spans = sorted((placed[d][1], placed[d][1] + sizes[d]) for d in members)
        assert spans[0][0] == 0 and spans[-1][1] <= 100 and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
        known = [clusters[d] for d in members if clusters[d] is not None]
        assert len(known) == len(set(known))
        assert all([sources[d] for d in members].count(s) <= 3 for s in {sources[d] for d in members})
    assert sum(sizes) / len(bins) > 95


def test_packing_goes_past_conflicts_to_the_next_tightest_bin():
    placed = pack_group([70, 60, 30], ["a", "b", "c"], [1, 2, 1], 100, 1)
    assert [b for b, _ in placed] == [0, 1, 1]  # 70 has less room left, but holds the same cluster


def test_shingle_sets_and_signatures():
    texts = ["A b c b c", "a  B\nc", "one", "", None, " \t ", "x y", "X Y x y x y"]
    hashes, bounds = shingle_sets(pa.array(texts), 2)
    sets = [set(hashes[a:b].tolist()) for a, b in zip(bounds, bounds[1:])]
    assert [len(s) for s in sets] == [3, 2, 1, 0, 0, 0, 1, 2]
    assert sets[1] < sets[0] and sets[6] < sets[7]
    rng = np.random.default_rng(1)
    a, b, c = (rng.integers(0, 1 << 50, n, dtype=np.uint64) for n in (4000, 500, 500))
    found = signatures(np.concatenate([a, b, a, c]), np.array([0, 4500]))
    assert abs((found[0] == found[1]).mean() - 0.8) < 0.15


def test_strict_patterns_equal_regular_expressions():
    def plain(text):
        found = [(m.start(), m.end(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        found += [(m.start(), m.end(), "ip") for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
                  if all(int(p) <= 255 for p in m[0].split("."))]
        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
            digits = re.sub("[^0-9]", "", m[0])
            total = sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(digits[::-1]))
            found += [(m.start(), m.end(), "card")] if 14 <= len(digits) <= 19 and total % 10 == 0 else []
        found += [(m.start(), m.end(), "phone") for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
                  if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
        return sorted(found, key=lambda s: (s[0], personal.KINDS.index(s[2])))

    rng = random.Random(3)
    # Made-up addresses and numbers.
    parts = ["a", "b.", "@", "@", "1", "25", "0", ".", ".", "-", " ", "+", "(", ")", "4111111111111111", "é", "x@y.z",
             "+1 (999) 555-1234", "1.2.3.4", "٣"]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(14)))
        assert personal.strict_spans(text) == plain(text), text


def test_a_credential_is_found_again_where_nothing_announces_it():
    # Made-up credentials.
    rng = random.Random(6)
    keys = ["".join(rng.choice("0123456789abcdef") for _ in range(40)) for _ in range(80)]
    model = personal.fit([f'we set token = "{k}" in version 2.0 of the tool, then {k} was sent' for k in keys[1:]])
    text = f'token = "{keys[0]}" and much later the value {keys[0]} appears in section 12'
    found = personal.find(text, model)
    assert [(kind, text[s:e], strict) for kind, s, e, strict in found] == [("secret", keys[0], False)] * 2
    assert personal.find("nothing here but version 2.0 and 12 words", model) == []
    assert personal.find("", model) == []


def test_a_credential_without_digits_is_found_with_its_repeats():
    # Made-up credentials.
    rng = random.Random(8)
    keys = ["-".join("".join(rng.choice("abcdefghij") for _ in range(7)) for _ in range(3)) for _ in range(80)]
    model = personal.fit([f"we set password: {k} in version 2.0 of the tool, then {k} was sent" for k in keys[1:]])
    text = f"password: {keys[0]} and much later the value {keys[0]} appears"
    assert [(kind, text[s:e]) for kind, s, e, _ in personal.find(text, model)] == [("secret", keys[0])] * 2


def test_a_phone_number_is_found_again_in_national_form():
    # Made-up phone numbers.
    rng = random.Random(7)
    forms = ["{}-{}-{}", "({}) {}-{}", "{} {} {}"]
    numbers = [(rng.randrange(200, 999), rng.randrange(200, 999), rng.randrange(1000, 9999)) for _ in range(91)]
    model = personal.fit([f"call +1 ({a}) {b}-{c} for version 2.0, or later {forms[i % 3].format(a, b, c)} from room 12"
                          for i, (a, b, c) in enumerate(numbers[1:])])
    for form in forms:
        again = form.format(*numbers[0])
        text = "call +1 ({}) {}-{} today".format(*numbers[0]) + f" and much later {again} from room 12"
        found = personal.find(text, model)
        assert [(kind, text[s:e], strict) for kind, s, e, strict in found][1:] == [("phone", again, False)]


def test_every_licence_rule_passes_its_own_gate():
    rules = license_rules.rules()
    assert len(rules) > 200
    for rule in rules:
        re.compile(rule["pattern"])
        words = {w for stem in license_rules.STEMS for w in [stem.split(" ")[0]]}
        assert any(w in rule["pattern"] for w in words), rule


def test_two_views_agree_on_held_out_rows():
    rng = np.random.default_rng(2)
    good = rng.random(600) < 0.5
    texts = pa.array([" ".join(rng.choice(["sun", "tree", "lake", "hill"] if g else ["$$$", "buy", "now", "!!!"], 12)) for g in good])
    slots = np.where(good ^ (rng.random(600) < 0.1), 5, 9)
    labels = np.where(np.arange(600) < 80, good, -1).astype(int)
    meta = (np.arange(600), slots, np.ones(600))
    model = cotraining.cotrain(cotraining.text_matrix(texts), meta, labels)
    views = np.stack([cotraining.text_logits(texts, model.text), cotraining.logits(meta, 600, model.meta)], axis=1)
    assert ((views @ model.scales + model.constant > 0) == good)[80:].mean() > 0.97
    assert model.scales[0] > 0
