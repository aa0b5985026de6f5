"""Licence statements found by ordered signature rules.

A text's words are put in lower case and joined by single spaces.  Texts with
none of the rules' common phrases go no further, and of the others only the
rules whose own keyword is present are matched.  Where detections overlap, one
that lies within another of the same or greater strength is dropped.

Everything is a column expression: each document is decided in its own row.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.nested import let
from adlens.llm import license_rules

#: Everything between words: all ASCII characters but letters and digits.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
RULE = "array<struct<label:string,strength:int,keyword:string,pattern:string,fixed:boolean>>"
#: Matches that are numbered or compared at once.
PART_ROWS = 200
FOUND = "array<struct<first:int,last:int,strength:int,label:string,fixed:boolean>>"


def _words(text: Column) -> Column:
    return F.size(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))


def _places(words: Column, rule: Column) -> Column:
    """Where one rule matches: its first and last word, counted from 0."""
    pattern = F.concat(F.lit("(?<= )(?:"), rule["pattern"], F.lit(")(?= )"))
    return let(F.regexp_extract_all(words, pattern, F.lit(0)), lambda matches: F.when(
        F.size(matches) > 0, _numbered(F.split(words, pattern), matches, rule)).otherwise(F.array().cast(FOUND)))


def _each(items: Column, state: Column, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """What ``step`` finds for every item in turn, in one list; it takes the state
    and an item and gives the next state and the finds.

    Items are taken in short parts, as what has been gathered is copied at every
    step: within a part that is little, and all of it only once for each part.
    """
    def start(at: Column) -> Column:
        return F.struct(at.alias("state"), F.array().cast(FOUND).alias("found"))

    def one(so_far: Column, item: Column) -> Column:
        after, found = step(so_far["state"], item)
        return F.struct(after.alias("state"), F.concat(so_far["found"], found).alias("found"))

    def part(so_far: Column, some: Column) -> Column:
        return F.aggregate(some, start(so_far["state"]), one, lambda end: F.struct(
            end["state"].alias("state"), F.concat(so_far["found"], end["found"]).alias("found")))

    return let(items, lambda its: F.aggregate(
        F.transform(F.sequence(F.lit(0), (F.size(its) / PART_ROWS).cast("int")), lambda k: F.slice(its, k * PART_ROWS + 1, F.lit(PART_ROWS))),
        start(state), part, lambda end: end["found"]))


def _numbered(between: Column, matches: Column, rule: Column) -> Column:
    def step(at: Column, pair: Column) -> tuple[Column, Column]:
        first = at + pair["before"]
        after = first + pair["long"]
        return after, F.array(F.struct(first.alias("first"), (after - 1).alias("last"), rule["strength"].alias("strength"),
                                       rule["label"].alias("label"), rule["fixed"].alias("fixed")))

    pairs = F.transform(F.arrays_zip(F.slice(between, 1, F.size(matches)).alias("between"), matches.alias("match")),
                        lambda pair: F.struct(_words(pair["between"]).alias("before"), _words(pair["match"]).alias("long")))
    return _each(pairs, F.lit(0), step)


def _unsuppressed(found: Column) -> Column:
    """Drop detections inside one at least as strong, the fixed ones excepted.

    They come by first word, longer and stronger ones first, so whatever may
    hold a detection is before it; the one that reaches furthest is compared.
    """
    order = F.transform(found, lambda d: F.struct(
        d["first"].alias("first"), (-d["last"]).alias("back"), (-d["strength"]).alias("weak"), d["label"].alias("label"),
        d["fixed"].alias("fixed")))

    def step(widest: Column, d: Column) -> tuple[Column, Column]:
        last, strength = -d["back"], -d["weak"]
        inside = (last <= widest["last"]) & (strength <= widest["strength"])
        one = F.struct(d["first"].alias("first"), last.alias("last"), strength.alias("strength"),
                       d["label"].alias("label"), d["fixed"].alias("fixed"))
        further = (last > widest["last"]) & ~d["fixed"]
        return (F.when(further, F.struct(last.alias("last"), strength.alias("strength"))).otherwise(widest),
                F.when(inside & ~d["fixed"], F.array().cast(FOUND)).otherwise(F.array(one)))

    return _each(F.array_sort(order), F.struct(F.lit(-1).alias("last"), F.lit(0).alias("strength")), step)


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every row of ``docs`` with ``n_words`` and ``licenses`` added.

    ``licenses`` lists the detections by first word: ``first`` and ``last``
    word from 0, ``strength`` from 1 to 5, ``label``, and whether it is one of
    the ``fixed`` phrases, which are listed wherever they stand.  A null or
    empty text has no words and an empty list.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rules = F.from_json(F.lit(json.dumps(license_rules.rules())), RULE)
    plain = F.lower(body)
    # Stems of several words are only looked for by their first one: here the words aren't joined yet.
    stems = sorted({stem.split(" ")[0] for stem in license_rules.STEMS})
    gate = F.lit(False)
    for stem in stems:
        gate = gate | F.contains(plain, F.lit(stem))
    joined = F.concat(F.lit(" "), F.regexp_replace(plain, BETWEEN, " "), F.lit(" "))
    found = let(F.regexp_replace(joined, " +", " "), lambda words: _unsuppressed(F.flatten(F.transform(
        F.filter(rules, lambda r: F.contains(words, r["keyword"])), lambda r: _places(words, r)))))
    return docs.withColumns({"n_words": _words(body).cast("bigint"),
                             "licenses": F.when(gate, found).otherwise(F.array().cast(FOUND))})
