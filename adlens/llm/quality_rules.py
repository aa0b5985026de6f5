"""Quality rules learned as an ordered decision list.

Documents are described by a few text statistics.  Sequential covering learns
the list from labelled rows: it grows a conjunction of thresholds that covers
poor documents and few good ones, prunes it on rows kept apart, takes away what
it covers and starts again.  The rules come out as one conditional expression,
so they read as a policy and run as one.

Statistics, learning counts and verdicts are all DataFrame expressions.  The
learner moves only a count for each feature and threshold to the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.nested import let

WORD = r"[^\x20\x09-\x0D]+"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks"]

#: What rules may test: a count, or one count for each unit of another.
FEATURES = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeats_per_word": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", None),
    "capitals_per_character": ("n_capitals", "word_chars"),
    "marks_per_word": ("n_marks", "n_words"),
}


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of three which occurs twice or more."""
    def windows(hashes: Column) -> Column:
        n = F.size(hashes) - 2
        triples = F.arrays_zip(F.slice(hashes, 1, n).alias("a"), F.slice(hashes, 2, n).alias("b"),
                               F.slice(hashes, 3, n).alias("c"))
        keyed = F.transform(triples, lambda t, i: F.struct(F.xxhash64(t["a"], t["b"], t["c"]).alias("k"), i.alias("i")))
        return let(F.sort_array(keyed), lambda s: F.arrays_zip(
            F.slice(s, 1, n - 1).alias("x"), F.slice(s, 2, n - 1).alias("y")))

    def covered(pairs: Column) -> Column:
        same = F.filter(pairs, lambda p: p["x"]["k"] == p["y"]["k"])
        return F.size(F.array_distinct(F.flatten(F.transform(same, lambda p: F.array(
            *[p[side]["i"] + k for side in "xy" for k in range(3)])))))

    return F.when(F.size(words) < 4, 0).otherwise(
        let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: covered(windows(h))))


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every row of ``docs`` with the ``COUNTS`` in place of its text.

    Words stand between white space.  A null text counts as empty and has 0 of
    everything.  Columns that have these names already are replaced.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))

    def kept(pattern: str) -> Column:
        return F.length(F.regexp_replace(body, pattern, ""))

    def words_of(words: Column) -> Column:
        return F.struct(F.size(words).alias("n"), _repeated_words(words).alias("repeated"))

    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD))
    counts = {
        "_words": let(F.regexp_extract_all(body, F.lit(WORD), F.lit(0)), words_of),
        "word_chars": kept(r"[\x20\x09-\x0D]+"),
        "n_symbols": kept(r"[^#*$%&|<>]+"),
        "n_capitals": kept(r"[^\p{Lu}]+"),
        "n_marks": kept(r"[^!?]+"),
        "n_dup_lines": let(lines, lambda ls: F.size(ls) - F.size(F.array_distinct(ls))),
    }
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in (text, *COUNTS)]
    made = docs.select(*rest, *[value.alias(name) for name, value in counts.items()])
    made = made.withColumns({"n_words": F.col("_words.n"), "n_repeat_words": F.col("_words.repeated")})
    return made.select(*rest, *[F.col(c).cast("bigint").alias(c) for c in COUNTS])


def feature(name: str) -> Column:
    count, unit = FEATURES[name]
    value = F.col(count).cast("double")
    return value if unit is None else F.when(F.col(unit) > 0, value / F.col(unit)).otherwise(0.0)


@dataclass(frozen=True)
class Condition:
    """A threshold on one feature: above it, or at most it."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = feature(self.feature)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def covers(rule: Rule) -> Column:
    return reduce(and_, [c.column() for c in rule])


def decision_list(rules: list[Rule]) -> Column:
    """The text of the first rule that holds, in order; null if none does."""
    out = F.lit(None).cast("string")
    for rule in reversed(rules):
        out = F.when(covers(rule), F.lit(" and ".join(map(str, rule)))).otherwise(out)
    return out


def _gain(p: float, n: float, p0: float, n0: float) -> float:
    """Information gained for each covered poor row, times their number."""
    return p * (math.log2(p / (p + n)) - math.log2(p0 / (p0 + n0))) if p else 0.0


def _best_condition(rows: DataFrame, thresholds: dict[str, list[float]]) -> tuple[float, Condition | None, float, float]:
    """The threshold that best sets poor rows apart, with what it covers.

    ``rows`` has ``_poor`` and each feature's bin; one grouped count of the
    bins is all that comes back.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.col(f"_{name}").alias("bin"))
                                for name in thresholds]))
    counts = (rows.select("_poor", pairs.alias("f")).groupBy("f.name", "f.bin")
              .agg(F.sum("_poor").alias("p"), F.count(F.lit(1)).alias("all")).collect())
    best: tuple[float, Condition | None, float, float] = (0.0, None, 0.0, 0.0)
    for name, cuts in sorted(thresholds.items()):
        bins = {r["bin"]: (r["p"], r["all"] - r["p"]) for r in counts if r["name"] == name}
        p0, n0 = (sum(b[k] for b in bins.values()) for k in (0, 1))
        p = n = 0
        for k, cut in enumerate(cuts):  # bin k holds the values up to cut k and above the one before
            p, n = p + bins.get(k, (0, 0))[0], n + bins.get(k, (0, 0))[1]
            for above, (x, y) in ((False, (p, n)), (True, (p0 - p, n0 - n))):
                gain = _gain(x, y, p0, n0)
                if gain > best[0] + 1e-9:
                    best = (gain, Condition(name, above, cut), x, y)
    return best


def learn(rows: DataFrame, key: str = "doc_id", poor: str = "poor", precision: float = 0.95, most_rules: int = 8,
          most_conditions: int = 3, least_rows: int = 5, cuts: int = 32) -> list[Rule]:
    """Learn rules for poor documents from ``COUNTS`` and the flag ``poor``.

    Two thirds of the rows grow the rules; the others prune them and decide
    whether a rule is kept, which takes ``precision`` on both.  Rows without
    the flag are left out.  No rows, or one kind of rows, give no rules.
    """
    known = rows.where(F.col(poor).isNotNull()).select(
        F.col(poor).cast("int").alias("_poor"), (F.pmod(F.xxhash64(key), F.lit(3)) < 2).alias("_grow"), *COUNTS)
    quantiles = [k / cuts for k in range(cuts + 1)]
    row = known.agg(*[F.percentile_approx(feature(f), quantiles, 2000).alias(f) for f in FEATURES]).first()
    thresholds = {}
    for f in FEATURES:  # halfway between neighbouring values, so that a rule leaves a margin on both sides
        values = sorted(set(row[f] or []))
        if len(values) > 1:
            thresholds[f] = [(a + b) / 2 for a, b in zip(values, values[1:])]
    if not thresholds:
        return []
    binned = known.withColumns({f"_{f}": reduce(lambda a, b: a + b, [(feature(f) > v).cast("int") for v in values])
                                for f, values in thresholds.items()}).persist()
    rules: list[Rule] = []
    left = binned
    while len(rules) < most_rules:
        rule: Rule = ()
        covered = left.where("_grow")
        while len(rule) < most_conditions:
            _, condition, p, n = _best_condition(covered, thresholds)
            if condition is None or p < least_rows:
                break
            rule += (condition,)
            covered = covered.where(condition.column())
            if not n:
                break
        if not rule:
            break
        starts = [rule[:k] for k in range(1, len(rule) + 1)]
        sums = left.groupBy("_grow").agg(*[F.sum(F.when(covers(r), value)).alias(f"{side}{k}") for k, r in enumerate(starts)
                                           for side, value in (("p", F.col("_poor")), ("n", 1 - F.col("_poor")))]).collect()
        counts = {r["_grow"]: [(r[f"p{k}"] or 0, r[f"n{k}"] or 0) for k in range(len(starts))] for r in sums}
        apart, grown = (counts.get(side, [(0, 0)] * len(starts)) for side in (False, True))
        worth = [(p - n) / (p + n) if p + n else -1.0 for p, n in apart]
        k = worth.index(max(worth))
        if any(p < precision * (p + n) or not p for p, n in (apart[k], grown[k])):
            break
        rules.append(starts[k])
        left = left.where(~covers(starts[k]))
    binned.unpersist()
    return rules


def judge(statistics: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``base_failed``, ``rule`` (the one that rejects the row, or null) and
    ``kept``.

    Texts under 50 words fail whatever the rules say, as do those where more
    than half of the words lie in repeated windows.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (statistics.withColumn("base_failed", failed).withColumn("rule", decision_list(rules))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))
