"""The corpus jobs over a folder of tables: ``(spark, folder)`` to a DataFrame.

Each reads whole tables, applies one operator of this package with its
production parameters and returns one row per document, or what it found for
each vector.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import (cotraining, exact_dedup, hard_negatives, language_id, license_scan, mixing, near_dedup, packing,
                        personal_data, quality_rules, token_count, vector_codes, vector_search)
from adlens.llm.stored import stored


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another's text, and which of them stays."""
    return exact_dedup.mark_duplicates(_documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from every document."""
    docs = _documents(spark, folder).select("doc_id", "source", mixing.word_count().alias("size"))
    mixed = mixing.mix(docs, mixing.source_targets(docs))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language by a model that three quarters of the labelled
    documents teach; the others are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = _documents(spark, folder)
    model = language_id.fit_on_sample(docs, ~F.coalesce(held_out, F.lit(False)))
    found = language_id.identify(docs.select("doc_id", "text"), model, runs=False)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's tokens, and whether they exceed a 4,096-token context."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_count.count_tokens(_documents(spark, folder).select("doc_id", "text"), model)


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Which licences each document names, and where the fixed phrases stand."""
    found = license_scan.scan(_documents(spark, folder).select("doc_id", "text"))
    fixed = found.select("doc_id", "n_words", "licenses", F.filter("licenses", lambda d: d["fixed"]).alias("fixed"))

    def labels(column: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.col(column)["label"])), ",")

    strength = F.coalesce(F.array_max(F.col("licenses")["strength"]), F.lit(0))
    return fixed.select("doc_id", "n_words", F.size("fixed").cast("bigint").alias("n_base"),
                        F.array_min(F.col("fixed")["first"]).cast("bigint").alias("first_word"),
                        F.array_max(F.col("fixed")["first"]).cast("bigint").alias("last_word"),
                        labels("fixed").alias("base_labels"), labels("licenses").alias("labels"),
                        (strength / 5.0).alias("score"))


def judged(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Text statistics and verdicts for ``docs``, by rules learned from the labels."""
    statistics = stored(quality_rules.text_statistics(docs.select("doc_id", "text")), "text_statistics")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", (F.col("quality") == 0).alias("poor"))
    return quality_rules.judge(statistics, quality_rules.learn(statistics.join(labels, "doc_id")))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text statistics, and whether the learned rules keep it."""
    return judged(spark, _documents(spark, folder), folder).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def packed(docs: DataFrame) -> DataFrame:
    """Place documents in sequences of 4,096 words; texts that differ only in
    case and white space are one duplicate cluster."""
    plain = F.regexp_replace(F.lower(F.coalesce("text", F.lit(""))), r"[\x20\x09-\x0D]+", " ")
    return packing.pack(docs.select("doc_id", "source", F.xxhash64(plain).alias("cluster"),
                                    mixing.word_count().alias("size")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document goes in training sequences of 4,096 words."""
    return packed(_documents(spark, folder))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality by its text and by its metadata, and both together."""
    docs = _documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("good"))
    metadata = cotraining.metadata_slots(["source", "lang"], "n_chars")
    model = cotraining.fit_on_sample(docs, labels, metadata)
    return cotraining.score(docs, model, metadata).drop("source", "lang", "n_chars")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data, and how much of each kind."""
    docs = _documents(spark, folder).select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.fit_on_sample(docs))
    strict = F.filter("spans", lambda s: s["strict"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    counts = [count(kind) for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(strict), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_dedup.near_duplicates(_documents(spark, folder), width=2)


def _embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/embeddings.parquet")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, for checking what an
    embedding takes for similar."""
    return vector_search.search(_embeddings(spark, folder), F.col("vec_id") % 50 == 0, k=5)


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector as four bytes, with the error that this makes."""
    return vector_codes.compress(_embeddings(spark, folder))


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Training triples for every hundredth vector: a positive, and others that
    are nearly as close but have another label.

    One label in seven is moved on by one first, so that the triples also hold
    the confusions that a model has to unlearn.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(_embeddings(spark, folder).withColumn("label", moved), F.col("vec_id") % 100 == 0)
