"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, folder)`` and
returns a table; ``run`` writes it to the shared work folder and gives it to the
next one.  All steps but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import exact_dedup, mixing, near_dedup, queries
from adlens.llm.stored import stored, without


def reject_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the learned quality rules reject."""
    rejected = queries.judged(spark, docs, folder).where(~F.col("kept")).select("doc_id")
    return without(docs, "doc_id", stored(rejected, "rejected"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares its five-word shingles."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or skip documents until the sources have their target weights."""
    document = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")
    sized = docs.select("doc_id", "source", mixing.word_count().alias("size"), document)
    mixed = mixing.mix(sized, mixing.source_targets(sized.select("source", "size")))
    return mixed.select(F.explode(F.array_repeat("document", F.col("copies"))).alias("document")).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document in a training sequence."""
    return queries.packed(docs)


STAGES = [
    ("quality_rules", reject_poor),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline_{name}")
    return docs
