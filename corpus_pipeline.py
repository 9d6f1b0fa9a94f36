"""The corpus pipeline: from raw documents to the token ids of a deduplicated, weighted mix.

Each stage takes ``(spark, docs, source_dir)``.  All but the last return documents with the
columns they came with; ``run`` writes each stage's result and reads it again as the next
one's input, so a lost executor never sends the work back past a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgelens.llm import bpe, language_id, mixing
from pledgelens.llm.batches import only_last_saved, saved
from pledgelens.llm.exact_dedup import exact_copies
from pledgelens.llm.simhash_dedup import near_duplicates


def _chosen(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``ids``; a missing id counts as equal to another."""
    picked = ids.select(F.col("doc_id").alias("_picked_id"))
    return docs.join(picked, docs["doc_id"].eqNullSafe(F.col("_picked_id")), "left_semi")


def identified(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents in a language; those whose text has no letters go."""
    found = language_id.identify_languages(docs, language_id.fit(docs))
    return _chosen(docs, found.where(F.col("lang_pred") != language_id.UNDETERMINED))


def without_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of equal texts.  Rows that repeat a document's id stay with it."""
    return _chosen(docs, exact_copies(docs).where("kept"))


def without_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near duplicates."""
    return _chosen(docs, near_duplicates(docs, words=4, max_bits=4).where("doc_id <=> component_id"))


def mixed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them: not at all, once or twice."""
    copies = mixing.mix_sources(docs).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("_copies"))
    copies = copies.withColumnRenamed("doc_id", "_mixed_id")
    taken = docs.join(copies, docs["doc_id"].eqNullSafe(F.col("_mixed_id")))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*(docs[c] for c in docs.columns))


def tokenised(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Every document's token ids, with their number and the digest of what they decode to."""
    coded = bpe.encode_and_decode(docs)
    return coded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        "token_ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language identification", identified),
    ("exact deduplication", without_copies),
    ("near deduplication", without_near_copies),
    ("source mix", mixed),
    ("tokenisation", tokenised),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over ``documents.parquet`` in ``source_dir``.  Only the last one's result stays written."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    with only_last_saved(spark):
        for name, stage in STAGES:
            docs = saved(stage(spark, docs, source_dir), "corpus-" + name.replace(" ", "-"))
    return docs
