"""The operators applied to a folder of tables, with production parameters.

Each function takes ``(spark, source_dir)``, reads ``documents.parquet`` there in full, and
returns a row for each document.  Texts and token ids are reduced to digests, so that results
stay small and can be compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgelens.llm import bpe, language_id, mixing, secret_scan, token_files
from pledgelens.llm.class_model import score_texts
from pledgelens.llm.exact_dedup import exact_copies
from pledgelens.llm.fill_in_middle import fill_in_middle, restored
from pledgelens.llm.hard_negatives import mine_hard_negatives
from pledgelens.llm.line_dedup import remove_common_lines
from pledgelens.llm.quality_rules import judge_quality
from pledgelens.llm.simhash_dedup import near_duplicates
from pledgelens.llm.substring_dedup import remove_repeated_passages

# Documents whose hashed id has remainder 0 are held out when models are fitted.
FOLDS = 5


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents without passages of 50 words and more that an earlier document has."""
    cut = remove_repeated_passages(documents(spark, source_dir))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def boilerplate_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents without the lines that many sources share."""
    cut = remove_common_lines(documents(spark, source_dir))
    return cut.select("doc_id", "n_lines", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each document, its group of equal texts and the one that stays."""
    return exact_copies(documents(spark, source_dir))


def held_out() -> F.Column:
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of each text, by a model that has not seen the held-out documents."""
    docs = documents(spark, source_dir)
    model = language_id.fit(docs.where(~held_out()))
    return language_id.identify_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of four-word shingles, linked at four differing bits or fewer."""
    return near_duplicates(documents(spark, source_dir), words=4, max_bits=4)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document go into a mix of the sources by weight."""
    mixed = mixing.mix_sources(documents(spark, source_dir))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def token_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of each text's token ids and of what they decode to."""
    coded = bpe.encode_and_decode(documents(spark, source_dir))
    return coded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as compressed token files, read them back, and say where each lies."""
    folder = token_files.write_token_files(documents(spark, source_dir))
    return token_files.read_token_files(spark, folder, with_ids=False).select("doc_id", "start", "n_tokens", F.col("checksum").alias("ids_crc32"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality measures of each document and whether it is kept."""
    return judge_quality(documents(spark, source_dir))


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document has credentials, by patterns and by models of random strings."""
    docs = documents(spark, source_dir)
    found = secret_scan.find_secrets(docs, secret_scan.log_ratios(secret_scan.labelled_samples(docs)))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(secret_scan.listed(F.filter("spans", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        secret_scan.listed(F.col("spans")).alias("spans"),
    )


def middle_filling(spark: SparkSession, source_dir: str) -> DataFrame:
    """Texts rearranged for fill-in-the-middle training, and whether they can be put together again."""
    cut = fill_in_middle(documents(spark, source_dir))
    return cut.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(), 256).alias("restored_sha256"),
    )


def mined_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth vector."""
    return mine_hard_negatives(vectors, F.col("vec_id") % 100 == 0)


def text_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How probable each text is by word counts and by word classes, with a tenth held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scored = score_texts(documents(spark, source_dir), ~held_out)
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
