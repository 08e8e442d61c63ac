"""The operators applied to stored tables: ``(spark, folder)`` to a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from minileague.llm import (
    decontamination,
    html_extraction,
    line_dedup,
    packing,
    quality_rules,
    simhash_dedup,
    suffix_tree_lm,
    token_alignment,
    toxicity,
    word_trie_bpe,
)
from minileague.runtime import materialize


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _held_out(parts: int) -> Column:
    """Documents kept out of training: one in ``parts``, by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == 0


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every document, with the first line of its class."""
    return line_dedup.repeated_lines(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from labelled ones that are not held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = toxicity.train(*toxicity.labelled_sample(docs, labels.where(~_held_out(5))))
    scores = toxicity.score_documents(docs, model)
    return scores.select("doc_id", _held_out(5).alias("held_out"), "score", "predicted", "toxic_words", "spans")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document, its host's record included."""
    return quality_rules.judge_documents(read_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model learned from nine in ten."""
    docs = read_table(spark, folder, "documents")
    scores = suffix_tree_lm.score_documents(docs, docs.where(~_held_out(10)))
    return scores.select("doc_id", _held_out(10).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return html_extraction.extract_text(read_table(spark, folder, "pages"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_dedup.near_duplicates(read_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in the packed training sequences."""
    return packing.pack_documents(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number and checksum of the token ids of every document, and a checksum of the text they decode to."""
    encoded = word_trie_bpe.encode_documents(read_table(spark, folder, "documents"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(word_trie_bpe.decoded("ids"), 256).alias("decoded_sha256"),
    )


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers align in every document, and how common their links are."""
    aligned = token_alignment.align_documents(read_table(spark, folder, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    kept = materialize(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest.alias("groups_sha256"), "links"))
    weighed = token_alignment.weigh_links(kept, token_alignment.count_links(kept))
    return weighed.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
