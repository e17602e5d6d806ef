"""Jobs over the document tables: each applies one operator to a whole table.

Each takes (spark, folder), the folder holding the Parquet tables, and returns
one row per document with digests of what the operator did.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import (alignment, bpe, decontamination, language_model, packing, quality, ranked_search, sentences, simhash,
                          suffixes, token_counts, toxicity)
from gridcast.session import materialize


#: Special tokens of the byte-level vocabulary, which its rank file leaves out.
SPECIAL = {"<|endoftext|>": 50256}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return token_counts.count_tokens(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"))


def document_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of what they decode to."""
    return bpe.round_trip_digests(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.tiktoken"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures, votes' verdict and base test of every document."""
    return quality.judge(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """What every document shares with the benchmark items, in runs of ten words."""
    return decontamination.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Sentences of every document, how many repeat an earlier passage, and a
    digest of the text without them."""
    return sentences.remove_repeats(table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_sentences", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and class of near duplicates of every document."""
    return simhash.near_duplicate_classes(table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that has not seen those held out."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = toxicity.fit(docs, labels.where(~toxicity.held_out()))
    return toxicity.score(docs.select("doc_id", "text"), model, name="score").select(
        "doc_id", toxicity.held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document by a model of six sevenths of them."""
    learned = F.crc32(F.col("doc_id").cast("string")) % 7 != 2
    return language_model.score(table(spark, folder, "documents"), learned).select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats in strings of 200 bytes, and a digest of the rest."""
    return suffixes.remove_repeats(table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document goes in training sequences of 1,024 tokens."""
    return packing.pack(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.tiktoken"), special=SPECIAL).select(
        "doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "sequence_id", "offset")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how far each
    document's linked tokens agree with those of the whole corpus."""
    found = alignment.align(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.tiktoken"), tokenizer("piece_bpe_32k.model"))
    digests = found.select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "links",
        F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"))
    return alignment.link_agreement(materialize(digests, "alignment"), tokenizer("piece_bpe_32k.model")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
