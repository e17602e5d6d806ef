"""From raw documents to token ids: the corpus pipeline.

Each stage takes (spark, docs, folder) and returns the documents it leaves to the
next one. ``run`` stores the result of each stage in the shared folder before the
next one starts, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import bpe, decontamination, simhash, suffixes, toxicity
from gridcast.llm.queries import table, tokenizer
from gridcast.session import materialize

#: Documents at least this likely to be toxic are rejected.
TOXIC = 0.3


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a model of the labelled ones finds toxic."""
    model = toxicity.fit(docs, table(spark, folder, "labels"))
    return toxicity.score(docs, model, name="__toxicity").where(F.col("__toxicity") < TOXIC).select(docs.columns)


def reject_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut byte strings of 200 and more that occur more than once. Characters of
    which only a part is left go as well."""
    found = suffixes.remove_repeats(docs)
    whole = F.replace(F.make_valid_utf8(F.col("kept_bytes").cast("string")), F.lit("�"), F.lit(""))
    return _with_text(docs, found, F.when(F.col("n_removed") > 0, whole).otherwise(F.col("text")))


def cut_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of ten and more words that occur in benchmark items."""
    return _with_text(docs, decontamination.remove_matches(docs, table(spark, folder, "benchmark")), F.col("text"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each document's token ids, their number, and whether they decode to its text."""
    coded = bpe.encode(docs, tokenizer("byte_bpe_50k.tiktoken"))
    return coded.select(*docs.columns, "token_ids", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                        (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("decodes"))


def _with_text(docs: DataFrame, found: DataFrame, text) -> DataFrame:
    """``found`` with a new text and its length, in the columns of ``docs``."""
    kind = docs.schema["n_chars"].dataType
    return found.withColumn("text", text).withColumn("n_chars", F.length("text").cast(kind)).select(docs.columns)


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", reject_near_duplicates),
    ("repeated strings", cut_repeats),
    ("benchmark passages", cut_benchmark),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
