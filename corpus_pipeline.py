"""Prepare a training corpus: from raw documents to SentencePiece ids.

The stages drop low-quality documents, keep one of each group of near-duplicates, mask
secrets, mix the sources to their target weights, and tokenize what is left. Each stage
takes ``(spark, docs, folder)``; its result is written as Parquet and read again as the
next stage's documents, so a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stackpulse.llm import line_quality, mixing, secrets, sentencepiece_tokens, simhash
from stackpulse.llm.corpus import table
from stackpulse.llm.queries import LEAST_QUALITY, tokenizer_file
from stackpulse.session import fresh_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the line model, trained on all labels, doesn't reject."""
    model = line_quality.fit(docs, table(spark, folder, "labels"))
    return line_quality.keep_good(docs, model, LEAST_QUALITY)


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets replaced by a mark."""
    return secrets.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    return mixing.mix(docs, weights=(5, 2, 1), share=1.5, most=2.0)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """SentencePiece ids of every document of the mix."""
    return sentencepiece_tokens.encode(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality", keep_good),
    ("near-duplicates", keep_distinct),
    ("secrets", mask_secrets),
    ("mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents under ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
