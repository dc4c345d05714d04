"""Prepare training tokens: language ID, exact and near deduplication, decontamination, BPE.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's output. All but the
last only filter rows, preserving any extra columns regardless of name. In every stage, texts are
read without truncation, null IDs sort last, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.llm import bpe
from cdcflow.llm.contamination import drop_contaminated
from cdcflow.llm.exact import drop_exact_copies
from cdcflow.llm.language import fit_languages, filter_by_language
from cdcflow.llm.minhash import drop_near_copies
from cdcflow.llm.queries import VOCABULARY
from cdcflow.session import build_session
from cdcflow.sources.datasets import table_path
from cdcflow.sources.scratch import Scratch


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the languages in the ``lang`` column.

    Texts that are null or have no letters are dropped. Rows without ``lang`` are classified like
    any other; if no row is labeled, the stage warns and keeps every text that contains a letter.
    Duplicate rows are all kept or all dropped.
    """
    return filter_by_language(docs, fit_languages(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that differ only in whitespace.

    Keeps the longest, breaking ties by smallest ID. Null, empty and blank texts are duplicates of
    each other. Duplicate rows are kept at most once.
    """
    return drop_exact_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each cluster of near-duplicates.

    Keeps the smallest ID. Null, empty and blank texts match nothing and are all kept. Duplicate
    rows are kept at most once.
    """
    return drop_near_copies(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the dataset's benchmark.

    Null and empty texts on either side match nothing. Duplicate rows are all kept or all dropped.
    """
    return drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def tokenization(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs and a SHA-256 digest of the decoded bytes.

    Produces one row per input row, including duplicates. Null and empty texts have no tokens.
    """
    return bpe.encode(docs, bpe.Vocabulary.named(VOCABULARY), decode_again=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("tokenization", tokenization),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, keeping each Parquet output until the next is written."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    scratch = Scratch(spark, "input")
    for name, stage in STAGES:
        with scratch:
            scratch = Scratch(spark, name)
            docs = scratch.save(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the tokens")
    paths = parser.parse_args()
    run(build_session("corpus pipeline"), paths.data).write.parquet(paths.output)
