"""The text operators applied to the tables of a folder, each with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from linkpulse.llm import (
    benchmark_overlap,
    exact_duplicates,
    licenses,
    mixing,
    near_duplicates,
    phrases,
    quality,
    secret_scan,
    token_alignment,
    token_files,
    toxicity,
    warc,
)
from linkpulse.sources import read_table

TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document."""
    return secret_scan.secret_report(read_table(spark, root, "documents"))


def duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays of each group with the same text."""
    return exact_duplicates.exact_duplicates(read_table(spark, root, "documents"))


def quoted_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Documents that quote benchmark items, with the items."""
    return benchmark_overlap.benchmark_quotes(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents written as token ids and read back."""
    return token_files.token_report(spark, read_table(spark, root, "documents"), tokenizer_path())


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages written to WARC archives and read back."""
    return warc.archive_report(read_table(spark, root, "pages"))


def licensed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that state a licence."""
    return licenses.license_findings(read_table(spark, root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    return toxicity.toxicity_report(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document goes into the mix of sources."""
    return mixing.mix(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from the labels that are not held out."""
    return quality.quality_report(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of each language."""
    return phrases.collocations(read_table(spark, root, "documents"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of every document correspond between the byte-level and the piece tokenizer."""
    return token_alignment.alignment_report(spark, read_table(spark, root, "documents"), tokenizer_path(), tokenizer_path(PIECE_TOKENIZER))
