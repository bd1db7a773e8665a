"""Prepares a text corpus for training: filters, deduplicates, mixes and encodes documents.

``run(spark, root)`` applies the stages in order to the ``documents`` table of a
folder.  Each stage is written to shared storage and read again, so a lost
executor costs at most the work of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkpulse.llm import benchmark_overlap, mixing, near_duplicates, token_files, toxicity
from linkpulse.llm.queries import tokenizer_path
from linkpulse.session import new_work_dir
from linkpulse.sources import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leaves out documents that score as toxic."""
    return toxicity.without_toxic(docs, read_table(spark, root, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_quotes(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leaves out documents that quote benchmark items."""
    return benchmark_overlap.without_benchmark(docs, read_table(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Takes documents of each source until its share of words is reached, repeating small sources."""
    return mixing.mixed(docs, read_table(spark, root, "labels"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Writes the documents as token ids; returns what the files hold per document."""
    return token_files.token_report(spark, docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark quotes", drop_benchmark_quotes),
    ("source mix", mix_sources),
    ("token files", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the documents of a folder."""
    docs = read_table(spark, root, "documents")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
