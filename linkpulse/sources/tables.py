"""Landed tables, one Parquet dataset per name under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(root: str, name: str) -> str:
    """A path pattern a file stream source accepts for a landed table.

    A file stream source lists a folder or a glob; the pattern matches the
    table whether it is stored as one file or as a folder of part files.
    """
    return f"{root.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def raw_samples(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_samples")


def interface_summaries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "interface_summaries")


def summary_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "summary_lines")


def feed_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_messages")


def export_entries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "export_entries")


def meter_samples(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "meter_samples")
