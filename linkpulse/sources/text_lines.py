"""Text exports read as one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_text_lines(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Every line of every file under ``path``: ``(value, file_name)``.

    Lines end at a line feed and keep a carriage return before it.  Headers are not skipped here; the parsers reject them.  Files are split
    across tasks by Spark's text source, so a large export directory is read
    in parallel.
    """
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower()).option("lineSep", "\n")
    return reader.text(path).select("value", F.col("_metadata.file_path").alias("file_name"))
