"""Message topics as DataFrames of ``(topic, partition, offset, key, value, ts)``.

On a cluster the messages come from Kafka through Spark's Kafka source; key
and value are decoded as UTF-8 text.  Offline, the same schema is read from
a folder of Parquet message files (a capture of the bus), in batch or as a
file stream.  Every job downstream only sees the common schema.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.schemas import MESSAGE_SCHEMA

MESSAGE_COLUMNS = ("topic", "partition", "offset", "key", "value", "ts")


def decode_kafka(df: DataFrame) -> DataFrame:
    """Kafka source rows to the common message schema, bytes decoded as UTF-8."""
    return df.select(
        "topic",
        "partition",
        "offset",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("ts"),
    )


def _only(df: DataFrame, topics: Iterable[str] | None) -> DataFrame:
    if topics is None:
        return df
    topics = list(topics)
    return df.where(F.col("topic").isin(topics))


def read_kafka_stream(spark: SparkSession, brokers: str, topics: Iterable[str],
                      starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None,
                      min_partitions: int | None = None, fetch_max_bytes: int = 104_857_600) -> DataFrame:
    """Subscribes to ``topics`` from the earliest offset by default.

    Needs the Spark Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
        .option("kafka.max.partition.fetch.bytes", str(fetch_max_bytes))
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return decode_kafka(reader.load())


def read_message_files(spark: SparkSession, path: str, topics: Iterable[str] | None = None) -> DataFrame:
    """A captured bus in batch: Parquet files of the message schema."""
    return _only(spark.read.schema(MESSAGE_SCHEMA).parquet(path), topics)


def read_message_file_stream(spark: SparkSession, path: str, topics: Iterable[str] | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """A captured bus as a stream: each new Parquet file is new messages.

    The file source records which files it has read in the checkpoint, so a
    restarted query neither loses nor repeats messages.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _only(reader.parquet(path), topics)


def read_message_stream(spark: SparkSession, source: str, topics: Iterable[str] | None, *,
                        kind: str = "files", **options) -> DataFrame:
    """A message stream from Kafka (``kind="kafka"``, ``source`` = brokers) or files."""
    if kind == "kafka":
        if topics is None:
            raise ValueError("a Kafka subscription needs its topics")
        return read_kafka_stream(spark, source, topics, **options)
    if kind == "files":
        return read_message_file_stream(spark, source, topics, **options)
    raise ValueError(f"unknown message source kind {kind!r}")
