"""Reports over captured bus messages: volumes, resends and late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.functions.time import epoch_millis, millis_between
from linkpulse.schemas import RAW_LINE_TOPIC


def topic_ingest_totals(messages: DataFrame) -> DataFrame:
    """Messages, null values, UTF-8 bytes and arrival span per topic."""
    return messages.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(F.col("value").isNull()).cast("long").alias("n_null"),
        F.coalesce(F.sum(F.octet_length("value")).cast("long"), F.lit(0).cast("long")).alias("n_bytes"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def replayed_lines(messages: DataFrame, topic: str = RAW_LINE_TOPIC) -> DataFrame:
    """Values sent two or more times on ``topic``, with copies and first and last arrival.

    Values are compared as exact strings; valid or not does not matter.
    """
    lines = messages.where((F.col("topic") == topic) & F.col("value").isNotNull())
    agg = lines.groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return agg.where(F.col("copies") >= 2)


def late_messages(parsed: DataFrame, max_lag_ms: int = 300_000) -> DataFrame:
    """Parsed raw messages that arrived more than ``max_lag_ms`` after their event time."""
    lagged = parsed.withColumn("lag_ms", millis_between("eventtime", epoch_millis("ts")))
    return lagged.where(F.col("lag_ms") > max_lag_ms).select(
        "topic", "partition", "offset", "hostname", "eventtime", "ts", "lag_ms")


def deduplicated_minute_counts(parsed: DataFrame) -> DataFrame:
    """Distinct valid lines per event minute: a resent identical line counts once.

    Grouping on (path, value) first spreads a busy minute over the shuffle by
    line; the second grouping only counts the distinct lines per minute.
    """
    distinct = parsed.select("path", "value").distinct()
    return distinct.groupBy("path").agg(F.count(F.lit(1)).alias("n"))
