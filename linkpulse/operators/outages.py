"""Stretches of time in which an interface sent no samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkpulse.functions.time import MS_PER_HOUR, floor_div, instant, millis_between
from linkpulse.operators.raw import flatten_raw

MIN_SILENCE_MS = 2 * MS_PER_HOUR


def interface_silence_periods(nested: DataFrame, min_silence_ms: int = MIN_SILENCE_MS) -> DataFrame:
    """Silences of more than ``min_silence_ms`` per interface: ``silent_from``, ``silent_to``, ``silent_ms``.

    An interface that is still silent at the latest event time of the table
    has no ``silent_to``.  Times are first reduced to the earliest and latest
    of each stretch of ``min_silence_ms``: no silence fits inside one, so only
    these few rows per interface have to be put in order, however many samples
    the interface sent.
    """
    rows = flatten_raw(nested, ["hostname", "ifindex", "eventtime"]).dropna()
    stretches = rows.groupBy("hostname", "ifindex", floor_div("eventtime", min_silence_ms).alias("stretch")).agg(
        F.min("eventtime").alias("first"), F.max("eventtime").alias("last"))
    latest = rows.agg(F.max("eventtime")).first()[0]
    ordered = Window.partitionBy("hostname", "ifindex").orderBy("stretch")
    after = stretches.withColumn("next", F.lead("first").over(ordered))
    silent = after.withColumn("silent_ms", millis_between(F.col("last"), F.coalesce("next", F.lit(latest).cast("long"))))
    return silent.where(F.col("silent_ms") > min_silence_ms).select(
        "hostname", "ifindex", instant("last").alias("silent_from"), instant("next").alias("silent_to"), "silent_ms")
