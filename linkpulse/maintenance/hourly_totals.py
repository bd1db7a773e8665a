"""Hourly totals per interface that grow by one day of messages at a time.

A run reads the messages that arrived on one day, and stores what they add to
the hours they belong to.  Late lines so change hours of earlier days without
reading these again: the totals of an hour are the sum of what each day added.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.functions.time import hour_end_from_millis
from linkpulse.operators.parsing import parse_raw_lines
from linkpulse.schemas import RAW_LINE_TOPIC
from linkpulse.session import new_work_dir
from linkpulse.sinks.runs import RunTable
from linkpulse.sources.tables import feed_messages

KEYS = ("hostname", "ifindex", "hour_end")
LEVELS = {f"{side}gt{level}": (f"{name}put_util", level) for side, name in (("in", "in"), ("out", "out")) for level in (50, 75, 90)}
ADDED = f"hostname string, ifindex string, hour_end long, n_samples long, {' long, '.join(LEVELS)} long, arrived date"
REJECTED = "partition int, offset long, value string, reason string"


def totals_table(spark: SparkSession, folder: str) -> RunTable:
    return RunTable(spark, f"{folder}/totals", ADDED)


def rejects_table(spark: SparkSession, folder: str) -> RunTable:
    return RunTable(spark, f"{folder}/rejects", REJECTED)


def arrival_days(messages: DataFrame, topic: str = RAW_LINE_TOPIC) -> list[dt.date]:
    """The UTC days on which messages of the topic arrived, oldest first."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ts") / 86_400).cast("int"))
    rows = messages.where((F.col("topic") == topic) & F.col("ts").isNotNull()).select(day.alias("day")).distinct()
    return sorted(r["day"] for r in rows.collect())


def add_day(messages: DataFrame, day: dt.date, folder: str, topic: str = RAW_LINE_TOPIC) -> bool:
    """Adds the raw lines that arrived on a UTC day to the totals in ``folder``; False if they already are.

    Only that day's messages are read.  Malformed lines are set aside with the
    reason.  Of two runs for one day at the same time both would count, so start
    one after the other.
    """
    spark = messages.sparkSession
    totals, rejects = totals_table(spark, folder), rejects_table(spark, folder)
    start = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
    new = messages.where((F.col("topic") == topic) & (F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(start + dt.timedelta(days=1))))
    parsed = parse_raw_lines(new, on_error="quarantine", carry=("partition", "offset"), calendar=False)
    key = spark.range(1).select(F.lit(str(day)))
    if not rejects.holds(str(day)):
        rejects.add(parsed.rejects, key)
    if totals.holds(str(day)):
        return False
    added = parsed.records.groupBy("hostname", "ifindex", hour_end_from_millis("eventtime").alias("hour_end")).agg(
        F.count(F.lit(1)).alias("n_samples"), *(F.count_if(F.col(c) > level).alias(name) for name, (c, level) in LEVELS.items()))
    totals.add(added.withColumn("arrived", F.lit(day)), key)
    return True


def hourly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The stored totals: ``hostname, ifindex, hour_end, n_samples``, samples above each level, ``last_changed``."""
    return totals_table(spark, folder).read().groupBy(*KEYS).agg(
        *(F.sum(c).alias(c) for c in ("n_samples", *LEVELS)), F.max("arrived").alias("last_changed"))


def incremental_hourly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Adds the captured raw lines day by day to new totals, and returns these."""
    messages, folder = feed_messages(spark, root), new_work_dir(spark, "hourly-totals")
    for day in arrival_days(messages):
        add_day(messages, day, folder)
    return hourly_totals(spark, folder)
