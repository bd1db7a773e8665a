"""Streaming job that reports interfaces that stop sending samples.

The stream keeps, per interface and stretch of two hours, the earliest and
latest event time of the lines that arrived on time, and the event times of late
lines.  No outage fits inside a stretch, so these few rows say where the outages
are and whether samples turned up for them later.  Each batch writes the rows it
changed; the latest version of each row counts, so the result does not depend on
how messages fall into batches, and a batch that runs again replaces its rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkpulse.functions.time import epoch_millis, floor_div, instant, millis_between
from linkpulse.operators.outages import MIN_SILENCE_MS
from linkpulse.operators.parsing import parse_raw_lines
from linkpulse.schemas import RAW_LINE_TOPIC
from linkpulse.session import new_work_dir
from linkpulse.sources.messages import read_message_file_stream
from linkpulse.sources.tables import stream_path
from linkpulse.streaming.common import CATCH_UP, LIVE_TRIGGER, finish, latest_per_key, read_written, with_trigger, write_batch

#: Most milliseconds between a line's event time and its arrival, in either direction, for it to be on time.
ON_TIME_MS = 300_000
INTERFACE = ("hostname", "ifindex")
STRETCH = "hostname string, ifindex string, stretch long, first long, last long, late array<long>, batch_id long"


@dataclass(frozen=True)
class OutagePaths:
    stretches: str
    rejects: str
    checkpoint: str


def outages(stretches: DataFrame, min_silence_ms: int = MIN_SILENCE_MS) -> DataFrame:
    """``hostname, ifindex, silent_from, silent_to, late_samples`` from the latest version of each stretch.

    ``late_samples`` counts the distinct event times of late lines inside the outage.
    """
    ordered = Window.partitionBy(*INTERFACE).orderBy("stretch")
    seen = F.col("first").isNotNull()
    # A stretch with lines on time starts an island; stretches with late lines only belong to the island before them.
    counted = stretches.withColumn("island", F.count("first").over(ordered)).withColumns({
        "before": F.when(seen, F.size(F.filter("late", lambda t: t < F.col("first")))).otherwise(0),
        "after": F.when(seen, F.size(F.filter("late", lambda t: t > F.col("last")))).otherwise(F.size("late"))})
    islands = counted.groupBy(*INTERFACE, "island").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("before").alias("before"), F.sum("after").alias("after"))
    following = Window.partitionBy(*INTERFACE).orderBy("island")
    gaps = islands.withColumn("next", F.lead("first").over(following)).withColumn("late", F.col("after") + F.lead("before").over(following))
    return gaps.where(F.col("first").isNotNull() & (millis_between("last", "next") > min_silence_ms)).select(
        *INTERFACE, instant("last").alias("silent_from"), instant("next").alias("silent_to"), F.col("late").cast("long").alias("late_samples"))


def current_outages(spark: SparkSession, stretches: str) -> DataFrame:
    """The outages known from what a running or stopped job has written so far."""
    return outages(latest_per_key(read_written(spark, stretches, STRETCH), (*INTERFACE, "stretch")))


def start_outage_stream(messages: DataFrame, paths: OutagePaths, report: Callable[[DataFrame], None] | None = None,
                        trigger: str = LIVE_TRIGGER) -> list[StreamingQuery]:
    """Follows raw lines (``value``, arrival ``ts``) and keeps the outages of every interface up to date.

    After each batch ``report`` gets the outages of the interfaces that the batch
    touched.  Malformed lines go to ``paths.rejects`` with the reason.  The state
    holds one row per interface and two hours.
    """
    parsed = parse_raw_lines(messages.select("partition", "offset", "ts", "value"), on_error="quarantine",
                             carry=("partition", "offset", "ts"), calendar=False)
    time = F.col("eventtime")
    on_time = F.coalesce(millis_between("eventtime", epoch_millis("ts")).between(-ON_TIME_MS, ON_TIME_MS), F.lit(False))
    changed = parsed.records.groupBy(*INTERFACE, floor_div("eventtime", MIN_SILENCE_MS).alias("stretch")).agg(
        F.min(F.when(on_time, time)).alias("first"), F.max(F.when(on_time, time)).alias("last"),
        F.collect_set(F.when(~on_time, time)).alias("late"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, paths.stretches, batch_id)
        if report:
            written = read_written(batch.sparkSession, paths.stretches, STRETCH)
            touched = written.where(F.col("batch_id") == batch_id).select(*INTERFACE).distinct()
            report(current_outages(batch.sparkSession, paths.stretches).join(touched, list(INTERFACE), "left_semi"))

    writers = [(changed.writeStream.outputMode("update").foreachBatch(per_batch), "stretches", None),
               (parsed.rejects.writeStream.format("parquet"), "rejects", paths.rejects)]
    queries = [with_trigger(w.option("checkpointLocation", f"{paths.checkpoint}/{name}"), trigger).start(target) for w, name, target in writers]
    return [finish(q, trigger) for q in queries]


def live_interface_outages(spark: SparkSession, root: str) -> DataFrame:
    """Catches up with the backup topic and returns the outages of all interfaces."""
    work = new_work_dir(spark, "outages")
    paths = OutagePaths(f"{work}/stretches", f"{work}/rejects", f"{work}/checkpoint")
    start_outage_stream(read_message_file_stream(spark, stream_path(root, "feed_messages"), [RAW_LINE_TOPIC]), paths, trigger=CATCH_UP)
    return current_outages(spark, paths.stretches)
