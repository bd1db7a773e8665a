"""Ingest bookkeeping streams and the streaming scale-up alarm.

* ``start_topic_scan``: subscribe to topics from the earliest offset and keep
  every message decoded as text, through a checkpointed file sink.
* ``start_metered_ingest``: the same ingest with per-batch figures (records,
  bytes, records/s, MB/s), one row per batch.
* ``start_skipping_writer``: a ``foreachBatch`` writer that writes nothing
  for an empty batch and logs the batch as idle.
* ``start_cpu_alarm_stream``: mean cpu_util per group and 60-second window
  with a watermark; samples later than the watermark are dropped, and
  redelivered samples are de-duplicated within it.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkpulse.operators.meters import CPU_METER, PERIOD_SECONDS, THRESHOLD
from linkpulse.schemas import MESSAGE_SCHEMA, METER_SCHEMA, RAW_LINE_TOPIC, SUMMARY_FEED
from linkpulse.session import new_work_dir
from linkpulse.sources.messages import read_message_file_stream
from linkpulse.sources.tables import stream_path
from linkpulse.streaming.common import (
    CATCH_UP,
    LIVE_TRIGGER,
    IdleReports,
    finish,
    latest_per_key,
    read_written,
    with_trigger,
    write_batch,
)

SCAN_TOPICS = (RAW_LINE_TOPIC, SUMMARY_FEED)
MESSAGE_COLUMNS = ("topic", "partition", "offset", "key", "value")
FIGURES = "n_records long, n_bytes long, duration_ms long, records_per_sec double, mb_per_sec double"
FIGURE_COLUMNS = tuple(c.split()[0] for c in FIGURES.split(", "))


def start_topic_scan(messages: DataFrame, table: str, checkpoint: str, trigger: str = LIVE_TRIGGER) -> StreamingQuery:
    """Keeps every message of the stream as text; the checkpoint records the offsets read."""
    writer = messages.select(*MESSAGE_COLUMNS).writeStream.format("parquet").outputMode("append")
    return finish(with_trigger(writer.option("checkpointLocation", checkpoint), trigger).start(table), trigger)


def start_metered_ingest(messages: DataFrame, table: str, figures: str, checkpoint: str,
                         trigger: str = LIVE_TRIGGER) -> StreamingQuery:
    """The same ingest, with records, bytes and speed of every batch written to ``figures``.

    The figures are taken while the batch is written, and each batch keeps its
    own row however many follow.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        seen = Observation()
        began = time.monotonic()
        write_batch(batch.observe(seen, F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("value")).alias("bytes")), table, batch_id)
        seconds = max(time.monotonic() - began, 0.001)
        n, size = seen.get["n"], seen.get["bytes"] or 0
        row = batch.sparkSession.createDataFrame(
            [(n, size, int(seconds * 1000), n / seconds, size / 1_000_000 / seconds)], FIGURES)
        write_batch(row, figures, batch_id)

    writer = messages.select(*MESSAGE_COLUMNS).writeStream.foreachBatch(per_batch)
    return finish(with_trigger(writer.option("checkpointLocation", checkpoint), trigger).start(), trigger)


@dataclass(frozen=True)
class SkippingPaths:
    table: str
    log: str
    checkpoint: str


def start_skipping_writer(stream: DataFrame, paths: SkippingPaths, trigger: str = LIVE_TRIGGER,
                          report: Callable[[str], None] = print) -> StreamingQuery:
    """Appends each non-empty batch under ``batch_id=N``; an empty batch writes no file.

    Every batch, empty or not, leaves one line in the batch log with its row
    count and whether it was idle.  While the query runs and nothing arrives, there
    are no batches, and ``report`` is told instead.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        seen = Observation()
        write_batch(batch.observe(seen, F.count(F.lit(1)).alias("n")), paths.table, batch_id)
        n = seen.get["n"]
        log = batch.sparkSession.createDataFrame([(n, n == 0)], "n_rows long, idle boolean")
        log.write.mode("overwrite").parquet(f"{paths.log}/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", paths.checkpoint)
    query = with_trigger(writer, trigger).start()
    if trigger not in (CATCH_UP, "once"):
        stream.sparkSession.streams.addListener(IdleReports(report, query.id))
    return finish(query, trigger)


def start_cpu_alarm_stream(meters: DataFrame, table: str, checkpoint: str, trigger: str = LIVE_TRIGGER,
                           delay: str = "2 minutes", key: str = "group_id",
                           period_seconds: int = PERIOD_SECONDS) -> StreamingQuery:
    """Keeps the mean cpu_util of each window up to date; samples later than the watermark are dropped.

    A window is written whenever it changes, so the last ones before the
    stream pauses are there too; ``raised_alarms`` reads the latest state.
    """
    samples = (
        meters.where((F.col("meter_name") == CPU_METER) & F.col("value").isNotNull() & F.col(key).isNotNull())
        .withWatermark("ts", delay)
        .dropDuplicatesWithinWatermark(["sample_id"])
    )
    windows = samples.groupBy(F.window("ts", f"{period_seconds} seconds").alias("w"), key).agg(
        F.avg("value").alias("avg_cpu_util"), F.count(F.lit(1)).alias("n_samples")).select(
        key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "avg_cpu_util", "n_samples")
    writer = windows.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: write_batch(batch, table, batch_id))
    return finish(with_trigger(writer, trigger).start(), trigger)


def raised_alarms(spark: SparkSession, table: str, key: str = "group_id", threshold: float = THRESHOLD) -> DataFrame:
    """Windows whose latest mean exceeds the threshold."""
    schema = f"{key} string, window_start timestamp, window_end timestamp, avg_cpu_util double, n_samples long, batch_id long"
    latest = latest_per_key(read_written(spark, table, schema), [key, "window_start"])
    return latest.where(F.col("avg_cpu_util") > threshold)


# --------------------------------------------------------------------------- reports

def topic_message_scan(spark: SparkSession, root: str) -> DataFrame:
    """Catches up with the raw-line and summary topics and returns every message kept."""
    work = new_work_dir(spark, "topic-scan")
    stream = read_message_file_stream(spark, stream_path(root, "feed_messages"), SCAN_TOPICS)
    start_topic_scan(stream, f"{work}/messages", f"{work}/checkpoint", trigger=CATCH_UP)
    return read_written(spark, f"{work}/messages", MESSAGE_SCHEMA).select(*MESSAGE_COLUMNS)


def stream_ingest_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Ingests every topic of the capture and reports the figures of each micro-batch."""
    work = new_work_dir(spark, "ingest-metrics")
    stream = read_message_file_stream(spark, stream_path(root, "feed_messages"))
    start_metered_ingest(stream, f"{work}/messages", f"{work}/figures", f"{work}/checkpoint", trigger=CATCH_UP)
    return read_written(spark, f"{work}/figures", f"{FIGURES}, batch_id long").select("batch_id", *FIGURE_COLUMNS)


def stream_skip_empty_batches(spark: SparkSession, root: str) -> DataFrame:
    """Writes the raw-line topic batch by batch and returns the batch log."""
    work = new_work_dir(spark, "skip-empty")
    stream = read_message_file_stream(spark, stream_path(root, "feed_messages"), [RAW_LINE_TOPIC])
    paths = SkippingPaths(f"{work}/messages", f"{work}/batches", f"{work}/checkpoint")
    start_skipping_writer(stream.select(*MESSAGE_COLUMNS), paths, trigger=CATCH_UP)
    return read_written(spark, paths.log, "n_rows long, idle boolean, batch_id int")


def cpu_util_alarm_stream(spark: SparkSession, root: str) -> DataFrame:
    """Runs the streaming alarm over the recorded meter samples and returns the alarms emitted."""
    work = new_work_dir(spark, "cpu-alarm-stream")
    meters = spark.readStream.schema(METER_SCHEMA).parquet(stream_path(root, "meter_samples"))
    start_cpu_alarm_stream(meters, f"{work}/alarms", f"{work}/checkpoint", trigger=CATCH_UP)
    return raised_alarms(spark, f"{work}/alarms")
