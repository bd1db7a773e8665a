"""Streaming jobs over raw interface lines on the backup topic.

* ``start_minute_counts``: every trigger, parse the new messages and record
  how many records each event minute got *in that batch* (with the batch
  id).  A minute spanning batches is reported once per batch; the partial
  counts add up to the totals.  Late lines count under their own minute and
  are never dropped.
* ``start_raw_landing``: land every valid message as a row of the raw table
  under its minute directory, through the checkpointed file sink, so a
  restart neither loses nor repeats rows; malformed lines go to a reject
  table through a second checkpointed sink.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkpulse.operators.parsing import nest_raw, parse_raw_lines
from linkpulse.operators.raw import minute_counts
from linkpulse.schemas import CALENDAR, RAW_LINE_TOPIC, RAW_SAMPLES_SCHEMA
from linkpulse.session import new_work_dir
from linkpulse.sinks import by_minute, show_report
from linkpulse.sources.messages import read_message_file_stream
from linkpulse.sources.tables import stream_path
from linkpulse.streaming.common import CATCH_UP, LIVE_TRIGGER, finish, read_written, with_trigger, write_batch

MESSAGE_ID = ("topic", "partition", "offset")
COUNTS = "path string, n long, batch_id long"


def _needs_reject_output(on_error: str, rejects: str | None) -> None:
    if on_error == "quarantine" and not rejects:
        raise ValueError("quarantine mode needs a path for rejected lines")


@dataclass(frozen=True)
class MinuteCountPaths:
    counts: str
    rejects: str | None
    checkpoint: str


def start_minute_counts(messages: DataFrame, paths: MinuteCountPaths, on_error: str = "fail",
                        trigger: str = LIVE_TRIGGER, echo: bool = False) -> StreamingQuery:
    """Per-batch record counts per event minute, written as ``(path, n)`` under ``batch_id=N``.

    ``messages`` is a message stream of raw lines (one per message).  With
    ``on_error="fail"`` a malformed line stops the query; with
    ``"quarantine"`` it goes to ``paths.rejects``.
    """

    _needs_reject_output(on_error, paths.rejects)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            parsed = parse_raw_lines(batch, on_error=on_error, carry=MESSAGE_ID, calendar=False)
            counts = minute_counts(parsed.records, "eventtime")
            if echo:
                show_report(counts.withColumn("batch_id", F.lit(batch_id)))
            write_batch(counts, paths.counts, batch_id)
            if on_error == "quarantine":
                write_batch(parsed.rejects, paths.rejects, batch_id)
        finally:
            batch.unpersist()

    writer = messages.select(*MESSAGE_ID, "value").writeStream.foreachBatch(per_batch)
    writer = writer.option("checkpointLocation", paths.checkpoint)
    return finish(with_trigger(writer, trigger).start(), trigger)


@dataclass(frozen=True)
class LandingPaths:
    table: str
    rejects: str | None
    checkpoint: str


def start_raw_landing(messages: DataFrame, paths: LandingPaths, on_error: str = "quarantine",
                      trigger: str = LIVE_TRIGGER) -> list[StreamingQuery]:
    """Lands valid raw lines as nested rows under ``year=/month=/day=/hour=/minute=``.

    Each sink has its own checkpoint; the file sink commits a batch's files
    in its log, so readers of ``paths.table`` never see a partial or
    repeated batch.  A stateless query runs no batch when nothing arrived,
    so an idle feed writes nothing.
    """
    _needs_reject_output(on_error, paths.rejects)
    parsed = parse_raw_lines(messages.select(*MESSAGE_ID, "value"), on_error=on_error, carry=())
    records = (
        nest_raw(by_minute(parsed.records, "eventtime")).writeStream.format("parquet")
        .partitionBy(*CALENDAR)
        .option("checkpointLocation", f"{paths.checkpoint}/records")
        .outputMode("append")
    )
    queries = [with_trigger(records, trigger).start(paths.table)]
    if on_error == "quarantine":
        rejects = (
            parsed.rejects.writeStream.format("parquet")
            .option("checkpointLocation", f"{paths.checkpoint}/rejects")
            .outputMode("append")
        )
        queries.append(with_trigger(rejects, trigger).start(paths.rejects))
    for q in queries:
        finish(q, trigger)
    return queries


# --------------------------------------------------------------------------- reports

def _raw_line_stream(spark: SparkSession, root: str) -> DataFrame:
    return read_message_file_stream(spark, stream_path(root, "feed_messages"), [RAW_LINE_TOPIC])


def _run_minute_counts(spark: SparkSession, root: str) -> MinuteCountPaths:
    work = new_work_dir(spark, "raw-minute-counts")
    paths = MinuteCountPaths(f"{work}/counts", f"{work}/rejects", f"{work}/checkpoint")
    start_minute_counts(_raw_line_stream(spark, root), paths, on_error="quarantine", trigger=CATCH_UP)
    return paths


def raw_minute_count_stream(spark: SparkSession, root: str) -> DataFrame:
    """Catches up with the backup topic and returns valid records per event minute."""
    paths = _run_minute_counts(spark, root)
    return read_written(spark, paths.counts, COUNTS).groupBy("path").agg(F.sum("n").cast("long").alias("n"))


def raw_minute_counts_per_batch(spark: SparkSession, root: str) -> DataFrame:
    """Catches up with the backup topic and returns the per-batch counts as printed live."""
    paths = _run_minute_counts(spark, root)
    return read_written(spark, paths.counts, COUNTS).select("batch_id", "path", "n")


def raw_minute_landing_stream(spark: SparkSession, root: str) -> DataFrame:
    """Lands the backup topic as minute-partitioned raw rows and reads the table back."""
    work = new_work_dir(spark, "raw-landing")
    paths = LandingPaths(f"{work}/raw_samples", f"{work}/rejects", f"{work}/checkpoint")
    start_raw_landing(_raw_line_stream(spark, root), paths, trigger=CATCH_UP)
    return read_written(spark, paths.table, RAW_SAMPLES_SCHEMA).select(*CALENDAR, "baseinfo", "details")
