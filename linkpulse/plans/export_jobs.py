"""Producer jobs and reports over zipped export entries.

The producer publishes export entries to the bus, either one message per
data line (line mode, on ``<feed>_bkp``) or one message per whole file (file
mode, on ``<feed>``).  Entries are read from the archives by
``sources.scan_zip_entries`` or from a table of entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.operators import framing as FR
from linkpulse.functions.text import data_line_count
from linkpulse.schemas import RAW_FEED
from linkpulse.session import new_work_dir
from linkpulse.sinks import write_messages, write_table
from linkpulse.sources.tables import export_entries


def run_line_publish(entries: DataFrame, target: str, kind: str = "files", report: str | None = None,
                     cap: int | None = None, feed: str = RAW_FEED) -> DataFrame:
    """Line mode: sends each data line of the feed's entries as one message.

    Writes the messages to ``target`` (brokers for ``kind="kafka"``, a folder
    for ``kind="files"``) and, if ``report`` is given, lines and bytes sent
    per entry and the lines held back by ``cap``.  Returns the messages.
    """
    msgs = FR.line_messages(entries, feed=feed, cap=cap)
    write_messages(msgs, target, kind=kind, acks="1")
    if report:
        per_entry = msgs.groupBy("archive", "entry").agg(
            F.count(F.lit(1)).alias("n_lines"), F.sum(F.octet_length("value")).cast("long").alias("n_bytes"))
        held = F.greatest(data_line_count("text") - cap, F.lit(0)) if cap is not None else F.lit(0)
        lines = FR.entries_of_feed(entries, feed).select("archive", "entry", held.cast("long").alias("n_held_back"))
        write_table(lines.join(per_entry, ["archive", "entry"], "left"), report)
    return msgs


def run_file_publish(entries: DataFrame, target: str, kind: str = "files",
                     report: str | None = None) -> DataFrame:
    """File mode: sends every entry whole on its feed topic; reports files and bytes per feed."""
    msgs = FR.file_messages(entries)
    write_messages(msgs, target, kind=kind, acks="1")
    if report:
        per_feed = msgs.groupBy(F.col("topic").alias("feed")).agg(
            F.count(F.lit(1)).alias("n_files"), F.sum(F.octet_length("value")).cast("long").alias("n_bytes"))
        write_table(per_feed, report)
    return msgs


def archive_line_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publishes the raw feed line by line to a captured bus; returns the messages sent."""
    work = new_work_dir(spark, "line-publish")
    return run_line_publish(export_entries(spark, root), f"{work}/bus", report=f"{work}/sent_per_entry",
                            cap=FR.LINE_MODE_CAP)


def archive_file_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publishes every entry whole to a captured bus; returns the messages sent."""
    work = new_work_dir(spark, "file-publish")
    return run_file_publish(export_entries(spark, root), f"{work}/bus", report=f"{work}/sent_per_feed")


def raw_feed_entries(spark: SparkSession, root: str) -> DataFrame:
    """Entries of the raw interface feed."""
    return FR.entries_of_feed(export_entries(spark, root), RAW_FEED)


def entry_topic_routes(spark: SparkSession, root: str) -> DataFrame:
    """File-mode and line-mode topic of every entry."""
    return FR.entry_topic_routes(export_entries(spark, root))


def cap_lines_per_entry(spark: SparkSession, root: str) -> DataFrame:
    """Numbered data lines of raw-feed entries, at most 8,998 per entry."""
    return FR.cap_lines_per_entry(export_entries(spark, root), FR.LINE_MODE_CAP)


def feed_volume_stats(spark: SparkSession, root: str) -> DataFrame:
    """Files, bytes and data lines per feed."""
    return FR.feed_volume_stats(export_entries(spark, root))
