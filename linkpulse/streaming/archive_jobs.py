"""Whole ingest of zipped exports: archives to the bus, and from the bus to the minute table.

Both halves are checkpointed streams that catch up and stop.  Running the job
again with the same working folder goes on where it stopped, takes archives
that arrived since, and neither loses nor repeats a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.operators.framing import line_messages
from linkpulse.operators.raw import count_records_per_minute
from linkpulse.schemas import RAW_FEED, RAW_SAMPLES_SCHEMA
from linkpulse.sinks import write_table
from linkpulse.sources.messages import read_message_file_stream
from linkpulse.sources.zip_entries import stream_zip_entries
from linkpulse.streaming.common import CATCH_UP, finish, read_written, with_trigger
from linkpulse.streaming.raw_jobs import LandingPaths, start_raw_landing

SENT = "archive string, entry string, topic string, key string, value string"


def ingest_archives(spark: SparkSession, archives: str, work: str) -> DataFrame:
    """Lands every raw line of the ZIP files under ``archives``; returns ``path, n`` per event minute.

    Under ``work`` it keeps ``bus`` (the messages), ``sent_per_entry`` (lines
    and bytes), ``raw_samples`` (the landed table), ``rejects`` (malformed lines
    with a reason) and the checkpoints.
    """
    lines = line_messages(stream_zip_entries(spark, archives, name_contains=RAW_FEED))
    publish = (lines.select("archive", "entry", "topic", "key", "value").writeStream.format("parquet")
               .partitionBy("topic").option("checkpointLocation", f"{work}/checkpoints/publish"))
    finish(with_trigger(publish, CATCH_UP).start(f"{work}/bus"), CATCH_UP)
    sent = read_written(spark, f"{work}/bus", SENT)
    write_table(sent.groupBy("archive", "entry").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(F.octet_length("value")).cast("long").alias("n_bytes")),
        f"{work}/sent_per_entry")
    paths = LandingPaths(f"{work}/raw_samples", f"{work}/rejects", f"{work}/checkpoints/landing")
    if not sent.isEmpty():
        start_raw_landing(read_message_file_stream(spark, f"{work}/bus"), paths, trigger=CATCH_UP)
    return count_records_per_minute(read_written(spark, paths.table, RAW_SAMPLES_SCHEMA))
