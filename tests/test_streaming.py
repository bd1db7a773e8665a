"""Streaming jobs fed file by file, stopped and restarted from their checkpoints."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
import time

from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of_spark
from linkpulse.schemas import MESSAGE_SCHEMA, RAW_LINE_TOPIC, SUMMARY_FEED
from linkpulse.sources.messages import read_message_file_stream
from linkpulse.sources.tables import stream_path
from linkpulse.streaming import bus_jobs, file_jobs, outage_jobs
from linkpulse.streaming.common import CATCH_UP


def _stage(spark, messages, scratch, n_parts):
    """Splits a capture into ``n_parts`` files (by offset) and returns a feeder."""
    parts = []
    ranked = messages.withColumn("_part", F.pmod(F.col("offset"), F.lit(n_parts)))
    for i in range(n_parts):
        out = os.path.join(scratch, f"part-src-{i}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(out)
        parts.append(glob.glob(os.path.join(out, "*.parquet"))[0])
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)

    def feed(i):
        shutil.copy(parts[i], os.path.join(inbox, f"messages-{i}.parquet"))

    return inbox, feed


def _messages(spark, tables, folder="odd"):
    return spark.read.parquet(tables(folder) + "/feed_messages.parquet")


def test_outages_do_not_depend_on_batches(spark, tables, scratch):
    """Messages in four shuffled files, with a restart after each, give the outages of one batch; reports run meanwhile."""
    root = tables("odd")
    inbox, feed = _stage(spark, _messages(spark, tables).where(F.col("topic") == RAW_LINE_TOPIC), scratch, 4)
    paths = outage_jobs.OutagePaths(f"{scratch}/stretches", f"{scratch}/rejects", f"{scratch}/ck")
    reported = []
    for step in range(4):
        feed(step)
        stream = read_message_file_stream(spark, inbox, [RAW_LINE_TOPIC], max_files_per_trigger=1)
        outage_jobs.start_outage_stream(stream, paths, report=lambda df: reported.append(df.count()), trigger=CATCH_UP)
    expected = rows_of_spark(outage_jobs.live_interface_outages(spark, root))
    assert len(reported) == 4 and reported[0] > 0 and expected
    assert_same_rows(rows_of_spark(outage_jobs.current_outages(spark, paths.stretches)), expected, "outages")


def test_topic_scan_resumes_without_repeats(spark, tables, scratch):
    msgs = _messages(spark, tables)
    inbox, feed = _stage(spark, msgs, scratch, 2)
    topics = bus_jobs.SCAN_TOPICS
    for step in range(2):
        feed(step)
        stream = read_message_file_stream(spark, inbox, topics)
        bus_jobs.start_topic_scan(stream, f"{scratch}/kept", f"{scratch}/ck", trigger=CATCH_UP)
    kept = spark.read.parquet(f"{scratch}/kept")
    expected = msgs.where(F.col("topic").isin(list(topics))).select(*kept.columns)
    assert_same_rows(rows_of_spark(kept), rows_of_spark(expected), "scan")


def test_skipping_writer_logs_idle_batches(spark, tables, scratch):
    msgs = _messages(spark, tables)
    inbox, feed = _stage(spark, msgs, scratch, 2)
    for step in range(2):
        feed(step)
    # the second file holds no message of this topic after filtering: one idle batch
    only_even = read_message_file_stream(spark, inbox, None, max_files_per_trigger=1).where(
        F.pmod(F.col("offset"), F.lit(2)) == 0)
    paths = bus_jobs.SkippingPaths(f"{scratch}/out", f"{scratch}/log", f"{scratch}/ck")
    bus_jobs.start_skipping_writer(only_even.select(*bus_jobs.MESSAGE_COLUMNS), paths, trigger=CATCH_UP)
    log = {r["batch_id"]: (r["n_rows"], r["idle"]) for r in spark.read.parquet(paths.log).collect()}
    assert sorted(log) == [0, 1]
    assert any(idle for _, idle in log.values()) and any(not idle for _, idle in log.values())
    written = spark.read.parquet(paths.table)
    assert written.select("batch_id").distinct().count() == 1


def test_a_live_writer_reports_idle_triggers(spark, tables, scratch):
    stream = read_message_file_stream(spark, stream_path(tables("sf0.001"), "feed_messages"), [RAW_LINE_TOPIC])
    said = []
    spark.conf.set("spark.sql.streaming.noDataProgressEventInterval", "200")
    paths = bus_jobs.SkippingPaths(f"{scratch}/out", f"{scratch}/log", f"{scratch}/ck")
    query = bus_jobs.start_skipping_writer(stream.select(*bus_jobs.MESSAGE_COLUMNS), paths, "100 milliseconds", said.append)
    try:
        deadline = time.monotonic() + 60
        while not said and time.monotonic() < deadline:
            time.sleep(0.2)
    finally:
        query.stop()
        spark.conf.unset("spark.sql.streaming.noDataProgressEventInterval")
    assert said and set(said) == {f"{query.id}: no new data"}


def test_rejects_come_from_the_same_read(spark, scratch):
    spark.createDataFrame([(SUMMARY_FEED, 0, 0, "0.0.0.0", "header\nshort|line\n", dt.datetime(2026, 3, 2))], MESSAGE_SCHEMA).write.parquet(f"{scratch}/in")
    paths = file_jobs.RatioPaths(f"{scratch}/totals", f"{scratch}/ck")
    stream = read_message_file_stream(spark, f"{scratch}/in", [SUMMARY_FEED])
    file_jobs.start_interface_ratios(stream, paths, trigger=CATCH_UP)
    assert [(r.value, r.reason) for r in spark.read.parquet(paths.rejects).collect()] == [("short|line", "short")]
