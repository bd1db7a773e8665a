"""Valid lines with far-off event times, feeds without a valid line, and jobs that run many batches."""

from __future__ import annotations

import datetime as dt
import inspect
import os

import pytest
from pyspark.sql import functions as F

from linkpulse.functions.time import minute_path
from linkpulse.maintenance import hourly_totals
from linkpulse.operators import meters as M
from linkpulse.operators import summaries as S
from linkpulse.operators.parsing import parse_raw_lines
from linkpulse.operators.raw import minute_counts
from linkpulse.plans import export_jobs
from linkpulse.schemas import MESSAGE_SCHEMA, RAW_LINE_TOPIC, SUMMARY_FEED
from linkpulse.sources.messages import read_message_file_stream
from linkpulse.sources.tables import interface_summaries, meter_samples
from linkpulse.streaming import bus_jobs, file_jobs, raw_jobs
from linkpulse.streaming.common import CATCH_UP, IdleReports

TIMES = [1772409600000, 1772409600000000, 1772409600000000000, 2**63 - 1, -2**63, -1, 0]


def raw_line(time, util="1.5"):
    return f"h|o|1|{time}|eth0|1e9|{util}|2|0|0|0|0|5|6"


def messages(spark, folder, values, topic=RAW_LINE_TOPIC):
    rows = [(topic, 0, i, "k", v, dt.datetime(2026, 3, 2)) for i, v in enumerate(values)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, "feed_messages.parquet"))
    return folder


def written(df):
    """Computes every column of every row; Python itself has no dates after the year 9999."""
    df.write.format("noop").mode("overwrite").save()


def test_every_64_bit_event_time_has_a_minute(spark):
    lines = spark.createDataFrame([(raw_line(t),) for t in TIMES], "value string")
    parsed = parse_raw_lines(lines, on_error="quarantine")
    assert parsed.rejects.count() == 0
    rows = {r.eventtime: (r.year, r.month, r.day, r.hour, r.minute) for r in parsed.records.collect()}
    assert len(rows) == len(TIMES)
    assert rows[TIMES[0]] == (2026, 3, 2, 0, 0) and rows[0] == (1970, 1, 1, 0, 0) and rows[-1] == (1969, 12, 31, 23, 59)
    assert rows[2**63 - 1] == (292278994, 8, 17, 7, 12)  # the last date of Java's calendar
    assert minute_counts(parsed.records, "eventtime").agg(F.sum("n")).first()[0] == len(TIMES)


def test_calendar_in_other_zones(spark):
    times = spark.createDataFrame([(t,) for t in TIMES], "ms long")
    local = {r.ms: r.path for r in times.select("ms", minute_path("ms", "Asia/Kolkata").alias("path")).collect()}
    assert local[TIMES[0]] == "year=2026/month=3/day=2/hour=5/minute=30" and None not in local.values()


def test_range_given_in_another_zone(spark, tables):
    summaries = interface_summaries(spark, tables("sf0.001"))
    east = dt.timezone(dt.timedelta(hours=5))
    start, end = dt.datetime(2026, 3, 3, 4, tzinfo=dt.timezone.utc), dt.datetime(2026, 3, 3, 9, tzinfo=dt.timezone.utc)
    found = [S.between(summaries, "sampleinfo.eventtime", a, b).count() for a, b in
             ((start, end), (start.astimezone(east), end.astimezone(east)), (start.replace(tzinfo=None), end.replace(tzinfo=None)))]
    assert found[0] > 0 and len(set(found)) == 1


def test_streams_survive_far_off_times(spark, scratch):
    root = messages(spark, scratch, [raw_line(t) for t in TIMES])
    assert raw_jobs.raw_minute_count_stream(spark, root).agg(F.sum("n")).first()[0] == len(TIMES)
    assert raw_jobs.raw_minute_landing_stream(spark, root).count() == len(TIMES)


@pytest.mark.parametrize("number", ["1d", "5f", "0x1p3", "NaN", "Infinity", "-", ""])
def test_only_decimal_numbers_are_numbers(spark, number):
    lines = spark.createDataFrame([(raw_line(0, number),), (raw_line(0, " 1.5e1 "),)], "value string")
    parsed = parse_raw_lines(lines, on_error="quarantine")
    assert [r.reason for r in parsed.rejects.collect()] == ["bad_number"]
    assert [r.input_util for r in parsed.records.collect()] == [15.0]


@pytest.mark.parametrize("topic", [RAW_LINE_TOPIC, SUMMARY_FEED])
def test_feeds_without_a_valid_line_give_no_rows(spark, scratch, topic):
    root = messages(spark, scratch, ["header\nshort|line", None], topic)
    for job in (raw_jobs.raw_minute_count_stream, raw_jobs.raw_minute_counts_per_batch, raw_jobs.raw_minute_landing_stream,
                file_jobs.document_landing_stream, file_jobs.entity_ratio_stream, file_jobs.summary_interface_ratio_stream):
        assert job(spark, root).count() == 0, job.__name__


def test_every_batch_keeps_its_figures(spark, scratch):
    folder = f"{scratch}/in"
    for i in range(6):
        messages(spark, f"{folder}/{i}", [raw_line(i)] * (i + 1))
    stream = read_message_file_stream(spark, f"{folder}/*/feed_messages.parque[t]", max_files_per_trigger=1)
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "2")
    try:
        bus_jobs.start_metered_ingest(stream, f"{scratch}/out", f"{scratch}/figures", f"{scratch}/ck", trigger=CATCH_UP)
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")
    figures = spark.read.parquet(f"{scratch}/figures").collect()
    assert len({r.batch_id for r in figures}) == 6 and sum(r.n_records for r in figures) == 21
    assert all(r.n_bytes == r.n_records * len(raw_line(0)) for r in figures)


def test_streaming_alarms_equal_batch_alarms_when_nothing_is_late(spark, tables):
    stream = bus_jobs.cpu_util_alarm_stream(spark, tables("sf0.01")).collect()
    batch = M.alarms(meter_samples(spark, tables("sf0.01"))).collect()
    assert {(r.group_id, r.window_start, r.n_samples) for r in stream} == {(r.group_id, r.window_start, r.n_samples) for r in batch}
    assert len(stream) == len(batch) > 0


def test_idle_listener_reports():
    said = []

    class Event:
        id = "feed"

    IdleReports(said.append).onQueryIdle(Event)
    assert said == ["feed: no new data"]


def test_whole_entries_are_published_by_default(spark, scratch):
    text = "header\n" + "\n".join(str(i) for i in range(12_000))
    entries = spark.createDataFrame([("a.zip", "pi_ifutil_raw_20260302_0000.csv", len(text), text)],
                                    "archive string, entry string, n_bytes long, text string")
    assert export_jobs.run_line_publish(entries, f"{scratch}/all").count() == 12_000
    assert export_jobs.run_line_publish(entries, f"{scratch}/some", report=f"{scratch}/report", cap=9000).count() == 9000
    assert spark.read.parquet(f"{scratch}/report").first().n_held_back == 3000


def test_ranges_read_only_their_directories(spark, scratch):
    def row(day, hour, minute, owner):
        ms = round(dt.datetime(2026, day // 100, day % 100, hour, minute, tzinfo=dt.timezone.utc).timestamp() * 1000)
        return (2026, day // 100, day % 100, hour, minute, (ms,), owner)

    schema = "year int, month int, day int, hour int, minute int, sampleinfo struct<eventtime: long>, owner string"
    rows = [row(228, 23, 59, "in"), row(301, 0, 0, "in"), row(301, 0, 5, "out"), row(228, 23, 57, "out"), row(401, 0, 0, "out")]
    spark.createDataFrame(rows, schema).write.partitionBy("year", "month", "day", "hour", "minute").parquet(f"{scratch}/t")
    start, end = dt.datetime(2026, 2, 28, 23, 58), dt.datetime(2026, 3, 1, 0, 5)
    found = S.between(spark.read.parquet(f"{scratch}/t"), "sampleinfo.eventtime", start, end)
    assert [r.owner for r in found.collect()] == ["in", "in"]
    spark.conf.set("spark.sql.maxMetadataStringLength", "5000")
    try:
        plan = S.between(spark.read.parquet(f"{scratch}/t"), "sampleinfo.eventtime", start, end)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "minute#" in plan.split("PartitionFilters: ")[1].split("PushedFilters")[0]


def test_owner_spellings_fold_into_one(spark):
    rows = [(3600, "Halvard", 10, 4), (3600, " halvard\u00a0", 30, 6), (3600, None, 5, 5), (3600, "", 0, 1), (7200, "cafe\u0301", 4, 2),
            (7200, "CAF\u00c9", 4, 0)]
    flat = spark.createDataFrame(rows, "hour_end long, own_entity string, num_samples int, ingt50 int")
    for name in ("ingt75", "ingt90", "outgt50", "outgt75", "outgt90"):
        flat = flat.withColumn(name, F.lit(0))
    got = {(r.hour_end, r.owner): r.ratio50 for r in S.owner_canonical_rollup(flat).collect()}
    assert got == {(3600, "halvard"): 0.25, (3600, None): 1.0, (3600, ""): None, (7200, "caf\u00e9"): 0.25}
