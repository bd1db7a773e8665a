"""Maintenance jobs: stopped and repeated runs, late input, and sketches against exact answers."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from linkpulse.maintenance import compaction, hourly_totals, utilization_sketches
from linkpulse.sinks import write_by_minute
from linkpulse.sinks.runs import RunTable
from linkpulse.sources.tables import feed_messages, raw_samples

CLOSED = dt.datetime(2026, 3, 2, 3, tzinfo=dt.timezone.utc)


def rows_of(df):
    return Counter(map(str, df.select("year", "month", "day", "hour", "minute", "baseinfo", "details").collect()))


@pytest.fixture()
def small_files(spark, tables, scratch):
    """The first hours of raw samples in three appends; returns the table's folder, all its rows, and a late row."""
    rows = raw_samples(spark, tables("sf0.001")).where("day = 2 and hour < 5").cache()
    path = f"{scratch}/raw"
    for i in range(3):
        write_by_minute(rows.where(F.pmod(F.xxhash64("details"), F.lit(3)) == i), path)
    return path, rows, rows.where("hour = 0").limit(1)


def test_merging_keeps_every_row_once(spark, small_files):
    path, rows, late = small_files
    expected = rows_of(rows)
    assert compaction.merge_closed_minutes(spark, path, CLOSED) > 0
    assert rows_of(compaction.read_minutes(spark, path)) == rows_of(spark.read.parquet(path)) == expected
    state = sorted(map(str, compaction.minute_files(spark, path, CLOSED).collect()))
    assert {r.n_files for r in compaction.minute_files(spark, path, CLOSED).collect() if r.closed} == {1}
    assert compaction.merge_closed_minutes(spark, path, CLOSED) == 0
    assert sorted(map(str, compaction.minute_files(spark, path, CLOSED).collect())) == state
    write_by_minute(late, path)  # a late row counts at once, and the next run merges it
    assert rows_of(compaction.read_minutes(spark, path)) == expected + rows_of(late)
    assert compaction.merge_closed_minutes(spark, path, CLOSED) == 1
    assert rows_of(compaction.read_minutes(spark, path)) == rows_of(spark.read.parquet(path)) == expected + rows_of(late)


def test_large_minutes_keep_several_files(spark, small_files):
    path, rows, _ = small_files
    compaction.merge_closed_minutes(spark, path, CLOSED, most_bytes=6000)
    assert rows_of(compaction.read_minutes(spark, path)) == rows_of(rows)
    assert compaction.merge_closed_minutes(spark, path, CLOSED, most_bytes=6000) == 0


@pytest.mark.parametrize("step", ["before writing", "while writing", "before the record"])
def test_a_stopped_merge_changes_nothing(spark, small_files, monkeypatch, step):
    path, rows, _ = small_files

    def stopped(table, rows, keys, partition_by=()):
        if step == "while writing":
            rows.limit(3).write.partitionBy(*partition_by).parquet(f"{table.path}/data/run=stopped")
        if step == "before the record":
            rows.write.partitionBy(*partition_by).parquet(f"{table.path}/data/run=stopped")
        raise RuntimeError("stopped")

    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(RunTable, "add", stopped)
        compaction.merge_closed_minutes(spark, path, CLOSED)
    assert rows_of(compaction.read_minutes(spark, path)) == rows_of(spark.read.parquet(path)) == rows_of(rows)
    assert compaction.merge_closed_minutes(spark, path, CLOSED) > 0
    assert rows_of(compaction.read_minutes(spark, path)) == rows_of(rows)


def test_days_count_once(spark, tables, scratch):
    """Days that run again, in any order, leave totals and rejects as they are."""
    messages = feed_messages(spark, tables("sf0.001"))
    days = hourly_totals.arrival_days(messages)
    assert len(days) > 1
    assert all(hourly_totals.add_day(messages, d, scratch) for d in reversed(days))
    once = sorted(map(str, hourly_totals.hourly_totals(spark, scratch).collect()))
    rejected = hourly_totals.rejects_table(spark, scratch).read().count()
    assert not any(hourly_totals.add_day(messages, d, scratch) for d in days)
    assert sorted(map(str, hourly_totals.hourly_totals(spark, scratch).collect())) == once
    valid = sum(r.n_samples for r in hourly_totals.hourly_totals(spark, scratch).collect())
    assert rejected > 0 and hourly_totals.rejects_table(spark, scratch).read().count() == rejected
    assert valid + rejected == messages.where("topic = 'pi_ifutil_raw_bkp'").count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sketches_are_within_their_error(spark, tables, scratch, folder):
    samples = raw_samples(spark, tables(folder))
    start, end = utilization_sketches.RANGE
    halfway = F.col("details.eventtime") < int((start.timestamp() + 20 * 3600) * 1000)
    path = f"{scratch}/sketches"
    utilization_sketches.add_hours(samples.where(halfway), path)
    stored = RunTable(spark, path, utilization_sketches.STORED)
    first = {(r.owning_entity, r.hour, r.run) for r in stored.read().collect()}
    utilization_sketches.add_hours(samples, path)  # adds the other hours only
    rows = stored.read().collect()
    assert first < {(r.owning_entity, r.hour, r.run) for r in rows} and len({(r.owning_entity, r.hour) for r in rows}) == len(rows)
    values, interfaces, n = defaultdict(list), defaultdict(set), Counter()
    inside = F.col("details.eventtime").between(int(start.timestamp() * 1000), int(end.timestamp() * 1000) - 1)
    for r in samples.where(inside).select("baseinfo.*", "details.input_util").collect():
        n[r.owning_entity] += 1
        interfaces[r.owning_entity].add((r.hostname, r.ifindex))
        if r.input_util is not None:
            values[r.owning_entity].append(r.input_util)
    got = utilization_sketches.utilization_of_range(spark, path, start, end).collect()
    assert {r.owning_entity: r.n_samples for r in got} == n and len(got) == len(n)
    for r in got:
        assert abs(r.n_interfaces - len(interfaces[r.owning_entity])) <= 0.05 * len(interfaces[r.owning_entity])
        own = values[r.owning_entity]
        for p in utilization_sketches.PERCENTILES:
            value = r[f"p{p}_in"]
            assert (value is None) == (not own)
            if own:
                assert sum(v < value for v in own) / len(own) <= p / 100 + 0.02
                assert sum(v <= value for v in own) / len(own) >= p / 100 - 0.02
