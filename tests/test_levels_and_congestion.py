"""Congestion, anomalies, level shifts, forecasts and alarm context on small tables with known answers."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from linkpulse.functions.time import MS_PER_DAY, MS_PER_HOUR, MS_PER_MINUTE
from linkpulse.operators.alarm_context import cpu_alarm_context
from linkpulse.operators.anomalies import interface_level_shifts, seasonal_util_anomalies
from linkpulse.operators.capacity import interface_capacity_forecast
from linkpulse.operators.congestion import simultaneous_breaches

MIDNIGHT = 20_515 * MS_PER_DAY  # 2026-03-03
SCHEMA = ("baseinfo struct<hostname: string, owning_entity: string, ifindex: string>, "
          "details struct<eventtime: long, input_util: double, output_util: double>")


def samples(spark, rows):
    """Raw samples from ``(interface, owner, eventtime, input_util)``."""
    return spark.createDataFrame([(("h", owner, i), (t, util, None)) for i, owner, t, util in rows], SCHEMA)


def moment(ms):
    return dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).replace(tzinfo=None)


def test_congestion_is_counted_across_midnight(spark):
    m = MS_PER_MINUTE
    rows = [("1", "Ann", MIDNIGHT - 5 * m, 95.0), ("1", "Ann", MIDNIGHT + 4 * m, 10.0),  # 9 minutes, 4 of them after midnight
            ("2", " ann", MIDNIGHT - 2 * m, 99.0),  # nothing follows: 15 minutes
            ("2", " ann", MIDNIGHT - 2 * m, None),  # the same time again, without a value
            ("3", "ann", MIDNIGHT, 90.0), ("3", "bob", MIDNIGHT, 91.0), ("3", None, 2**63 - 1, 91.0), (None, "bob", 0, 99.0)]
    got = {(r.owner, r.day.isoformat()): (r.peak, r.peak_from, r.peak_ms) for r in simultaneous_breaches(samples(spark, rows * 2)).collect()}
    assert got == {
        ("ann", "2026-03-02"): (2, moment(MIDNIGHT - 2 * m), 2 * m),
        ("ann", "2026-03-03"): (2, moment(MIDNIGHT), 4 * m),
        ("bob", "2026-03-03"): (1, moment(MIDNIGHT), 15 * m),
    }


def test_daily_peaks_are_usual_and_planted_values_are_not(spark):
    rows = [("1", "o", MIDNIGHT + d * MS_PER_DAY + h * MS_PER_HOUR, (80.0 if h == 9 else 10.0) + d % 3) for d in range(12) for h in range(24)]
    planted = [("1", "o", MIDNIGHT + 9 * MS_PER_HOUR + 1, 10.0), ("1", "o", MIDNIGHT + 3 * MS_PER_HOUR + 1, 80.0)]
    few = [("2", "o", MIDNIGHT + i, u) for i, u in enumerate((1.0, 1.0, 1.0, 90.0))]
    found = seasonal_util_anomalies(samples(spark, (rows + planted + few) * 2)).collect()
    assert {(r.ifindex, r.eventtime, r.input_util, r.score > 0) for r in found} == {
        ("1", planted[0][2], 10.0, False), ("1", planted[1][2], 80.0, True)}
    assert len(found) == 2


def test_only_rows_equal_in_every_column_are_replays(spark):
    schema = "id int, baseinfo struct<hostname: string, ifindex: string>, details struct<eventtime: long, input_util: double, a: int, b: int, c: double>"
    high = [(1, None, 0.0), (None, 1, 0.0), (None, None, 0.0), (None, None, None), (1, 1, 0.0)]
    rows = [(None, ("h", "1"), (MIDNIGHT + i, 1.0, None, None, None)) for i in range(20)]
    rows += [(None, ("h", "1"), (MIDNIGHT, 90.0, *rest)) for rest in [*high, *high, (1, 1, -0.0)]]  # -0.0 equals 0.0
    rows += [(1, ("h", "1"), (MIDNIGHT, 90.0, None, 1, 0.0))]
    rows += [(1, ("h", None), (MIDNIGHT, 90.0, 1, 1, 1.0)), (1, None, (MIDNIGHT, 90.0, 1, 1, 1.0)), (1, ("h", "1"), None),
             (1, ("h", "1"), (MIDNIGHT, float("nan"), 1, 1, 1.0)), (1, ("h", "1"), (None, 90.0, 1, 1, 1.0))]
    found = seasonal_util_anomalies(spark.createDataFrame(rows, schema)).collect()
    assert [(r.eventtime, r.input_util, r.usual) for r in found] == [(MIDNIGHT, 90.0, 1.0)] * 6


def shuffled(spark, df):
    """Columns of each shuffle in the plan, and how many shuffles are used again."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan shows what is reused
    try:
        df.createOrReplaceTempView("shuffled")
        plan = spark.sql("EXPLAIN FORMATTED SELECT * FROM shuffled").first()[0]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    found = re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", plan, flags=re.M)
    return [re.sub(r"#\w+", "", columns).split(", ") for columns in found], len(re.findall(r"^\(\d+\) ReusedExchange", plan, flags=re.M))


def test_anomalies_reuse_the_shuffled_samples_and_shuffle_no_unused_columns(spark):
    columns, reused = shuffled(spark, seasonal_util_anomalies(samples(spark, [("1", "o", MIDNIGHT, 1.0)])))
    assert (len(columns), reused) == (5, 1)
    assert not {"details", "baseinfo"} & {c for found in columns for c in found}


def test_level_shifts_shuffle_the_samples_once(spark):
    columns, _ = shuffled(spark, interface_level_shifts(samples(spark, [("1", "o", MIDNIGHT, 1.0)])))
    assert [sorted(c) for c in columns if "input_util" in c or "details" in c] == [
        ["eventtime", "hostname", "ifindex", "input_util", "part", "row"]]


def test_level_shifts_count_replays_once_and_similar_samples_each(spark):
    times = [MIDNIGHT + i * MS_PER_DAY // 10 for i in range(21)]  # half as many times a day as samples are needed
    rows = [(i, owner, t, 5.0) for t in times for i, owner in (("similar", "a"), ("similar", None), ("replayed", "a"), ("replayed", "a"))]
    rows += [("similar", "a", t, None) for t in times] + [(None, "a", t, 5.0) for t in times]
    assert [(r.ifindex, r.shift_at, r.level_before) for r in interface_level_shifts(samples(spark, rows)).collect()] == [
        ("similar", moment(MIDNIGHT + MS_PER_DAY), 5.0)]


@pytest.mark.parametrize("part_days", [1, 7, 1000])
def test_level_shifts_do_not_depend_on_the_parts(spark, part_days):
    def level(interface, hour):
        return {"shifts": 20.0 if hour < 100 else 45.0, "quiet": 0.1, "spike": 95.0 if hour == 100 else 5.0}[interface]

    rows = [(i, "o", MIDNIGHT + h * MS_PER_HOUR, level(i, h)) for i in ("shifts", "quiet", "spike") for h in range(240)]
    rows += [("short", "o", MIDNIGHT + h * MS_PER_HOUR, 1.0) for h in range(47)]
    got = {r.ifindex: (r.shift_at, round(r.level_before, 6), round(r.level_after, 6), r.shifted)
           for r in interface_level_shifts(samples(spark, rows * 2), part_days=part_days).collect()}
    first = moment(MIDNIGHT + MS_PER_DAY)
    assert got["shifts"] == (moment(MIDNIGHT + 100 * MS_PER_HOUR), 20.0, 45.0, True)
    assert got["quiet"] == (first, 0.1, 0.1, False)
    assert got["spike"] == (moment(MIDNIGHT + 77 * MS_PER_HOUR), 5.0, 8.75, False)
    assert set(got) == {"shifts", "quiet", "spike"}


def test_forecast_keeps_the_length_of_gaps(spark):
    loads = {"grows": {0: 50.0, 1: 52.0, 4: 58.0}, "full": {0: 90.0, 1: 85.0, 2: 80.0}, "level": {0: 0.1, 1: 0.1, 2: 0.1},
             "new": {0: 1.0, 1: 2.0}}
    rows = [(i, "o", MIDNIGHT + d * MS_PER_DAY, load) for i, days in loads.items() for d, load in days.items()]
    rows += [("grows", "o", MIDNIGHT + 2 * MS_PER_DAY, None), ("grows", "o", 2**63 - 1, 99.0)]
    got = {r.ifindex: (r.n_days, r.load, r.growth_per_day, r.days_left) for r in interface_capacity_forecast(samples(spark, rows)).collect()}
    assert got["grows"] == (3, 58.0, 2.0, pytest.approx(11.0))
    assert got["full"] == (3, 80.0, -5.0, 0.0)
    assert got["level"] == (3, 0.1, 0.0, None)
    assert "new" not in got


def test_alarm_context_takes_each_meter_by_itself(spark):
    start = dt.datetime(2026, 3, 2, 10)

    def at(seconds):
        return start + dt.timedelta(seconds=seconds)

    rows = [("a", "cpu_util", at(0), 90.0), ("a", "memory.usage", at(-86400), 7.0), ("a", "memory.usage", at(60), 8.0),
            ("b", "disk.read.bytes.rate", at(59), 1.0), ("b", "disk.read.bytes.rate", at(59), 3.0), ("b", "disk.read.bytes.rate", at(0), 9.0),
            ("b", "cpu_util", at(5), None), ("c", "memory.usage", at(60), 1.0), ("d", "uptime", at(0), 1.0)]
    meters = spark.createDataFrame([(n, server, "g", meter, ts, value) for n, (server, meter, ts, value) in enumerate(rows)],
                                   "sample_id long, resource_id string, group_id string, meter_name string, ts timestamp, value double")
    got = {tuple(r) for r in cpu_alarm_context(meters.union(meters)).collect()}
    assert got == {("g", start, "a", 90.0, 7.0, None, None, None), ("g", start, "b", None, None, None, None, 3.0)}
