"""The scaling-group alarm on hand-written meter samples."""

from __future__ import annotations

import datetime as dt

from linkpulse.operators import meters as MT

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def _samples(spark, rows):
    data = [(sid, "r1", g, m, "%", T0 + dt.timedelta(seconds=s), T0 + dt.timedelta(seconds=s + 1), v)
            for sid, g, m, s, v in rows]
    return spark.createDataFrame(
        data, "sample_id long, resource_id string, group_id string, meter_name string, unit string, "
              "ts timestamp, recorded_at timestamp, value double")


def test_alarm_threshold_is_strict_and_copies_count_once(spark):
    rows = [
        (1, "g", "cpu_util", 5, 40.0), (2, "g", "cpu_util", 50, 80.0), (2, "g", "cpu_util", 50, 80.0),
        (3, "g", "cpu_util", 65, 50.0), (4, "g", "cpu_util", 70, 50.0),       # second window: mean exactly 50
        (5, "g", "memory.usage", 10, 99.0), (6, "g", "cpu_util", 130, None), (7, None, "cpu_util", 5, 99.0),
    ]
    alarms = MT.alarms(_samples(spark, rows), "group_id").collect()
    assert [(r["window_start"], r["n_samples"]) for r in alarms] == [(T0, 2)]
    assert alarms[0]["avg_cpu_util"] == 60.0


def test_state_changes_cover_gaps(spark):
    # windows 0: alarm, 1: alarm, 2-3: no samples, 4: ok, 5: alarm
    rows = [(1, "g", "cpu_util", 1, 80.0), (2, "g", "cpu_util", 61, 70.0),
            (3, "g", "cpu_util", 241, 10.0), (4, "g", "cpu_util", 301, 90.0)]
    got = [(int((r["window_start"] - T0).total_seconds() // 60), r["previous_state"], r["state"])
           for r in MT.alarm_state_changes(_samples(spark, rows)).orderBy("window_start").collect()]
    assert got == [(0, None, "alarm"), (2, "alarm", "insufficient_data"), (4, "insufficient_data", "ok"),
                   (5, "ok", "alarm")]


def test_hourly_profile_rolls_up_periods(spark):
    rows = [(1, "g", "cpu_util", 1, 80.0), (2, "g", "cpu_util", 61, 20.0), (3, "g", "cpu_util", 62, 30.0)]
    (r,) = MT.hourly_profile(_samples(spark, rows)).collect()
    assert (r["n_samples"], r["max_cpu_util"], r["alarm_windows"]) == (3, 80.0, 1)
    assert abs(r["avg_cpu_util"] - 130.0 / 3) < 1e-9
