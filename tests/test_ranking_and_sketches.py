"""Ordering and approximate reports checked against brute-force answers."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from linkpulse.operators import raw as R
from linkpulse.operators.ranking import ordered_positions, top_k_per_group


def test_positions_match_a_full_sort_with_a_hot_group(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(6000):
        group = "hot" if i % 3 else f"g{rnd.randrange(40)}"   # one group holds two thirds of the rows
        rows.append((group, rnd.randrange(50), rnd.choice([None, "a", "b", "c"])))
    rows += [("hot", 1, "a")] * 25                            # exact copies
    df = spark.createDataFrame(rows, "g string, x int, s string")
    got = ordered_positions(df, "g", ["x", "s"], num_partitions=16).collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r["g"], []).append((r["pos"], r["x"], r["s"]))
    for g, items in by_group.items():
        items.sort()
        assert [p for p, _, _ in items] == list(range(1, len(items) + 1)), g
        keys = [(x, "" if s is None else "~" + s) for _, x, s in items]
        assert keys == sorted(keys), g
    assert len(got) == len(rows)


def test_top_k_per_group_keeps_ties_out(spark):
    rows = [("h", i % 7, f"k{i:03d}") for i in range(200)] + [("c", 1, "z")]
    df = spark.createDataFrame(rows, "g string, v int, k string")
    top = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("k")], 5).collect()
    hot = sorted((r["rank"], r["k"]) for r in top if r["g"] == "h")
    expected = sorted(((v, k) for _, v, k in rows[:200]), key=lambda t: (-t[0], t[1]))[:5]
    assert [k for _, k in hot] == [k for _, k in expected]
    assert [r["rank"] for r in top if r["g"] == "c"] == [1]


def test_percentiles_within_rank_tolerance(spark, tables):
    raw = spark.read.parquet(tables("odd") + "/raw_samples.parquet")
    approx = {(r["hostname"], r["ifindex"], r["hour_start"]): r for r in R.raw_hourly_util_percentiles(raw).collect()}
    flat = R._interface_hours(raw, ["input_util", "output_util"]).collect()
    groups = {}
    for r in flat:
        groups.setdefault((r["hostname"], r["ifindex"], r["hour_start"]), []).append(r)
    assert set(groups) == set(approx)
    for key, rs in groups.items():
        assert approx[key]["n_samples"] == len(rs)
        for col, out in (("input_util", "pin95"), ("output_util", "pout95")):
            vals = sorted(r[col] for r in rs if r[col] is not None)
            got = approx[key][out]
            if not vals:
                assert got is None
                continue
            m = len(vals)
            target = math.ceil(0.95 * m)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * m, (key, col, got)


def test_distinct_interfaces_within_five_percent(spark, tables):
    raw = spark.read.parquet(tables("odd") + "/raw_samples.parquet")
    approx = R.distinct_interfaces_per_entity_approx(raw).collect()
    rows = raw.where("details.eventtime is not null").select(
        F.col("baseinfo.owning_entity").alias("o"), F.col("baseinfo.hostname").alias("h"),
        F.col("baseinfo.ifindex").alias("i"),
        (F.floor(F.col("details.eventtime") / 3_600_000)).alias("hr")).collect()
    exact, counts = {}, {}
    for r in rows:
        exact.setdefault((r["o"], r["hr"]), set()).add((r["h"], r["i"]))
        counts[(r["o"], r["hr"])] = counts.get((r["o"], r["hr"]), 0) + 1
    assert len(approx) == len(exact)
    for r in approx:
        key = (r["owning_entity"], int(r["hour_start"].timestamp() // 3600))
        true = len(exact[key])
        assert r["n_rows"] == counts[key]
        assert r["n_interfaces"] >= 1
        assert abs(r["n_interfaces"] - true) <= max(0.05 * true, 0.999), (key, r["n_interfaces"], true)


def test_daily_peaks_against_brute_force(spark, tables):
    raw = spark.read.parquet(tables("odd") + "/raw_samples.parquet")
    got = {(r["hostname"], r["ifindex"], r["day"]): r for r in R.interface_daily_peaks(raw).collect()}
    rows = raw.where("details.eventtime is not null").select(
        "baseinfo.hostname", "baseinfo.ifindex", "details.eventtime", "details.input_util",
        "details.output_util").collect()
    groups = {}
    for r in rows:
        day = (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=r["eventtime"])).date()
        groups.setdefault((r["hostname"], r["ifindex"], day), []).append(r)
    assert set(groups) == set(got)
    for key, rs in groups.items():
        out = got[key]
        assert out["n_samples"] == len(rs)
        for col, peak, pct in (("input_util", "peak_in", "p95_in"), ("output_util", "peak_out", "p95_out")):
            vals = sorted(r[col] for r in rs if r[col] is not None)
            if not vals:
                assert out[peak] is None and out[pct] is None
                continue
            assert out[peak] == vals[-1]
            target = math.ceil(0.95 * len(vals))
            ranks = [i + 1 for i, v in enumerate(vals) if v == out[pct]]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * len(vals), (key, col)
