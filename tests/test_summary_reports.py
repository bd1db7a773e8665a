"""Summary reports on six hand-written summary lines with known answers."""

from __future__ import annotations

import math

from linkpulse.operators import summaries as S
from linkpulse.operators.parsing import parse_summary_lines

# Made-up summary lines: times 00:00:00, 00:59:59.999, 00:30, 01:00:00, 00:15 and 13:00 on 2015-06-01.
HEADS = [
    "1|acme|1|1433116800000|10|1|0|0|4|2|1",
    "1|acme|1|1433120399999|10|3|2|1|2|1|0",
    "2|acme|2|1433118600000|20|0|0|0|0|0|0",
    "1|acme|1|1433120400000|10|1|1|0|5|3|1",
    "01|beta|1|1433117700000|10|0|0|0|6|4|2",
    "2|core|1|1433163600000|0|2|0|0|0|0|0",
]
TAIL = "|11.5|12.5|13.5|14.5|15.5|16.5|17.5|18.5|19.5|20.5|21.5|22.5|23.5|24.5|25.5|26.5|27.5|28.5|29.5|30.5|1000000"
H1, H2, H13 = 1433120400, 1433124000, 1433167200


def _flat(spark):
    lines = spark.createDataFrame([(h + TAIL,) for h in HEADS], "value string")
    return parse_summary_lines(lines, on_error="fail", carry=()).records


def _by_key(df, n):
    return {tuple(r[:n]): tuple(r[n:]) for r in df.collect()}


def test_counts(spark):
    flat = _flat(spark)
    assert _by_key(S.count_by_entity(flat), 1) == {("acme",): (4,), ("beta",): (1,), ("core",): (1,)}
    assert _by_key(S.single_breach_count_by_entity(flat), 1) == {("acme",): (2,)}
    assert S.count_records(flat).first()["n"] == 6


def test_hourly_totals_and_compat_merge(spark):
    flat = _flat(spark)
    totals = _by_key(S.hourly_totals(flat), 2)
    assert totals == {
        (H1, "acme"): (40, 4, 2, 1, 6, 3, 1), (H1, "beta"): (10, 0, 0, 0, 6, 4, 2),
        (H2, "acme"): (10, 1, 1, 0, 5, 3, 1), (H13, "core"): (0, 2, 0, 0, 0, 0, 0),
    }
    compat = _by_key(S.hourly_totals(flat, compat=True), 2)
    assert compat[(H1, "acme")][-3:] == (6, 6, 6)
    assert compat[(H1, "beta")][-3:] == (6, 4, 2)


def test_ratios_and_zero_samples(spark):
    flat = _flat(spark)
    totals = S.hourly_totals(flat)
    ratios = _by_key(S.breach_ratios(totals), 2)
    assert ratios == {(H1, "acme"): (0.1, 0.05, 0.025), (H2, "acme"): (0.1, 0.1, 0.0),
                      (H13, "core"): (None, None, None)}
    ieee = _by_key(S.breach_ratios(totals, ieee=True), 2)[(H13, "core")]
    assert math.isinf(ieee[0]) and ieee[0] > 0 and math.isnan(ieee[1]) and math.isnan(ieee[2])


def test_interface_grouping_includes_speed(spark):
    flat = _flat(spark)
    totals = S.hourly_totals(flat, S.INTERFACE_HOUR)
    assert totals.count() == 5
    ratios = _by_key(S.breach_ratios(totals, S.INTERFACE_HOUR), 5)
    assert len(ratios) == 3
    assert ratios[(H1, "1", "acme", "1", 1_000_000.0)] == (0.2, 0.1, 0.05)


def test_measure_lists(spark):
    lists = {r["hour_end"]: len(r["measures"]) for r in S.hourly_measure_lists(_flat(spark)).collect()}
    assert lists == {H1: 4, H2: 1, H13: 1}


def test_breach_job_writes_every_report(spark, scratch):
    from linkpulse.plans.summary_jobs import run_summary_breach_job, run_summary_landing_job

    # Made-up export lines: the six rows above, a header and a truncated line.
    values = [("f1.csv", h + TAIL) for h in HEADS] + [("f1.csv", "SRC|OWNER" + "|X" * 30), ("f2.csv", "1|acme|1")]
    lines = spark.createDataFrame(values, "file_name string, value string")
    out = run_summary_breach_job(lines, f"{scratch}/breach", on_error="quarantine")
    read = lambda p: {tuple(r[:-1]): r[-1] for r in spark.read.parquet(p).collect()}
    assert read(out.owner_counts) == {("acme",): 4, ("beta",): 1, ("core",): 1}
    assert read(out.owner_single_breach) == {("acme",): 2}
    assert len(spark.read.parquet(out.ratios).collect()) == 3
    rejects = {(r["file_name"], r["reason"]) for r in spark.read.parquet(out.rejects).collect()}
    assert rejects == {("f1.csv", "bad_time"), ("f2.csv", "short")}
    landed = run_summary_landing_job(lines, f"{scratch}/landing", on_error="quarantine")
    table = spark.read.parquet(landed.summaries)
    assert table.count() == 6
    assert {"baseinfo", "sampleinfo", "basemeasure", "details", "year", "minute"} <= set(table.columns)
    assert table.where("hour = 13 and minute = 0").count() == 1


def test_breach_job_fails_on_bad_line_by_default(spark, scratch):
    import pytest
    from pyspark.errors import PySparkException

    from linkpulse.plans.summary_jobs import run_summary_breach_job

    lines = spark.createDataFrame([("f.csv", HEADS[0] + TAIL), ("f.csv", "1|acme|1")], "file_name string, value string")
    with pytest.raises(PySparkException):
        run_summary_breach_job(lines, f"{scratch}/breach")
