"""Parsers on hand-written lines: padding, odd but valid fields, malformed lines."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from linkpulse.operators.parsing import parse_raw_lines, parse_summary_lines, parse_summary_stream_lines

# Raw lines made up for the test: a 64-bit rate, a padded number, a 15th field,
# an empty owner and a hostname with a literal quote are all valid.
RAW_VALID = [
    "h1|acme|1|1433120700000|eth1|1000000|55.5|10.0|0|1|2|3|5000000000|100",
    "h1|acme|1|1433120759999|eth1|1000000| 45.5 |20.0|0|0|0|0|200|300",
    "h1|acme|1|1433163900000|eth1|1000000|50.0|30.0|4|0|0|0|400|500|extra",
    'h2||2|1433116800000|"eth2|2000000|95.0|40.0|0|0|0|0|600|700',
    "h3|acme|3|1433116800000|eth3|1000000|1.0|2.0|0|0|0|0|600|700\r",
]
# Malformed raw lines made up for the test, with the reason each must get.
RAW_BAD = [
    ("hostname|owner|ifindex|time|name|speed|in|out|ie|oe|id|od|ir|or", "bad_number"),
    ("h1|acme|1|1433120700000", "short"),
    ("h1|acme|1|1433120700000|eth1|1000000|1.0|1.0|1.5|0|0|0|1|1", "bad_number"),
    ("h1|acme|1|1433120700000|eth1|1000000|1.0|1.0|2147483648|0|0|0|1|1", "bad_number"),
    ("h1|acme|1|1433120700000|eth1|1000000|1.0|1.0|0|0|0|0|1|", "bad_number"),
    ("", "short"),
    ("   ", "short"),
    (None, "null"),
]


def _lines(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, value string")


def test_raw_valid_lines_parse(spark):
    parsed = parse_raw_lines(_lines(spark, RAW_VALID), on_error="fail")
    rows = {r["id"]: r for r in parsed.records.collect()}
    assert len(rows) == len(RAW_VALID)
    assert rows[0]["in_octets_rate"] == 5_000_000_000
    assert rows[1]["input_util"] == 45.5
    assert rows[3]["owning_entity"] == "" and rows[3]["interface_name"] == '"eth2'
    assert rows[4]["out_octets_rate"] == 700
    assert (rows[0]["year"], rows[0]["month"], rows[0]["day"], rows[0]["hour"], rows[0]["minute"]) == (2015, 6, 1, 1, 5)
    assert rows[0]["path"] == "year=2015/month=6/day=1/hour=1/minute=5"
    assert rows[2]["path"] == "year=2015/month=6/day=1/hour=13/minute=5"
    assert rows[3]["path"] == "year=2015/month=6/day=1/hour=0/minute=0"


def test_raw_twelve_hour_clock(spark):
    parsed = parse_raw_lines(_lines(spark, RAW_VALID[:4]), on_error="fail", clock=12)
    paths = sorted(r["path"] for r in parsed.records.collect())
    assert paths == ["year=2015/month=6/day=1/hour=1/minute=5"] * 3 + ["year=2015/month=6/day=1/hour=12/minute=0"]


def test_raw_time_zone_parameter(spark):
    parsed = parse_raw_lines(_lines(spark, RAW_VALID[:4]), on_error="fail", tz="Asia/Tokyo")
    hours = [r["hour"] for r in parsed.records.orderBy("id").collect()]
    assert hours == [10, 10, 22, 9]


def test_raw_quarantine_reasons(spark):
    values = RAW_VALID + [v for v, _ in RAW_BAD]
    parsed = parse_raw_lines(_lines(spark, values), on_error="quarantine")
    assert parsed.records.count() == len(RAW_VALID)
    got = {r["id"]: r["reason"] for r in parsed.rejects.collect()}
    want = {len(RAW_VALID) + i: reason for i, (_, reason) in enumerate(RAW_BAD)}
    assert got == want


@pytest.mark.parametrize("bad", [v for v, _ in RAW_BAD if v is not None])
def test_raw_fail_mode_raises_even_when_fields_are_pruned(spark, bad):
    parsed = parse_raw_lines(_lines(spark, RAW_VALID + [bad]), on_error="fail")
    with pytest.raises(PySparkException):
        parsed.records.select("hostname").collect()


# Summary lines made up for the test; positions 11-31 name their own position.
TAIL = "|11.5|12.5|13.5|14.5|15.5|16.5|17.5|18.5|19.5|20.5|21.5|22.5|23.5|24.5|25.5|26.5|27.5|28.5|29.5|30.5|1000000"
SUMMARY_HEADS = [
    "1|acme|1|1433116800000|10|1|0|0|4|2|1",
    "1|acme|1|1433120399999|10|3|2|1|2|1|0",
    "2|acme|2|1433118600000|20|0|0|0|0|0|0",
    "1|acme|1|1433120400000|10|1|1|0|5|3|1",
    "01|beta|1|1433117700000|10|0|0|0|6|4|2",
    "2|core|1|1433163600000|0|2|0|0|0|0|0",
]


def test_summary_batch_layout_fields_and_hour_end(spark):
    lines = _lines(spark, [h + TAIL for h in SUMMARY_HEADS])
    rows = {r["id"]: r for r in parse_summary_lines(lines, on_error="fail").records.collect()}
    assert rows[0]["maxin"] == 11.5 and rows[0]["avgoutoctrate"] == 30.5 and rows[0]["ifspeed"] == 1_000_000.0
    assert rows[0]["eventtime"] == "1433116800000"
    assert [rows[i]["hour_end"] for i in range(6)] == [
        1433120400, 1433120400, 1433120400, 1433124000, 1433120400, 1433167200]


def test_summary_reasons_in_rule_order(spark):
    values = [
        "SRC|OWNER|IFINDEX|EVENT_TIME|SAMPLES" + "|x" * 27,   # header: bad_time
        "1|acme|1|1433116800000|10",                          # short
        "1|acme|1|14331168|10|1|0|0|4|2|1" + TAIL,            # truncated time
        "1|acme|1|1433116800000|1.5|1|0|0|4|2|1" + TAIL,      # decimal counter
        "1|acme|1|1433116800000|10|1|0|0|4|2|1" + TAIL.replace("|11.5|", "|-|"),
        "",
        "1|acme|1| 1433116800000 |10| 1 |0|0|4|2|1" + TAIL,   # padded counters, padded time
    ]
    parsed = parse_summary_lines(_lines(spark, values), on_error="quarantine")
    reasons = {r["id"]: r["reason"] for r in parsed.rejects.collect()}
    assert reasons == {0: "bad_time", 1: "short", 2: "bad_time", 3: "bad_number", 4: "bad_number", 5: "short",
                       6: "bad_time"}
    stream = parse_summary_stream_lines(_lines(spark, values), on_error="quarantine")
    assert [r["id"] for r in stream.records.collect()] == [6]


def test_summary_stream_layout_seconds_and_millis(spark):
    values = ["1|acme|1|1433116800|10|1|0|0|4|2|1" + TAIL, "1|acme|1|1433116800000\r|10|1|0|0|4|2|1" + TAIL]
    rows = parse_summary_stream_lines(_lines(spark, values), on_error="fail").records.collect()
    assert [r["eventtime"] for r in rows] == [1433116800000, 1433116800000]
    assert {(r["year"], r["month"], r["day"], r["hour"], r["minute"]) for r in rows} == {(2015, 6, 1, 0, 0)}


def test_records_and_rejects_account_for_every_line(spark, tables):
    lines = spark.read.parquet(tables("odd") + "/summary_lines.parquet")
    parsed = parse_summary_lines(lines, on_error="quarantine", carry=("file_name",))
    assert parsed.records.count() + parsed.rejects.count() == lines.count()
    assert parsed.rejects.where(F.col("reason").isNull()).count() == 0
