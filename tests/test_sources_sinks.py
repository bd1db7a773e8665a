"""Round trips through the text source, the minute-partitioned sink and the message sink."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from linkpulse.operators.parsing import nest_raw, parse_raw_lines
from linkpulse.sinks import write_by_minute
from linkpulse.sources import scan_text_lines


def test_text_lines_carry_their_file(spark, scratch):
    folder = os.path.join(scratch, "export", "c000")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write("H\n1|x\n2|y\n")
    with open(os.path.join(folder, "b.csv"), "w") as fh:
        fh.write("H\n3|z\n")
    rows = scan_text_lines(spark, os.path.join(scratch, "export")).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(os.path.basename(r["file_name"]), []).append(r["value"])
    assert {k: sorted(v) for k, v in by_file.items()} == {"a.csv": ["1|x", "2|y", "H"], "b.csv": ["3|z", "H"]}


def test_minute_partitions_round_trip_and_prune(spark, tables, scratch):
    msgs = spark.read.parquet(tables("odd") + "/feed_messages.parquet").where("topic = 'pi_ifutil_raw_bkp'")
    records = parse_raw_lines(msgs, on_error="quarantine").records
    target = os.path.join(scratch, "raw")
    write_by_minute(nest_raw(records), target)
    landed = spark.read.parquet(target)
    assert landed.count() == records.count()
    some = records.select("year", "month", "day", "hour", "minute").first()
    one_minute = landed.where((F.col("year") == some["year"]) & (F.col("month") == some["month"])
                              & (F.col("day") == some["day"]) & (F.col("hour") == some["hour"])
                              & (F.col("minute") == some["minute"]))
    one_minute.createOrReplaceTempView("one_minute")
    plan = spark.sql("EXPLAIN FORMATTED SELECT * FROM one_minute").first()[0]
    assert "PartitionFilters: [isnotnull(year" in plan
    expected = records.where((F.col("year") == some["year"]) & (F.col("month") == some["month"])
                             & (F.col("day") == some["day"]) & (F.col("hour") == some["hour"])
                             & (F.col("minute") == some["minute"])).count()
    assert one_minute.count() == expected
    leaf = os.path.join(target, f"year={some['year']}", f"month={some['month']}", f"day={some['day']}",
                        f"hour={some['hour']}", f"minute={some['minute']}")
    assert os.path.isdir(leaf)


def test_coarser_directories_keep_the_finer_calendar_in_files(spark, tables, scratch):
    msgs = spark.read.parquet(tables("odd") + "/feed_messages.parquet").where("topic = 'pi_ifutil_raw_bkp'")
    records = parse_raw_lines(msgs, on_error="quarantine").records
    target = os.path.join(scratch, "raw_by_hour")
    write_by_minute(nest_raw(records), target, levels=4)
    landed = spark.read.parquet(target)
    assert landed.count() == records.count()
    assert "minute" in landed.columns
    some = records.select("year", "month", "day", "hour").first()
    hour_dir = os.path.join(target, f"year={some['year']}", f"month={some['month']}", f"day={some['day']}",
                            f"hour={some['hour']}")
    assert os.path.isdir(hour_dir)
    assert not any(name.startswith("minute=") for name in os.listdir(hour_dir))
