"""Overlapping deliveries of raw samples: order, repeats and stops change nothing."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from itertools import permutations

import pytest

from linkpulse.maintenance import deliveries as D
from linkpulse.schemas import ENTRY_SCHEMA, MESSAGE_SCHEMA, RAW_FEED, RAW_LINE_TOPIC
from linkpulse.sinks.runs import RunTable


def line(time, util="1.5"):
    return f"h|o|1|{time}|eth0|1e9|{util}|2|0|0|0|0|5|6"


def messages(spark, topic, values, first=0):
    return spark.createDataFrame([(topic, 0, first + i, "k", v, dt.datetime(2026, 3, 2)) for i, v in enumerate(values)], MESSAGE_SCHEMA)


@pytest.fixture()
def intakes(spark):
    lines = messages(spark, RAW_LINE_TOPIC, [line(0), line(0, " 1.50 ") + "\r", line(60_000), "short|line", None])
    files = messages(spark, RAW_FEED, ["header\n" + line(0) + "|more\n" + line(120_000) + "\n\n", None])
    text = "header\n" + line(60_000) + "\n\n" + line(60_000)
    exports = spark.createDataFrame([("a.zip", f"{RAW_FEED}_1.csv", 1, text), ("a.zip", "other.csv", 1, text)], ENTRY_SCHEMA)
    return {"lines": lambda folder: D.take_messages(lines, RAW_LINE_TOPIC, D.LINES, folder),
            "files": lambda folder: D.take_messages(files, RAW_FEED, D.FILES, folder),
            "exports": lambda folder: D.take_exports(exports, folder)}


EXPECTED = {(0, 2, 1, 0), (60_000, 1, 0, 2), (120_000, 0, 1, 0)}
REJECTED = Counter({("lines", "short"): 1, ("lines", "null"): 1, ("exports", "short"): 1})


def assert_complete(spark, folder):
    found = D.merged_samples(spark, folder).select("eventtime", "from_lines", "from_files", "from_exports").collect()
    assert {tuple(r) for r in found} == EXPECTED and len(found) == len(EXPECTED)
    assert sorted(r.eventtime for r in D.sample_table(spark, folder).read().collect()) == [0, 60_000, 120_000]
    assert Counter((r.delivery, r.reason) for r in D.rejected_lines(spark, folder).collect()) == REJECTED


@pytest.mark.parametrize("order", list(permutations(D.DELIVERIES))[::2])
def test_order_and_repeats_do_not_matter(spark, scratch, intakes, order):
    assert [intakes[d](scratch) for d in order] == [True] * 3
    assert [intakes[d](scratch) for d in order] == [False] * 3
    assert_complete(spark, scratch)


def test_later_messages_are_added(spark, scratch, intakes):
    intakes["lines"](scratch)
    assert D.take_messages(messages(spark, RAW_LINE_TOPIC, [line(0), line(7)], first=4), RAW_LINE_TOPIC, D.LINES, scratch)  # offset 4 was taken
    assert {(r.eventtime, r.from_lines) for r in D.merged_samples(spark, scratch).collect()} == {(0, 2), (60_000, 1), (7, 1)}


def test_a_stop_before_the_log_loses_and_doubles_nothing(spark, scratch, intakes, monkeypatch):
    add = RunTable.add

    def stopped(table, rows, keys, partition_by=()):
        if table.path.endswith("lines"):
            raise RuntimeError("stopped")
        add(table, rows, keys, partition_by)

    with monkeypatch.context() as patch:
        patch.setattr(RunTable, "add", stopped)
        with pytest.raises(RuntimeError, match="stopped"):
            intakes["lines"](scratch)
    for intake in intakes.values():
        assert intake(scratch)
    assert_complete(spark, scratch)
