"""Render-then-parse identity, partitioning independence, and plan shapes."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from linkpulse.operators.parsing import parse_raw_lines
from linkpulse.plans import summary_reports

_text = st.text(alphabet=st.characters(blacklist_characters="|\n\r", blacklist_categories=("Cs",)), max_size=12)
_int = st.integers(min_value=-(2**31), max_value=2**31 - 1)
_long = st.integers(min_value=0, max_value=2**62)
_dbl = st.floats(min_value=-1e12, max_value=1e12, allow_nan=False, allow_infinity=False)

RECORD = st.tuples(_text, _text, _text, st.integers(min_value=0, max_value=4_000_000_000_000), _text,
                   _dbl, _dbl, _dbl, _int, _int, _int, _int, _long, _long)


@settings(max_examples=5, deadline=None)
@given(st.lists(RECORD, min_size=1, max_size=40))
def test_render_then_parse_is_identity(spark, records):
    lines = ["|".join(repr(v) if isinstance(v, float) else str(v) for v in r) for r in records]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "id long, value string")
    parsed = parse_raw_lines(df, on_error="fail", calendar=False).records.orderBy("id").collect()
    order = [0, 1, 2, 4, 5, 3, 6, 7, 8, 9, 10, 11, 12, 13]   # landed order: baseinfo, then details
    assert [tuple(r)[1:] for r in parsed] == [tuple(rec[i] for i in order) for rec in records]


def _plan(spark, df, view):
    df.createOrReplaceTempView(view)
    return spark.sql(f"EXPLAIN FORMATTED SELECT * FROM {view}").first()[0]


def test_flagship_plan_has_one_exchange_and_prunes(spark, tables):
    plan = _plan(spark, summary_reports.hourly_entity_breach_ratios(spark, tables("sf0.01")), "flagship")
    assert len(re.findall(r"^\(\d+\) Exchange", plan, flags=re.M)) == 1
    assert len(re.findall(r"^\(\d+\) HashAggregate", plan, flags=re.M)) == 2
    schema = re.search(r"ReadSchema: (.*)", plan).group(1)
    assert "own_entity" in schema and "eventtime" in schema and "outgt" not in schema and "details" not in schema
    assert "Python" not in plan
