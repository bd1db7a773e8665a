"""Parsers from pipe-delimited lines to typed telemetry records.

Every parser returns the records and the rejected lines of one pass.  The
reason a line is malformed is computed once, as a column:

* ``on_error="fail"`` (the default) keeps that check inside a filter that
  raises on the first bad line.  Because it sits in a filter, it survives
  column pruning: a query that reads one field still validates all of them.
* ``on_error="quarantine"`` returns good lines as records and bad ones, with
  their reason, as rejects.

Strings are taken exactly as sent; numbers may carry surrounding white space
and a trailing carriage return.  Fields past the expected width are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkpulse.functions.numbers import fields_convert, to_number
from linkpulse.functions.text import pipe_fields
from linkpulse.functions.time import calendar_columns, hour_end_from_seconds, minute_path_of
from linkpulse.schemas import (
    CALENDAR,
    RAW_BASEINFO,
    RAW_DETAILS,
    RAW_FIELDS,
    RAW_WIDTH,
    SUMMARY_BASEINFO,
    SUMMARY_FIELDS,
    SUMMARY_SAMPLEINFO,
    SUMMARY_WIDTH,
    COUNTERS,
    DETAIL_DOUBLES,
)

ON_ERROR = ("fail", "quarantine")

# Reject reasons.
NULL, SHORT, BAD_TIME, BAD_NUMBER = "null", "short", "bad_time", "bad_number"


@dataclass(frozen=True)
class Parsed:
    """Good records and rejected lines of one parse."""

    records: DataFrame
    rejects: DataFrame


def _fail_on(reason: Column, value: Column, what: str) -> Column:
    return F.when(reason.isNull(), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit(f"malformed {what} line ("), reason, F.lit("): "),
                               F.coalesce(value, F.lit("<null>"))))
    )


def _split(staged: DataFrame, carry: Sequence[str], value: str, out_cols: list[Column],
           on_error: str, what: str) -> Parsed:
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}")
    reason = F.col("_reason")
    if on_error == "fail":
        good = staged.where(_fail_on(reason, F.col(value), what))
    else:
        good = staged.where(reason.isNull())
    records = good.select(*carry, *out_cols)
    rejects = staged.where(reason.isNotNull()).select(*carry, F.col(value).alias("value"),
                                                      reason.alias("reason"))
    return Parsed(records, rejects)


def _carry(df: DataFrame, value: str, carry: Sequence[str] | None) -> list[str]:
    return [c for c in df.columns if c != value] if carry is None else list(carry)


# --------------------------------------------------------------------------- raw lines

def parse_raw_lines(df: DataFrame, value: str = "value", on_error: str = "fail",
                    carry: Sequence[str] | None = None, tz: str = "UTC", clock: int = 24,
                    calendar: bool = True) -> Parsed:
    """Raw interface lines (14 fields) to flat typed records.

    A line is malformed when it is null (reason ``null``), blank or shorter
    than 14 fields (``short``), or when eventtime, ifspeed, a utilization, an
    error or discard count or a rate is not a number of its type
    (``bad_number``).  Records carry ``carry`` columns (all other input
    columns by default), the calendar columns and minute ``path`` of the
    event time, then the 14 fields.
    """
    carry = _carry(df, value, carry)
    v = F.col(value)
    fields = pipe_fields(v)
    staged = df.select(*carry, v, fields.alias("_f"))
    f = F.col("_f")
    typed = {fd.name: to_number(F.get(f, fd.pos), fd.dtype) for fd in RAW_FIELDS}
    numbers_ok = fields_convert(f, [fd.dtype for fd in RAW_FIELDS])
    staged = staged.withColumn(
        "_reason",
        F.when(v.isNull(), F.lit(NULL))
        .when(F.size(f) < RAW_WIDTH, F.lit(SHORT))
        .when(~numbers_ok, F.lit(BAD_NUMBER)),
    )
    out: list[Column] = []
    if calendar:
        cal = calendar_columns(typed["eventtime"], tz, clock)
        out += [cal[c].alias(c) for c in CALENDAR]
        out.append(minute_path_of(*(cal[c] for c in CALENDAR)).alias("path"))
    out += [typed[n].alias(n) for n in RAW_BASEINFO + RAW_DETAILS]
    return _split(staged, carry, value, out, on_error, "raw")


def nest_raw(flat: DataFrame) -> DataFrame:
    """Flat raw records to the landed layout: calendar, baseinfo, details."""
    return flat.select(
        *CALENDAR,
        F.struct(*RAW_BASEINFO).alias("baseinfo"),
        F.struct(*RAW_DETAILS).alias("details"),
    )


# --------------------------------------------------------------------------- summary lines

def _summary_stage(df: DataFrame, value: str, carry: list[str]):
    v = F.col(value)
    staged = df.select(*carry, v, pipe_fields(v).alias("_f"))
    f = F.col("_f")
    raw_time = F.get(f, 3)
    typed = {fd.name: to_number(F.get(f, fd.pos), fd.dtype) for fd in SUMMARY_FIELDS
             if fd.name != "eventtime"}
    # eventtime (position 3) has its own rule in each layout.
    numbers_ok = fields_convert(f, [T.StringType() if fd.name == "eventtime" else fd.dtype
                                    for fd in SUMMARY_FIELDS])
    return staged, f, raw_time, typed, numbers_ok


def parse_summary_lines(df: DataFrame, value: str = "value", on_error: str = "fail",
                        carry: Sequence[str] | None = None) -> Parsed:
    """Summary lines (32 fields) to the batch layout.

    Malformed (with reason): blank or fewer than 32 fields (``short``); the
    first 10 characters of eventtime not all digits (``bad_time``, which also
    catches header lines); a count or double that does not convert
    (``bad_number``).  eventtime stays text, untrimmed; ``hour_end`` (end of
    the hour, epoch seconds, from the first 10 characters read as seconds) is
    added for the hourly reports.
    """
    carry = _carry(df, value, carry)
    v = F.col(value)
    staged, f, raw_time, typed, numbers_ok = _summary_stage(df, value, carry)
    staged = staged.withColumn(
        "_reason",
        F.when(v.isNull() | (F.size(f) < SUMMARY_WIDTH), F.lit(SHORT))
        .when(~F.coalesce(F.substring(raw_time, 1, 10).rlike(r"^[0-9]{10}$"), F.lit(False)),
              F.lit(BAD_TIME))
        .when(~numbers_ok, F.lit(BAD_NUMBER)),
    )
    seconds = F.substring(raw_time, 1, 10).cast("long")
    out = [typed[n].alias(n) if n != "eventtime" else raw_time.alias("eventtime")
           for n in ("src_id", "own_entity", "ifindex", "eventtime", "num_samples")]
    out += [typed[n].alias(n) for n in COUNTERS + DETAIL_DOUBLES + ("ifspeed",)]
    out.append(hour_end_from_seconds(seconds).alias("hour_end"))
    return _split(staged, carry, value, out, on_error, "summary")


_MS_OR_SECONDS = r"^\s*([0-9]{13}|[0-9]{10})\s*$"


def summary_eventtime_millis(raw_time: Column) -> Column:
    """Epoch ms of a summary eventtime of 13 digits (ms) or 10 digits (seconds); else null."""
    digits = F.regexp_extract(raw_time, _MS_OR_SECONDS, 1)
    scale = F.when(F.length(digits) == 10, F.lit(1000)).otherwise(F.lit(1))
    return digits.try_cast("long") * scale


def parse_summary_stream_lines(df: DataFrame, value: str = "value", on_error: str = "fail",
                               carry: Sequence[str] | None = None, tz: str = "UTC") -> Parsed:
    """Summary lines (32 fields) to the stream layout with calendar columns.

    Malformed (with reason): blank or fewer than 32 fields (``short``);
    eventtime not exactly 10 or 13 digits once surrounding white space is
    removed (``bad_time``); a count or double that does not convert
    (``bad_number``).  10 digits are seconds, 13 milliseconds.  Records carry
    the calendar columns of the event time (UTC by default) and every summary
    field flat, in the order of the landed structs.
    """
    carry = _carry(df, value, carry)
    v = F.col(value)
    staged, f, raw_time, typed, numbers_ok = _summary_stage(df, value, carry)
    staged = staged.withColumn("_ms", summary_eventtime_millis(raw_time))
    ms = F.col("_ms")
    staged = staged.withColumn(
        "_reason",
        F.when(v.isNull() | (F.size(f) < SUMMARY_WIDTH), F.lit(SHORT))
        .when(ms.isNull(), F.lit(BAD_TIME))
        .when(~numbers_ok, F.lit(BAD_NUMBER)),
    )
    cal = calendar_columns(ms, tz)
    out = [cal[c].alias(c) for c in CALENDAR]
    for n in SUMMARY_BASEINFO + SUMMARY_SAMPLEINFO + COUNTERS + DETAIL_DOUBLES:
        out.append(ms.alias(n) if n == "eventtime" else typed[n].alias(n))
    return _split(staged, carry, value, out, on_error, "summary")


def nest_summaries(flat: DataFrame) -> DataFrame:
    """Flat stream-layout summaries to the landed nested layout."""
    return flat.select(
        *CALENDAR,
        F.struct(*SUMMARY_BASEINFO).alias("baseinfo"),
        F.struct(*SUMMARY_SAMPLEINFO).alias("sampleinfo"),
        F.struct(*COUNTERS).alias("basemeasure"),
        F.struct(*DETAIL_DOUBLES).alias("details"),
    )


def flatten_summaries(nested: DataFrame) -> DataFrame:
    """Landed nested summaries to one column per field, calendar first."""
    cols = [F.col(c) for c in CALENDAR if c in nested.columns]
    cols += [F.col(f"baseinfo.{n}").alias(n) for n in SUMMARY_BASEINFO]
    cols += [F.col(f"sampleinfo.{n}").alias(n) for n in SUMMARY_SAMPLEINFO]
    cols += [F.col(f"basemeasure.{n}").alias(n) for n in COUNTERS]
    cols += [F.col(f"details.{n}").alias(n) for n in DETAIL_DOUBLES]
    return nested.select(*cols)
