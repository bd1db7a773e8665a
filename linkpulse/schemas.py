"""Field lists of the two telemetry wire formats and the tables built from them.

Each wire format is positional and pipe-separated.  One list per layout
(position, name, Spark type, parent struct) drives both the parsers and the
``StructType`` of the landed tables, so a field is declared exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Field:
    pos: int
    name: str
    dtype: T.DataType
    parent: str


S, D, I, L = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType()

# Raw interface sample, 14 wire fields (position, name, type, struct).
RAW_FIELDS: tuple[Field, ...] = (
    Field(0, "hostname", S, "baseinfo"),
    Field(1, "owning_entity", S, "baseinfo"),
    Field(2, "ifindex", S, "baseinfo"),
    Field(3, "eventtime", L, "details"),
    Field(4, "interface_name", S, "baseinfo"),
    Field(5, "ifspeed", D, "baseinfo"),
    Field(6, "input_util", D, "details"),
    Field(7, "output_util", D, "details"),
    Field(8, "in_errors", I, "details"),
    Field(9, "out_errors", I, "details"),
    Field(10, "in_discards", I, "details"),
    Field(11, "out_discards", I, "details"),
    Field(12, "in_octets_rate", L, "details"),
    Field(13, "out_octets_rate", L, "details"),
)
RAW_WIDTH = 14

# Order of the fields inside the landed raw structs.
RAW_BASEINFO = ("hostname", "owning_entity", "ifindex", "interface_name", "ifspeed")
RAW_DETAILS = (
    "eventtime", "input_util", "output_util", "in_errors", "out_errors",
    "in_discards", "out_discards", "in_octets_rate", "out_octets_rate",
)

COUNTERS = ("ingt50", "ingt75", "ingt90", "outgt50", "outgt75", "outgt90")
DETAIL_DOUBLES = (
    "maxin", "maxout", "pin", "pout", "avgin", "avgout",
    "maxinerr", "maxouterr", "maxindis", "maxoutdis",
    "avginerr", "avgouterr", "avgindis", "avgoutdis",
    "maxinoctrate", "maxoutoctrate", "pinoctrate", "poutoctrate",
    "avginoctrate", "avgoutoctrate",
)

# Summary line, 32 wire fields: identity, time, sample count, six breach
# counters, twenty detail doubles, then the link speed.
SUMMARY_WIDTH = 32
SUMMARY_FIELDS: tuple[Field, ...] = (
    (Field(0, "src_id", S, "baseinfo"),
     Field(1, "own_entity", S, "baseinfo"),
     Field(2, "ifindex", S, "baseinfo"),
     Field(3, "eventtime", L, "sampleinfo"),
     Field(4, "num_samples", I, "sampleinfo"))
    + tuple(Field(5 + i, c, I, "basemeasure") for i, c in enumerate(COUNTERS))
    + tuple(Field(11 + i, c, D, "details") for i, c in enumerate(DETAIL_DOUBLES))
    + (Field(31, "ifspeed", D, "baseinfo"),)
)
SUMMARY_BASEINFO = ("src_id", "own_entity", "ifindex", "ifspeed")
SUMMARY_SAMPLEINFO = ("eventtime", "num_samples")

CALENDAR = ("year", "month", "day", "hour", "minute")


def _struct(names, fields) -> T.StructType:
    by_name = {f.name: f for f in fields}
    return T.StructType([T.StructField(n, by_name[n].dtype, True) for n in names])


RAW_SAMPLES_SCHEMA = T.StructType(
    [T.StructField(c, I, True) for c in CALENDAR]
    + [
        T.StructField("baseinfo", _struct(RAW_BASEINFO, RAW_FIELDS), True),
        T.StructField("details", _struct(RAW_DETAILS, RAW_FIELDS), True),
    ]
)

INTERFACE_SUMMARIES_SCHEMA = T.StructType(
    [T.StructField(c, I, True) for c in CALENDAR]
    + [
        T.StructField("baseinfo", _struct(SUMMARY_BASEINFO, SUMMARY_FIELDS), True),
        T.StructField("sampleinfo", _struct(SUMMARY_SAMPLEINFO, SUMMARY_FIELDS), True),
        T.StructField("basemeasure", _struct(COUNTERS, SUMMARY_FIELDS), True),
        T.StructField("details", _struct(DETAIL_DOUBLES, SUMMARY_FIELDS), True),
    ]
)

# Flattened summary columns in struct order: baseinfo, sampleinfo,
# basemeasure, details.
SUMMARY_FLAT = SUMMARY_BASEINFO + SUMMARY_SAMPLEINFO + COUNTERS + DETAIL_DOUBLES

# A message as a bus delivers it, decoded to text.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", S, True),
    T.StructField("partition", I, True),
    T.StructField("offset", L, True),
    T.StructField("key", S, True),
    T.StructField("value", S, True),
    T.StructField("ts", T.TimestampType(), True),
])

# One entry of a zipped export.
ENTRY_SCHEMA = T.StructType([
    T.StructField("archive", S, True),
    T.StructField("entry", S, True),
    T.StructField("n_bytes", L, True),
    T.StructField("text", S, True),
])

METER_SCHEMA = T.StructType([
    T.StructField("sample_id", L, True),
    T.StructField("resource_id", S, True),
    T.StructField("group_id", S, True),
    T.StructField("meter_name", S, True),
    T.StructField("unit", S, True),
    T.StructField("ts", T.TimestampType(), True),
    T.StructField("recorded_at", T.TimestampType(), True),
    T.StructField("value", D, True),
])

# Feed names of the export archives and the topics they travel on.
RAW_FEED = "pi_ifutil_raw"
SUMMARY_FEED = "pi_ifutil_data"
RAW_LINE_TOPIC = "pi_ifutil_raw_bkp"
FILE_MESSAGE_KEY = "0.0.0.0"
