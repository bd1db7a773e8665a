"""Framing of text payloads: files into lines, lines into fields, names into topics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern deleted from an export entry's base name to get its feed topic:
# the ".csv" suffix and the "_<date>_<time>" stamp.
FEED_STAMP_PATTERN = r"\.csv|_[0-9]+_[0-9]+"

PIPE = r"\|"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_final_newlines(text) -> Column:
    """Drops every '\\n' at the very end, so a final newline adds no line."""
    return F.regexp_replace(_c(text), r"\n+\z", "")


def split_lines(text) -> Column:
    """Lines of a text split at '\\n'; trailing empty lines are dropped,
    interior empty lines and carriage returns are kept."""
    return F.split(strip_final_newlines(text), "\n", -1)


def data_line_count(text) -> Column:
    """Number of lines after the header, without splitting the text."""
    stripped = strip_final_newlines(text)
    return (F.length(stripped) - F.length(F.replace(stripped, F.lit("\n"), F.lit("")))).cast("long")


def pipe_fields(line) -> Column:
    """Every '|'-separated field of a line, empty ones included, untrimmed."""
    return F.split(_c(line), PIPE, -1)


def base_name(entry) -> Column:
    """Entry name after its last '/'."""
    return F.substring_index(_c(entry), "/", -1)


def feed_topic(entry, suffix: str = "") -> Column:
    """Topic of an export entry: its base name without the feed stamp, plus a suffix."""
    topic = F.regexp_replace(base_name(entry), FEED_STAMP_PATTERN, "")
    return F.concat(topic, F.lit(suffix)) if suffix else topic
