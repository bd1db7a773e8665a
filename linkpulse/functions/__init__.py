"""Column expressions shared by batch and streaming jobs."""

from linkpulse.functions.numbers import fields_convert, sum_as_long, to_number
from linkpulse.functions.text import (
    FEED_STAMP_PATTERN,
    base_name,
    data_line_count,
    feed_topic,
    pipe_fields,
    split_lines,
    strip_final_newlines,
)
from linkpulse.functions.time import (
    calendar_columns,
    epoch_millis,
    floor_div,
    hour_end_from_millis,
    hour_end_from_seconds,
    hour_start,
    minute_path,
    minute_path_of,
    with_time_partitions,
)

__all__ = [
    "FEED_STAMP_PATTERN", "base_name", "calendar_columns", "data_line_count",
    "epoch_millis", "feed_topic", "floor_div", "hour_end_from_millis", "hour_end_from_seconds",
    "fields_convert", "hour_start", "minute_path", "minute_path_of", "pipe_fields", "split_lines",
    "strip_final_newlines", "sum_as_long", "to_number", "with_time_partitions",
]
