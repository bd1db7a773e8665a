"""Readers: landed tables, text exports, zipped exports and message topics."""

from linkpulse.sources.messages import (
    decode_kafka,
    read_kafka_stream,
    read_message_file_stream,
    read_message_files,
    read_message_stream,
)
from linkpulse.sources.tables import read_table, stream_path, table_path
from linkpulse.sources.text_lines import scan_text_lines

__all__ = [
    "decode_kafka", "read_kafka_stream", "read_message_file_stream", "read_message_files",
    "read_message_stream", "read_table", "scan_text_lines", "stream_path",
    "table_path",
]
