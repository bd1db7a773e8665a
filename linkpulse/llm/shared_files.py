"""Binary files on storage that the driver and all executors share."""

from __future__ import annotations

import uuid

from pyarrow.fs import FileSystem


def create(folder: str, suffix: str):
    """(path, output stream) of a new file; its name is unique, so a repeated task never meets an older file.

    Files of failed attempts stay unused: only paths that a finished job returned count.
    """
    path = f"{folder}/{uuid.uuid4().hex}{suffix}"
    store, inner = FileSystem.from_uri(path)
    store.create_dir(inner.rpartition("/")[0], recursive=True)
    return path, store.open_output_stream(inner, compression=None)


def open_file(path: str):
    """The file for reading at any offset."""
    store, inner = FileSystem.from_uri(path)
    return store.open_input_file(inner)
