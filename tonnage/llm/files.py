"""Files that tasks write to and read from shared storage, by URI or path."""

from __future__ import annotations

import uuid

from pyarrow import fs


def _at(location: str) -> tuple[fs.FileSystem, str]:
    """The store and path of a location; Spark's names for S3 are understood too."""
    scheme, mark, rest = location.partition("://")
    return fs.FileSystem.from_uri(f"s3://{rest}" if mark and scheme in ("s3a", "s3n") else location)


def write_new(folder: str, suffix: str, *parts: bytes) -> str:
    """Write a file under a fresh name and return its location.

    A task that runs again writes another file; only the one whose location reaches the
    task's result counts.
    """
    location = f"{folder}/{uuid.uuid4().hex}{suffix}"
    store, path = _at(location)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    with store.open_output_stream(path) as out:
        for part in parts:
            out.write(part)
    return location


def open_ranges(location: str):
    """The file at ``location``, for reads of byte ranges (``read_at(length, offset)``)."""
    store, path = _at(location)
    return store.open_input_file(path)
