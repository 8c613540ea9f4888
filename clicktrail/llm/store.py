"""Files of own formats in the shared folder, whatever store it is in."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs


def create(folder: str, name: str, ending: str) -> tuple[str, pa.NativeFile]:
    """Open a new file below ``folder`` (a path or URI); returns its URI too.

    The name is new for each attempt of a task: a repeated attempt never
    writes into the file of an earlier one, and only files whose names a
    successful task returned are ever read.
    """
    uri = f"{folder}/{name}-{uuid.uuid4().hex}{ending}"
    system, path = fs.FileSystem.from_uri(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return uri, system.open_output_stream(path, compression=None)


def read(uri: str) -> pa.NativeFile:
    """Open a file for reading at any position."""
    system, path = fs.FileSystem.from_uri(uri)
    return system.open_input_file(path)
