"""Files that tasks write and read in shared storage, by URI.

Every attempt of a task writes under a name of its own and only the rows that
a successful attempt returns name a file, so a lost or repeated attempt leaves
at most an unnamed file behind.
"""

from __future__ import annotations

import re
import uuid

from pyarrow import fs


def _at(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI; ``file:/x`` counts as ``file:///x``."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def new_name(folder: str, suffix: str) -> str:
    return f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"


def open_new(uri: str):
    """A stream that writes a new file, making its folder where needed."""
    system, path = _at(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return system.open_output_stream(path, compression=None)


def open_stream(uri: str):
    system, path = _at(uri)
    return system.open_input_stream(path, compression=None)


def open_random(uri: str):
    system, path = _at(uri)
    return system.open_input_file(path)
