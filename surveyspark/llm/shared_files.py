"""Binary files in the folder that all machines share, read and written by tasks."""

from __future__ import annotations

import re

from pyarrow import fs


def shared_file(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a ``file:``, ``hdfs:`` or object-store URI, or of a plain path."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def create_folder(uri: str) -> None:
    system, path = shared_file(uri)
    system.create_dir(path, recursive=True)
