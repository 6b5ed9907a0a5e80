"""Files that tasks write and read in a shared folder, by URI."""

from __future__ import annotations

import re

import pyarrow as pa
from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI such as file:, hdfs: or s3:, or of an absolute local path."""
    uri = re.sub(r"^file:/*", "file:///", uri)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def create(uri: str) -> pa.NativeFile:
    """Open a new file for writing, with its folder."""
    system, path = locate(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return system.open_output_stream(path)


def open_random(uri: str) -> pa.NativeFile:
    """Open a file for random access; a local file is memory-mapped, so reads copy nothing."""
    system, path = locate(uri)
    return pa.memory_map(path) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(path)
