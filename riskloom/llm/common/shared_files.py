"""Shared storage access for Python tasks, which have no JVM and use Arrow file systems instead."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so that failed or duplicate task attempts are safe."""
    filesystem, path = _resolve(uri)
    parent_dir = path.rpartition("/")[0]
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.open"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open an input stream, decompressing it according to the file extension."""
    filesystem, path = _resolve(uri)
    return filesystem.open_input_stream(path)


def map_file(uri: str) -> pa.Buffer:
    """Return the file's bytes, memory-mapped on a mounted file system and downloaded otherwise."""
    filesystem, path = _resolve(uri)
    with filesystem.open_input_file(path) as file:
        return file.read_buffer()


def _resolve(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
