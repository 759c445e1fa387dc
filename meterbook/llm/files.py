"""File I/O helpers for tasks that read from and write to shared storage."""

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa

from meterbook.sources.transfer import make_temp_path, resolve_filesystem


@contextmanager
def creating(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it into place on success, so task retries are safe."""
    filesystem, path = resolve_filesystem(uri)
    temp_path = make_temp_path(path)
    with filesystem.open_output_stream(temp_path, compression=None) as sink:
        yield sink
    filesystem.move(temp_path, path)


def open_input_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def exists(uri: str) -> bool:
    """Return whether a file exists at ``uri``."""
    filesystem, path = resolve_filesystem(uri)
    return filesystem.get_file_info(path).is_file


def open_memory_mapped(uri: str) -> pa.NativeFile:
    """Memory-map a ``file:`` URI, falling back to a regular open on other filesystems."""
    return (
        pa.memory_map(resolve_filesystem(uri)[1])
        if uri.startswith("file:")
        else open_input_file(uri)
    )
