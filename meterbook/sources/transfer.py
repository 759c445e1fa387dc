"""Executor-side file transfer: probe a file, or copy it whole or by byte range.

Sources are HTTP(S) URLs or any URI supported by Arrow filesystems.
"""

import hashlib
import http.client
import os
import shutil
import urllib.error
import urllib.request
import uuid
from collections.abc import Iterator
from contextlib import suppress
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs

_TIMEOUT_SECONDS = 60
_BUFFER_BYTES = 8 * 1024**2
_TRANSFER_ERRORS = (OSError, http.client.HTTPException)
# Each range's completion marker gets its own page, because hosts write back whole pages.
_PAGE_BYTES = 4096
_COMPLETION_MARKER = b"finished"


class _NoRedirectHandler(urllib.request.HTTPRedirectHandler):
    def redirect_request(self, *_):
        return None


def is_http_url(uri: str) -> bool:
    """Return whether a URI uses HTTP or HTTPS."""
    return uri.startswith(("http://", "https://"))


def resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    if uri.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def probe(url: str) -> tuple[int | None, int | None, str | None]:
    """Return a URL's HTTP status, reported size and version. Status is None if the request fails.

    The version is the ETag or modification time, which changes when the file is republished.
    """
    try:
        if not is_http_url(url):
            fs, path = resolve_filesystem(url)
            info = fs.get_file_info(path)
            if not info.is_file:
                return 404, None, None
            return 200, info.size, str(info.mtime_ns) if info.mtime_ns else None
        request = urllib.request.Request(url, method="HEAD")
        opener = urllib.request.build_opener(_NoRedirectHandler)
        with opener.open(request, timeout=_TIMEOUT_SECONDS) as response:
            headers = response.headers
            version = headers.get("ETag") or headers.get("Last-Modified")
            return (
                response.status,
                int(headers.get("Content-Length") or 0) or None,
                version,
            )
    except urllib.error.HTTPError as exc:
        return exc.code, None, None
    except _TRANSFER_ERRORS:
        return None, None, None


def make_temp_path(target: str, resume_key: str | None = None) -> str:
    """Return a hidden temp path next to ``target`` for an in-progress copy.

    The name is random by default. With a ``resume_key`` it is deterministic, so a retry can find it.
    """
    parent_dir, _, file_name = target.rpartition("/")
    token = (
        hashlib.sha256(resume_key.encode()).hexdigest()[:32]
        if resume_key
        else uuid.uuid4().hex
    )
    return f"{parent_dir}/.{file_name}.{token}.partial"


def copy(url: str, target: str, expected_bytes: int | None) -> int:
    """Stream a whole file to ``target`` and return its size.

    Each attempt uses its own temp file, so an interrupted or repeated one leaves no partial target.
    """
    fs, path = resolve_filesystem(target)
    temp_path = make_temp_path(path)
    try:
        with _open_url(url) as source, fs.open_output_stream(temp_path) as sink:
            shutil.copyfileobj(source, sink, _BUFFER_BYTES)
            size = sink.tell()
        if expected_bytes is not None and size != expected_bytes:
            raise OSError(f"received {size} of {expected_bytes} bytes")
        fs.move(temp_path, path)
    except _TRANSFER_ERRORS:
        with suppress(OSError):
            fs.delete_file(temp_path)
        raise
    return size


def copy_range(
    url: str, draft: str, start: int, end: int, total: int, version: str | None = None
) -> int:
    """Idempotently copy a byte range to its offset in ``draft``, a locally mounted temp file."""
    with _open_url(url, start) as source, open(
        resolve_filesystem(draft)[1], "r+b"
    ) as sink:
        sink.seek(start)
        while chunk := source.read(min(end - sink.tell(), _BUFFER_BYTES)):
            sink.write(chunk)
        if sink.tell() < end or (end == total and source.read(1)):
            raise OSError(f"the file does not have the announced {total} bytes")
        sink.flush()
        os.fsync(sink)
    if version and probe(url)[2] != version:
        raise OSError("the file is no longer of the announced version")
    return end - start


def mark_range_complete(draft: str, total: int, number: int) -> None:
    """Write a range's completion marker. Markers are stored in the temp file, after the data."""
    with open(resolve_filesystem(draft)[1], "r+b") as file:
        file.seek(_get_marker_offset(total, number))
        file.write(_COMPLETION_MARKER)


def is_range_complete(draft: str, total: int, number: int) -> bool:
    """Return whether the temp file contains a range's completion marker."""
    with open(resolve_filesystem(draft)[1], "rb") as file:
        file.seek(_get_marker_offset(total, number))
        return file.read(len(_COMPLETION_MARKER)) == _COMPLETION_MARKER


def complete(draft: str, total: int, target: str) -> None:
    """Truncate the completion markers from the temp file and move it to ``target``.

    The file is renamed first, so a straggler task cannot add another marker.
    """
    path = resolve_filesystem(target)[1]
    staging_path = make_temp_path(path)
    os.replace(resolve_filesystem(draft)[1], staging_path)
    os.truncate(staging_path, total)
    os.replace(staging_path, path)


def _get_marker_offset(total: int, number: int) -> int:
    return (total // _PAGE_BYTES + 1 + number) * _PAGE_BYTES


def _is_permanent_error(exc: Exception) -> bool:
    """Return whether the source rejected the request, so an immediate retry would not help."""
    if isinstance(exc, urllib.error.HTTPError):
        retryable_codes = http.client.REQUEST_TIMEOUT, http.client.TOO_MANY_REQUESTS
        return (
            exc.code < http.client.INTERNAL_SERVER_ERROR
            and exc.code not in retryable_codes
        )
    return isinstance(exc, FileNotFoundError | PermissionError)


def _open_url(url: str, start: int = 0) -> BinaryIO:
    if not is_http_url(url):
        fs, path = resolve_filesystem(url)
        file = fs.open_input_file(path)
        file.seek(min(start, file.size()))
        return file
    request = urllib.request.Request(
        url, headers={"Range": f"bytes={start}-"} if start else {}
    )
    response = urllib.request.urlopen(request, timeout=_TIMEOUT_SECONDS)
    if response.status != http.client.PARTIAL_CONTENT:
        # A server without range support sends the whole file, so skip ahead to the start offset.
        while skipped := response.read(min(start, _BUFFER_BYTES)):
            start -= len(skipped)
    return response


PROBE_RESULT_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "http_status": pa.int32(),
        "size_bytes": pa.int64(),
        "version": pa.string(),
    }
)
COPY_RESULT_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "size_bytes": pa.int64(),
        "error": pa.string(),
        "lasting": pa.bool_(),
    }
)


def probe_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Probe each ``url`` and yield one result row for it."""
    for batch in batches:
        for url in batch["url"].to_pylist():
            yield pa.record_batch(
                [[value] for value in (url, *probe(url))], PROBE_RESULT_SCHEMA
            )


def copy_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copy each file or byte range. Failures are reported per row and don't stop other copies."""
    for batch in batches:
        for task in map(dict.values, batch.to_pylist()):
            url, path, total, version, temp_path, range_index, start, end, _ = task
            try:
                if temp_path:
                    copy_range(url, temp_path, start, end, total, version)
                    mark_range_complete(temp_path, total, range_index)
                else:
                    total = copy(url, path, total)
                result = total, None, False
            except _TRANSFER_ERRORS as exc:
                result = 0, f"{url}: {exc}", _is_permanent_error(exc)
            yield pa.record_batch(
                [[value] for value in (path, *result)], COPY_RESULT_SCHEMA
            )
