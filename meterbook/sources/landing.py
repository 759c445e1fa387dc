"""The upstream source of the monthly files, and the landing zone they are downloaded to."""

import logging
import time
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from meterbook import folders
from meterbook.session import create_local_df
from meterbook.sources import transfer

log = logging.getLogger(__name__)

# Pickle the transfer module by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(transfer)

_MANIFEST_COLUMNS = {
    "url": "string",
    "path": "string",
    "total": "bigint",
    "version": "string",
    "draft": "string",
    "number": "int",
    "start": "bigint",
    "end": "bigint",
    "task": "int",
}


class FetchRequest(NamedTuple):
    """A file to fetch, with the size and version reported by the source, if any."""

    url: str
    landed_name: str
    size_bytes: int | None = None
    version: str | None = None


class FetchError(RuntimeError):
    """Raised when some files could not be fetched. ``failures`` maps landing paths to errors."""

    def __init__(self, failures: dict[str, str]) -> None:
        super().__init__("; ".join(failures.values()))
        self.failures = failures


class Source:
    """An HTTP or filesystem source that publishes each month at ``<prefix>YYYY-MM.parquet``."""

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        if not transfer.is_http_url(prefix):
            # The prefix may end mid file name, so a placeholder suffix keeps it intact.
            prefix = folders.qualify_path(spark, prefix + "_").removesuffix("_")
        self.prefix = prefix

    def with_urls(self, months: DataFrame) -> DataFrame:
        """Add a ``url`` column with each month's source URL."""
        return months.withColumn("url", F.concat(F.lit(self.prefix), "source_name"))

    def probe(self, months: DataFrame) -> DataFrame:
        """Probe each ``url`` on the executors; return url, http_status, size_bytes and version."""
        return months.select("url").mapInArrow(
            transfer.probe_all, from_arrow_schema(transfer.PROBE_RESULT_SCHEMA)
        )


class Landing:
    """A directory shared by all executors that holds unmodified copies of the source files.

    On a mounted filesystem, files larger than ``range_bytes`` are downloaded in parallel, one byte
    range per task. Object stores don't support random writes, so there each file is a single stream.
    Downloads get up to ``attempts`` tries, with exponential backoff starting at ``pause`` seconds.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        range_bytes: int = 256 * 1024**2,
        attempts: int = 3,
        pause: float = 0.25,
    ) -> None:
        if attempts < 1:
            raise ValueError("there must be at least one attempt")
        self.spark = spark
        self.folder = folders.qualify_path(spark, folder)
        self.range_bytes = range_bytes
        self.attempts = attempts
        self.pause = pause
        folders.make_directory(spark, self.folder)

    def path(self, file_name: str) -> str:
        """Return the landing path for a file name."""
        return f"{self.folder}/{file_name}"

    def listing(self) -> DataFrame:
        """List the ``path`` of each file in the landing zone without opening any of them."""
        return self.spark.read.format("binaryFile").load(self.folder).select("path")

    def fetch(self, requests: Sequence[FetchRequest]) -> dict[str, int]:
        """Download files on the executors, overwriting existing copies; return sizes by path.

        Raises FetchError once all files have been attempted; successful downloads are kept. If a
        file's version is known, its completed ranges are also kept in a hidden temp file, so a later
        fetch of the same version, even from another application, resumes with the missing ranges.
        """
        pending = {self.path(request.landed_name): request for request in requests}
        multipart = {
            path: request
            for path, request in pending.items()
            if self._is_split(request)
        }
        temp_paths = {
            path: self._draft_for(path, request) for path, request in multipart.items()
        }
        sizes, failures = {}, {}
        try:
            for temp_path in temp_paths.values():
                _to_local_path(temp_path).touch()
            for attempt in range(self.attempts):
                if not pending:
                    break
                if attempt:
                    log.warning(
                        "Trying again after: %s", "; ".join(map(failures.pop, pending))
                    )
                    time.sleep(self.pause * 2 ** (attempt - 1))
                results = self._copy(pending, temp_paths)
                failures |= {
                    result.path: result.error for result in results if result.error
                }
                sizes |= {result.path: result.size_bytes for result in results}
                for path in pending.keys() & temp_paths.keys() - failures.keys():
                    sizes[path] = pending[path].size_bytes
                    transfer.complete(temp_paths[path], sizes[path], path)
                non_retryable = {result.path for result in results if result.lasting}
                pending = {
                    path: pending[path]
                    for path in pending.keys() & failures.keys() - non_retryable
                }
        finally:
            # Never resume an unversioned download: it could mix ranges from two different versions.
            for path in (
                path for path, request in multipart.items() if not request.version
            ):
                _to_local_path(temp_paths[path]).unlink(missing_ok=True)
        if failures:
            raise FetchError(failures)
        return sizes

    def _is_split(self, request: FetchRequest) -> bool:
        return (
            self.folder.startswith("file:")
            and (request.size_bytes or 0) > self.range_bytes
        )

    def _draft_for(self, path: str, request: FetchRequest) -> str:
        return transfer.make_temp_path(
            path, request.version and repr((*request, self.range_bytes))
        )

    def _missing_ranges(
        self, temp_path: str, total: int
    ) -> Iterator[tuple[int, int, int]]:
        ranges = enumerate(pairwise([*range(0, total, self.range_bytes), total]))
        return (
            (i, *bounds)
            for i, bounds in ranges
            if not transfer.is_range_complete(temp_path, total, i)
        )

    def _copy(
        self, requests: Mapping[str, FetchRequest], temp_paths: Mapping[str, str]
    ) -> list[Row]:
        """Run one task per whole file and one per missing byte range of a multipart download."""
        tasks = []
        for path, (url, _, total, version) in requests.items():
            temp_path = temp_paths.get(path)
            for byte_range in (
                self._missing_ranges(temp_path, total) if temp_path else [(0, 0, total)]
            ):
                tasks.append(
                    (url, path, total, version, temp_path, *byte_range, len(tasks))
                )
        if not tasks:
            return []
        manifest_df = create_local_df(
            self.spark, tasks, _MANIFEST_COLUMNS
        ).repartitionById(len(tasks), "task")
        return manifest_df.mapInArrow(
            transfer.copy_all, from_arrow_schema(transfer.COPY_RESULT_SCHEMA)
        ).collect()


def _to_local_path(uri: str) -> Path:
    return Path(transfer.resolve_filesystem(uri)[1])
