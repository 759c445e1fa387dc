"""Hadoop file system utilities and scratch space in the cluster's shared checkpoint directory."""

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager, suppress

from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, so that all executors resolve the same location."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.getContentSummary(path).getLength()


def make_directory(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, path = _resolve_hadoop_path(spark, location)
    fs.mkdirs(path)


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, path = _resolve_hadoop_path(spark, location)
    with closing(fs.create(path, False)) as stream:
        stream.write(content)


def create_file_if_absent(spark: SparkSession, location: str, content: bytes) -> bool:
    """Atomically create a small file unless it exists, and return whether it was created."""
    directory, _, name = location.rpartition("/")
    tmp_location = f"{directory}/.{name}.{uuid.uuid4().hex}"
    write_bytes(spark, tmp_location, content)
    (fs, path), (_, tmp_path) = _resolve_hadoop_path(
        spark, location
    ), _resolve_hadoop_path(spark, tmp_location)
    try:
        if fs.getUri().getScheme() == "file":
            # On a local or mounted file system, a rename would overwrite a concurrent writer's
            # file. A hard link never overwrites.
            with suppress(OSError):
                os.link(tmp_path.toUri().getPath(), path.toUri().getPath())
                return True
        return not fs.exists(path) and fs.rename(tmp_path, path)
    finally:
        fs.delete(tmp_path, False)


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read the contents of a small file."""
    fs, path = _resolve_hadoop_path(spark, location)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes())


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted non-hidden entry names, or an empty list if it is missing."""
    fs, path = _resolve_hadoop_path(spark, directory)
    entries = fs.listStatus(path) if fs.exists(path) else []
    names = (entry.getPath().getName() for entry in entries)
    return sorted(name for name in names if not name.startswith(("_", ".")))


def remove_owned_directory(spark: SparkSession, directory: str) -> None:
    """Recursively delete a directory that the caller created in this application."""
    fs, path = _resolve_hadoop_path(spark, directory)
    fs.cancelDeleteOnExit(path)
    fs.delete(path, True)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="meterbook-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Make a new folder below ``spark.checkpoint.dir`` that lasts until the application ends."""
    fs, path = _resolve_hadoop_path(
        spark, f"{_get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"
    )
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return fs.makeQualified(path).toString()


def _store(rows: DataFrame, directory: str, spark: SparkSession) -> DataFrame:
    rows.write.mode("append").parquet(directory)
    return spark.read.schema(rows.schema).parquet(directory)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch space and read it back, so that it is computed only once.

    This truncates the lineage, and the result survives executor loss. Spark also gets accurate
    size statistics, so a join broadcasts the result only if it is actually small.
    """
    spark = rows.sparkSession
    return _store(rows, scratch_folder(spark, "rows"), spark)


@contextmanager
def materialized(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the scratch copy when the context exits."""
    scratch_dir = scratch_folder(spark, "rows")
    try:
        yield _store(rows, scratch_dir, spark)
    finally:
        remove_owned_directory(spark, scratch_dir)
