"""Shared file system utilities for data that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be accessible to all executors.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillcast-"))
    return sc.getCheckpointDir()


def generate_scratch_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/tillcast-{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table in the shared directory and read it back.

    This truncates the lineage, so downstream steps don't rescan the bills even after executor loss,
    and lets Spark plan joins from the table's actual size. The table is deleted on application exit.
    """
    materialized_df, scratch_dir = _write_scratch(rows)
    file_system, path = _resolve_hadoop_path(rows.sparkSession, scratch_dir)
    file_system.deleteOnExit(path)
    return materialized_df


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but clean up on block exit so streams don't leak a table per batch."""
    materialized_df, scratch_dir = _write_scratch(rows)
    try:
        yield materialized_df
    finally:
        file_system, path = _resolve_hadoop_path(rows.sparkSession, scratch_dir)
        file_system.delete(path, True)


@contextmanager
def meanwhile(spark: SparkSession, *writes: Callable[[], object]) -> Iterator[None]:
    """Run independent writes in background threads and wait for them when the block exits.

    Writing one file per tenant is I/O-bound and would otherwise leave executors idle.
    """
    with ThreadPoolExecutor(len(writes)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]
        yield
        for future in futures:
            future.result()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at `location`."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def mounted_path(spark: SparkSession, location: str) -> str | None:
    """Return the local file system path of `location`, or None if it is in remote storage."""
    file_system, path = _resolve_hadoop_path(spark, location)
    uri = file_system.makeQualified(path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted non-hidden names in `directory`, or an empty list if it doesn't exist."""
    file_system, path = _resolve_hadoop_path(spark, directory)
    if not file_system.exists(path):
        return []
    names = (status.getPath().getName() for status in file_system.listStatus(path))
    return sorted(name for name in names if not name.startswith("."))


def create_marker(spark: SparkSession, location: str, content: str = "") -> None:
    """Atomically create a marker file with `content`. Raise `FileExistsError` if it exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    temp_path = spark._jvm.org.apache.hadoop.fs.Path(
        path.getParent(), f".{uuid.uuid4().hex}"
    )
    stream = file_system.create(temp_path, False)
    stream.write(bytearray(content.encode()))
    stream.close()
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        file_system.delete(temp_path, False)
        raise FileExistsError(location)


def read_marker(spark: SparkSession, location: str) -> str:
    """Read a small marker file as text."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def _write_scratch(rows: DataFrame) -> tuple[DataFrame, str]:
    """Write `rows` to a new scratch directory and return the reloaded DataFrame and its path.

    The write fails if the directory already exists, so the caller can safely delete it afterwards.
    """
    spark = rows.sparkSession
    scratch_dir = generate_scratch_path(spark, "scratch")
    rows.write.parquet(scratch_dir)
    return spark.read.schema(rows.schema).parquet(scratch_dir), scratch_dir


def _resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop `FileSystem` and `Path` for `location`, since PySpark has no file API."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
