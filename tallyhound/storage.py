"""Storage utilities for small files and intermediate results on any Hadoop-compatible file system."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
REPLACED = "_replaced"

_owned_scratch_dirs: ContextVar[list[tuple[SparkSession, str]]] = ContextVar(
    "own_scratch"
)


def subfolder_path(folder: str, *names: str) -> str:
    """Build a path under ``folder``. Jobs write only to named subfolders, never to ``folder`` itself."""
    if not folder or not str(folder).strip():
        raise ValueError("a folder is required, but the path is empty")
    return "/".join([str(folder).rstrip("/"), *names])


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate results. It must survive executor loss, so clusters must configure one."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.split("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhound-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared folder."""
    path = subfolder_path(get_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")
    _owned_scratch_dirs.get([]).append((spark, path))
    return path


@contextmanager
def releasing_scratch() -> Iterator[None]:
    """Delete the scratch folders created in a ``with`` block or decorated job when it exits.

    Their names are unique, so no other data is affected. Results that outlive the block must not read from them.
    """
    scratch_dirs = []
    token = _owned_scratch_dirs.set(scratch_dirs)
    try:
        yield
    finally:
        _owned_scratch_dirs.reset(token)
        for spark, path in scratch_dirs:
            fs, hadoop_path = _resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    folder = get_shared_folder(df.sparkSession)
    if urlparse(folder).path not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(folder)
    return df.checkpoint()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, so that other libraries resolve it the same way as Spark."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def write_output(
    spark: SparkSession, folder: str, name: str, write_fn: Callable[[str], object]
) -> str:
    """Create ``folder/name`` by calling ``write_fn`` with a path to write to, and return the final path.

    Existing output stays in place until the new write completes, and is then moved to ``folder/_replaced``.
    A failed write therefore leaves it intact, and a wrong output path can never destroy data.
    """
    path = subfolder_path(folder, name)
    unique_name = f"{name}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        write_fn(path)
        return path
    staging_path = subfolder_path(folder, REPLACED, f"{unique_name}-unfinished")
    write_fn(staging_path)
    for source, target in (
        (path, subfolder_path(folder, REPLACED, unique_name)),
        (staging_path, path),
    ):
        if not fs.rename(
            _resolve_hadoop_path(spark, source)[1],
            _resolve_hadoop_path(spark, target)[1],
        ):
            raise OSError(f"{source} could not be moved to {target}")
    return path


def write_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Write a small UTF-8 file, replacing any existing one."""

    def write_file(path: str) -> None:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    write_output(spark, folder, name, write_file)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 file, or return None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """The sorted names in a folder; none if the folder does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def folder_size_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def file_fingerprint(spark: SparkSession, path: str) -> str:
    """Fingerprint a path or glob pattern by the file count, total size and modification time of each match."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fingerprints = []
    for status in fs.globStatus(hadoop_path) or []:
        summary = fs.getContentSummary(status.getPath())
        fingerprints.append(
            f"{status.getPath().toString()}: {summary.getFileCount()} files, {summary.getLength()} bytes, "
            f"modified {status.getModificationTime()}"
        )
    return "; ".join(fingerprints)
