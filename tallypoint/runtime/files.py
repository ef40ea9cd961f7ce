"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from tallypoint.errors import InvalidArgument


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark reports it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted by name."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob pattern matches any file or directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def read_first_bytes(spark: SparkSession, pattern: str, count: int) -> bytes:
    """Read up to ``count`` bytes from the start of the first data file under a path or glob pattern.

    Searches recursively, skipping empty and hidden files. Returns empty bytes if there is no data file.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    for match in fs.globStatus(hadoop_path) or []:
        file_iter = fs.listFiles(match.getPath(), True)
        base_path = match.getPath().toString()
        while file_iter.hasNext():
            file_status = file_iter.next()
            relative_path = file_status.getPath().toString().removeprefix(base_path)
            if (
                file_status.getLen()
                and "/_" not in relative_path
                and "/." not in relative_path
            ):
                stream = fs.open(file_status.getPath())
                try:
                    return bytes(stream.readNBytes(count))
                finally:
                    stream.close()
    return b""


def require_empty_output(spark: SparkSession, output: str) -> None:
    """Fail fast if the output directory is not empty."""
    if exists(spark, f"{output}/*"):
        raise InvalidArgument(
            f"the output folder {output} is not empty; choose a new one"
        )


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically, so readers never see a partial write."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def read_text_file(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class OwnedFolder:
    """A uniquely named directory that the current run writes and can therefore safely delete."""

    def __init__(self, spark: SparkSession, parent_dir: str, prefix: str) -> None:
        self._spark = spark
        self.path = f"{parent_dir}/{prefix}-{uuid.uuid4().hex}"

    def remove(self) -> None:
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        fs.delete(hadoop_path, True)
