"""Directory listings and small JSON metadata files on any Hadoop-compatible file system."""

import json
from dataclasses import dataclass

from pyspark.sql import SparkSession

from hearthscore.runtime import new_scratch_path

# Make Spark write a _SUCCESS marker on commit, regardless of the cluster default.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


@dataclass(frozen=True)
class FileEntry:
    """A file or subdirectory in a directory listing."""

    name: str
    path: str
    is_folder: bool


class ScratchFolders:
    """Scratch directory manager that only deletes entries within directories it created."""

    def __init__(self, spark: SparkSession):
        self._spark, self._made = spark, {}

    def create(self, purpose: str) -> str:
        """Create an empty directory under the shared directory and return its path."""
        folder = new_scratch_path(self._spark, purpose)
        fs, hadoop_path = self._made[folder] = _get_filesystem_and_path(
            self._spark, folder
        )
        fs.mkdirs(hadoop_path)
        return folder

    def remove(self, folder: str, name: str) -> None:
        """Delete the entry ``name``, if it exists, from a directory returned by :meth:`create`."""
        fs, hadoop_path = self._made[folder]
        for status in fs.listStatus(hadoop_path):
            if status.getPath().getName() == name:
                fs.delete(status.getPath(), True)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def list_folder(
    spark: SparkSession, folder: str, pattern: str = "[!._]*"
) -> list[FileEntry]:
    """List entries matching a glob, sorted by name. A missing directory returns an empty list."""
    fs, glob_path = _get_filesystem_and_path(spark, f"{folder}/{pattern}")
    entries = [
        FileEntry(
            status.getPath().getName(),
            status.getPath().toString(),
            status.isDirectory(),
        )
        for status in fs.globStatus(glob_path) or ()
    ]
    return sorted(entries, key=lambda entry: entry.name)


def rename(spark: SparkSession, src_path: str, path: str) -> None:
    """Rename a file or directory to ``path``, which must not already exist."""
    fs, dest_path = _get_filesystem_and_path(spark, path)
    if fs.exists(dest_path) or not fs.rename(
        _get_filesystem_and_path(spark, src_path)[1], dest_path
    ):
        raise OSError(f"Could not create {path}")


def write_json_atomic(spark: SparkSession, path: str, payload: dict) -> None:
    """Create a small JSON file atomically by writing a temporary file and renaming it."""
    fs, temp_path = _get_filesystem_and_path(spark, f"{path}.draft")
    stream = fs.create(temp_path)
    try:
        stream.write(json.dumps(payload).encode())
    finally:
        stream.close()
    rename(spark, f"{path}.draft", path)


def read_json_file(spark: SparkSession, path: str) -> dict | None:
    """Read a file written by :func:`write_json_atomic`, or return None if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
