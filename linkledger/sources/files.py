"""Helpers for small metadata files on any Hadoop-compatible file system that Spark is configured for."""

import time
import uuid
from datetime import timedelta

from pyspark.sql import SparkSession

_RECORD_FILE = "record.json"


def _get_file_system(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path).getFileSystem(
        spark._jsc.hadoopConfiguration()
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    return _get_file_system(spark, path).exists(
        spark._jvm.org.apache.hadoop.fs.Path(path)
    )


def list_names_older_than(
    spark: SparkSession, folder: str, min_age: timedelta
) -> list[str]:
    """List the names of the entries in ``folder`` that were last modified at least ``min_age`` ago."""
    cutoff_millis = (time.time() - min_age.total_seconds()) * 1000
    statuses = _get_file_system(spark, folder).listStatus(
        spark._jvm.org.apache.hadoop.fs.Path(folder)
    )
    return [
        status.getPath().getName()
        for status in statuses
        if status.getModificationTime() <= cutoff_millis
    ]


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file, failing if it already exists."""
    stream = _get_file_system(spark, path).create(
        spark._jvm.org.apache.hadoop.fs.Path(path), False
    )
    try:
        stream.write(content)
    finally:
        stream.close()


class ImmutableRecordStore:
    """A directory of named, write-once text records."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = _get_file_system(spark, path)

    def _at(self, *segments: str):
        return self._hadoop_path("/".join([self.path, *segments]))

    def exists(self, name: str) -> bool:
        """Return whether the record exists."""
        return self._files.exists(self._at(name, _RECORD_FILE))

    def read(self, name: str) -> str:
        """Return the contents of a record."""
        stream = self._files.open(self._at(name, _RECORD_FILE))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, content: str) -> bool:
        """Create a record atomically. If concurrent writers race for a name, exactly one gets True.

        The record is written to a staging directory, which is then renamed into place: unlike a file,
        a non-empty directory is never overwritten by a rename. File systems differ in how they report the
        conflict, so the content is read back to determine which writer succeeded.
        """
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        write_file(
            self.spark, f"{self.path}/{staging_dir}/{_RECORD_FILE}", content.encode()
        )
        self._files.rename(self._at(staging_dir), self._at(name))
        return self.read(name) == content
