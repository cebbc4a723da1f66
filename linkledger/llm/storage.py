"""File I/O for Spark tasks, with atomic writes and manifest-based commits.

A file is renamed to its final path only once it is complete, and a folder is committed only once it has a
manifest. A lost executor therefore leaves at most a hidden temp file, and task retries are idempotent.
"""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

_BUFFER_BYTES = 1 << 20


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to an Arrow filesystem and a path within it."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), posixpath.abspath(re.sub("^file:(//)?", "", path))
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def _temp_path_for(path: str) -> str:
    return f"{posixpath.dirname(path)}/_draft-{uuid.uuid4().hex}"


@contextmanager
def new_file(path: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a temp file, and rename the file to ``path`` if the block succeeds."""
    filesystem, target_path = _resolve_filesystem(path)
    filesystem.create_dir(posixpath.dirname(target_path))
    temp_path = _temp_path_for(target_path)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, target_path)


def open_file(path: str) -> pa.NativeFile:
    """Open a file as a raw input stream, without decompressing it."""
    filesystem, source_path = _resolve_filesystem(path)
    return filesystem.open_input_stream(
        source_path, compression=None, buffer_size=_BUFFER_BYTES
    )


def write_bytes(path: str, content: bytes) -> None:
    """Write a small file atomically."""
    with new_file(path) as stream:
        stream.write(content)


def read_bytes(path: str) -> bytes:
    """Read a small file into memory."""
    with open_file(path) as stream:
        return stream.read()


def require_unpublished(folder: str) -> None:
    """Raise ``FileExistsError`` if ``folder`` already has a manifest, since readers may be using it."""
    filesystem, manifest_path = _resolve_filesystem(f"{folder}/manifest")
    if filesystem.get_file_info(manifest_path).type != fs.FileType.NotFound:
        raise FileExistsError(
            f"{folder} already has a manifest; write to a new folder."
        )


def publish_manifest(manifest_df: DataFrame, folder: str) -> None:
    """Write ``manifest_df`` as JSON Lines to a temp path, then rename it to ``folder/manifest``."""
    temp_path = _temp_path_for(f"{folder}/manifest")
    manifest_df.write.json(temp_path)
    filesystem, source_path = _resolve_filesystem(temp_path)
    filesystem.move(source_path, f"{posixpath.dirname(source_path)}/manifest")


def read_manifest(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the manifest written by :func:`publish_manifest`."""
    return spark.read.schema(schema).json(f"{folder}/manifest", mode="FAILFAST")
