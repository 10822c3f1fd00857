"""File I/O for Python tasks that open Spark-provided paths directly on the executors.

I/O goes through pyarrow's file systems, which don't use Spark's credentials: HDFS needs libhdfs,
and an object store needs credentials that pyarrow can find on every executor. This module imports
nothing else from the package and is pickled by value with each task.
"""

import hashlib
import posixpath
import re
import shutil
import sys
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps each supported Hadoop URI scheme to its pyarrow equivalent.
_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "viewfs": "viewfs",
    "s3": "s3",
    "s3a": "s3",
    "s3n": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}

_PATH = re.compile(r"(?:([\w+.-]+):(?://([^/]*))?)?(.*)", re.DOTALL)
_BUFFER_BYTES = 1 << 20


def split_path(path: str) -> tuple[str, str]:
    """Split a Hadoop path, which isn't percent-encoded, into a file system URI and a path within it.

    This does no I/O, so a job can call it up front to reject a location that its tasks can't use.
    """
    scheme, authority, fs_path = _PATH.fullmatch(path).groups("")
    if not (arrow_scheme := _SCHEMES.get(scheme.lower() or "file")):
        raise ValueError(f"tasks cannot open {path}; use one of {', '.join(_SCHEMES)}")
    return f"{arrow_scheme}://{authority}/", fs_path


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    uri, fs_path = split_path(path)
    filesystem, root = fs.FileSystem.from_uri(uri)
    return filesystem, root.rstrip("/") + fs_path


def open_file(path: str) -> pa.NativeFile:
    """Open a file for reading."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so a task can safely fail or be retried."""
    filesystem, fs_path = _resolve_filesystem(path)
    parent_dir = posixpath.dirname(fs_path)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
    filesystem.create_dir(parent_dir)
    try:
        with filesystem.open_output_stream(
            temp_path, buffer_size=_BUFFER_BYTES
        ) as stream:
            yield stream
        filesystem.move(temp_path, fs_path)
    except Exception:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise


def commit_file(temp_path: str, path: str) -> None:
    """Commit a fully written temporary file to ``path`` with a single move."""
    filesystem, fs_path = _resolve_filesystem(path)
    filesystem.move(_resolve_filesystem(temp_path)[1], fs_path)


def copy_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copy each row's ``source`` file to its ``path`` and yield the batches unchanged."""
    for batch in batches:
        for source, path in zip(batch["source"].to_pylist(), batch["path"].to_pylist()):
            with open_file(source) as source_file, create_file(path) as target_file:
                shutil.copyfileobj(source_file, target_file, _BUFFER_BYTES)
        yield batch


def digest_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each ``path`` with its ``size`` and ``sha256``, reading in chunks to bound memory use."""
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        digest, size = hashlib.sha256(), 0
        with open_file(path) as file:
            while chunk := file.read(_BUFFER_BYTES):
                digest.update(chunk)
                size += len(chunk)
        yield pa.record_batch(
            {"path": [path], "size": [size], "sha256": [digest.hexdigest()]}
        )
