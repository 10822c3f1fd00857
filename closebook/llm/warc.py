"""Read and write WARC records (ISO 28500). DataFrames hold them in a binary ``record`` column."""

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from closebook.llm.tasks import create_output_folder, map_batches, resolve_task_folder
from closebook.operators.skew import shuffle_partitions
from closebook.storage.scratch import materialize
from closebook.task_files import create_file, open_file

# Both patterns start with a literal character, which lets the regex engine skip ahead to it.
_HEADER_END = re.compile(rb"\n\r?\n")
_HEADER_FOLD = re.compile(r"\n[ \t]+")
_CONTENT_LENGTH = re.compile(r"[0-9]{1,18}")
_BATCH_BYTES = 4 << 20


class Message(NamedTuple):
    """A start line, header fields and a body, as used by both WARC records and HTTP messages."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, content: bytes) -> "Message":
        """Split at the first blank line, preserving header order, case and duplicates."""
        header, *body = _HEADER_END.split(content, maxsplit=1)
        header = (header.removesuffix(b"\r") if body else header).replace(
            b"\r\n", b"\n"
        )
        try:
            text = header.decode()
        except UnicodeDecodeError:
            text = header.decode("latin-1")
        first_line, *lines = _HEADER_FOLD.sub(" ", text).split("\n")
        pairs = (line.partition(":") for line in lines if line)
        return cls(
            first_line, [(n.strip(), v.strip()) for n, _, v in pairs], b"".join(body)
        )

    def named(self) -> dict[str, str]:
        """Return the first value of each header field, keyed by lowercase name."""
        return {name.lower(): value for name, value in reversed(self.fields)}


def _parse_content_length(message: Message) -> int:
    length = message.named().get("content-length", "")
    if not message.first_line.startswith("WARC/") or not _CONTENT_LENGTH.fullmatch(
        length
    ):
        raise ValueError("not a WARC record")
    return int(length)


def parse_record(content: bytes) -> Message:
    """Parse a record, with its block as the body. Raise ``ValueError`` if invalid or truncated."""
    message = Message.parse(content)
    if len(message.body) < (length := _parse_content_length(message)):
        raise ValueError("the record is cut short")
    return message._replace(body=message.body[:length])


def format_record(fields: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a record, omitting empty fields and adding the ``Content-Length`` header."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields if value)
    return (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def digest(content: bytes) -> str:
    """Return the conventional labelled WARC digest: Base32-encoded SHA-1."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def is_digest_mismatch(labelled_digest: str | None, content: bytes) -> bool:
    """Return whether a Base16/32/64 digest of a supported algorithm fails to match ``content``."""
    algorithm, _, expected = (labelled_digest or "").partition(":")
    if (hash_name := algorithm.lower().replace("-", "")) not in (
        "md5",
        "sha1",
        "sha256",
        "sha512",
    ):
        return False
    actual, expected = (
        hashlib.new(hash_name, content).digest(),
        expected.rstrip("=").upper().encode(),
    )
    encoders = (base64.b16encode, base64.b32encode, base64.b64encode)
    return all(encode(actual).rstrip(b"=").upper() != expected for encode in encoders)


def split_records(stream: BinaryIO) -> Iterator[bytes]:
    """Yield the records of an uncompressed stream one at a time."""
    for line in stream:
        if line.strip():
            header_lines = [line]
            while header_lines[-1].strip() and line.startswith(b"WARC/"):
                header_lines.append(stream.readline())
            length = _parse_content_length(
                Message.parse(header := b"".join(header_lines))
            )
            if len(block := stream.read(length)) < length:
                raise ValueError("the record is cut short")
            yield header + block + b"\r\n\r\n"


def _read_record_batches(path: str) -> Iterator[list]:
    with open_file(path) as file:
        stream = io.BufferedReader(file, 1 << 20)
        if stream.peek(2).startswith(b"\x1f\x8b"):
            stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 16)
        records, batch_bytes = [], 0
        try:
            for record in split_records(stream):
                records.append(record)
                if (batch_bytes := batch_bytes + len(record)) >= _BATCH_BYTES:
                    yield [[path] * len(records), records]
                    records, batch_bytes = [], 0
        except (ValueError, EOFError) as error:
            raise ValueError(f"{path}: {error}") from error
        yield [[path] * len(records), records]


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into one row per record, with ``file`` and ``record``.

    Tasks stream whole files, so memory use scales with the largest record. A corrupt file fails
    the job with its path in the error. See ``task_files`` for supported storage and its setup.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for file_path in chain.from_iterable(
            batch["path"].to_pylist() for batch in batches
        ):
            yield from _read_record_batches(file_path)

    files_df = (
        spark.read.format("binaryFile")
        .load(resolve_task_folder(spark, path).path)
        .select("path")
    )
    n_partitions = min(max(files_df.count(), 1), shuffle_partitions(files_df))
    return map_batches(
        files_df.repartitionByRange(n_partitions, "path"),
        read_partition,
        "file string, record binary",
    )


def write_warc(
    records: DataFrame,
    path: str,
    suffix: str = "warc",
    file_bytes: int = 1 << 30,
    level: int = 6,
) -> DataFrame:
    """Write each non-null ``record`` as its own gzip member; return ``file`` and ``n_records``.

    ``path`` must be new or empty. A task rolls over to a new file after ``file_bytes``, and a
    retried task overwrites its own files.
    """
    folder = create_output_folder(records.sparkSession, path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        record_iter = (
            record.as_py() for batch in batches for record in batch["record"]
        )
        for file_index, first_record in enumerate(record_iter):
            file_path = f"{folder}/{TaskContext.get().partitionId():08d}-{file_index:05d}.{suffix}.gz"
            n_records = bytes_written = 0
            with create_file(file_path) as file:
                for record in chain([first_record], record_iter):
                    bytes_written += file.write(gzip.compress(record, level, mtime=0))
                    n_records += 1
                    if bytes_written >= file_bytes:
                        break
            yield [[file_path], [n_records]]

    non_null_df = records.select("record").filter(col("record").isNotNull())
    return materialize(
        map_batches(non_null_df, write_partition, "file string, n_records long")
    )
