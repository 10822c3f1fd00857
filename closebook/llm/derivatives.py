"""Derive a metadata record and a plain-text conversion record from each WARC response record.

These are the contents of WAT and WET files. Both reference the source response in
``WARC-Refers-To`` and preserve its target URI, date and digests. The metadata record stores all of
the response's WARC and HTTP headers as JSON, and references the conversion record in
``WARC-Concurrent-To``. No shuffle is required.
"""

import codecs
import json
import re
import sys
import uuid
import zlib
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, inline_outer

from closebook.llm import warc
from closebook.llm.columns import pack_columns, select_with_added, unpack_columns
from closebook.llm.html_text import Page, parse_page
from closebook.llm.tasks import resolve_task_folder, with_computed_columns
from closebook.storage.scratch import materialize

MAX_DECOMPRESSED_BYTES = 1 << 27

_GZIP_MAGIC = b"\x1f\x8b"
_HTML_TYPES = ("text/html", "application/xhtml+xml")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE | re.ASCII)
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,15})(?:[ ;][^\n]*|\r?)\n")
_LATER_CHUNK_SIZE = re.compile(rb"\r\n[0-9a-fA-F]{1,15}(?:;[^\r\n]*)?\r\n")
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_BE: "utf-16",
    codecs.BOM_UTF16_LE: "utf-16",
}


class DerivedRecord(NamedTuple):
    """An output row. ``source_digest`` is the payload digest of the source response."""

    warc_type: str | None = None
    record_id: str | None = None
    refers_to: str | None = None
    target_uri: str | None = None
    warc_date: str | None = None
    source_digest: str | None = None
    block_digest: str | None = None
    problem: str | None = None
    record: bytes | None = None


def _decode_chunked(body: bytes, problems: list[str]) -> bytes:
    """Decode a body that uses chunked transfer encoding.

    Many crawlers store the decoded body but keep the header. Such a body is returned unchanged.
    """
    chunks, offset = [], 0
    while (size_match := _CHUNK_SIZE.match(body, offset)) and (
        length := int(size_match[1], 16)
    ):
        offset = size_match.end() + length
        chunks.append(body[size_match.end() : offset])
    if chunks and not size_match:
        if b"\n" in body[offset:].lstrip():
            problems.append("a chunk's header is damaged")
            chunks.append(_LATER_CHUNK_SIZE.sub(b"", body[offset:]))
        else:
            problems.append("the chunks end early")
    return b"".join(chunks) if chunks or size_match else body


def _decompress(
    body: bytes, wbits: int, step: int, limit: int
) -> tuple[bytearray, str | None]:
    """Decompress ``step`` input bytes at a time, producing at most ``limit`` bytes.

    Returns the recovered output and an error description, if any.
    """
    decompressor = zlib.decompressobj(wbits)
    output = bytearray()
    offset = 0
    while offset < len(body) and len(output) < limit:
        if decompressor.eof:
            if not body.startswith(_GZIP_MAGIC, offset):
                break
            decompressor = zlib.decompressobj(wbits)
        try:
            output += decompressor.decompress(
                body[offset : offset + step], limit - len(output)
            )
        except zlib.error:
            return output, "is damaged"
        offset = min(offset + step, len(body)) - len(decompressor.unused_data)
    return output, None if decompressor.eof else "ends early"


def _decode_http_body(
    body: bytes, headers: dict[str, str], max_bytes: int | None, problems: list[str]
) -> bytes:
    """Decode the transfer and content encodings, recovering as much of the body as possible.

    Raises ``ValueError`` if nothing can be decoded or the decompressed size exceeds ``max_bytes``.
    """
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = _decode_chunked(body, problems)
    elif re.fullmatch(
        "[0-9]{1,18}", content_length := headers.get("content-length", "")
    ):
        if 0 < len(body) < int(content_length):
            problems.append("the payload is shorter than its stated length")
    encoding = headers.get("content-encoding", "").lower()
    if encoding in ("", "identity") or not body:
        return body
    if encoding in ("gzip", "x-gzip", "deflate"):
        limit = sys.maxsize if max_bytes is None else max_bytes + 1
        for wbits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
            decompressed, error = _decompress(body, wbits, 1 << 16, limit)
            if error == "is damaged":
                # Raw deflate has no header to confirm the format, so partial output is unreliable.
                if wbits < 0:
                    break
                decompressed, error = _decompress(body, wbits, 1, limit)
            if len(decompressed) >= limit:
                raise ValueError(f"the payload inflates to over {max_bytes} bytes")
            if decompressed or not error:
                problems += [f"the {encoding} stream {error}"] if error else []
                return bytes(decompressed)
    raise ValueError(f"the payload can't be decoded as {encoding}")


def _decode_text(entity: bytes, content_type: str) -> str:
    """Decode using the byte order mark, header charset, page charset or UTF-8, in that order."""
    charsets = [
        name for bom, name in _BYTE_ORDER_MARKS.items() if entity.startswith(bom)
    ]
    charsets += _CHARSET.findall(content_type) or _CHARSET.findall(
        entity[:1024].decode("latin-1")
    )
    try:
        return entity.decode(charsets[0] if charsets else "utf-8", "replace")
    except (LookupError, UnicodeError):
        return entity.decode("utf-8", "replace")


def _page(
    http: warc.Message, max_bytes: int | None, problems: list[str]
) -> Page | None:
    """Parse an HTML or text response into a ``Page``. Return None for other content types."""
    headers = http.named()
    content_type = headers.get("content-type", "").lower()
    if content_type and not content_type.startswith(("text/", *_HTML_TYPES)):
        return None
    text = _decode_text(
        _decode_http_body(http.body, headers, max_bytes, problems), content_type
    )
    if content_type.startswith(_HTML_TYPES) or (
        not content_type and text.lstrip().startswith("<")
    ):
        return parse_page(text)
    return Page(text, None, [], []) if content_type else None


def derive_from_record(
    content: bytes | None, most_inflated_bytes: int | None
) -> list[DerivedRecord]:
    """Return the derived records for one WARC record. See ``derive_records`` for details."""
    try:
        source = warc.parse_record(content or b"")
    except ValueError as error:
        return [DerivedRecord(problem=str(error))]
    headers = source.named()
    if headers.get("warc-type", "").lower() != "response":
        return []

    is_http = source.body.startswith(b"HTTP/")
    http = (
        warc.Message.parse(source.body)
        if is_http
        else warc.Message("", [], source.body)
    )
    digests, problems = {}, []
    for part, data in (("block", source.body), ("payload", http.body)):
        expected = headers.get(f"warc-{part}-digest")
        digests[part] = expected or warc.digest(data)
        if warc.is_digest_mismatch(expected, data) and warc.is_digest_mismatch(
            expected, _decode_chunked(data, [])
        ):
            problems.append(f"the {part} digest differs")
    if "warc-truncated" in headers:
        problems.append(f"the crawler cut the payload ({headers['warc-truncated']})")
    try:
        page = _page(http, most_inflated_bytes, problems)
    except ValueError as error:
        page = None
        problems.append(str(error))

    source_id, uri, date = (
        headers.get(f"warc-{n}") for n in ("record-id", "target-uri", "date")
    )
    problem = "; ".join(problems) or None

    def build_record(
        warc_type: str, media_type: str, text: str, concurrent_to: str | None = None
    ) -> DerivedRecord:
        uuid_name = f"{warc_type} {source_id} {uri} {date} {digests['block']}"
        record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, uuid_name)}>"
        block = text.encode(errors="replace")
        block_digest = warc.digest(block)
        fields = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": uri,
            "WARC-Refers-To": source_id,
            "WARC-Concurrent-To": concurrent_to,
            "WARC-Source-Block-Digest": digests["block"],
            "WARC-Source-Payload-Digest": digests["payload"],
            "WARC-Block-Digest": block_digest,
            "Content-Type": media_type,
        }
        record = warc.format_record(fields.items(), block)
        return DerivedRecord(
            warc_type,
            record_id,
            source_id,
            uri,
            date,
            digests["payload"],
            block_digest,
            problem,
            record,
        )

    response = {"Status-Line": http.first_line, "Headers": http.fields}
    response |= {"Entity-Length": len(http.body), "Entity-Digest": digests["payload"]}
    conversions = []
    if page:
        head = {"Title": page.title, "Metas": page.metas}
        response["HTML-Metadata"] = {"Head": head, "Links": page.links}
        conversions = [
            build_record("conversion", "text/plain; charset=utf-8", page.text)
        ]
    envelope = {
        "Format": source.first_line,
        "WARC-Header-Metadata": source.fields,
        "Payload-Metadata": {
            "Block-Digest": digests["block"],
            "HTTP-Response-Metadata": response,
        },
    }
    metadata_json = json.dumps({"Envelope": envelope})
    conversion_id = conversions[0].record_id if conversions else None
    return [
        build_record("metadata", "application/json", metadata_json, conversion_id),
        *conversions,
    ]


def derive_records(
    records: DataFrame, most_inflated_bytes: int | None = MAX_DECOMPRESSED_BYTES
) -> DataFrame:
    """Return one row per ``DerivedRecord`` of each ``record``, keeping the other source columns.

    Every response produces a ``metadata`` record. HTML and other text responses, even empty ones,
    also produce a ``conversion`` record. Other record types are skipped. Missing headers are null,
    and missing digests are computed. Record IDs are derived deterministically from the response,
    so reruns and duplicate rows produce the same records.

    Bad input is reported in the ``problem`` column instead of raising or being silently dropped.
    A null or unparseable record produces one row with only ``problem`` set. Digest mismatches are
    also reported there, as are truncated or corrupt payloads, which are converted as far as
    possible, and undecodable payloads, which have no conversion record.

    Each record is converted in full, so memory use is proportional to its size.
    ``most_inflated_bytes`` guards against decompression bombs, which are reported as a problem and
    not converted. Pass None to disable the limit.
    """

    def derive_batch(contents: pa.Array) -> list:
        return [
            [
                derive_from_record(content, most_inflated_bytes)
                for content in contents.to_pylist()
            ]
        ]

    field_types = dict.fromkeys(DerivedRecord._fields, "string") | {"record": "binary"}
    fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in field_types.items()
    )
    other_columns = [
        name for name in records.columns if name.lower() not in DerivedRecord._fields
    ]
    df = records.select(
        col("record").cast("binary"), pack_columns(other_columns).alias("others")
    )
    df = with_computed_columns(
        df, col("record"), derive_batch, f"derived array<struct<{fields}>>"
    )
    exploded_df = df.select("others", inline_outer("derived"))
    derived_df = exploded_df.filter(coalesce("warc_type", "problem").isNotNull())
    return select_with_added(
        derived_df, unpack_columns("others", other_columns), list(DerivedRecord._fields)
    )


def write_derivatives(
    records: DataFrame,
    path: str,
    most_inflated_bytes: int | None = MAX_DECOMPRESSED_BYTES,
) -> DataFrame:
    """Write WAT files to ``path/wat`` and WET files to ``path/wet``; return rows with problems."""
    path = resolve_task_folder(records.sparkSession, path).path
    derived_df = materialize(derive_records(records, most_inflated_bytes))
    for warc_type, extension in (("metadata", "wat"), ("conversion", "wet")):
        output_df = derived_df.filter(col("warc_type") == warc_type)
        warc.write_warc(output_df, f"{path}/{extension}", suffix=f"warc.{extension}")
    return derived_df.filter(col("problem").isNotNull()).drop("record")
