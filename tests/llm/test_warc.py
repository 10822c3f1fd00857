"""Test WARC files and their WAT/WET derivatives. All pages and corrupt records are synthetic."""

import base64
import gzip
import hashlib
import json
import random
import zlib
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closebook.llm import warc
from closebook.llm.derivatives import (
    derive_from_record,
    derive_records,
    write_derivatives,
)
from closebook.llm.html_text import parse_page
from tests.llm.corpus import (
    create_df,
    random_text,
    row_counter,
    with_conflicting_columns,
)

PAGE = """<!DOCTYPE html><html><head><TITLE>Caf&eacute; &amp; bar</title>
<meta name=robots content='a>b'>
<style>p{}</style><script src="s.js">var t = "</p>";</script></head><body><!-- <p>hidden -->
<h1>Big  <b>ne</b>ws</h1><p>1 < 2<br>see <a class="x" HREF="/a?b=1&amp;c">this
page</a><table><tr><td>one<td>two</table><img src=i.png>"""
HTML = "Content-Type: text/html"


def sha1(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def response(
    payload: bytes, http_headers: str = HTML, kind: str = "response", number: int = 1
) -> bytes:
    block = f"HTTP/1.1 200 OK\r\n{http_headers}\r\n\r\n".encode() + payload
    warc_header = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:test:{number}>\r\n"
        "WARC-Date: 2024-01-02T03:04:05Z\r\nWARC-Target-URI: http://example.com/é\r\n"
        f"X-Note: folded\r\n over two lines\r\nWARC-Payload-Digest: {sha1(payload)}\r\n"
        f"WARC-Block-Digest: {sha1(block)}\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block + b"\r\n\r\n"


def test_parse_page_extracts_visible_text_and_links():
    page = parse_page(PAGE)
    assert page.text == "Café & bar\nBig news\n1 < 2\nsee this page\none two"
    assert page.metas == [{"name": "robots", "content": "a>b"}]
    assert page.links == [
        {"path": "SCRIPT@/src", "url": "s.js"},
        {"path": "A@/href", "url": "/a?b=1&c", "text": "this page"},
        {"path": "IMG@/src", "url": "i.png"},
    ]


@pytest.mark.parametrize(
    "unit", ["<", "<a ", '<a b="', "<!--", "<script>", "<a href=x>", "&#9", "9"]
)
def test_parse_page_handles_long_malformed_markup(unit):
    assert parse_page("kept &#" + unit * 100_000).text.startswith("kept")


def test_derivatives_are_linked_and_preserve_headers_and_digests():
    source = response(PAGE.encode(), f"{HTML}\r\nSet-Cookie: a=1\r\nSet-Cookie: b=2")
    metadata, conversion = (
        warc.parse_record(row.record) for row in derive_from_record(source, 10_000)
    )
    original = warc.parse_record(source)

    for derived in (metadata, conversion):
        headers = derived.named()
        assert headers["warc-refers-to"] == "<urn:test:1>"
        assert headers["warc-block-digest"] == sha1(derived.body)
        assert headers["warc-source-payload-digest"] == sha1(PAGE.encode())
        assert headers["warc-source-block-digest"] == sha1(original.body)
        assert all(
            headers[n] == original.named()[n] for n in ("warc-date", "warc-target-uri")
        )
    assert (
        metadata.named()["warc-concurrent-to"] == conversion.named()["warc-record-id"]
    )
    assert conversion.body.decode() == parse_page(PAGE).text

    envelope = json.loads(metadata.body)["Envelope"]
    assert list(map(tuple, envelope["WARC-Header-Metadata"])) == original.fields
    assert ["X-Note", "folded over two lines"] in envelope["WARC-Header-Metadata"]
    http_metadata = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert http_metadata["Headers"][1:] == [
        ["Set-Cookie", "a=1"],
        ["Set-Cookie", "b=2"],
    ]
    assert http_metadata["HTML-Metadata"]["Head"]["Title"] == "Café & bar"


@pytest.mark.parametrize(
    ("payload", "http", "text", "problem"),
    [
        (b"", HTML, "", None),
        (b"<p>caf\xe9", f"{HTML}; charset=ISO-8859-1", "café", None),
        (b"<meta charset='cp1252'>\x80", HTML, "€", None),
        (b"caf\xe9", f"{HTML}; charset=no-such", "caf�", None),
        ("é".encode("utf-16"), "Content-Type: text/plain", "é", None),
        (b"a <b>\n c", "Content-Type: text/plain", "a <b>\n c", None),
        (
            b"2\r\nab\r\n1;x\r\nc\r\n0\r\n\r\n",
            f"{HTML}\r\nTransfer-Encoding: chunked",
            "abc",
            None,
        ),
        (
            gzip.compress(b"<p>hi", mtime=0),
            f"{HTML}\r\nContent-Encoding: gzip",
            "hi",
            None,
        ),
        (
            gzip.compress(b"a" * 999, mtime=0),
            f"{HTML}\r\nContent-Encoding: gzip",
            None,
            "inflates",
        ),
        (b"no gzip", f"{HTML}\r\nContent-Encoding: gzip", None, "can't be decoded"),
        (b"\x89PNG", "Content-Type: image/png", None, None),
    ],
)
def test_decodes_payloads_by_content_type_and_encoding(payload, http, text, problem):
    metadata, *conversions = derive_from_record(response(payload, http), 500)
    bodies = [warc.parse_record(row.record).body.decode() for row in conversions]
    assert bodies == ([] if text is None else [text])
    assert problem in metadata.problem if problem else metadata.problem is None


def test_corrupt_payload_recovers_readable_content_and_reports_error():
    text = random_text(random.Random(1), 6000, "abcdefgh").encode()
    gzip_data = gzip.compress(text)
    zlib_data = zlib.compress(text)
    raw_deflate = zlib.compress(text, wbits=-15)
    parts = [text[:5], text[5:900], text[900:], b""]
    chunked = b"".join(b"%x\r\n%s\r\n" % (len(part), part) for part in parts)
    gzip_header, deflate_header = (
        f"Content-Encoding: {name}" for name in ("gzip", "deflate")
    )
    cases = [
        (
            gzip_data[: len(gzip_data) // 2],
            gzip_header,
            "the gzip stream ends early",
            0.45,
        ),
        (
            zlib_data[: len(zlib_data) // 2],
            deflate_header,
            "the deflate stream ends early",
            0.45,
        ),
        (
            raw_deflate[: len(raw_deflate) // 2],
            deflate_header,
            "the deflate stream ends early",
            0.45,
        ),
        (gzip_data[:-8] + bytes(8), gzip_header, "the gzip stream is damaged", 1),
        (b"".join(map(gzip.compress, parts)), gzip_header, None, 1),
        (
            chunked[: len(chunked) // 2],
            "Transfer-Encoding: chunked",
            "the chunks end early",
            0.45,
        ),
        (chunked[:-5], "Transfer-Encoding: chunked", "the chunks end early", 1),
        (
            text,
            "Content-Length: 999999",
            "the payload is shorter than its stated length",
            1,
        ),
    ]

    def convert_payload(payload: bytes, header: str) -> tuple[bytes, str | None]:
        _, row = derive_from_record(
            response(payload, f"Content-Type: text/plain\r\n{header}"), None
        )
        return warc.parse_record(row.record).body, row.problem

    for payload, header, expected_error, min_fraction in cases:
        recovered, error = convert_payload(payload, header)
        assert (
            error == expected_error
            and text.startswith(recovered)
            and len(recovered) >= min_fraction * len(text)
        )
    recovered, error = convert_payload(
        chunked.replace(b"37f\r", b"3?f\r"), "Transfer-Encoding: chunked"
    )
    assert error == "a chunk's header is damaged" and text[5:] in recovered


def test_write_derivatives_can_disable_decompression_limit(spark, tmp_path):
    large_record = response(
        gzip.compress(b"a" * 5000), f"{HTML}\r\nContent-Encoding: gzip"
    )
    records_df = create_df(spark, [(large_record,)], "record binary")
    assert (
        "inflates"
        in write_derivatives(records_df, f"{tmp_path}/guarded", 4999).first().problem
    )
    assert write_derivatives(records_df, f"{tmp_path}/whole", None).collect() == []


class VisibleTextParser(HTMLParser):
    """Reference extractor for a page's visible text, built on the standard library's parser."""

    def __init__(self, page: str):
        super().__init__()
        self.text = ""
        self.feed(page)
        self.close()

    def handle_endtag(self, tag):
        self.text += (
            "" if tag in ("a", "b", "em", "i", "img", "span", "strong") else " "
        )

    def handle_starttag(self, tag, attrs):
        self.handle_endtag(tag)

    def handle_data(self, data):
        self.text += "" if self.cdata_elem in ("script", "style") else data


def test_extracted_words_match_stdlib_html_parser(data_root):
    for page in [
        PAGE,
        *pq.read_table(data_root / "sf0.01/pages.parquet")["html"].to_pylist(),
    ]:
        _, conversion = derive_from_record(response(page.encode()), None)
        words = warc.parse_record(conversion.record).body.decode().split()
        assert words == VisibleTextParser(page).text.split()


@settings(deadline=None, database=None)
@given(st.integers(0, 700), st.integers(0, 30), st.binary(max_size=8))
def test_corrupt_records_never_raise(offset, length, replacement):
    source = response(PAGE.encode())
    for row in derive_from_record(
        source[:offset] + replacement + source[offset + length :], 10_000
    ):
        assert row.problem or warc.parse_record(row.record)


def test_derive_records_handles_duplicate_corrupt_and_null_rows(spark):
    valid = response(b"<p>hi")
    tampered = response(b"<p>ho", number=2).replace(b"<p>ho", b"<p>ha")
    raw_records = [
        valid,
        valid,
        tampered,
        response(b"", kind="request"),
        valid[:-9],
        b"",
        None,
    ]
    records_df = with_conflicting_columns(
        create_df(spark, list(enumerate(raw_records)), "n int, record binary")
    )
    rows = derive_records(records_df).collect()

    digest_errors = "the block digest differs; the payload digest differs"
    assert sorted((r.n, r.warc_type, r.problem) for r in rows) == [
        *((n, kind, None) for n in (0, 1) for kind in ("conversion", "metadata")),
        *((2, kind, digest_errors) for kind in ("conversion", "metadata")),
        (4, None, "the record is cut short"),
        *((n, None, "not a WARC record") for n in (5, 6)),
    ]
    assert {r.record for r in rows if r.n == 0} == {r.record for r in rows if r.n == 1}
    assert {r.others for r in rows} == {"others"}
    assert derive_records(records_df.select("record").limit(0)).collect() == []


def test_warc_files_round_trip_and_produce_wat_and_wet_files(spark, tmp_path):
    raw_records = [
        response(b"<p>%d\r\n\r\nWARC/1.0" % n * 9**n, number=n) for n in range(6)
    ]
    crawl_dir = tmp_path / "100% crawl"
    records_df = create_df(
        spark, [(record,) for record in [*raw_records[1:], None]], "record binary"
    )
    assert warc.write_warc(records_df, str(crawl_dir), file_bytes=1).count() == 5
    (crawl_dir / "plain.warc").write_bytes(raw_records[0])
    stored_df = warc.read_warc(spark, str(crawl_dir))
    assert row_counter(stored_df.select("record")) == row_counter(
        list(zip(raw_records))
    )

    assert write_derivatives(stored_df, str(tmp_path / "out")).collect() == []
    for subdir, index in (("wat", 0), ("wet", 1)):
        actual = []
        for file in (tmp_path / "out" / subdir).iterdir():
            with gzip.open(file) as stream:
                actual += warc.split_records(stream)
        assert sorted(actual) == sorted(
            derive_from_record(record, 1)[index].record for record in raw_records
        )
