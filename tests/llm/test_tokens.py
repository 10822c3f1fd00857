"""Test byte-level BPE against tiktoken, and token files against the tokenizers library."""

import codecs
import hashlib
import random
import zlib
from importlib import import_module
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from closebook.llm import bpe, pfor, queries, token_files
from closebook.llm.chunks import ChunkEncoder
from closebook.llm.transducer import StreamDecoder, Transducer
from tests.llm.conftest import PATTERN
from tests.llm.corpus import (
    ODD_TEXTS,
    create_df,
    random_text,
    row_counter,
    with_conflicting_columns,
)

BYTES = {value: bytes([value]) for value in range(256)}
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x10000))))


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def edge_case_texts() -> list[str | None]:
    """Return synthetic edge-case texts, including deliberately scrambled ones."""
    rng = random.Random(7)
    pieces = [*" \n\t\r\x0b\x1c\x85\xa0 　'stlA1٣²é日🙂.!\0", "  ", "'re", "the", "ing"]
    pieces.append("<|endoftext|>")
    scrambled = ["".join(rng.choices(pieces, k=rng.randrange(30))) for _ in range(400)]
    return [
        *ODD_TEXTS,
        *scrambled,
        "a" * 5001,
        "=" * 777,
        " " * 300,
        random_text(rng, 20_000),
    ]


@pytest.fixture(scope="module")
def transducer(ranks) -> Transducer:
    return Transducer(ranks, most_transitions=500)


@settings(deadline=None, database=None, max_examples=300)
@given(
    piece=st.text("aeinst", min_size=1, max_size=60)
    | st.text("=-_ .é", min_size=1)
    | st.text()
)
def test_transducer_matches_tiktoken(transducer, encoding, piece):
    expected = encoding._encode_single_piece(piece) if piece else []
    assert transducer.encode(piece.encode()) == as_bytes(expected)


@pytest.mark.parametrize("unit", [b"a", b"-", b"ab", b"thetion"])
def test_transducer_lookahead_is_bounded(transducer, encoding, unit):
    state, emitted, state_sizes = b"", b"", []
    for value in unit * 500:
        state, ids = transducer.feed(state, bytes([value]))
        emitted += ids
        state_sizes.append(len(state))
    assert max(state_sizes) < 200
    assert emitted + transducer.finish(state) == as_bytes(
        encoding._encode_single_piece(unit * 500)
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.text().map(str.encode)
    | st.lists(st.sampled_from(b"a\x80\x9f\xbf\xc2\xe0\xed\xf0\xf4"))
)
def test_stream_decoder_matches_one_shot_decoding(content):
    decoder = StreamDecoder(BYTES)
    streamed = "".join(decoder.feed([value]) for value in content) + decoder.finish()
    assert streamed == codecs.decode(bytes(content), "utf-8", "replace")


def test_stream_decoder_emits_character_on_final_byte():
    decoder = StreamDecoder(BYTES)
    assert [decoder.feed([value]) for value in "é🙂".encode()] == [
        "",
        "é",
        "",
        "",
        "",
        "🙂",
    ]
    assert decoder.feed([999]) == "�"


def piece_lengths(text: str) -> list[int]:
    return [len(piece) for piece in regex.findall(PATTERN, text)]


@settings(deadline=None, database=None, max_examples=1000)
@given(
    st.lists(st.text(WHITE_SPACE + "'srel1٣²éя日—.!") | st.text(" 'sa1.я"), min_size=1)
)
def test_chunking_preserves_pretokenization_boundaries(texts):
    encoder = ChunkEncoder(
        lambda chunks: [as_bytes(piece_lengths(c.decode())) for c in chunks]
    )
    actual = encoder.encode(pa.array(texts))
    assert [actual.row(row).tolist() for row in range(len(texts))] == list(
        map(piece_lengths, texts)
    )


def test_repeated_words_are_encoded_once_regardless_of_script_or_punctuation():
    encoded_chunks = []

    def encode_chunks(chunks: list[bytes]) -> list[bytes]:
        encoded_chunks.extend(chunk.decode() for chunk in chunks)
        return [as_bytes([0])] * len(chunks)

    ChunkEncoder(encode_chunks).encode(pa.array([" word, word. word", " мир мир мир"]))
    assert sorted(encoded_chunks) == [" word", " мир", ",", "."]


def make_recording_encoder(cache_misses: list[bytes], room: int) -> ChunkEncoder:
    """Return an encoder that uses each chunk's bytes as its token IDs and records cache misses."""

    def encode_chunks(chunks: list[bytes]) -> list[bytes]:
        cache_misses.extend(chunks)
        return [as_bytes(list(chunk)) for chunk in chunks]

    return ChunkEncoder(encode_chunks, room)


@pytest.mark.parametrize("room", [0, 300, 1 << 20])
@pytest.mark.parametrize("hashes", [None, 1, 5], ids=["own", "one", "five"])
def test_full_cache_and_hash_collisions_do_not_change_token_ids(
    monkeypatch, room, hashes
):
    def hash_with_collisions(texts, words) -> np.ndarray:
        return ~((words.ends - words.starts) % hashes << 32).astype(np.uint64)

    if hashes:
        monkeypatch.setattr("closebook.llm.chunks.hash_words", hash_with_collisions)
    encoder = make_recording_encoder([], room)
    texts = edge_case_texts()
    for batch in ([], [None], texts[:200], texts[100:], texts):
        encoded = encoder.encode(pa.array(batch, pa.string()))
        decoded = [
            bytes(encoded.row(row).tolist()).decode() for row in range(len(encoded))
        ]
        assert decoded == [text or "" for text in batch]


def test_words_are_cached_across_batches_until_cache_is_full():
    cache_misses = []
    words = [f" {number:04d}".encode() for number in range(1000)]
    encoder = make_recording_encoder(cache_misses, room=600 * (5 + 20 + 16))
    for batch in (words[:400], words[200:], words):
        encoder.encode(pa.array([b"".join(batch)]))
    assert cache_misses == words + words[600:]


def test_dataframe_encoding_matches_tiktoken_and_round_trips(
    spark, encoding, tokenizer_dir
):
    vocabulary = bpe.Vocabulary.load(spark, queries.RANK_FILE, str(tokenizer_dir))
    rows = [*enumerate(edge_case_texts()), (None, "twice"), (None, "twice")]
    docs_df = with_conflicting_columns(create_df(spark, rows))
    decoded_df = bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary)
    expected = (
        (doc_id, text or "", encoding.encode_ordinary(text or ""))
        for doc_id, text in rows
    )
    assert row_counter(
        decoded_df.select("doc_id", "decoded", "token_ids", "n_tokens")
    ) == row_counter(
        [
            (doc_id, text, as_bytes(tokens), len(tokens))
            for doc_id, text, tokens in expected
        ]
    )
    assert bpe.encode_and_decode(create_df(spark, []), vocabulary).collect() == []


@settings(deadline=None, database=None)
@given(
    st.integers(0, 700),
    st.integers(0, 32),
    st.integers(0, 32),
    st.sampled_from([0.01, 0.9, 1.0]),
)
def test_pfor_round_trip(count, typical_bits, outlier_bits, coverage):
    rng = np.random.default_rng(count)
    bits = np.where(rng.random(count) < 0.08, outlier_bits, typical_bits)
    values = rng.integers(0, 1 << bits).astype("<u4")
    assert np.array_equal(pfor.decode(pfor.encode(values, coverage))[:count], values)


def test_pfor_outliers_do_not_increase_block_bit_width():
    values = 1_000_000 + np.arange(128, dtype="<u4") % 8
    values[[5, 77]] += 60_000
    header_bytes = 7
    bit_plane_bytes = 3 * 16
    exception_bytes = 2 * (1 + 2)
    assert list(pfor.encode(values).lengths) == [
        header_bytes + bit_plane_bytes + exception_bytes
    ]


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_token_files_preserve_order_after_task_retry(
    spark, tokenizer_dir, tmp_path, monkeypatch, name
):
    def write_and_fail_first_attempt(*args):
        count = import_module("closebook.llm.token_files")._write_file(*args)
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() == 1
        ):
            raise ConnectionError("executor lost")
        return count

    monkeypatch.setattr(token_files, "_write_file", write_and_fail_first_attempt)
    monkeypatch.setattr(token_files, "_PORTION_BYTES", 5000)
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / name))
    rows = [
        *enumerate(edge_case_texts(), -5),
        (900, "twice"),
        (900, "twice"),
        (None, "last"),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, random.Random(3).sample(rows, len(rows)))
    )
    output_dir = str(tmp_path / "100% tokens")
    token_files.write_token_files(
        docs_df, output_dir, tokenizer.to_str(), file_tokens=300
    )

    ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for _, text in rows
    ]
    offsets = accumulate(map(len, ids), initial=0)
    stored_rows = token_files.read_token_files(spark, output_dir).collect()
    assert row_counter([row[:4] for row in stored_rows]) == row_counter(
        [
            (row[0], offset, len(tokens), as_bytes(tokens))
            for row, tokens, offset in zip(rows, ids, offsets)
        ]
    )
    with pa.OSFile(f"{output_dir}/{min(row.file for row in stored_rows)}") as file:
        assert (
            list(token_files.TokenFile(file).read(120, 140))
            == sum(ids[:40], [])[120:140]
        )
    with pytest.raises(FileExistsError):
        token_files.write_token_files(docs_df, output_dir, tokenizer.to_str())


def test_special_tokens_can_be_encoded_as_plain_text(tokenizer_dir, encoding):
    tokenizer_json = (tokenizer_dir / queries.TOKENIZER_FILE).read_text(
        encoding="utf-8"
    )
    ids = (
        token_files._build_encoder(tokenizer_json, True)(pa.array(ODD_TEXTS))
        .to_arrow()
        .to_pylist()
    )
    assert ids == [as_bytes(encoding.encode_ordinary(text or "")) for text in ODD_TEXTS]


def test_empty_input_produces_empty_token_stream(spark, tokenizer_dir, tmp_path):
    tokenizer_json = (tokenizer_dir / queries.TOKENIZER_FILE).read_text(
        encoding="utf-8"
    )
    token_files.write_token_files(create_df(spark, []), str(tmp_path), tokenizer_json)
    assert token_files.read_token_files(spark, str(tmp_path)).collect() == []


def test_query_digests_match_tiktoken_ids(spark, data_root, encoding):
    data_dir = data_root / "sf0.001"
    docs = pq.read_table(data_dir / "documents.parquet").sort_by("doc_id").to_pydict()
    ids = [encoding.encode_ordinary(text) for text in docs["text"]]

    def sha256(content: bytes) -> str:
        return hashlib.sha256(content).hexdigest()

    assert sorted(queries.bpe_round_trip(spark, str(data_dir)).collect()) == [
        (doc_id, len(tokens), sha256(as_bytes(tokens)), sha256(text.encode()))
        for doc_id, text, tokens in zip(docs["doc_id"], docs["text"], ids)
    ]
    offsets = accumulate((len(tokens) + 1 for tokens in ids), initial=0)
    assert sorted(queries.packed_tokens(spark, str(data_dir)).collect()) == [
        (doc_id, offset, len(tokens) + 1, zlib.crc32(as_bytes([*tokens, 0])))
        for doc_id, tokens, offset in zip(docs["doc_id"], ids, offsets)
    ]
