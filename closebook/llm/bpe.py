"""Byte-level BPE encoding and streaming decoding of DataFrames, without a shuffle.

Token ids are stored in a binary column as little-endian unsigned 32-bit integers. Data loaders can
memory-map this format, and it is much cheaper for Spark to process than an array column.
"""

import base64
from dataclasses import dataclass, field
from functools import cached_property, partial

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from closebook.llm.arrays import Ragged
from closebook.llm.chunks import ID_TYPE, CACHE_BYTES, ChunkEncoder
from closebook.llm.columns import to_valid_utf8
from closebook.llm.tasks import get_worker_cached, with_computed_columns
from closebook.llm.transducer import StreamDecoder, Transducer
from closebook.llm.vocabularies import read_tokenizer_file

# GPT-2 pre-tokenization pattern. Each match is encoded independently.
_PRETOKENIZE_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_DECODE_BATCH_SIZE = 1024
_PORTION_BYTES = 2 << 20


@dataclass(frozen=True)
class Vocabulary:
    """Contents of a BPE rank file: one line per token, with its base64-encoded bytes and rank."""

    lines: str = field(repr=False)

    @classmethod
    def load(
        cls, spark: SparkSession, name: str, folder: str | None = None
    ) -> "Vocabulary":
        """Read a rank file from ``folder``, which defaults to ``TOKENIZER_DIR``."""
        return cls(read_tokenizer_file(spark, name, folder))

    def ranks(self) -> dict[bytes, int]:
        """Map each token to its rank, which is also its token id."""
        pairs = (line.split() for line in self.lines.splitlines() if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in pairs}


class _Codec:
    def __init__(self, vocabulary: Vocabulary, room: int):
        self._ranks, self._room = vocabulary.ranks(), room
        self._tokens = {rank: token for token, rank in self._ranks.items()}

    @cached_property
    def encoder(self) -> ChunkEncoder:
        encode_piece = Transducer(self._ranks).encode

        def encode_chunk(chunk: bytes) -> bytes:
            return b"".join(
                [
                    encode_piece(p.encode())
                    for p in _PRETOKENIZE_PATTERN.findall(chunk.decode())
                ]
            )

        return ChunkEncoder(partial(map, encode_chunk), self._room)

    def decode(self, ids: Ragged) -> list[str]:
        decoder, texts = StreamDecoder(self._tokens), []
        for row in map(ids.row, range(len(ids))):
            batch_starts = range(0, len(row), _DECODE_BATCH_SIZE)
            parts = [
                decoder.feed(row[i : i + _DECODE_BATCH_SIZE].tolist())
                for i in batch_starts
            ]
            texts.append("".join(parts) + decoder.finish())
        return texts


def _build_codec(vocabulary: Vocabulary, room: int = CACHE_BYTES) -> _Codec:
    """Return a codec cached per Python worker, so later tasks reuse its transducer transitions."""
    return get_worker_cached(_Codec, vocabulary, room)


def encode(
    docs: DataFrame, vocabulary: Vocabulary, room: int = CACHE_BYTES
) -> DataFrame:
    """Tokenize each row's full ``text``, duplicates included, adding ``token_ids`` and ``n_tokens``.

    Null or empty text produces no ids. Special tokens are treated as ordinary text. A very long
    text is encoded in its own batch, using memory proportional to its word count. ``room`` is the
    size in bytes of each worker's cache of encoded words; it affects speed but never the output.
    """

    def encode_batch(texts: pa.Array) -> list:
        ids = _build_codec(vocabulary, room).encoder.encode(texts)
        return [ids.to_arrow(), ids.lengths]

    schema = "token_ids binary, n_tokens long"
    return with_computed_columns(
        docs, to_valid_utf8(), encode_batch, schema, _PORTION_BYTES
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``token_ids`` into a ``decoded`` text column.

    Null ids decode to an empty string. Unknown ids and incomplete UTF-8 sequences become U+FFFD.
    """

    def decode_batch(ids: pa.Array) -> list:
        return [_build_codec(vocabulary).decode(Ragged.from_arrow(ids, ID_TYPE))]

    return with_computed_columns(df, col("token_ids"), decode_batch, "decoded string")


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and then decode in one Python worker, so the round trip can be verified as lossless."""

    def round_trip_batch(texts: pa.Array) -> list:
        codec = _build_codec(vocabulary)
        ids = codec.encoder.encode(texts)
        return [ids.to_arrow(), ids.lengths, codec.decode(ids)]

    schema = "token_ids binary, n_tokens long, decoded string"
    return with_computed_columns(
        docs, to_valid_utf8(), round_trip_batch, schema, _PORTION_BYTES
    )
