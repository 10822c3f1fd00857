"""Store a corpus as a single token id stream in patched frame-of-reference (PFOR) files.

Documents are range-partitioned and sorted, and each task tokenizes and writes its own partition,
so reading the files in name order yields the full stream. File layout::

    encoded blocks (see ``pfor``)
    block offsets, including the end offset of the last block (8 bytes each)
    per document: id (8), id validity flag (1), token count (8)
    footer: block count (8), document count (8), magic bytes PFORIDS1

The ``index`` table is written last and records each file's ``start`` offset in the stream. A
folder without it is an incomplete write.
"""

import json
import re
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, xxhash64
from tokenizers import Tokenizer

from closebook.llm import pfor
from closebook.llm.arrays import Ragged, lengths_to_offsets, iter_batch_slices
from closebook.llm.chunks import ID_TYPE, ChunkEncoder
from closebook.llm.columns import to_valid_utf8
from closebook.llm.tasks import (
    create_output_folder,
    rebatch_by_size,
    map_batches,
    resolve_task_folder,
)
from closebook.operators.ordered import scan_large_groups, sum_before
from closebook.operators.skew import shuffle_partitions, task_count
from closebook.storage.scratch import materialize
from closebook.task_files import create_file, open_file

_MAGIC = b"PFORIDS1"
_FOOTER = struct.Struct("<qq8s")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
_INDEX_NAME = "index"

_PORTION_BYTES = 2 << 20
_TOKEN_BATCH_SIZE = 1 << 18
_CHUNK_BATCH_SIZE = 512


def _uses_gpt2_pretokenizer(definition: dict) -> bool:
    """Return whether the tokenizer encodes unmodified bytes with ``ChunkEncoder``-safe splits."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not any(map(model.get, unsupported_options))
    )


@lru_cache(maxsize=1)
def _build_encoder(
    definition: str, spell_out_special: bool
) -> Callable[[pa.Array], Ragged]:
    """Build a function that encodes texts to token ids, cached per Python worker across tasks."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = spell_out_special

    def encode_batch(inputs: list, **options) -> Ragged:
        encodings = tokenizer.encode_batch_fast(
            inputs, add_special_tokens=False, **options
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
        )
        return Ragged(
            ids, lengths_to_offsets([len(encoding) for encoding in encodings])
        )

    def encode_unchunked(texts: pa.Array) -> Ragged:
        return encode_batch(texts.fill_null("").to_pylist())

    if not _uses_gpt2_pretokenizer(json.loads(definition)):
        return encode_unchunked

    # Byte-level tokens use one character per byte, so string length equals byte length.
    tokens = map(tokenizer.id_to_token, range(max(tokenizer.get_vocab().values()) + 1))
    token_lengths = np.array([len(token or "") for token in tokens])

    def encode_chunks(chunks: list[bytes]) -> Iterator[bytes]:
        for batch in batched(chunks, _CHUNK_BATCH_SIZE):
            ids = encode_batch(
                [[chunk.decode() for chunk in batch]], is_pretokenized=True
            ).values
            offsets = np.searchsorted(
                lengths_to_offsets(token_lengths[ids]),
                lengths_to_offsets(list(map(len, batch))),
            )
            yield from Ragged(ids, offsets).to_arrow().to_numpy(zero_copy_only=False)

    chunk_encoder = ChunkEncoder(encode_chunks)
    added_pattern = "|".join(
        re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()
    )

    def encode(texts: pa.Array) -> Ragged:
        """Encode in chunks, except texts with added tokens, which alter how nearby text splits."""
        ids = chunk_encoder.encode(texts)
        has_added = pc.match_substring_regex(texts, added_pattern)
        if not pc.any(has_added).as_py():
            return ids
        reencoded = encode_unchunked(texts.filter(has_added)).to_arrow()
        merged = pc.replace_with_mask(
            ids.to_arrow(), has_added.fill_null(False), reencoded
        )
        return Ragged.from_arrow(merged, ID_TYPE)

    return encode if added_pattern else chunk_encoder.encode


def _write_file(
    path: str,
    token_batches: Iterable[tuple[pa.Array, Ragged]],
    size: int,
    fit_ratio: float,
) -> int:
    """Write batches until the file reaches ``size`` tokens or input ends; return its token count."""
    block_sizes = []
    doc_entries = []
    n_tokens = 0
    remainder = np.empty(0, ID_TYPE)
    with create_file(path) as file:

        def write_blocks(ids: np.ndarray) -> None:
            blocks = pfor.encode(ids, fit_ratio)
            file.write(blocks.values)
            block_sizes.append(blocks.lengths)

        for doc_ids, ids in token_batches:
            has_id = doc_ids.is_valid().to_numpy(zero_copy_only=False)
            fields = [doc_ids.fill_null(0).to_numpy(), has_id, ids.lengths]
            doc_entries.append(np.rec.fromarrays(fields, dtype=_DOCUMENT_DTYPE))
            pending = np.concatenate([remainder, ids.values])
            aligned, remainder = np.split(
                pending, [len(pending) - len(pending) % pfor.BLOCK_SIZE]
            )
            for offset in range(0, len(aligned), _TOKEN_BATCH_SIZE):
                write_blocks(aligned[offset : offset + _TOKEN_BATCH_SIZE])
            n_tokens += len(ids.values)
            if n_tokens >= size:
                break
        write_blocks(remainder)

        block_offsets = lengths_to_offsets(np.concatenate(block_sizes))
        doc_index = np.concatenate(doc_entries)
        file.write(block_offsets.astype("<i8").tobytes() + doc_index.tobytes())
        file.write(_FOOTER.pack(len(block_offsets) - 1, len(doc_index), _MAGIC))
    return n_tokens


class TokenFile:
    """Reader for an open token file. Loads the index eagerly and the blocks on demand."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_start = file.size() - _FOOTER.size
        if footer_start < 0 or not (
            footer := file.read_at(_FOOTER.size, footer_start)
        ).endswith(_MAGIC):
            raise ValueError("not a whole token file")
        n_blocks, n_docs, _ = _FOOTER.unpack(footer)
        index_size = 8 * (n_blocks + 1) + _DOCUMENT_DTYPE.itemsize * n_docs
        index = file.read_at(index_size, footer_start - index_size)
        self._block_starts = np.frombuffer(index, "<i8", n_blocks + 1)
        doc_index = np.frombuffer(
            index, _DOCUMENT_DTYPE, offset=self._block_starts.nbytes
        )
        self.doc_ids = pa.array(doc_index["doc_id"].copy(), mask=~doc_index["has_id"])
        self.doc_starts = lengths_to_offsets(doc_index["n_tokens"])

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids in ``[start, stop)``, relative to the beginning of this file."""
        first_block, skip = divmod(start, pfor.BLOCK_SIZE)
        offsets = self._block_starts[
            first_block : (stop + pfor.BLOCK_SIZE - 1) // pfor.BLOCK_SIZE + 1
        ]
        encoded = np.frombuffer(
            self._file.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
        )
        return pfor.decode(Ragged(encoded, offsets - offsets[0]))[
            skip : skip + stop - start
        ]


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int = 0,
    file_tokens: int = 1 << 24,
    fit_ratio: float = 0.9,
    spell_out_special: bool = False,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write the ids in ``doc_id`` order.

    ``tokenizer`` is a JSON definition from the tokenizers library. No special tokens are added. A
    special token that appears in a text is encoded as its id, as in the library, unless
    ``spell_out_special`` is set, which treats it as plain text. ``path`` must be new or empty.
    Files roll over at a document boundary soon after ``file_tokens`` ids. ``fit_ratio`` is the
    fraction of a block's ids that must fit its bit width.

    A null or empty text produces only the end id. Rows are not deduplicated: null ids sort last,
    and ties on ``doc_id`` are broken deterministically by text.
    """
    folder = create_output_folder(docs.sparkSession, path)

    def tokenize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Array, Ragged]]:
        encode = _build_encoder(tokenizer, spell_out_special)
        for batch in rebatch_by_size(batches, "text", _PORTION_BYTES):
            ids = encode(batch["text"])
            terminated_ids = np.insert(ids.values, ids.offsets[1:], end_id)
            yield batch["doc_id"], Ragged(
                terminated_ids, lengths_to_offsets(ids.lengths + 1)
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        token_batches = tokenize_batches(batches)
        for file_index, first_batch in enumerate(token_batches):
            file_name = (
                f"tokens-{TaskContext.get().partitionId():08d}-{file_index:06d}.pfor"
            )
            n_tokens = _write_file(
                f"{folder}/{file_name}",
                chain([first_batch], token_batches),
                file_tokens,
                fit_ratio,
            )
            yield [[file_name], [n_tokens]]

    texts_df = docs.select(col("doc_id").cast("long"), to_valid_utf8().alias("text"))
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    sorted_df = texts_df.repartitionByRange(
        task_count(docs), *sort_keys
    ).sortWithinPartitions(*sort_keys, "text")
    files_df = materialize(
        map_batches(sorted_df, write_partition, "file string, n_tokens long")
    )
    index_df = scan_large_groups(files_df, [], ["file"], start=sum_before("n_tokens"))
    index_df.write.parquet(f"{folder}/{_INDEX_NAME}")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start``, ``n_tokens``, ``token_ids`` and ``file``.

    ``start`` is the document's token offset in the full stream. ``token_ids`` is binary, with one
    little-endian uint32 per id, including the end id.
    """
    folder = resolve_task_folder(spark, path).path

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{folder}/{entry['file']}") as file:
                reader = TokenFile(file)
                for doc_slice in iter_batch_slices(
                    reader.doc_starts, _TOKEN_BATCH_SIZE
                ):
                    offsets = reader.doc_starts[doc_slice.start : doc_slice.stop + 1]
                    ids = Ragged(
                        reader.read(offsets[0], offsets[-1]), offsets - offsets[0]
                    )
                    starts, file_names = entry["start"] + offsets[:-1], [
                        entry["file"]
                    ] * len(ids)
                    yield [
                        reader.doc_ids[doc_slice],
                        starts,
                        ids.lengths,
                        ids.to_arrow(),
                        file_names,
                    ]

    index_df = spark.read.parquet(f"{folder}/{_INDEX_NAME}")
    schema = "doc_id long, start long, n_tokens long, token_ids binary, file string"
    n_partitions = min(max(index_df.count(), 1), shuffle_partitions(index_df))
    return map_batches(
        index_df.repartitionByRange(n_partitions, "file"), read_partition, schema
    )
