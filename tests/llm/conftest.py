"""Fixtures for the public tokenizers used as reference implementations."""

import base64
import os
from pathlib import Path

import pytest
import tiktoken

# The GPT-2 split pattern.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder of the tokenizer files", pytrace=False
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def ranks(tokenizer_dir) -> dict[bytes, int]:
    lines = (tokenizer_dir / "byte_bpe_50k.tiktoken").read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@pytest.fixture(scope="session")
def encoding(ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "gpt2", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
