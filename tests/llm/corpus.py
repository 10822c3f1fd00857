"""Helpers for small synthetic corpora, with the edge cases that every operator must handle."""

import random
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit, timestamp_seconds

from closebook.session import create_local_df

SCHEMA = "doc_id long, text string"

# Synthetic edge cases: texts that are empty, have no words, or mix scripts and unusual whitespace.
ODD_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "1234 !!! ...",
    "x",
    "It's  they'll   'd\n\n  two  spaces   and\x1c\x1d \x85 nul\x00here  ",
    "naïve café İSTANBUL ǅ 日本語のテキスト 🙂👩‍👩‍👧 é ٣٤٥ ²",
    "before <|endoftext|> after",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """block row others bucket cell node label seed doc score n_removed window serial curve
    shard token_ids has_letter n_words stratum shares cutoffs salt deviation talk index place
    weight total steps key spans""".split()


def split_words(text: str | None) -> list[str]:
    """Split a text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnoé"
) -> str:
    """Generate a text of random words, each up to twelve letters long."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 12))) for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with random ones."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = random_text(rng, 1, "uvwxyz")
    return " ".join(words)


def create_df(
    spark: SparkSession, rows: list[tuple], schema: str = SCHEMA
) -> DataFrame:
    """Create a DataFrame from the rows, coalesced to two partitions."""
    return create_local_df(spark, rows, schema).coalesce(2)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns whose names clash with internal ones or need quoting, or whose types are unusual."""
    extra_cols = {name: lit(name) for name in CONFLICTING_COLUMNS}
    extra_cols |= {"a.b c": create_map(lit(1), lit("one")), "nothing": lit(None)}
    return docs.withColumns(
        extra_cols | {"seen_at": timestamp_seconds(lit(1_700_000_000))}
    )


def row_counter(rows) -> Counter:
    """Return the rows of a DataFrame or list as a multiset, for order-insensitive comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
