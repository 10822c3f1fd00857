"""Join helpers that tolerate skew from hot keys, such as fleet customers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from closebook.operators.skew import fits_broadcast, find_hot_keys, shuffle_partitions

_SALTS_PER_TASK = 16

# Maximum Bloom filter size in 64-bit words. Bounds the broadcast regardless of the key count.
_BLOOM_FILTER_WORDS = 1 << 21


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join using null-safe equality, keeping only the key columns of ``left``."""
    key_aliases = {key: f"_other{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    id_col: str,
    source: DataFrame | None = None,
) -> DataFrame:
    """Left join a lookup table that is unique on the join key.

    A small table is broadcast. Otherwise hot keys are salted by ``id_col`` to spread their rows
    across tasks, and the lookup row is replicated for each salt. If given, hot keys are detected in
    ``source``, the stored data that ``df`` derives from, to avoid computing ``df`` twice.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), key, "left")
    hot_keys = find_hot_keys(df if source is None else source, [key])
    if hot_keys is None:
        return df.join(lookup_df, key, "left")

    # Salt in proportion to each key's share, so the lookup table grows by only a few rows per task.
    tasks_per_key = col("_share") * shuffle_partitions(df)
    num_salts = coalesce(ceil(tasks_per_key * _SALTS_PER_TASK), lit(1))
    row_salt = pmod(F.hash(id_col), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    salted_df, replicated_df = (
        join_null_safe(side, broadcast(hot_keys), [key], "left").withColumn(
            "_salt", salt
        )
        for side, salt in ((df, row_salt), (lookup_df, all_salts))
    )
    return salted_df.join(replicated_df, [key, "_salt"], "left").drop("_salt", "_share")


def filter_to_key_range(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to the min/max key range of ``keys_df``. Supports predicate pushdown."""
    min_key, max_key = keys_df.agg(F.min(key), F.max(key)).first()
    return df.filter(col(key).between(lit(min_key), lit(max_key)))


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key is in the stored table ``keys_df``, without shuffling ``df``.

    Keys too large to broadcast go into a Bloom filter with three bits per key, so the result may
    include false positives.
    """
    keys = keys_df.select(key)
    if fits_broadcast(keys):
        return df.join(broadcast(keys), key, "left_semi")
    word_index = pmod(xxhash64(key), lit(_BLOOM_FILTER_WORDS))
    bitmask = expr(
        " | ".join(f"shiftleft(1L, hash({seed}, {key}))" for seed in range(3))
    )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        bitmask.bitwiseAND(col("_bits")) == bitmask
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")
