"""Queries that run each operator on a full table in a data directory and summarize the output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    get,
    lit,
    octet_length,
    posexplode,
    sha2,
    size,
)

from closebook.llm import (
    bpe,
    decontamination,
    hilbert,
    jaccard,
    language,
    mtree,
    quality,
    token_files,
    whitening,
)
from closebook.llm.substring_dedup import remove_repeated_words, normalize_whitespace
from closebook.llm.suffix_dedup import remove_repeated_bytes
from closebook.llm.vocabularies import read_tokenizer_file
from closebook.storage.scratch import materialize, output_folder

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout split. False for a null ``doc_id``."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    model = language.fit_language_model(docs.filter(~is_held_out()))
    predictions_df = language.identify_languages(docs, model)
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def packed_tokens(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files and read back each one's offset, length and checksum."""
    output_path = output_folder(spark, out_dir)
    tokenizer = read_tokenizer_file(spark, TOKENIZER_FILE, tokenizer_dir)
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), output_path, tokenizer
    )
    tokens_df = token_files.read_token_files(spark, output_path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per contaminated document and benchmark item that it overlaps."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_overlaps(docs, benchmark)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.75 on five-word shingles."""
    return jaccard.cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 inner product matches for every 50th embedding, quantised to 1/256."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", mtree.quantise(col("embedding"), 256).alias("vector")
    )
    return mtree.top_k(vectors.filter(col("vec_id") % 50 == 0), vectors, 5)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and decoded text."""
    vocabulary = bpe.Vocabulary.load(spark, RANK_FILE, tokenizer_dir)
    docs = read_table(spark, data_dir, "documents")
    return bpe.encode_and_decode(docs, vocabulary).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in an earlier document and return per-document statistics."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_bytes(docs).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in an earlier document and return per-document statistics."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    normalized_text = normalize_whitespace(coalesce("text", lit("")))
    return remove_repeated_words(docs).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of equal row count, clustered by language, source and size."""
    text = coalesce(col("text").cast("string"), lit(""))
    metadata_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        (octet_length(text).cast("long") + 16).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    sharded_df = hilbert.assign_shards(
        materialize(metadata_df),
        ["lang", "source", "size"],
        40,
        ["doc_id", "text_crc32", "size"],
    )
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules to each document, with per-language cutoffs from ``labels``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    signals_df = materialize(quality.add_quality_signals(docs).drop("text"))
    cutoffs = quality.calibrate_cutoffs(
        signals_df, read_table(spark, data_dir, "labels")
    )
    return quality.apply_quality_rules(signals_df, cutoffs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first eight whitened components of each embedding, one per row.

    Embeddings are quantised to 1/1024. Centring is exact, so the result is invariant to a constant
    offset. From a few million rows ``deviation`` can overflow a long, in which case it is null and
    ``wide_deviation`` holds the value.
    """
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    model = whitening.fit_whitening(vectors, components=8, scale=1024)
    whitened_df = materialize(whitening.whiten(vectors, model).drop("embedding"))
    error = whitening.identity_error(whitened_df, len(model.components))
    exploded_df = whitened_df.select(
        "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
    )
    return exploded_df.select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(model.count).cast("long").alias("n"),
        col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        get(lit(model.explained).cast("array<double>"), "place").alias("explained"),
        lit(error).alias("identity_error"),
        exploded_df["deviation"].alias("wide_deviation"),
    )
