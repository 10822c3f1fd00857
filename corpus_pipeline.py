"""From raw documents to token ids: identify, deduplicate, decontaminate and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the source table directory, and
processes the full output of the previous stage. All stages preserve their input columns, and the
last adds the token ids. Every stage handles nulls in any column, duplicate rows, extra columns and
empty input, and processes very long texts without truncation, as documented by its operator.

    spark-submit corpus_pipeline.py SOURCES OUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from closebook.llm import bpe, decontamination, jaccard, language
from closebook.llm.columns import pack_columns, select_with_added, unpack_columns
from closebook.llm.queries import RANK_FILE, read_table
from closebook.llm.substring_dedup import remove_repeated_words
from closebook.session import session_builder
from closebook.storage.scratch import materialize

# Executor heap usage peaks by the last stage, so the encoder uses a smaller word cache.
_ENCODER_CACHE_SIZE = 16 << 20


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the labelled languages.

    Language prototypes are fitted on all available labels. If there are no labels, every text
    containing a letter is kept.
    """
    return language.filter_known_languages(docs, language.fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate group. Texts without words are all kept."""
    return jaccard.keep_first_of_similar(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that also occur in a document with a lower id.

    ``n_chars`` is recomputed for shortened documents, and documents with every word removed are
    dropped. All other rows, including those with a null text or id, are unchanged.
    """
    passthrough_cols = [name for name in docs.columns if name != "text"]
    deduped_df = remove_repeated_words(
        docs.select("doc_id", "text", pack_columns(passthrough_cols).alias("others"))
    )
    is_shortened = col("n_removed") > 0
    columns = dict.fromkeys(docs.columns, col("text")) | unpack_columns(
        "others", passthrough_cols
    )
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(is_shortened, length).otherwise(columns["n_chars"])
    return select_with_added(
        deduped_df.filter(~is_shortened | (col("n_removed") < col("n_words"))),
        columns,
        [],
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table. Null texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the ``token_ids`` and ``n_tokens`` columns. Null or empty texts produce no tokens."""
    return bpe.encode(docs, bpe.Vocabulary.load(spark, RANK_FILE), _ENCODER_CACHE_SIZE)


STAGES = [
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_level_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out_dir", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(session_builder("corpus pipeline").getOrCreate(), args.data_dir).write.parquet(
        args.out_dir
    )


if __name__ == "__main__":
    main()
