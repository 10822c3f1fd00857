"""Test the pipeline from raw documents to token IDs, using a corpus with a case for each stage."""

import random

import numpy as np
from pyspark.sql.functions import length, lit, make_ym_interval

import corpus_pipeline
from closebook.session import map_concurrently
from tests.llm.corpus import (
    replace_random_words,
    create_df,
    random_text,
    row_counter,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, data_dir, texts: list[tuple], benchmark_items: list[tuple]):
    rows = [
        (doc_id, text, "en" if doc_id else None, None, text and len(text) or 0)
        for doc_id, text in texts
    ]
    docs = with_conflicting_columns(create_df(spark, rows, DOCUMENTS_SCHEMA)).drop(
        "nothing"
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    create_df(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_removes_only_its_target_cases(spark, encoding, tmp_path):
    rng = random.Random(11)
    base, passage, benchmark_item, unique_text, duplicate_text, null_id_text = (
        random_text(rng, n) for n in (150, 60, 20, 70, 30, 30)
    )
    texts = [
        (1, f"{base} {passage}"),
        (2, None),
        (3, ""),
        (4, "123 456"),
        (5, f"{replace_random_words(rng, base, 2)} {passage}"),
        (6, duplicate_text),
        (6, duplicate_text),
        (7, f"{passage}\n{unique_text}"),
        (8, passage),
        (9, f"{random_text(rng, 40)} {replace_random_words(rng, benchmark_item, 1)}"),
        (None, null_id_text),
    ]
    docs = write_tables(spark, tmp_path, texts, [(0, benchmark_item)])
    input_dtypes, results = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        results.append(sorted(docs.collect(), key=lambda row: row.doc_id or 0))

    assert [[row.doc_id for row in rows] for rows in results] == [
        [None, 1, 5, 6, 6, 7, 8, 9],
        [None, 1, 6, 7, 8, 9],
        [None, 1, 6, 7, 9],
        [None, 1, 6, 7],
        [None, 1, 6, 7],
    ]
    expected_texts = [null_id_text, texts[0][1], duplicate_text, unique_text]
    assert [(row.text, row.n_chars, row.n_removed) for row in results[-2]] == [
        (text, len(text), "n_removed") for text in expected_texts
    ]
    assert [list(np.frombuffer(row.token_ids, "<u4")) for row in results[-1]] == [
        encoding.encode_ordinary(text) for text in expected_texts
    ]
    assert [(row.lang, row.n_chars) for row in results[-1]] == [
        r[2:5:2] for r in results[-2]
    ]


def test_trains_on_all_labels_and_matches_short_benchmark_items(spark, tmp_path):
    # Synthetic sentences, one per language.
    texts = [
        "это совсем другой язык",
        "αυτή είναι άλλη γλώσσα",
        "两地相距多少公里",
        "שפה אחרת לגמרי",
    ]
    docs = create_df(
        spark,
        [(n, text, str(n), None, 0) for n, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )
    assert row_counter(
        corpus_pipeline.keep_known_languages(spark, docs, tmp_path)
    ) == row_counter(docs)
    write_tables(spark, tmp_path, [], [(0, "Совсем другой?"), (1, "相距多少")])
    decontaminated_df = corpus_pipeline.drop_contaminated(spark, docs, tmp_path)
    assert sorted(row.doc_id for row in decontaminated_df.collect()) == [1, 3]


def test_each_stage_handles_null_empty_and_very_long_texts(spark, encoding, tmp_path):
    rng = random.Random(12)
    vocabulary = random_text(rng, 3000).split()
    benchmark_item = random_text(rng, 20)
    long_text = " ".join(rng.choices(vocabulary, k=2_100_000))
    assert len(long_text.encode()) > 16_000_000
    texts = [
        (1, None),
        (2, ""),
        (2, ""),
        (None, " "),
        (3, long_text),
        (4, f"{long_text} {benchmark_item}"),
    ]
    docs = write_tables(spark, tmp_path, texts, [(0, benchmark_item)])
    docs = docs.withColumn("age", make_ym_interval(lit(1), lit(2)))

    def get_output_lengths(stage):
        result_df = stage(spark, docs, tmp_path).filter("age = INTERVAL 14 MONTHS")
        length_col = "n_tokens" if "n_tokens" in result_df.columns else length("text")
        return row_counter(result_df.select("doc_id", length_col))

    blank_rows = [(1, None), (2, 0), (2, 0), (None, 1)]
    long_row = (3, len(long_text))
    token_counts = [
        (doc_id, len(encoding.encode_ordinary(text or ""))) for doc_id, text in texts
    ]
    assert map_concurrently(
        spark, get_output_lengths, [stage for _, stage in corpus_pipeline.STAGES]
    ) == [
        row_counter([long_row, (4, len(texts[-1][1]))]),
        row_counter([*blank_rows, long_row]),
        row_counter([*blank_rows, long_row, (4, len(benchmark_item))]),
        row_counter([*blank_rows, long_row]),
        row_counter(token_counts),
    ]


def test_pipeline_handles_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
