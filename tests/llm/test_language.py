"""Test hyperdimensional language identification: vector encoding, accuracy and edge cases."""

import math
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from closebook.llm import language, queries
from closebook.llm.language import (
    TextVectorizer,
    identify_languages,
    filter_known_languages,
    fit_language_model,
)
from tests.llm.corpus import ODD_TEXTS, create_df, row_counter, with_conflicting_columns

LABELLED_SCHEMA = "doc_id long, text string, lang string"
ENGLISH = "the cat sat on the mat with the hat"
GERMAN = "die Katze saß auf der Mütze"


def reference_bundle(vectorizer: TextVectorizer, text: str | None) -> np.ndarray:
    letters = "".join(c.lower()[0] if c.isalpha() else " " for c in text or "")
    normalized = re.sub(" +", " ", f" {letters} ") if letters.strip() else ""
    bits = vectorizer.letter_bits(np.array(list(map(ord, normalized)), int)).view(
        np.uint8
    )
    signs = 1 - 2 * np.unpackbits(bits, axis=1).astype(int)
    total = np.zeros(vectorizer.dimensions)
    for end in range(vectorizer.gram - 1, len(normalized)):
        total += np.prod(
            [np.roll(signs[end - n], 64 * n) for n in range(vectorizer.gram)], axis=0
        )
    return total


@pytest.mark.parametrize("slice_bytes", [1, 7, language.PORTION_BYTES])
@pytest.mark.parametrize("gram", [1, 3])
def test_text_vector_is_sum_of_bound_and_permuted_letter_vectors(
    gram, slice_bytes, monkeypatch
):
    monkeypatch.setattr(language, "PORTION_BYTES", slice_bytes)
    high_cardinality_text = "".join(map(chr, range(0x4E00, 0x5200)))
    vectorizer = TextVectorizer(256, gram)
    texts = [*ODD_TEXTS, ENGLISH, high_cardinality_text]
    vectors = vectorizer.bundle(pa.array(texts), np.arange(len(texts)))
    assert np.array_equal(
        vectors, [reference_bundle(vectorizer, text) for text in texts]
    )


def test_prototypes_and_scores_match_reference(spark):
    vectorizer = TextVectorizer(256)
    texts_by_lang = {
        "de": [GERMAN, "noch ein Satz", GERMAN],
        "en": [ENGLISH, ODD_TEXTS[5], None],
    }
    labelled_df = create_df(
        spark,
        [(0, text, lang) for lang in texts_by_lang for text in texts_by_lang[lang]],
        LABELLED_SCHEMA,
    )
    model = fit_language_model(labelled_df, vectorizer)
    prototypes = [
        sum(reference_bundle(vectorizer, text) for text in texts)
        for texts in texts_by_lang.values()
    ]
    assert np.array_equal(model.prototypes, prototypes)

    input_rows = list(enumerate(["that hat", "die Mütze", "x", *ODD_TEXTS[5:]]))
    for row in identify_languages(create_df(spark, input_rows), model).collect():
        vector = reference_bundle(vectorizer, row.text)
        cosines = [
            vector @ prototype / math.hypot(*vector) / math.hypot(*prototype)
            for prototype in prototypes
        ]
        assert row.lang_pred == list(texts_by_lang)[np.argmax(cosines)]
        assert row.score == pytest.approx(max(*cosines, 0))
    with pytest.raises(ValueError, match="more than 1 values"):
        fit_language_model(labelled_df, most_languages=1)


def test_accuracy_on_held_out_documents(spark, data_root):
    docs = pq.read_table(data_root / "sf0.01/documents.parquet").to_pydict()
    lang_by_id = dict(zip(docs["doc_id"], docs["lang"]))
    rows = queries.predicted_languages(spark, str(data_root / "sf0.01")).collect()

    assert sorted(row.doc_id for row in rows) == sorted(lang_by_id)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [row.lang_pred == lang_by_id[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.98
    )


def test_handles_edge_case_rows_ties_and_unknown_scripts(spark):
    labelled_rows = [
        (1, ENGLISH, "en"),
        (2, GERMAN, "de"),
        (2, GERMAN, "gsw"),
        (3, "zzz", None),
    ]
    model = fit_language_model(
        create_df(
            spark, [*labelled_rows, (4, None, "xx"), (5, "12", "yy")], LABELLED_SCHEMA
        )
    )
    assert model.languages == ("de", "en", "gsw")

    mostly_german = f"{ENGLISH} " * 10_000 + f"{GERMAN} " * 60_000
    known_language_rows = [
        (None, "THE HAT!!"),
        (1, mostly_german),
        (2, "Katze"),
        (2, "Katze"),
    ]
    docs = with_conflicting_columns(
        create_df(spark, known_language_rows + [(3, text) for text in ODD_TEXTS[:4]])
    )
    predictions_df = identify_languages(docs, model)
    assert row_counter(
        predictions_df.selectExpr("doc_id", "lang_pred", "score > 0")
    ) == {
        (None, "en", True): 1,
        (1, "de", True): 1,
        (2, "de", True): 2,
        (3, "und", False): 4,
    }
    unknown_script_df = with_conflicting_columns(
        create_df(spark, [(4, "это совсем другой язык")])
    )
    filtered_df = filter_known_languages(docs.union(unknown_script_df), model)
    assert filtered_df.dtypes == docs.dtypes
    assert row_counter(filtered_df.select("doc_id", "text")) == row_counter(
        known_language_rows
    )


def test_empty_model_predicts_undetermined_and_keeps_docs_with_words(spark):
    model = fit_language_model(create_df(spark, [], LABELLED_SCHEMA))
    docs = create_df(spark, [(1, ENGLISH), (2, None)])
    assert row_counter(
        identify_languages(docs, model).select("lang_pred", "score")
    ) == {("und", 0): 2}
    assert row_counter(filter_known_languages(docs, model)) == row_counter(
        [(1, ENGLISH)]
    )
    assert identify_languages(create_df(spark, []), model).collect() == []
