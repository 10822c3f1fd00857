"""Test spaced-seed decontamination against a brute-force comparison of all window pairs."""

import random
from itertools import combinations

import numpy as np
import pytest
import regex

from closebook.llm import decontamination, queries
from closebook.llm.decontamination import OverlapSpec, drop_contaminated, find_overlaps
from tests.llm.corpus import (
    ODD_TEXTS,
    replace_random_words,
    create_df,
    random_text,
    row_counter,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"

# A synthetic question in a script that has no spaces between words.
CHINESE = "一辆汽车每小时行驶60公里，从甲地到乙地用了三小时，问两地相距多少公里？"

UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"
WORD = regex.compile(rf"(?=\p{{L}}){UNSPACED}|(?:(?!{UNSPACED})[\p{{L}}\p{{N}}])+")


def expected_overlap(text: str | None, item: str | None) -> tuple | None:
    doc_words, item_words = (
        [*map(hash, WORD.findall((t or "").lower()))] for t in (text, item)
    )
    if not 0 < (width := min(len(item_words), 13)) <= len(doc_words):
        return None
    mismatches = np.not_equal.outer(doc_words, item_words)
    num_rows, num_cols = np.subtract(mismatches.shape, width - 1)
    distances = sum(
        mismatches[n : n + num_rows, n : n + num_cols] for n in range(width)
    )
    hits = [
        (start, distances[start, item_start])
        for start, item_start in np.argwhere(13 * distances <= 2 * width)
    ]
    starts = {start for start, _ in hits}
    return hits and (
        len(starts),
        min(starts),
        max(starts) + width - 1,
        min(n for _, n in hits),
    )


@pytest.fixture(scope="module")
def tables() -> tuple[list, list]:
    rng = random.Random(4)
    items = [random_text(rng, length) for length in (40, 20, 13, 12, 8, 7)]
    texts = [
        f"{random_text(rng, 7)} {replace_random_words(rng, item, n)} x"
        for item in items
        for n in (0, 1, 2, 3, 7)
    ]
    texts += [
        items[0].upper().replace(" ", "”,\n"),
        " ".join(items[0].split()[5:17]),
        *ODD_TEXTS,
    ]
    items += [random_text(rng, 6), "Xylophone?", CHINESE, "𠀀𠀁かなไทย"]
    texts += [
        f"so {items[6]}",
        replace_random_words(rng, items[6], 1),
        "a xylophone",
        "xylophones",
        "a𠀀𠀁かなไทยb",
    ]
    texts += [CHINESE, f"请回答{CHINESE.replace('汽', '火')}谢谢", CHINESE[::-1]]
    docs = [
        *enumerate(texts),
        (0, texts[0]),
        (0, "clean, under the same id"),
        (None, items[1]),
    ]
    return docs, [
        *enumerate(items),
        (1, items[1]),
        (None, items[2]),
        (18, None),
        (19, ""),
    ]


@pytest.mark.parametrize(
    "shape",
    [OverlapSpec(13, 2), OverlapSpec(20, 4), OverlapSpec(8, 0), OverlapSpec(7, 1)],
    ids=str,
)
def test_masks_tolerate_all_allowed_substitutions(shape):
    for substituted_positions in combinations(range(shape.width), shape.substitutions):
        assert any(set(substituted_positions).isdisjoint(mask) for mask in shape.masks)


@pytest.mark.parametrize("large", [False, True], ids=["broadcast", "shuffled"])
def test_overlaps_match_brute_force(spark, tables, monkeypatch, as_if_large, large):
    if large:
        monkeypatch.setattr(decontamination, "_BROADCAST_WORDS", 0)
        monkeypatch.setattr(decontamination, "_MOST_BITS", 7)
    docs, items = tables
    pairs = (
        (d, i, expected_overlap(text, item))
        for d, text in set(docs)
        for i, item in set(items)
    )
    overlaps_df = find_overlaps(
        create_df(spark, docs), create_df(spark, items, ITEMS_SCHEMA)
    )
    assert row_counter(overlaps_df) == row_counter(
        [(d, i, *stats) for d, i, stats in pairs if stats]
    )


def test_drops_only_contaminated_rows(spark, tables):
    docs, items = tables
    clean_rows = [
        row
        for row in docs
        if not any(expected_overlap(row[1], item) for _, item in items)
    ]
    long_doc = (77, "filler " * 100_000 + items[1][1])
    input_df = with_conflicting_columns(create_df(spark, [*docs, long_doc]))
    result_df = drop_contaminated(input_df, create_df(spark, items, ITEMS_SCHEMA))
    assert result_df.dtypes == input_df.dtypes
    assert row_counter(result_df.select("doc_id", "text")) == row_counter(clean_rows)


def test_empty_documents_or_benchmark_have_no_overlaps(spark, tables):
    docs, items = tables
    assert (
        find_overlaps(
            create_df(spark, []), create_df(spark, items, ITEMS_SCHEMA)
        ).collect()
        == []
    )
    assert row_counter(
        drop_contaminated(create_df(spark, docs), create_df(spark, [], ITEMS_SCHEMA))
    ) == row_counter(docs)


def test_matches_short_and_unspaced_items_with_up_to_one_substitution(spark):
    rng = random.Random(5)
    seven_words = random_text(rng, 7)
    twelve_words = random_text(rng, 12)
    texts = [
        seven_words,
        replace_random_words(rng, twelve_words, 1),
        CHINESE.replace("甲", "丙"),
    ]
    items = create_df(
        spark, list(enumerate([seven_words, twelve_words, CHINESE])), ITEMS_SCHEMA
    )
    overlaps_df = find_overlaps(create_df(spark, list(enumerate(texts))), items)
    assert sorted(overlaps_df.select("doc_id", "item_id").collect()) == [
        (0, 0),
        (1, 1),
        (2, 2),
    ]


def test_chunking_long_texts_preserves_overlaps(spark, tables):
    rng = random.Random(6)
    items = [tables[1][n] for n in (1, 5, 8)]
    passages = [text for _, text in items] + [random_text(rng, 300)] * 3
    docs = [
        (1, " ".join(rng.choices(passages, k=800))),
        (2, f"{'w' * 600_000} {passages[1]}"),
    ]
    pairs = (
        (d, i, expected_overlap(text, item)) for d, text in docs for i, item in items
    )
    overlaps_df = find_overlaps(
        create_df(spark, docs), create_df(spark, items, ITEMS_SCHEMA)
    )
    assert row_counter(overlaps_df) == row_counter(
        [(d, i, *stats) for d, i, stats in pairs if stats]
    )


def test_benchmark_overlaps_query_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    docs = queries.read_table(spark, data_dir, "documents").collect()
    items = queries.read_table(spark, data_dir, "benchmark").collect()
    pairs = (
        (d.doc_id, i.item_id, expected_overlap(d.text, i.text))
        for d in docs
        for i in items
    )
    expected = [(d, i, *stats) for d, i, stats in pairs if stats]
    assert expected and row_counter(
        queries.benchmark_overlaps(spark, data_dir)
    ) == row_counter(expected)
