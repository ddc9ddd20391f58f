"""Tests for substring deduplication."""

import random
from hashlib import sha256

import pytest

from larder.llm.queries import repeated_passages
from larder.llm.substrings import remove_duplicate_substrings
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    documents,
    numbered_words,
    split_words,
    expected_remaining_words,
)
from tests.support import rows_of

PASSAGE = numbered_words("p", 20)


def test_removes_later_duplicates_and_preserves_remaining_whitespace(spark):
    texts = [
        f"first {PASSAGE} end",
        f"a\n\nb {PASSAGE.replace(' ', chr(9))}\n c  d",
        numbered_words("p", 19),
        PASSAGE,
    ]
    result = (
        remove_duplicate_substrings(make_corpus(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (row.text, row.n_words, row.n_removed, row.removed_spans) for row in result
    ] == [
        (texts[0], 22, 0, []),
        ("a\n\nb c  d", 24, 20, [(2, 20)]),
        (texts[2], 19, 0, []),
        ("", 20, 20, [(0, 20)]),
    ]


def test_finds_duplicate_when_anchors_first_occur_in_partial_matches(spark):
    words = PASSAGE.split()
    texts = [
        " ".join(["x", *words[:19], "y"]),
        " ".join(["z", *words[1:], "w"]),
        PASSAGE,
        PASSAGE,
    ]
    assert rows_of(
        remove_duplicate_substrings(make_corpus(spark, texts)), "doc_id", "n_removed"
    ) == [(0, 0), (1, 0), (2, 0), (3, 20)]


@pytest.mark.parametrize(
    ("min_words", "anchor_words", "alphabet"),
    [(20, 8, "ab"), (6, 2, "abcd"), (3, 3, "abcdefghij")],
)
def test_matches_brute_force_on_dense_overlapping_duplicates(
    spark, min_words, anchor_words, alphabet
):
    rng = random.Random(min_words)
    texts = list(EDGE_CASE_TEXTS)
    for _ in range(250):
        copied_words = split_words(rng.choice(texts))[rng.randrange(10) :][
            : rng.randrange(45)
        ]
        padding = [rng.choices(alphabet, k=rng.randrange(30)) for _ in range(2)]
        texts.append(
            rng.choice([" ", "\n", "  "]).join(padding[0] + copied_words + padding[1])
        )
    rng.shuffle(texts)
    result = remove_duplicate_substrings(
        make_corpus(spark, texts), min_words, anchor_words
    )
    assert {
        row.doc_id: split_words(row.text) for row in result.collect()
    } == expected_remaining_words(dict(enumerate(texts)), min_words)


def test_very_long_texts_and_high_frequency_passage(spark):
    long_text = numbered_words("long", 500_000)
    texts = [
        long_text,
        f"{'w' * 2_000_000} {long_text} tail",
        "same " * 50_000,
        *(f"own{n} {PASSAGE}" for n in range(600)),
    ]
    removed_counts = [
        count
        for _, count in rows_of(
            remove_duplicate_substrings(make_corpus(spark, texts)),
            "doc_id",
            "n_removed",
        )
    ]
    assert removed_counts == [0, 500_000, 49_999, 0] + [20] * 599


def test_null_and_duplicate_ids_and_column_name_collisions(spark):
    other = numbered_words("q", 20)
    rows = [
        (None, PASSAGE),
        (5, PASSAGE),
        (5, PASSAGE),
        (6, None),
        (7, ""),
        (8, f"{other} a"),
        (8, f"{other} b"),
    ]
    result = remove_duplicate_substrings(
        support.with_clashing_columns(documents(spark, rows), "n_words")
    )
    assert rows_of(result, "doc_id", "n_removed") == [
        (5, 0),
        (5, 0),
        (6, 0),
        (7, 0),
        (8, 0),
        (8, 20),
        (None, 20),
    ]
    assert rows_of(result.where("n_words = 0"), "doc_id", "text") == [
        (6, None),
        (7, ""),
    ]
    support.assert_columns_untouched(result)


def test_empty_table(spark):
    assert remove_duplicate_substrings(make_corpus(spark, [])).isEmpty()


def test_report_on_sample_data(spark, small_data):
    texts = support.sample_texts(small_data)
    expected = [
        (
            doc_id,
            n_words := len(split_words(texts[doc_id])),
            n_words - len(remaining),
            sha256(" ".join(remaining).encode()).hexdigest(),
        )
        for doc_id, remaining in expected_remaining_words(texts).items()
    ]
    assert rows_of(repeated_passages(spark, small_data)) == expected
