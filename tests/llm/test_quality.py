"""Tests for text quality signals, the label model and quality scoring."""

import random

import numpy as np
import pytest

from larder.llm.quality import BAD, GOOD, LabelModel, score_quality
from larder.llm.queries import quality_verdicts
from larder.llm.signals import SIGNALS, with_signals
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    base_counts,
    make_corpus,
    documents,
    numbered_words,
    prose,
)
from tests.support import rows_of

BASE_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def test_computes_all_signals_for_known_text(spark):
    text = "Aé b 12\n \nAé b 12\n \n| c&d. Why?"
    assert rows_of(with_signals(make_corpus(spark, [text])), *SIGNALS) == [
        (9, 19, 2, 1, 6, 3, 6, 5, 4, 3, 4, 2)
    ]


def test_signals_match_brute_force(spark):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices(["a ", "b ", "é#", "\n", " ", "\r"], k=rng.randrange(60)))
        for _ in range(300)
    ]
    texts += [*EDGE_CASE_TEXTS, prose(1, 20_000) * 2, "x" * 3_000_000]
    expected = [(doc_id, *base_counts(text)) for doc_id, text in enumerate(texts)]
    assert (
        rows_of(with_signals(make_corpus(spark, texts)), "doc_id", *BASE_COUNT_COLUMNS)
        == expected
    )


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(1)
    accuracy_on_good = np.array([0.99, 0.9, 0.8, 0.95, 0.6])
    accuracy_on_bad = np.array([0.7, 0.9, 0.6, 0.3, 0.5])
    is_good = rng.random((100_000, 1)) < 0.7
    is_correct = rng.random((len(is_good), 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, GOOD, BAD) * (
        rng.random(is_correct.shape) < 0.8
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)


def test_document_is_kept_with_one_bad_vote_and_rejected_with_several(spark):
    # Deliberately corrupted copies of synthetic prose.
    corrupted = [
        prose(100).upper(),
        prose(101).replace(" ", " | "),
        prose(102).replace(" ", "$$$ "),
    ]
    scored_rows = (
        score_quality(make_corpus(spark, [*corrupted, *map(prose, range(30))]))
        .orderBy("doc_id")
        .collect()
    )
    assert scored_rows[0].votes.count(BAD) == 1
    assert [row.kept for row in scored_rows] == [True, False, False] + [True] * 30


def test_base_filter_thresholds_and_edge_cases(spark):
    repeated_text = f"{numbered_words('r', 15)} stop {numbered_words('r', 15)}"
    rows = [
        (1, numbered_words("w", 49), True),
        (2, numbered_words("w", 50), False),
        (3, f"{repeated_text} {numbered_words('w', 29)}", False),
        (4, f"{repeated_text} {numbered_words('w', 28)}", True),
        (5, "", True),
        (5, "", True),
        (None, None, True),
    ]
    scored_df = score_quality(
        support.with_clashing_columns(
            documents(spark, rows), "kept", "n_words", "votes"
        )
    )
    assert rows_of(scored_df, "doc_id", "base_failed") == [
        (doc_id, failed) for doc_id, _, failed in rows
    ]
    assert scored_df.where("base_failed AND kept").isEmpty()
    support.assert_columns_untouched(scored_df)


def test_empty_table(spark):
    assert score_quality(make_corpus(spark, [])).isEmpty()


def test_report_on_sample_data_matches_held_out_labels(spark, small_data):
    texts = support.sample_texts(small_data)
    report = {row.doc_id: row for row in quality_verdicts(spark, small_data).collect()}
    assert {doc_id: row[1:6] for doc_id, row in report.items()} == {
        n: base_counts(text) for n, text in texts.items()
    }
    labels = [
        label
        for label in support.sample_rows(small_data, "labels")
        if not report[label["doc_id"]].base_failed
    ]
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    report[row["doc_id"]].kept == quality
                    for row in labels
                    if row["quality"] == quality
                ]
            )
            >= 0.99
        )
