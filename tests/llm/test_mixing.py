"""Tests for source mixing by weighted fair queueing, and the running totals it uses."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from larder.llm import mixing
from larder.llm.ordering import with_running_totals
from larder.llm.queries import source_mix
from tests.llm import support
from tests.support import assert_results_equal, make_df, rows_of

SCHEMA = "doc_id long, text string, source string"


def make_weights(spark, weights: dict):
    return make_df(spark, "source string, weight double", weights.items())


@pytest.mark.parametrize("by", [[], ["group"]])
def test_running_totals_match_window_sum(spark, by):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 5 + [None, None, "a", f"rare{n}"]), n, rng.randrange(9))
        for n in range(500)
    ]
    df = make_df(spark, "group string, step long, amount long", rows)
    expected = df.withColumn(
        "total", F.sum("amount").over(Window.partitionBy(*by).orderBy(desc("step")))
    )
    assert_results_equal(
        with_running_totals(df, [desc("step")], {"total": col("amount")}, by), expected
    )


def test_mix_follows_weights_and_redistributes_exhausted_source_share(spark):
    sources = ["large"] * 600 + ["medium"] * 380 + [None] * 20
    df = make_df(
        spark, SCHEMA, [(n, "two words", source) for n, source in enumerate(sources)]
    )
    weights = make_weights(spark, {"large": 1.0, "medium": 3.0, None: 4.0})
    schedule = rows_of(
        mixing.mix_documents(df, weights), "position", "source", "epoch", "doc_id"
    )

    assert [row[0] for row in schedule] == list(range(1000))
    assert Counter(row[1] for row in schedule[:80]) == {
        "large": 10,
        "medium": 30,
        None: 40,
    }
    assert Counter(row[1] for row in schedule) == {
        "large": 235,
        "medium": 705,
        None: 60,
    }
    epochs = [
        [row[3] for row in schedule if row[1:3] == (None, epoch)] for epoch in range(3)
    ]
    assert all(sorted(epoch) == list(range(980, 1000)) for epoch in epochs)
    assert len({*map(tuple, epochs), tuple(range(980, 1000))}) == 4

    repartitioned_mix = mixing.mix_documents(df.repartition(5), weights)
    assert (
        rows_of(repartitioned_mix, "position", "source", "epoch", "doc_id") == schedule
    )
    targets = mixing.source_targets(mixing.build_schedule_entries(df), weights, 2000)
    assert rows_of(targets, "source", "target") == [
        ("large", 470.0),
        ("medium", 1410.0),
        (None, 120.0),
    ]


def test_weights_rotate_in_code_point_order_with_null_last(spark):
    sources = make_df(
        spark, "source string", [["b"], [None], ["é"], ["B"], ["a10"], ["a9"], ["b"]]
    )
    expected = [
        ("B", 1.0),
        ("a10", 2.0),
        ("a9", 3.0),
        ("b", 1.0),
        ("é", 2.0),
        (None, 3.0),
    ]
    assert rows_of(mixing.rotating_weights(sources, (1, 2, 3))) == expected


def test_handles_edge_case_rows_when_budget_exceeds_corpus_size(spark):
    rows = [
        (1, None, "a"),
        (2, " ", "a"),
        (3, "x", "a"),
        (3, "x", "a"),
        (4, "y " * 500_000, "a"),
        (None, "z", "a"),
    ]
    df = make_df(spark, SCHEMA, [*rows, (5, "no weight", "b"), (6, "unlisted", "c")])
    weights = make_weights(spark, {"a": 1.0, "b": 0.0})
    mixed = mixing.mix_documents(
        support.with_clashing_columns(df, "epoch", "weight"),
        weights,
        10**9,
        max_epochs=2,
    )
    assert rows_of(mixed, "doc_id", "epoch") == [
        (3, 0),
        (3, 0),
        (3, 1),
        (3, 1),
        (4, 0),
        (4, 1),
        (None, 0),
        (None, 1),
    ]
    support.assert_columns_untouched(mixed)


def test_empty_table(spark, tmp_path):
    make_df(spark, SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert source_mix(spark, str(tmp_path)).isEmpty()


def test_source_mix_on_sample_data(spark, small_data):
    sizes = {
        doc_id: len(support.split_words(text))
        for doc_id, text in support.sample_texts(small_data).items()
    }
    report = source_mix(spark, small_data).toPandas()
    assert sorted(zip(report.doc_id, report["size"])) == list(sizes.items())
    assert set(report.taken / report["size"]) <= {0, 1, 2, 3}
    source_totals = report.groupby(["source", "source_size", "target"], as_index=False)[
        ["size", "taken"]
    ].sum()
    assert list(source_totals.source_size) == list(source_totals["size"])
    assert source_totals.target.sum() == pytest.approx(sum(sizes.values()))
    assert 0 <= sum(sizes.values()) - source_totals.taken.sum() < max(sizes.values())
    assert (source_totals.taken - source_totals.target).abs().max() < max(
        sizes.values()
    )
