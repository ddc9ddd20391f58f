"""Tests for splitting chat conversations into context windows. All conversations are synthetic."""

import random
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from larder.llm.chat import (
    TEMPLATE_TOKENS,
    format_windows,
    extract_loss_texts,
    parse_turns,
)
from tests.llm import support
from tests.support import make_df

SCHEMA = "conv_id long, turn long, role string, text string, cost long"


def collect_windows(turns, **options) -> list:
    windows = format_windows(
        turns, text_tokens=col("cost") - TEMPLATE_TOKENS, **options
    )
    parsed_cols = {
        "turns": parse_turns(col("text")),
        "targets": extract_loss_texts(col("text"), col("loss_spans")),
    }
    return windows.withColumns(parsed_cols).orderBy("conv_id", "first_turn").collect()


def test_system_turn_and_history_are_repeated_but_excluded_from_loss(spark):
    turns = [
        ("system", "s"),
        *((role, f"{role[0]}{n}") for n in (1, 2, 3) for role in ("user", "assistant")),
    ]
    df = make_df(
        spark, SCHEMA, [(1, index, *turn, 10) for index, turn in enumerate(turns)]
    )
    first, second = collect_windows(df, max_tokens=50, history_tokens=10)
    assert ([turn.text for turn in first.turns], first.targets) == (
        ["s", "u1", "a1", "u2", "a2"],
        ["a1", "a2"],
    )
    assert (
        second.first_turn,
        second.n_repeated,
        second.n_tokens,
        second.loss_spans,
    ) == (5, 2, 40, [(118, 2)])
    assert second.text == (
        "<|im_start|>system\ns<|im_end|>\n<|im_start|>assistant\na2<|im_end|>\n"
        "<|im_start|>user\nu3<|im_end|>\n<|im_start|>assistant\na3<|im_end|>\n"
    )


@pytest.mark.parametrize(("max_tokens", "history_tokens"), [(100, 30), (60, 0)])
def test_windows_respect_token_budget_and_cover_each_turn_once(
    spark, max_tokens, history_tokens
):
    rng, conversations = random.Random(4), {}
    for conv_id, length in enumerate([3000, *(rng.randint(1, 30) for _ in range(80))]):
        roles = rng.choices(["system", "user", "assistant"], k=length)
        token_counts = rng.choices([5, 6, 9, 14, 25, 45, 130], k=length)
        conversations[conv_id] = list(zip(roles, map(str, range(length)), token_counts))
    rows = [
        (conv_id, 10 * n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    windows = collect_windows(
        make_df(spark, SCHEMA, rows),
        max_tokens=max_tokens,
        history_tokens=history_tokens,
    )

    assert {window.conv_id for window in windows} == conversations.keys()
    for conv_id, conv_windows in groupby(windows, lambda window: window.conv_id):
        turns, n_seen = conversations[conv_id], 0
        for window in conv_windows:
            turn_ids = [int(turn.text) for turn in window.turns]
            system_ids = [0] if turns[0][0] == "system" and n_seen else []
            history_ids, new_ids = (
                turn_ids[len(system_ids) : window.n_repeated],
                turn_ids[window.n_repeated :],
            )
            assert turn_ids == system_ids + list(
                range(n_seen - len(history_ids), n_seen + len(new_ids))
            )
            assert len(set(turn_ids)) == len(turn_ids)
            assert sum(turns[n][2] for n in history_ids) <= history_tokens
            assert window.n_tokens == sum(turns[n][2] for n in turn_ids)
            assert window.n_tokens <= max_tokens or turn_ids == system_ids + [n_seen]
            assert window.targets == [
                str(n) for n in new_ids if turns[n][0] == "assistant"
            ]
            n_seen += len(new_ids)
            assert window.is_last == (n_seen == len(turns))
        assert n_seen == len(turns)


def test_arbitrary_text_and_roles_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        "<",
        "|",
        "\\",
        "\n",
        "<|im_start|>",
        "<|im_end|>",
        "<\\|",
        "%41",
        "+",
        "$1",
        "\U0001f600",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(300)
    ] + ["long <| " * 200_000]
    turns = [
        (rng.choice(["assistant", texts[n - 1][:50]]), text)
        for n, text in enumerate(texts)
    ]
    windows = collect_windows(
        make_df(spark, SCHEMA, [(1, n, *turn) for n, turn in enumerate(turns)])
    )
    assert [
        turn for window in windows for turn in window.turns[window.n_repeated :]
    ] == turns
    assert [text for window in windows for text in window.targets] == [
        t for role, t in turns if role == "assistant"
    ]


def test_handles_nulls_ties_duplicates_and_column_collisions(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
    ]
    rows += [(None, 0, "assistant", "again")] * 2
    without_id, with_id = collect_windows(
        support.with_clashing_columns(
            make_df(spark, SCHEMA, rows), "tokens", "body", "end"
        )
    )
    assert (without_id.conv_id, without_id.targets) == (None, ["again", "again"])
    assert with_id.turns == [("user", "a"), ("user", "b"), ("", ""), ("user", "last")]


def test_windows_are_unaffected_by_conversation_size_skew(spark):
    turns = [
        (0, "system", "s", 10),
        (None, "user", "last", 10),
        (1, "user", "b", 20),
        (1, "user", "a", 20),
    ]
    turns += [
        (2, None, None, 5),
        *[(3, "assistant", "again", 15)] * 4,
        (3, "assistant", "again", 25),
    ]
    rows = [(conv_id, *turn) for conv_id in (None, 1) for turn in turns]
    huge_turn = (2, 0, "user", "huge", 10**6)
    baseline = collect_windows(
        make_df(spark, SCHEMA, rows), max_tokens=50, history_tokens=20
    )
    *with_skew, _ = collect_windows(
        make_df(spark, SCHEMA, [*rows, huge_turn]), max_tokens=50, history_tokens=20
    )
    assert with_skew == baseline
    assert [text for window in baseline for text in window.targets] == ["again"] * 10


def test_empty_table(spark):
    assert format_windows(make_df(spark, SCHEMA, [])).isEmpty()
