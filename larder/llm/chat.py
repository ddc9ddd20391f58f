"""Format conversations as bounded-length training windows with a loss mask.

A turn is rendered as ``<|im_start|>role\\ntext<|im_end|>\\n``. Prefix sums of token counts split a conversation
into spans of whole turns. Each span becomes a window that starts with the system turn and the last turns of
the previous span. Those repeated turns are context only, so each target contributes to the loss once.

Windows are planned on rows without text, and no row ever holds a whole conversation. The texts are then
shuffled once, by conversation; one that exceeds the average tokens per partition is distributed by window.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    asc_nulls_first,
    bool_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    first,
    flatten,
    greatest,
    inline,
    instr,
    left,
    lit,
    min_by,
    regexp_count,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring,
    transform,
    url_decode,
    url_encode,
    when,
    xxhash64,
)

from larder.llm.columns import null_to_empty
from larder.llm.ordering import with_running_totals
from larder.operators.combine import join_per_key
from larder.operators.latest import latest_per_key
from larder.session import materialize, shuffle_partitions, working_tables

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# Per-turn overhead: the two markers, the role and two line breaks.
TEMPLATE_TOKENS = 5
# Approximates a tokenizer: up to four letters or digits, or any other non-whitespace character.
TOKEN_ESTIMATE_PATTERN = r"[\p{L}\p{N}]{1,4}|\S"
# ``row`` holds the turn number and a hash of the role and text, so keys are stable across scans of the input.
TURN_KEY = ("conv_id", "row")


def escape(text: Column) -> Column:
    """Escape turn markers by adding a backslash between each ``<`` and ``|`` separated by zero or more backslashes."""
    return regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_windows(
    conversations: DataFrame,
    max_tokens: int = 4096,
    history_tokens: int = 512,
    text_tokens: Column | None = None,
    target_role: str = "assistant",
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per training window.

    The result has ``conv_id``, ``first_turn`` (number of turns before the new ones), ``n_repeated`` (number of
    leading context turns), ``is_last`` (whether the window ends its conversation), ``n_tokens``, ``text`` and
    ``loss_spans``: the zero-based ``start`` and ``length``, in code points, of each new ``target_role`` text.
    ``text_tokens`` is an expression for a row's token count; if it is omitted or null, the count is estimated.
    The input is scanned more than once, so materialize it first if it is non-deterministic.

    A conversation's first turn is retained as the system turn if it has that role. Text is never truncated: a
    turn that does not fit alongside the system turn gets its own window with ``n_tokens`` above ``max_tokens``.
    Null roles and texts are treated as empty, rows with a null ``conv_id`` form one conversation, and null turn
    numbers sort last. Ties on turn number are broken by role, text prefix and digest; duplicate rows are
    separate turns. Other columns are ignored, and empty input produces no windows.
    """
    if not 0 <= history_tokens < max_tokens:
        raise ValueError("The history must be shorter than the window")
    spark = conversations.sparkSession
    role = null_to_empty("role")
    text = null_to_empty("text")
    token_count = coalesce(
        lit(text_tokens), regexp_count(text, lit(TOKEN_ESTIMATE_PATTERN))
    )
    turns = conversations.select(
        "conv_id",
        struct("turn", xxhash64(role, text).alias("digest")).alias("row"),
        role.alias("role"),
        left(text, lit(16)).alias("opening"),
        (greatest(token_count.cast("long"), lit(0)) + TEMPLATE_TOKENS).alias("tokens"),
        struct(role.alias("role"), escape(text).alias("body")).alias("content"),
    )
    with working_tables(spark, "chat") as store:
        turn_sizes = store(turns.drop("content"))
        summaries = store(_summarise_conversations(turn_sizes))
        skew_threshold = (
            summaries.agg(F.sum("all_tokens")).first()[0] or 0
        ) // shuffle_partitions(spark)
        skewed_ids = materialize(
            summaries.where(col("all_tokens") > skew_threshold).select("conv_id"),
            "heavy",
        )
        spans = _group_turns_into_spans(
            join_per_key(_with_prefix_sums(turn_sizes), summaries, ["conv_id"]),
            max_tokens,
            history_tokens,
        )
        members = materialize(
            _window_members(store(spans), max_tokens, history_tokens), "window-members"
        )

    def filter_by_skew(how: str) -> list[DataFrame]:
        # Safe to broadcast: there are fewer skewed conversations than shuffle partitions.
        join_inputs = members, turns.select(*TURN_KEY, "content")
        return [
            join_per_key(df, broadcast(skewed_ids), ["conv_id"], how)
            for df in join_inputs
        ]

    regular = _join_content_by_conversation(*filter_by_skew("left_anti"))
    skewed = _join_content_by_turn(*filter_by_skew("left_semi"))
    return _render_windows(regular, target_role).union(
        _render_windows(skewed, target_role)
    )


def _turn_order() -> list[Column]:
    return [
        col("row.turn").isNull(),
        *map(col, ("row.turn", "role", "opening", "row.digest", "tokens")),
    ]


def _summarise_conversations(turns: DataFrame) -> DataFrame:
    """Return each conversation's ``all_tokens``, plus ``system_row`` and ``system_tokens`` for its system turn."""
    first_turn = min_by(struct("row", "role", "tokens"), struct(*_turn_order()))
    summaries = turns.groupBy("conv_id").agg(
        F.sum("tokens").alias("all_tokens"), first_turn.alias("first")
    )
    system_turn = when(col("first.role") == "system", col("first"))
    system_tokens = coalesce(system_turn["tokens"], lit(0))
    return summaries.withColumns(
        {"system_row": system_turn["row"], "system_tokens": system_tokens}
    ).drop("first")


def _with_prefix_sums(turns: DataFrame) -> DataFrame:
    """Compute each turn's ``position`` in its conversation and its ``start`` and ``end`` token offsets."""
    totals = with_running_totals(
        turns, _turn_order(), {"end": col("tokens"), "count": lit(1)}, by=["conv_id"]
    )
    return totals.selectExpr(
        *TURN_KEY, "tokens", "count - 1 AS position", "end - tokens AS start", "end"
    )


def _group_turns_into_spans(
    turns: DataFrame, max_tokens: int, history_tokens: int
) -> DataFrame:
    """Group turns into spans by bucketing their end token offsets.

    The first bucket is a full window wide; later ones reserve space for the system turn and the history. A
    turn that starts too far before its bucket to fit with the other turns gets its own span.
    """
    capacity = max_tokens - col("system_tokens")
    stride = greatest(capacity - history_tokens, lit(1))
    bucket = greatest(
        call_function("div", col("end") - max_tokens + stride - 1, stride), lit(0)
    )
    overflows = (bucket > 0) & (col("start") < max_tokens + bucket * stride - capacity)
    return turns.groupBy(
        "conv_id",
        "system_row",
        "system_tokens",
        bucket.alias("stretch"),
        overflows.alias("alone"),
    ).agg(
        F.min("position").alias("first_turn"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        bool_or(col("end") == col("all_tokens")).alias("is_last"),
        collect_list(struct("position", "row", "start", "tokens")).alias("new"),
    )


def _window_members(
    spans: DataFrame, max_tokens: int, history_tokens: int
) -> DataFrame:
    """Return one row per (window, turn), covering the system turn, as much history as fits, and the span."""
    system_tokens = col("system_tokens")
    previous = spans.where("NOT is_last").select(
        "conv_id", col("end").alias("start"), col("new").alias("before")
    )
    min_start = greatest(
        system_tokens,
        col("start") - history_tokens,
        col("end") - max_tokens + system_tokens,
    )
    history = F.filter("before", lambda turn: turn["start"] >= min_start)
    system = array(
        expr(
            "named_struct('position', 0L, 'row', system_row, 'start', 0L, 'tokens', system_tokens)"
        )
    )
    retained_system = when((system_tokens > 0) & (col("first_turn") > 0), system)
    members = flatten(array_compact(array(retained_system, history, col("new"))))
    windows = join_per_key(spans, previous, ["conv_id", "start"], "left")
    return windows.select("conv_id", "first_turn", "is_last", inline(members))


def _join_content_by_conversation(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Add ``content`` to window members, partitioning by conversation so rendering needs no further shuffle."""
    combined = members.unionByName(texts, allowMissingColumns=True).repartition(
        "conv_id"
    )
    text_first = Window.partitionBy(*TURN_KEY).orderBy(asc_nulls_first("position"))
    return combined.withColumn("content", first("content").over(text_first)).where(
        "position IS NOT NULL"
    )


def _join_content_by_turn(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Join ``content`` to window members on the turn key, deduplicating turns before the shuffle."""
    return join_per_key(
        members, latest_per_key(texts, TURN_KEY, ["content.role"]), TURN_KEY
    )


def _render_windows(members: DataFrame, target_role: str) -> DataFrame:
    role = col("content.role")
    body = col("content.body")
    turn_text = concat(
        lit(TURN_START), url_encode(role), lit("\n"), body, lit(TURN_END)
    )
    cumulative = Window.partitionBy("conv_id", "first_turn").orderBy("position")
    rendered = members.withColumn("written", turn_text).withColumn(
        "end", F.sum(F.length("written")).over(cumulative)
    )
    length = F.length(body)
    span = struct(
        (col("end") - len(TURN_END) - length).cast("int").alias("start"),
        length.alias("length"),
    )
    is_repeated = col("position") < col("first_turn")
    return rendered.groupBy("conv_id", "first_turn").agg(
        count_if(is_repeated).cast("int").alias("n_repeated"),
        bool_or("is_last").alias("is_last"),
        F.sum("tokens").alias("n_tokens"),
        array_join(
            sort_array(collect_list(struct("position", "written")))["written"], ""
        ).alias("text"),
        sort_array(
            collect_list(when(~is_repeated & (role == target_role), span))
        ).alias("loss_spans"),
    )


def parse_turns(text: Column) -> Column:
    """Parse a window's text into the ``role`` and original ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        header_len = instr(turn, "\n")
        body = substring(
            turn, header_len + 1, F.length(turn) - header_len - len(TURN_END)
        )
        return struct(
            url_decode(left(turn, header_len - 1)).alias("role"),
            unescape(body).alias("text"),
        )

    return transform(array_remove(split(text, re.escape(TURN_START)), ""), parse_turn)


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """Extract the original texts covered by a window's loss spans."""
    return transform(
        loss_spans,
        lambda span: unescape(substring(text, span["start"] + 1, span["length"])),
    )
