"""Mix data sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is its source's
cumulative token count, including that document, divided by the source's weight. Ordering by finish time
keeps the sources proportional to their weights throughout the mix; once a source is exhausted, its share
is redistributed to the others. The mix is this ordering, truncated at the budget.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    collect_list,
    explode,
    get,
    greatest,
    least,
    lit,
    sequence,
    struct,
    xxhash64,
)

from larder.llm.columns import join_lookup, unique_column_name, split_words
from larder.llm.ordering import with_row_numbers, with_running_totals
from larder.operators.combine import join_per_key
from larder.session import materialize

MAX_EPOCHS = 3
ENTRY_KEY = ("doc_id", "source", "text_hash")


def _entry_key() -> dict[str, Column]:
    return dict(zip(ENTRY_KEY, (col("doc_id"), col("source"), xxhash64("text"))))


def build_schedule_entries(
    documents: DataFrame, size: Column | None = None
) -> DataFrame:
    """Materialize the columns needed for scheduling: ``doc_id``, ``source``, ``text_hash`` and ``size``.

    ``size`` is the word count unless the caller passes an expression, such as a token count; null and negative
    sizes count as 0. Rows with the same id, source and text are merged into one entry with their sizes summed.
    """
    size = F.size(split_words(col("text"))) if size is None else greatest(size, lit(0))
    doc_sizes = documents.select(
        *[value.alias(name) for name, value in _entry_key().items()], size.alias("size")
    )
    return materialize(
        doc_sizes.groupBy(*ENTRY_KEY).agg(F.sum("size").cast("long").alias("size")),
        "queue",
    )


def total_size(entries: DataFrame) -> int:
    """Return the total size of one epoch across all sources."""
    return entries.agg(F.sum("size")).first()[0] or 0


def rotating_weights(df: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order with nulls last."""
    numbered, _ = with_row_numbers(
        df.select("source").distinct(), [asc_nulls_last("source")], "rank"
    )
    weights = array(*[lit(float(weight)) for weight in cycle])
    return numbered.select(
        "source", get(weights, (col("rank") % len(cycle)).cast("int")).alias("weight")
    )


def _join_weights(df: DataFrame, weights: DataFrame) -> DataFrame:
    source_weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    return join_per_key(df, source_weights.where("weight > 0"), ["source"])


def build_mix_schedule(
    entries: DataFrame,
    weights: DataFrame,
    budget: int,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Return one row per scheduled occurrence of an entry, with ``epoch``, ``finish_time`` and ``position``.

    Positions are consecutive from 0. The sizes sum to at most ``budget``, and the next entry would
    exceed it. Ties on finish time are broken by source.
    """
    epochs = explode(sequence(lit(0), lit(max_epochs - 1), lit(1)))
    queued = _join_weights(entries.where("size > 0"), weights).withColumn(
        "epoch", epochs
    )
    shuffle_order = [
        "epoch",
        xxhash64(lit(seed), "epoch", "doc_id", "text_hash"),
        "doc_id",
        "text_hash",
    ]
    cumulative = with_running_totals(
        queued, shuffle_order, {"supplied": col("size")}, by=["source"]
    )
    finish_times = cumulative.withColumn("finish_time", col("supplied") / col("weight"))
    totals = {"spent": col("size"), "served": lit(1)}
    schedule = with_running_totals(
        finish_times, ["finish_time", "source", "supplied"], totals
    )
    position = (col("served") - 1).alias("position")
    return schedule.where(col("spent") <= budget).select(
        *ENTRY_KEY, "size", "epoch", "finish_time", position
    )


def source_targets(
    entries: DataFrame, weights: DataFrame, budget: int, max_epochs: int = MAX_EPOCHS
) -> DataFrame:
    """Return ``source``, ``source_size``, ``weight`` and ``target``, the allocation if documents were divisible.

    Targets are capped at ``max_epochs`` times the source's size, and the excess is redistributed by weight.
    """
    sources = _join_weights(
        entries.groupBy("source").agg(F.sum("size").alias("source_size")), weights
    )
    capacity = col("source_size") * max_epochs
    weight = col("weight")
    # For each source, assume those that last at least as long are still active and the rest are exhausted.
    # Each case gives a lower bound on the virtual time at which the budget is reached, and one is exact.
    totals = {"lasting_stock": capacity, "lasting_weight": weight}
    active = with_running_totals(
        sources, [(capacity / weight).desc(), "source"], totals
    )
    total_capacity = sources.agg(F.sum(capacity)).first()[0] or 0
    end_time = active.agg(
        F.max(
            (col("lasting_stock") + (budget - total_capacity)) / col("lasting_weight")
        )
    ).first()[0]
    return sources.withColumn(
        "target", least(capacity.cast("double"), weight * (end_time or 0.0))
    )


def mix_documents(
    documents: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Return one row per occurrence of a document in the weighted mix, with its ``epoch`` and ``position``.

    ``weights`` has ``source`` and ``weight``; weights are summed per source. The budget defaults to the total
    size of all documents. Null is a valid source and id. Sources without a positive weight and documents
    without words (null or empty) are excluded. Documents are never truncated; rows with the same id, source
    and text are scheduled together and share a position. Empty input produces empty output, and input columns
    named ``epoch`` or ``position`` are replaced. Only the final join shuffles text.
    """
    entries = build_schedule_entries(documents, size)
    schedule = build_mix_schedule(
        entries,
        weights,
        total_size(entries) if budget is None else budget,
        max_epochs,
        seed,
    )
    slot_col = unique_column_name(documents, "turn")
    slots = schedule.groupBy(*ENTRY_KEY).agg(
        collect_list(struct("epoch", "position")).alias(slot_col)
    )
    mixed = join_lookup(documents, _entry_key(), slots, "inner").withColumn(
        slot_col, explode(slot_col)
    )
    return mixed.withColumns(
        {name: col(slot_col)[name] for name in ("epoch", "position")}
    ).drop(slot_col)
