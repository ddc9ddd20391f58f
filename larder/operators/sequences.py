"""Lag/lead, consecutive runs and sessionization over each key's time-ordered rows.

A plain window would sort all rows of a hot key in one task. These operators partition by key and time
bucket, process each partition separately, and then merge across buckets using only the boundary rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    max_by,
    sequence,
    struct,
    unix_seconds,
    when,
)
from pyspark.sql.types import TimestampNTZType

from larder.functions.clock import DAY, HOUR, time_bucket, ntz_to_epoch_seconds


def to_epoch_seconds(df: DataFrame, time_col: str) -> Column:
    """Convert a TIMESTAMP or TIMESTAMP_NTZ column to integer epoch seconds."""
    is_ntz = isinstance(df.schema[time_col].dataType, TimestampNTZType)
    return ntz_to_epoch_seconds(time_col) if is_ntz else unix_seconds(time_col)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return ``window`` with a frame from the partition's first row to the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_next_time(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
    block_seconds: int = HOUR,
) -> DataFrame:
    """Add each key's next timestamp as ``output_col``, null on its last row. Timestamps must be unique per key."""
    bucket_window = Window.partitionBy(*keys, "_block").orderBy(time_col)
    bucketed = df.withColumn(
        "_block", time_bucket(to_epoch_seconds(df, time_col), block_seconds)
    ).withColumns(
        {
            "_previous": lag(time_col).over(bucket_window),
            output_col: lead(time_col).over(bucket_window),
        }
    )
    # The first and last rows of all buckets share the null ``_lane`` partition; interior rows stay in their bucket.
    merge_partition = when(
        col("_previous").isNotNull() & col(output_col).isNotNull(), col("_block")
    )
    merge_window = Window.partitionBy(*keys, "_lane").orderBy(time_col)
    merged = bucketed.withColumn("_lane", merge_partition).withColumn(
        output_col, coalesce(output_col, lead(time_col).over(merge_window))
    )
    return merged.select(*df.columns, output_col)


def with_adjacent_values(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    max_gap: int,
    block_seconds: int = DAY,
) -> DataFrame:
    """Add the lag and lead of ``value_col`` as ``previous`` and ``next``, if within ``max_gap`` seconds.

    Timestamps must be unique per key. Rows near a bucket boundary are replicated into the adjacent
    bucket, so only one shuffle is needed.
    """
    seconds = col("_second")
    buckets = sequence(
        time_bucket(seconds - max_gap, block_seconds),
        time_bucket(seconds + max_gap, block_seconds),
    )
    bucket_window = Window.partitionBy(*keys, "_block").orderBy(time_col)
    prev_value = when(
        seconds - lag(seconds).over(bucket_window) <= max_gap,
        lag(value_col).over(bucket_window),
    )
    next_value = when(
        lead(seconds).over(bucket_window) - seconds <= max_gap,
        lead(value_col).over(bucket_window),
    )
    return (
        df.withColumn("_second", to_epoch_seconds(df, time_col))
        .withColumn("_block", explode(buckets))
        .withColumns({"previous": prev_value, "next": next_value})
        .where(col("_block") == time_bucket(seconds, block_seconds))
        .drop("_second", "_block")
    )


def consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    label: Column,
    tie_break: Sequence[str] = (),
    max_gap: int | None = None,
    maxima: Sequence[str] = (),
    block_seconds: int = DAY,
) -> DataFrame:
    """Collapse each key's time-ordered rows into maximal runs with the same ``label`` (gaps and islands).

    A gap of more than ``max_gap`` seconds also ends a run. Returns the keys, ``label``, ``run_start``,
    ``run_end``, ``run_length``, the maximum of each column in ``maxima``, and the ``next_start`` and
    ``next_label`` of the following run.
    """
    labelled = df.select(*keys, time_col, *tie_break, *maxima, label.alias("label"))
    bucketed = labelled.withColumn(
        "_second", to_epoch_seconds(df, time_col)
    ).withColumn("_block", time_bucket("_second", block_seconds))
    max_aggs = [F.max(name).alias(name) for name in maxima]
    partial_runs = _runs_within_buckets(
        bucketed, keys, [time_col, *tie_break], max_gap, max_aggs
    )
    return _merge_runs_across_buckets(partial_runs, keys, max_gap, max_aggs)


def _continues_run(
    window: WindowSpec, start_col: str, end_col: str, max_gap: int | None
) -> Column:
    """Return whether a row continues the previous row's run. Start and end columns are in epoch seconds."""
    gap = col(start_col) - lag(end_col).over(window)
    within_max_gap = gap.isNotNull() if max_gap is None else gap <= max_gap
    return within_max_gap & col("label").eqNullSafe(lag("label").over(window))


def _runs_within_buckets(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    max_gap: int | None,
    max_aggs: Sequence[Column],
) -> DataFrame:
    """Return each bucket's partial runs, numbered from 1, with the start and label of the next in that bucket."""
    bucket_window = Window.partitionBy(*keys, "_block")
    ordered_window = bucket_window.orderBy(*order_by)
    return (
        df.withColumn(
            "_opens",
            when(
                _continues_run(ordered_window, "_second", "_second", max_gap), 0
            ).otherwise(1),
        )
        .withColumn("_piece", F.sum("_opens").over(cumulative_frame(ordered_window)))
        .groupBy(*keys, "_block", "_piece", "label")
        .agg(
            F.min(order_by[0]).alias("run_start"),
            F.max(order_by[0]).alias("run_end"),
            F.min("_second").alias("_first"),
            F.max("_second").alias("_last"),
            count("*").alias("run_length"),
            *max_aggs,
        )
        .withColumn(
            "_next",
            lead(struct("run_start", "label")).over(bucket_window.orderBy("_piece")),
        )
    )


def _merge_runs_across_buckets(
    partial_runs: DataFrame,
    keys: Sequence[str],
    max_gap: int | None,
    max_aggs: Sequence[Column],
) -> DataFrame:
    """Merge partial runs that were split at bucket boundaries.

    Only a bucket's first and last partial runs can belong to a longer run. They share the null ``_lane``
    partition, which therefore has at most two rows per bucket; interior runs stay in their bucket.
    """
    is_first = col("_piece") == 1
    merge_window = Window.partitionBy(*keys, "_lane").orderBy("_block", "_piece")
    return (
        partial_runs.withColumn(
            "_lane", when(~is_first & col("_next").isNotNull(), col("_block"))
        )
        .withColumn(
            "_next",
            coalesce("_next", lead(struct("run_start", "label")).over(merge_window)),
        )
        .withColumn(
            "_opens",
            when(
                is_first & _continues_run(merge_window, "_first", "_last", max_gap), 0
            ).otherwise(1),
        )
        .withColumn("_run", F.sum("_opens").over(cumulative_frame(merge_window)))
        .groupBy(*keys, "_lane", "_run", "label")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("run_length").alias("run_length"),
            max_by("_next", struct("_block", "_piece")).alias("_next"),
            *max_aggs,
        )
        .withColumns(
            {"next_start": col("_next.run_start"), "next_label": col("_next.label")}
        )
        .drop("_lane", "_run", "_next")
    )


def with_session_start(
    buckets: DataFrame, keys: Sequence[str], start_col: str, end_col: str, max_gap: int
) -> DataFrame:
    """Add ``session_start`` to pre-aggregated time buckets; a gap over ``max_gap`` seconds starts a new session.

    The caller must aggregate events to one row per key and ``time_bucket`` of width ``max_gap``, with the
    first and last event times in ``start_col`` and ``end_col``. A session break cannot fall between events in
    such a bucket, and the window size is bounded by the time span rather than the key's event count.
    """
    window = Window.partitionBy(*keys).orderBy(start_col)
    gap = to_epoch_seconds(buckets, start_col) - lag(
        to_epoch_seconds(buckets, end_col)
    ).over(window)
    new_session_start = when(gap.isNull() | (gap > max_gap), col(start_col))
    return buckets.withColumn("session_start", new_session_start).withColumn(
        "session_start", F.max("session_start").over(cumulative_frame(window))
    )
