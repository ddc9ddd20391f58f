"""Time range aggregations that avoid range joins."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    inline,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from larder.functions.clock import (
    epoch_seconds_to_ntz,
    time_bucket,
    ntz_to_epoch_seconds,
)
from larder.operators.combine import union_all
from larder.operators.sequences import to_epoch_seconds


def aggregate_forward_window(
    starts: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    window_seconds: int,
    agg_func: Callable[[str], Column] = F.max,
) -> DataFrame:
    """Aggregate each key's events over ``[start, start + window_seconds)`` for every start time.

    Both DataFrames must have the keys and ``time_col``. Returns one row per distinct key and start, with
    ``event_count`` and ``extreme``, the maximum or minimum value depending on ``agg_func``.

    Time buckets are as wide as the window, so each window is the tail of one bucket plus the head of the
    next. Two running aggregates per bucket cover all windows, regardless of how much they overlap.
    """
    events_by_second = (
        events.groupBy(*keys, to_epoch_seconds(events, time_col).alias("_second"))
        .agg(count("*").alias("_count"), agg_func(value_col).alias("_value"))
        .withColumn("_side", lit(None).cast("string"))
    )
    boundaries = (
        starts.select(*keys, time_col)
        .distinct()
        .withColumn("_side", explode(array(lit("tail"), lit("head"))))
        .withColumn(
            "_second",
            to_epoch_seconds(starts, time_col)
            + when(col("_side") == "head", window_seconds).otherwise(0),
        )
    )
    # Events in the same second as a boundary sort after it, so the tail includes them and the head does not.
    bucket_window = Window.partitionBy(*keys, "_block").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    head = bucket_window.orderBy("_second", asc_nulls_last("_side"))
    tail = bucket_window.orderBy(desc("_second"), asc_nulls_first("_side"))
    is_head = col("_side") == "head"
    return (
        union_all([events_by_second, boundaries])
        .withColumn("_block", time_bucket("_second", window_seconds))
        .withColumns(
            {
                "_count": when(is_head, F.sum("_count").over(head)).otherwise(
                    F.sum("_count").over(tail)
                ),
                "_value": when(is_head, agg_func("_value").over(head)).otherwise(
                    agg_func("_value").over(tail)
                ),
            }
        )
        .where(col("_side").isNotNull())
        .groupBy(*keys, time_col)
        .agg(
            coalesce(F.sum("_count"), lit(0)).alias("event_count"),
            agg_func("_value").alias("extreme"),
        )
    )


def count_open_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    step_seconds: int,
) -> DataFrame:
    """Count the TIMESTAMP_NTZ intervals ``[start_col, end_col)`` open at each multiple of ``step_seconds``.

    Returns the keys, ``tick``, ``open_count`` and ``oldest_seconds`` (the age of the oldest open interval)
    for each tick with an open interval. Each interval produces two events regardless of its length. These
    are pre-aggregated per tick, so the size of the sweep-line pass depends only on the time span.
    """
    tick_ranges = intervals.select(
        *keys,
        ntz_to_epoch_seconds(start_col).alias("_began"),
        ceil(ntz_to_epoch_seconds(start_col) / step_seconds).alias("_opens"),
        ceil(ntz_to_epoch_seconds(end_col) / step_seconds).alias("_closes"),
    ).where(col("_opens") < col("_closes"))
    events = array(
        struct(col("_opens").alias("_tick"), lit(1).alias("_change")),
        struct(col("_closes").alias("_tick"), lit(-1).alias("_change")),
    )
    tick_deltas = (
        tick_ranges.select(*keys, "_began", inline(events))
        .groupBy(*keys, "_tick")
        .agg(F.sum("_change").alias("_change"), F.min("_began").alias("_began"))
    )
    # If any interval is open, the earliest-starting interval that has not yet closed must also be open.
    sweep_window = Window.partitionBy(*keys).orderBy("_tick")
    lookahead_window = (
        Window.partitionBy(*keys)
        .orderBy(desc("_tick"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    open_ranges = tick_deltas.withColumns(
        {
            "open_count": F.sum("_change").over(sweep_window),
            "_until": lead("_tick").over(sweep_window),
            "_oldest": F.min("_began").over(lookahead_window),
        }
    ).where(col("open_count") > 0)
    epoch_seconds = col("_each_tick") * step_seconds
    return open_ranges.withColumn(
        "_each_tick", explode(sequence("_tick", col("_until") - 1))
    ).select(
        *keys,
        epoch_seconds_to_ntz(epoch_seconds).alias("tick"),
        "open_count",
        (epoch_seconds - col("_oldest")).alias("oldest_seconds"),
    )
