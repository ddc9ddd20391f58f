"""Approximate distinct basket and member counts for any period, from daily HyperLogLog sketches.

Daily distinct counts are not additive, but their sketches can be merged. A sketch takes at most
``2 ** SKETCH_BITS`` bytes regardless of daily volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    trunc,
    unix_date,
    when,
    xxhash64,
)

from larder.sales.marts import DAILY_KEY

# Gives a relative standard error of 0.8%.
SKETCH_BITS = 14
REACH_DAYS = 28


def _hll_sketch(col_name: str) -> Column:
    # HLL sketches ignore empty strings, so hash the values first; only nulls are excluded.
    return hll_sketch_agg(
        when(col(col_name).isNotNull(), xxhash64(col_name)), SKETCH_BITS
    )


def daily_basket_sketches(lines: DataFrame) -> DataFrame:
    """Compute the line count and an HLL sketch of basket IDs per business date and channel."""
    return lines.groupBy(*DAILY_KEY).agg(
        count("*").alias("line_count"), _hll_sketch("basket_id").alias("baskets")
    )


def approx_basket_counts(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct baskets per channel by calendar month, quarter and in total."""
    period_start_by_grain = create_map(
        *(lit("MONTH"), trunc("business_date", "month")),
        *(lit("QUARTER"), trunc("business_date", "quarter")),
        *(lit("TOTAL"), lit(None).cast("date")),
    )
    return (
        daily_sketches.select(
            "*", explode(period_start_by_grain).alias("grain", "period_start")
        )
        .groupBy("grain", "period_start", "channel")
        .agg(
            F.sum("line_count").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("baskets")).alias("approx_baskets"),
        )
    )


def approx_loyalty_reach(lines: DataFrame, window_days: int = REACH_DAYS) -> DataFrame:
    """Estimate distinct loyalty members over the trailing ``window_days`` days for each date and channel with sales."""
    daily_sketches = lines.groupBy(*DAILY_KEY).agg(
        count("loyalty_id").alias("lines"), _hll_sketch("loyalty_id").alias("members")
    )
    trailing_window = (
        Window.partitionBy("channel")
        .orderBy(unix_date("business_date"))
        .rangeBetween(1 - window_days, 0)
    )
    return daily_sketches.select(
        *DAILY_KEY,
        F.sum("lines").over(trailing_window).alias("member_lines"),
        hll_sketch_estimate(hll_union_agg("members").over(trailing_window)).alias(
            "approx_members"
        ),
    )
