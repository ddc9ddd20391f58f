"""Order cycle times per warehouse, measured from first receipt to last dispatch.

Scan timestamps are in local wall-clock time and are used without time zone conversion.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile, when

from larder.functions.clock import (
    HOUR,
    count_minute_boundaries,
    trunc_to_month,
    parse_timestamp_ntz,
)
from larder.functions.measures import approx_percentiles, percent
from larder.operators.ranges import count_open_intervals
from larder.warehouse.names import with_warehouse_name

VISIT_KEY = ("order_number", "warehouse_code")

RECEIVE, DISPATCH = "RECEIVE", "DISPATCH"


def scanned_at(event_type: str) -> Column:
    """Return the timestamp for scans of the given event type, and null for all others."""
    return when(col("event_type") == event_type, parse_timestamp_ntz("event_ts"))


def visit_bounds(start_event: str = RECEIVE, end_event: str = DISPATCH) -> list[Column]:
    """Return aggregate expressions for the earliest ``start_event`` and latest ``end_event`` timestamps."""
    return [
        F.min(scanned_at(start_event)).alias("receive_ts"),
        F.max(scanned_at(end_event)).alias("dispatch_ts"),
    ]


def is_complete() -> Column:
    """Return whether dispatch is at or after receipt, or null if either timestamp is missing."""
    return col("dispatch_ts") >= col("receive_ts")


def order_cycles(
    scans: DataFrame, start_event: str = RECEIVE, end_event: str = DISPATCH
) -> DataFrame:
    """Return completed cycles per order and warehouse. ``cycle_minutes`` counts the minute boundaries crossed."""
    return (
        scans.where(col("event_type").isin(start_event, end_event))
        .groupBy(*VISIT_KEY)
        .agg(*visit_bounds(start_event, end_event))
        .where(is_complete())
        .withColumn(
            "cycle_minutes", count_minute_boundaries("receive_ts", "dispatch_ts")
        )
    )


def last_dispatches(scans: DataFrame) -> DataFrame:
    """Return each order's latest dispatch timestamp across all warehouses as ``dispatch_ts``."""
    dispatches = scans.where(col("event_type") == DISPATCH)
    return dispatches.groupBy("order_number").agg(
        F.max(parse_timestamp_ntz("event_ts")).alias("dispatch_ts")
    )


def cycle_statistics(cycles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the count, exact median and mean of cycle times per key.

    The median is computed from a histogram of whole minutes, whose size does not grow with the order count.
    """
    histogram = cycles.groupBy(*keys, "cycle_minutes").agg(count("*").alias("orders"))
    return histogram.groupBy(*keys).agg(
        F.sum("orders").alias("complete_orders"),
        percentile("cycle_minutes", 0.5, col("orders")).alias("median_cycle_minutes"),
        (F.sum(col("cycle_minutes") * col("orders")) / F.sum("orders")).alias(
            "average_cycle_minutes"
        ),
    )


def cycle_summary(cycles: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Build the warehouse cycle mart: :func:`cycle_statistics` per warehouse, with warehouse names added."""
    return with_warehouse_name(cycle_statistics(cycles, ["warehouse_code"]), warehouses)


def approx_cycle_percentiles(cycles: DataFrame) -> DataFrame:
    """Compute approximate p50, p90 and p99 cycle times per dispatch month and warehouse."""
    return cycles.groupBy(
        trunc_to_month("dispatch_ts").alias("month"), "warehouse_code"
    ).agg(
        count("*").alias("complete_orders"),
        *approx_percentiles(
            "cycle_minutes",
            {"p50_minutes": 0.5, "p90_minutes": 0.9, "p99_minutes": 0.99},
        ),
    )


def open_orders(cycles: DataFrame) -> DataFrame:
    """Return hourly snapshots of each warehouse's open order count and the age of its oldest open order."""
    backlog = count_open_intervals(
        cycles, ["warehouse_code"], "receive_ts", "dispatch_ts", HOUR
    )
    return backlog.toDF(
        "warehouse_code", "hour_ts", "open_orders", "oldest_open_seconds"
    )


def cycle_exclusions(scans: DataFrame) -> DataFrame:
    """Count visits per warehouse by outcome: ``COMPLETE``, or the reason they have no cycle time.

    ``SPLIT`` means that the order has both a receive and a dispatch scan only across warehouses. The
    window that detects this runs over one aggregated row per order and warehouse rather than raw scans.
    """
    order_window = Window.partitionBy("order_number")
    warehouse_window = Window.partitionBy("warehouse_code")
    order_has_both_scans = (count("receive_ts").over(order_window) > 0) & (
        count("dispatch_ts").over(order_window) > 0
    )
    outcome = (
        when(is_complete(), "COMPLETE")
        .when(~is_complete(), "INVERTED")
        .when(order_has_both_scans, "SPLIT")
        .when(col("receive_ts").isNotNull(), "NO_DISPATCH")
        .when(col("dispatch_ts").isNotNull(), "NO_RECEIVE")
        .otherwise("NEITHER")
    )
    return (
        scans.groupBy(*VISIT_KEY)
        .agg(*visit_bounds())
        .withColumn("outcome", outcome)
        .groupBy("warehouse_code", "outcome")
        .agg(count("*").alias("order_count"))
        .withColumn(
            "share_pct",
            percent("order_count", F.sum("order_count").over(warehouse_window)),
        )
    )
