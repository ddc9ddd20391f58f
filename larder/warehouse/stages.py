"""Dwell times and missing-scan rates for the warehouse stages from receipt to dispatch."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
)

from larder.functions.clock import seconds_between
from larder.functions.measures import percent
from larder.operators.quantiles import exact_percentiles
from larder.warehouse.cycles import VISIT_KEY, scanned_at

# The scan types in process order.
STAGES = ("RECEIVE", "PUTAWAY", "PICK", "PACK", "STAGE", "DISPATCH")


def stage_times(scans: DataFrame) -> DataFrame:
    """Return one row per non-null order number and warehouse, with a column for each stage's earliest scan time."""
    return (
        scans.where(col("order_number").isNotNull() & col("event_type").isin(*STAGES))
        .groupBy(*VISIT_KEY)
        .agg(*[F.min(scanned_at(stage)).alias(stage) for stage in STAGES])
    )


def stage_dwell_times(scans: DataFrame) -> DataFrame:
    """Summarize the seconds between consecutive stages per warehouse. Transitions missing a scan are excluded."""
    transitions = [
        struct(
            lit(stage).alias("from_stage"),
            lit(next_stage).alias("to_stage"),
            seconds_between(stage, next_stage).alias("seconds"),
        )
        for stage, next_stage in pairwise(STAGES)
    ]
    durations = (
        stage_times(scans)
        .select("warehouse_code", inline(array(*transitions)))
        .where(col("seconds") >= 0)
    )
    summary = exact_percentiles(
        durations,
        ["warehouse_code", "from_stage", "to_stage"],
        "seconds",
        {"median_seconds": 0.5, "p90_seconds": 0.9},
    )
    return summary.withColumnsRenamed(
        {"value_count": "order_count", "mean": "mean_seconds"}
    )


def missing_scan_rates(scans: DataFrame) -> DataFrame:
    """Compute the missing-scan rate per warehouse and stage, among orders scanned at a later stage."""
    checks = [
        struct(
            lit(stage).alias("stage"),
            coalesce(*STAGES[index + 1 :]).isNotNull().alias("due"),
            col(stage).isNull().alias("missing"),
        )
        for index, stage in enumerate(STAGES[:-1])
    ]
    return (
        stage_times(scans)
        .select("warehouse_code", inline(array(*checks)))
        .where("due")
        .groupBy("warehouse_code", "stage")
        .agg(
            count("*").alias("due_orders"), count_if("missing").alias("missing_orders")
        )
        .withColumn("missing_pct", percent("missing_orders", "due_orders"))
    )
