"""Order value and lifecycle metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, try_divide, unix_seconds, when

from larder.functions.clock import HOUR, trunc_to_month
from larder.operators.changelog import DELETE, OPERATION, SEQUENCE, changed_at, is_live
from larder.operators.quantiles import exact_percentiles
from larder.operators.sequences import consecutive_runs

# This source system double-counts freight, which overstates its gross value by the factor below.
OVERSTATING_SOURCE = "PARTNER_API"
OVERSTATEMENT_FACTOR = 1.085


def order_value_by_source(orders: DataFrame) -> DataFrame:
    """Aggregate the reported and corrected gross value of current orders by month and source system."""
    factor = when(
        col("source_system") == OVERSTATING_SOURCE, OVERSTATEMENT_FACTOR
    ).otherwise(1.0)
    corrected_gross = F.sum("order_value_gross") / factor
    return orders.groupBy(
        trunc_to_month("order_date").alias("month"), "source_system"
    ).agg(
        count("*").alias("order_count"),
        F.sum("order_value_gross").alias("reported_gross"),
        corrected_gross.alias("corrected_gross"),
        try_divide(corrected_gross, count("order_value_gross")).alias(
            "average_corrected_gross"
        ),
    )


def status_durations(order_log: DataFrame) -> DataFrame:
    """Return the count of each status transition and the mean, median and max seconds spent in ``from_status``."""
    changes = (
        order_log.where(is_live() & col("order_status").isNotNull())
        .select(
            "order_number", changed_at().alias("changed_at"), SEQUENCE, "order_status"
        )
        .distinct()
    )
    status_runs = consecutive_runs(
        changes,
        ["order_number"],
        "changed_at",
        col("order_status"),
        tie_break=[SEQUENCE],
        block_seconds=HOUR,
    )
    transitions = status_runs.select(
        col("label").alias("from_status"),
        col("next_label").alias("to_status"),
        (unix_seconds("next_start") - unix_seconds("run_start")).alias("seconds"),
    )
    keys = ["from_status", "to_status"]
    return exact_percentiles(
        transitions, keys, "seconds", {"median_seconds": 0.5, "max_seconds": 1}
    ).select(
        *keys,
        col("value_count").alias("transitions"),
        col("mean").alias("mean_seconds"),
        "median_seconds",
        col("max_seconds").cast("long"),
    )


def find_missed_deletes(order_log: DataFrame) -> DataFrame:
    """Find orders whose last change by sequence is a delete, but that remain current due to its stale timestamp."""
    latest_by_sequence = F.max(struct(SEQUENCE, OPERATION, "extract_date"))
    latest_by_time = F.max(
        struct(changed_at(), SEQUENCE, OPERATION, "order_status", "order_value_gross")
    )
    return (
        order_log.groupBy("order_number")
        .agg(latest_by_sequence.alias("last"), latest_by_time.alias("current"))
        .where((col(f"last.{OPERATION}") == DELETE) & is_live(f"current.{OPERATION}"))
        .select(
            "order_number",
            col(f"last.{SEQUENCE}").alias("delete_seq"),
            col("last.extract_date").alias("delete_extract_date"),
            col(f"current.{SEQUENCE}").alias("live_seq"),
            "current.order_status",
            "current.order_value_gross",
        )
    )
