"""Fulfilment checks that reconcile the order system with warehouse scans."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from larder.functions.clock import trunc_to_month, parse_timestamp_ntz
from larder.functions.measures import percent
from larder.operators.changelog import is_live, latest_changes
from larder.warehouse.cycles import DISPATCH, last_dispatches

SHIPPED_STATUSES = ("DISPATCHED", "DELIVERED")
CANCELLED = "CANCELLED"


def order_scan_reconciliation(order_log: DataFrame, scans: DataFrame) -> DataFrame:
    """Return orders where the order system and warehouse scans disagree, with the discrepancy type in ``problem``.

    ``NOT_BOOKED`` and ``DELETED_BUT_SCANNED`` orders were scanned but are missing or deleted in the order system.
    ``NO_DISPATCH_SCAN`` orders have a shipped status but no dispatch scan, and ``STATUS_BEHIND`` is the reverse.
    """
    latest_orders = latest_changes(order_log, ["order_number"]).select(
        "order_number",
        is_live().alias("live"),
        when(is_live(), col("order_status")).alias("order_status"),
    )
    scan_stats = (
        scans.dropna(subset="order_number")
        .groupBy("order_number")
        .agg(
            count("*").alias("scan_count"),
            count_if(col("event_type") == DISPATCH).alias("dispatches"),
            F.max(parse_timestamp_ntz("event_ts")).alias("last_scan_ts"),
        )
    )
    is_shipped = coalesce(col("order_status").isin(*SHIPPED_STATUSES), lit(False))
    discrepancy = (
        when(col("live").isNull(), "NOT_BOOKED")
        .when(~col("live") & (col("scan_count") > 0), "DELETED_BUT_SCANNED")
        .when(is_shipped & (col("dispatches") == 0), "NO_DISPATCH_SCAN")
        .when(~is_shipped & (col("dispatches") > 0), "STATUS_BEHIND")
    )
    return (
        latest_orders.join(scan_stats, "order_number", "full")
        .fillna({"scan_count": 0, "dispatches": 0})
        .select(
            "order_number",
            discrepancy.alias("problem"),
            "order_status",
            "scan_count",
            "last_scan_ts",
        )
        .dropna(subset="problem")
    )


def on_time_dispatch(orders: DataFrame, scans: DataFrame) -> DataFrame:
    """Count on-time, late and undispatched current orders per requested delivery month and warehouse."""
    due_date = col("requested_delivery_date").cast("date")
    dispatch_date = col("dispatch_ts").cast("date")
    return (
        orders.where(due_date.isNotNull() & ~col("order_status").eqNullSafe(CANCELLED))
        .join(last_dispatches(scans), "order_number", "left")
        .groupBy(trunc_to_month(due_date).alias("month"), "warehouse_code")
        .agg(
            count_if(dispatch_date <= due_date).alias("on_time_orders"),
            count_if(dispatch_date > due_date).alias("late_orders"),
            count_if(dispatch_date.isNull()).alias("undispatched_orders"),
        )
        .withColumn(
            "on_time_pct",
            percent("on_time_orders", col("on_time_orders") + col("late_orders")),
        )
    )
