"""Contamination tracing for production lots. Two lots are adjacent if they were scanned on the same pallet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from larder.functions.measures import sum_or_zero
from larder.operators.combine import join_per_key
from larder.operators.graph import connected_components, shortest_hop_counts
from larder.warehouse.cycles import last_dispatches

RECALLED = "RECALLED"
CANCELLED = "CANCELLED"
SHIPPED_STATUSES = ("DISPATCHED", "DELIVERED")


def batch_contact_groups(scans: DataFrame) -> DataFrame:
    """Label each lot with its connected component's ID (the smallest lot ID) and size."""
    components = connected_components(scans, "batch_id", "pallet_id")
    group_sizes = components.groupBy("group_id").agg(count("*").alias("group_size"))
    return join_per_key(components, group_sizes, ["group_id"])


def trace_recalled_lots(scans: DataFrame, products: DataFrame) -> DataFrame:
    """Return the lots of currently recalled products and all connected lots, with their distance in ``hops``."""
    recalled_scans = scans.join(
        products.where(col("status") == RECALLED), "sku_code", "left_semi"
    )
    return shortest_hop_counts(recalled_scans, scans, "batch_id", "pallet_id")


def recall_trace(scans: DataFrame, products: DataFrame) -> DataFrame:
    """Return the lots from :func:`trace_recalled_lots` with the number of distinct orders each was scanned for."""
    order_counts = scans.groupBy("batch_id").agg(
        count_distinct("order_number").alias("order_count")
    )
    return trace_recalled_lots(scans, products).join(order_counts, "batch_id")


def recall_pull_list(
    order_lines: DataFrame,
    scans: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    outlets: DataFrame,
) -> DataFrame:
    """Total the affected cases per outlet and product: shipped (to pull from shelves) and unshipped (to hold).

    An order line is affected if its product is recalled or was scanned for the order in a traced lot.
    Orders cancelled before shipping are excluded.
    """
    line_keys = ["order_number", "sku_code"]
    traced_lines = (
        scans.join(trace_recalled_lots(scans, products), "batch_id")
        .groupBy(*line_keys)
        .agg(F.min("hops").alias("lot_hops"))
    )
    recalled_skus = products.where(col("status") == RECALLED).select(
        "sku_code", lit(0).alias("own_hops")
    )
    candidate_lines = join_per_key(
        order_lines.dropna(subset=line_keys), traced_lines, line_keys, "left"
    ).join(recalled_skus, "sku_code", "left")
    hops = coalesce("own_hops", "lot_hops")
    status = coalesce("order_status", lit(""))
    is_shipped = col("dispatch_ts").isNotNull() | status.isin(*SHIPPED_STATUSES)
    totals = (
        candidate_lines.where(hops.isNotNull())
        .join(
            orders.select("order_number", "outlet_code", "order_status"),
            "order_number",
            "left",
        )
        .join(last_dispatches(scans), "order_number", "left")
        .where(is_shipped | (status != CANCELLED))
        .groupBy("outlet_code", "sku_code")
        .agg(
            F.min(hops).alias("hops"),
            count_distinct("order_number").alias("order_count"),
            sum_or_zero(when(is_shipped, col("cases"))).alias("shipped_cases"),
            sum_or_zero(when(~is_shipped, col("cases"))).alias("unshipped_cases"),
        )
    )
    enriched = totals.join(
        outlets.select("outlet_code", "outlet_name"), "outlet_code", "left"
    )
    return enriched.select(
        "outlet_code",
        "sku_code",
        "outlet_name",
        *totals.drop("outlet_code", "sku_code").columns
    )
