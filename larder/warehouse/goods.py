"""Order line metrics: outlet shipments, sell-through and chilled goods exposed to temperature excursions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, isnull, lit, when

from larder.functions.clock import to_local_date, from_local_timestamp, trunc_to_month
from larder.functions.measures import sum_or_zero
from larder.operators.asof import as_of_join
from larder.operators.changelog import effective_changes, is_live
from larder.operators.latest import latest_per_key
from larder.warehouse.cycles import last_dispatches


def clean_order_lines(raw_lines: DataFrame) -> DataFrame:
    """Keep order lines with a positive case count and deduplicate them by ``order_line_id``."""
    return latest_per_key(
        raw_lines.where("cases > 0"), ["order_line_id"], ["cases"]
    ).drop("order_line_id")


def shipments(
    order_lines: DataFrame, orders: DataFrame, scans: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Return the lines of dispatched current orders with outlet, dispatch ``business_date`` and ``eaches``."""
    dispatched = orders.select("order_number", "outlet_code").join(
        last_dispatches(scans), "order_number"
    )
    lines = order_lines.join(dispatched, "order_number").join(
        conversions, "sku_code", "left"
    )
    eaches = (col("cases").cast("double") * col("eaches_per_case")).alias("eaches")
    return lines.select(
        "outlet_code",
        "sku_code",
        col("dispatch_ts").cast("date").alias("business_date"),
        eaches,
    )


def sell_through(shipped: DataFrame, sold: DataFrame) -> DataFrame:
    """Compute eaches shipped and sold per outlet, product and month, and the implied cumulative stock change.

    Opening stock is unknown, so the change may be negative.
    """
    keys = ["outlet_code", "sku_code"]
    is_shipment = col("is_shipment")
    inbound, outbound = (
        df.dropna(subset=keys).select(
            *keys, "business_date", "eaches", lit(df is shipped).alias("is_shipment")
        )
        for df in (shipped, sold)
    )
    monthly = inbound.union(outbound).groupBy(
        *keys, trunc_to_month("business_date").alias("month")
    )
    cumulative_window = Window.partitionBy(*keys).orderBy("month")
    return monthly.agg(
        sum_or_zero(when(is_shipment, col("eaches"))).alias("shipped_eaches"),
        sum_or_zero(when(~is_shipment, col("eaches"))).alias("sold_eaches"),
        count_if(isnull("eaches")).alias("unconverted_lines"),
    ).withColumn(
        "stock_change_eaches",
        F.sum(col("shipped_eaches") - col("sold_eaches")).over(cumulative_window),
    )


def chilled_goods_at_risk(
    order_lines: DataFrame, exposure: DataFrame, product_log: DataFrame
) -> DataFrame:
    """Sum the cases and list value of chilled goods on exposed orders per month, warehouse and category.

    ``exposure`` has each order's ``warehouse_code``, ``dispatch_utc`` and ``exposed``, which is null when
    there are no readings. Product attributes are joined as of the dispatch time.
    """
    orders = exposure.withColumn("left_at", from_local_timestamp("dispatch_utc", "UTC"))
    lines = order_lines.join(
        orders.select("order_number", "warehouse_code", "left_at", "exposed"),
        "order_number",
    )
    product_versions = effective_changes(product_log, ["sku_code"]).select(
        "sku_code",
        "valid_from",
        "category",
        (is_live() & (col("is_chilled") == 1)).alias("chilled"),
        (col("case_pack") * col("list_price")).alias("case_value"),
    )
    is_exposed = col("exposed")

    def sum_cases_if(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("cases")))

    return (
        as_of_join(lines, product_versions, ["sku_code"], "left_at")
        .where("chilled")
        .groupBy(
            trunc_to_month(to_local_date("left_at")).alias("month"),
            "warehouse_code",
            "category",
        )
        .agg(
            F.sum("cases").alias("chilled_cases"),
            sum_cases_if(is_exposed).alias("exposed_cases"),
            sum_cases_if(is_exposed.isNull()).alias("unobserved_cases"),
            count_distinct(when(is_exposed, col("order_number"))).alias(
                "exposed_orders"
            ),
            sum_or_zero(when(is_exposed, col("cases") * col("case_value"))).alias(
                "exposed_value_inr"
            ),
            sum_cases_if(is_exposed & isnull("case_value")).alias("unvalued_cases"),
        )
    )
