"""Warehouse batch jobs that read from a data directory.

Jobs with an ``output_dir`` argument overwrite their table there and return the published rows.
"""

from pyspark.sql import DataFrame, SparkSession

from larder.masters.queries import read_current
from larder.reporting.analyst import warehouse_cycle_time
from larder.sales.queries import read_lines_in_eaches
from larder.sources.publish import publish_table
from larder.sources.tables import (
    CONVERSIONS,
    ORDER_LINES,
    ORDER_LOG,
    OUTLET_LOG,
    PRODUCT_LOG,
    SCANS,
    WAREHOUSES,
)
from larder.warehouse import cycles, fulfilment, goods, stages, traceability


def read_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completed order cycles from the scans in a data directory."""
    return cycles.order_cycles(SCANS.read(spark, data_dir))


def order_cycles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the minutes from first receipt to last dispatch for each order at each warehouse."""
    return publish_table(read_cycles(spark, data_dir), "order_cycles", output_dir)


def warehouse_cycle_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each warehouse's median and mean cycle time."""
    summary = cycles.cycle_summary(
        read_cycles(spark, data_dir), WAREHOUSES.read(spark, data_dir)
    )
    return warehouse_cycle_time(
        publish_table(summary, "warehouse_cycle_summary", output_dir)
    )


def approx_cycle_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate p50, p90 and p99 cycle times per month and warehouse."""
    return cycles.approx_cycle_percentiles(read_cycles(spark, data_dir))


def warehouse_open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly snapshots of open orders per warehouse to show backlog peaks."""
    return cycles.open_orders(read_cycles(spark, data_dir))


def order_cycle_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per warehouse by outcome: complete, or the reason for exclusion from the cycle-time metric."""
    return cycles.cycle_exclusions(SCANS.read(spark, data_dir))


def stage_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down cycle time by stage to show where orders wait."""
    return stages.stage_dwell_times(SCANS.read(spark, data_dir))


def missing_scan_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of missing handheld scans per warehouse and stage."""
    return stages.missing_scan_rates(SCANS.read(spark, data_dir))


def order_scan_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders where the order system and warehouse scans disagree."""
    return fulfilment.order_scan_reconciliation(
        ORDER_LOG.read(spark, data_dir), SCANS.read(spark, data_dir)
    )


def on_time_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of orders dispatched by their requested delivery date, per month and warehouse."""
    orders = read_current(spark, data_dir, ORDER_LOG)
    return fulfilment.on_time_dispatch(orders, SCANS.read(spark, data_dir))


def batch_contact_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group production lots that are connected through shared pallets."""
    return traceability.batch_contact_groups(SCANS.read(spark, data_dir))


def recall_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all lots potentially affected by a recalled product through shared pallets."""
    products = read_current(spark, data_dir, PRODUCT_LOG)
    return traceability.recall_trace(SCANS.read(spark, data_dir), products)


def recall_outlet_pull_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cases that each outlet must pull in a recall, and those that can still be held before dispatch."""
    current_tables = [
        read_current(spark, data_dir, log)
        for log in (PRODUCT_LOG, ORDER_LOG, OUTLET_LOG)
    ]
    order_lines = goods.clean_order_lines(ORDER_LINES.read(spark, data_dir))
    return traceability.recall_pull_list(
        order_lines, SCANS.read(spark, data_dir), *current_tables
    )


def outlet_sell_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare shipped and sold quantities per outlet, product and month."""
    order_lines = goods.clean_order_lines(ORDER_LINES.read(spark, data_dir))
    orders = read_current(spark, data_dir, ORDER_LOG)
    shipped = goods.shipments(
        order_lines,
        orders,
        SCANS.read(spark, data_dir),
        CONVERSIONS.read(spark, data_dir),
    )
    return goods.sell_through(shipped, read_lines_in_eaches(spark, data_dir))
