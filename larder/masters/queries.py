"""Jobs that process the change logs in a data directory.

Jobs that take an ``output_dir`` overwrite their table there and return the published rows.
"""

from pyspark.sql import DataFrame, SparkSession

from larder.masters import audit, history, orders
from larder.operators.changelog import current_state
from larder.sources.publish import publish_sized_by_source, publish_table
from larder.sources.tables import (
    CHANGE_LOGS,
    ORDER_LOG,
    OUTLET_LOG,
    PRODUCT_LOG,
    Table,
    read_tables,
)


def read_current(spark: SparkSession, data_dir: str, log: Table) -> DataFrame:
    """Read a change log from ``data_dir`` and return its current, non-deleted records."""
    return current_state(log.read(spark, data_dir), [log.key])


def current_outlets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the current outlets, accounting for deletes and late-arriving changes."""
    current = read_current(spark, data_dir, OUTLET_LOG)
    return publish_sized_by_source(
        OUTLET_LOG.read(spark, data_dir), current, "current_outlets", output_dir
    )


def current_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the current products, accounting for deletes and late-arriving changes."""
    current = read_current(spark, data_dir, PRODUCT_LOG)
    return publish_sized_by_source(
        PRODUCT_LOG.read(spark, data_dir), current, "current_products", output_dir
    )


def current_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the current orders, accounting for deletes and late-arriving changes."""
    current = read_current(spark, data_dir, ORDER_LOG)
    return publish_sized_by_source(
        ORDER_LOG.read(spark, data_dir), current, "current_orders", output_dir
    )


def current_orders_by_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current orders with changes applied in sequence order, so deletes with stale timestamps take effect."""
    return current_state(
        ORDER_LOG.read(spark, data_dir), [ORDER_LOG.key], by_time=False
    )


def outlet_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every outlet version with its validity period."""
    versions = history.version_history(OUTLET_LOG.read(spark, data_dir), OUTLET_LOG.key)
    return publish_table(versions, "outlet_history", output_dir)


def product_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every product version with its validity period."""
    versions = history.version_history(
        PRODUCT_LOG.read(spark, data_dir), PRODUCT_LOG.key
    )
    return publish_table(versions, "product_history", output_dir)


def product_price_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the validity periods of each product's prices."""
    periods = history.price_history(PRODUCT_LOG.read(spark, data_dir))
    return publish_table(periods, "product_price_history", output_dir)


def order_value_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly order value by source system, corrected for double-counted freight."""
    return orders.order_value_by_source(read_current(spark, data_dir, ORDER_LOG))


def order_status_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and duration statistics for each order status transition."""
    return orders.status_durations(ORDER_LOG.read(spark, data_dir))


def lost_order_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that remain current because their delete has a stale timestamp."""
    return orders.find_missed_deletes(ORDER_LOG.read(spark, data_dir))


def change_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates, timestamp ties and out-of-order changes in each of the three change logs."""
    return audit.change_log_audit(read_tables(spark, data_dir, *CHANGE_LOGS))
