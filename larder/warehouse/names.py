"""Warehouse name lookup for reports."""

from pyspark.sql import DataFrame


def with_warehouse_name(df: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Add ``warehouse_name`` after ``warehouse_code``. Rows with no match in the master are kept with a null name."""
    insert_index = df.columns.index("warehouse_code") + 1
    joined = df.join(
        warehouses.select("warehouse_code", "warehouse_name"), "warehouse_code", "left"
    )
    return joined.select(
        *df.columns[:insert_index], "warehouse_name", *df.columns[insert_index:]
    )
