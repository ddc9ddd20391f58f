"""Slowly changing dimensions (SCD Type 2). ``valid_from`` is inclusive and ``valid_to`` is exclusive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from larder.operators.changelog import (
    CHANGE_TIME,
    OPERATION,
    SEQUENCE,
    effective_changes,
    is_live,
)
from larder.operators.sequences import consecutive_runs, with_next_time


def version_history(log: DataFrame, key: str) -> DataFrame:
    """Return every record version with its validity period. A delete closes the version and leaves a gap."""
    attribute_cols = log.drop(
        key, OPERATION, CHANGE_TIME, SEQUENCE, "extract_date"
    ).columns
    periods = with_next_time(
        effective_changes(log, [key]), [key], "valid_from", "valid_to"
    )
    return periods.where(is_live()).select(
        key,
        "valid_from",
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
        *attribute_cols
    )


def price_history(product_log: DataFrame) -> DataFrame:
    """Return the validity periods of each product's prices. Only a price change or a delete ends a period."""
    prices = when(is_live(), struct("mrp", "list_price"))
    runs = consecutive_runs(
        effective_changes(product_log, ["sku_code"]), ["sku_code"], "valid_from", prices
    )
    return runs.where(col("label").isNotNull()).select(
        "sku_code",
        col("run_start").alias("valid_from"),
        col("next_start").alias("valid_to"),
        "label.*",
        col("run_length").alias("change_count"),
    )
