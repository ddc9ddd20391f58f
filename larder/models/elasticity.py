"""Estimate the price elasticity of quantity per sales line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log, regr_intercept, regr_slope, when

from larder.sales.lines import EACH

# Estimates with an absolute value below this are treated as floating-point noise.
ZERO_TOLERANCE = 1e-9


def _snap_to_zero(col_name: str) -> Column:
    return (
        when(F.abs(col_name) < ZERO_TOLERANCE, 0.0)
        .otherwise(col(col_name))
        .alias(col_name)
    )


def price_elasticity(lines: DataFrame, min_lines: int = 30) -> DataFrame:
    """Fit a least-squares regression of log quantity on log price per SKU. The slope is the elasticity.

    Only lines whose raw unit of measure is eaches are used, and only SKUs whose price and quantity both vary.
    All SKUs are fitted in a single aggregation, using moments partially aggregated in each task.
    """
    log_quantity = log("quantity")
    log_price = log("unit_price")
    return (
        lines.where(
            col("sku_code").isNotNull()
            & (col("unit_price") > 0)
            & (col("raw_uom") == EACH)
        )
        .groupBy("sku_code")
        .agg(
            count("*").alias("line_count"),
            regr_slope(log_quantity, log_price).alias("elasticity"),
            regr_intercept(log_quantity, log_price).alias("intercept"),
            (
                (F.min("unit_price") < F.max("unit_price"))
                & (F.min("quantity") < F.max("quantity"))
            ).alias("varies"),
        )
        .where((col("line_count") >= min_lines) & col("varies"))
        .select(
            "sku_code",
            "line_count",
            _snap_to_zero("elasticity"),
            _snap_to_zero("intercept"),
        )
    )
