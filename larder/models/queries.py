"""Model entry points that read from a data directory. Train/prediction cutoff dates are parameters."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from larder.coldchain.queries import read_readings_with_duplicates
from larder.masters.queries import read_current
from larder.models import cycle_time, elasticity, forecast, segments, trip_risk, units
from larder.sales.queries import read_lines
from larder.sources.tables import ORDER_LOG, PRODUCT_LOG, SCANS

NEW_FISCAL_YEAR = date(2026, 4, 1)
OPERATIONS_HOLDOUT = date(2026, 3, 1)


def infer_missing_uom(
    spark: SparkSession, data_dir: str, holdout_from: date = NEW_FISCAL_YEAR
) -> DataFrame:
    """Classify POS lines with a missing unit of measure as case or single-unit sales."""
    return units.infer_missing_uom(read_lines(spark, data_dir), holdout_from)


def sales_forecast(
    spark: SparkSession, data_dir: str, origin: date = NEW_FISCAL_YEAR
) -> DataFrame:
    """Forecast daily gross sales per channel for the four weeks from ``origin``."""
    return forecast.forecast_sales(read_lines(spark, data_dir), origin)


def excursion_risk(
    spark: SparkSession, data_dir: str, holdout_from: date = OPERATIONS_HOLDOUT
) -> DataFrame:
    """Predict each trip's probability of exceeding 8 degrees Celsius, as of the trip's start."""
    return trip_risk.excursion_risk(
        read_readings_with_duplicates(spark, data_dir), holdout_from
    )


def cycle_time_prediction(
    spark: SparkSession, data_dir: str, holdout_from: date = OPERATIONS_HOLDOUT
) -> DataFrame:
    """Predict each order's minutes to dispatch, as of its receipt."""
    return cycle_time.predict_cycle_times(
        SCANS.read(spark, data_dir), ORDER_LOG.read(spark, data_dir), holdout_from
    )


def outlet_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster outlets into up to six segments by product category sales mix."""
    return segments.outlet_segments(
        read_lines(spark, data_dir), read_current(spark, data_dir, PRODUCT_LOG)
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's elasticity of quantity per line with respect to selling price."""
    return elasticity.price_elasticity(read_lines(spark, data_dir))
