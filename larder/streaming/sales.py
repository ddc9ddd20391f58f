"""Maintain the daily sales mart from the POS stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from larder.sales.maintained import DAILY_MART, as_updates, sales_tables
from larder.sources.journal import read_maintained
from larder.streaming.runner import start_upserts


def start_sales_daily(
    pos: DataFrame, conversions: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the daily sales mart. Corrections supersede a line's earlier values regardless of arrival order."""
    return start_upserts(
        as_updates(pos), sales_tables(conversions), output_dir, interval
    )


def read_sales_daily(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current state of the daily sales mart."""
    return read_maintained(spark, output_dir, DAILY_MART)
