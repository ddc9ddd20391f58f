"""The standard queries over the marts. Date bounds are optional and inclusive; nulls sort last."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col


def filter_date_range(
    df: DataFrame, column: str, start: date | None, end: date | None
) -> DataFrame:
    """Filter rows to an inclusive date range, ignoring any bound that is ``None``."""
    if start is not None:
        df = df.where(col(column) >= start)
    return df if end is None else df.where(col(column) <= end)


def sort_nulls_last(df: DataFrame, *columns: str) -> DataFrame:
    """Sort ascending, with nulls last."""
    return df.orderBy(*[asc_nulls_last(column) for column in columns])


def _sum_by(daily_df: DataFrame, measure: str, *keys: str) -> DataFrame:
    return sort_nulls_last(
        daily_df.groupBy(*keys).agg(F.sum(measure).alias(measure)), *keys
    )


def gross_sales(
    daily_df: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Sum gross sales by fiscal year, quarter and channel."""
    filtered_df = filter_date_range(daily_df, "business_date", start, end)
    return _sum_by(
        filtered_df, "gross_sales", "fiscal_year", "fiscal_quarter", "channel"
    )


def units_sold(
    daily_df: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Sum units sold in eaches by business date and channel."""
    return _sum_by(
        filter_date_range(daily_df, "business_date", start, end),
        "units_sold_eaches",
        "business_date",
        "channel",
    )


def sales_trend(daily_df: DataFrame) -> DataFrame:
    """Sum gross sales by business date across all channels."""
    return _sum_by(daily_df, "gross_sales", "business_date")


def finance_variance(
    reconciliation_df: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return the reconciliation for weeks ending in the date range. Weeks are not truncated to the range."""
    return sort_nulls_last(
        filter_date_range(reconciliation_df, "week_ending", start, end),
        "week_ending",
        "channel",
    )


def cold_chain_excursion(
    monthly_df: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return excursion rates for months starting in the date range."""
    return sort_nulls_last(
        filter_date_range(monthly_df, "month", start, end), "month", "warehouse_code"
    )


def warehouse_cycle_time(cycle_summary_df: DataFrame) -> DataFrame:
    """Return cycle times for all warehouses, sorted by warehouse code."""
    return sort_nulls_last(cycle_summary_df, "warehouse_code")
