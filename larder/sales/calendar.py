"""Build and extend the fiscal calendar."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from larder.functions.clock import to_local_date, dates_between, parse_timestamp
from larder.functions.fiscal import (
    FIRST_MONTH,
    calendar_attributes,
    fiscal_year_end,
    fiscal_year_start,
)


def _build_calendar(date_bounds: DataFrame, first_month: int) -> DataFrame:
    dates = date_bounds.select(
        explode(dates_between(col("first"), col("last"))).alias("calendar_date")
    )
    return dates.withColumns(calendar_attributes(col("calendar_date"), first_month))


def fiscal_calendar(
    spark: SparkSession, start: date, end: date, first_month: int = FIRST_MONTH
) -> DataFrame:
    """Return one calendar row per date from ``start`` to ``end``, inclusive."""
    return _build_calendar(
        spark.range(1).select(lit(start).alias("first"), lit(end).alias("last")),
        first_month,
    )


def calendar_for_sales(raw: DataFrame, first_month: int = FIRST_MONTH) -> DataFrame:
    """Build a calendar of complete fiscal years spanning the earliest to the latest POS event."""
    sold_at = parse_timestamp("event_ts")
    date_bounds = raw.agg(
        fiscal_year_start(to_local_date(F.min(sold_at)), first_month).alias("first"),
        fiscal_year_end(to_local_date(F.max(sold_at)), first_month).alias("last"),
    )
    return _build_calendar(date_bounds, first_month)


def extend_calendar(calendar: DataFrame, raw: DataFrame) -> DataFrame:
    """Append missing dates from :func:`calendar_for_sales` to the calendar, leaving existing rows unchanged."""
    return calendar.unionByName(
        calendar_for_sales(raw).join(calendar, "calendar_date", "left_anti")
    )
