"""Incremental maintenance of the clean POS table and the daily sales mart."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from larder.sales.lines import (
    BUSINESS_KEY,
    conform_pos,
    dedup_pos,
    with_line_amounts,
    filter_valid_sales,
    with_eaches,
)
from larder.sales.marts import daily_totals
from larder.sources.upsert import UpsertTable

DAILY_MART = "sales_daily"


def as_updates(raw: DataFrame) -> DataFrame:
    """Conform raw POS rows to the schema of the upsert target."""
    return conform_pos(raw, col("business_date"))


def sales_tables(conversions: DataFrame) -> UpsertTable:
    """Define the upsert table of latest POS lines, partitioned by business date, with daily totals of valid sales.

    The latest version is stored even if invalid; otherwise an older valid version arriving late would be
    counted. A date's totals are recomputed from its lines, which keeps distinct basket counts exact when a
    correction voids a line or moves it to another date or channel.
    """

    def compute_daily_totals(clean_lines: DataFrame) -> DataFrame:
        return daily_totals(
            with_eaches(with_line_amounts(filter_valid_sales(clean_lines)), conversions)
        )

    return UpsertTable(
        "clean_pos",
        "business_date",
        dedup_pos,
        moving_key=BUSINESS_KEY,
        derived={DAILY_MART: compute_daily_totals},
    )
