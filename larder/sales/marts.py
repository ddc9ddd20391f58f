"""Aggregates of the sales fact. Lookups that depend only on the grouping keys are joined after aggregation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, grouping, lit

from larder.sales.lines import FISCAL_COLUMNS, with_fiscal_period

DAILY_KEY = ("business_date", "channel")
DAILY_MEASURES = (
    "gross_sales",
    "net_sales",
    "units_sold_eaches",
    "basket_count",
    "unresolved_uom_lines",
)

# Ordered from coarsest to finest: each grain groups by one more period column.
ROLLUP_GRAINS = ("TOTAL", "YEAR", "QUARTER", "MONTH")
ROLLUP_PERIODS = ("fiscal_year", "fiscal_quarter", "fiscal_month_no")


def _sum_amounts() -> list[Column]:
    return [
        F.sum("gross_sales").alias("gross_sales"),
        F.sum("net_sales").alias("net_sales"),
    ]


def _count_baskets() -> Column:
    return count_distinct("basket_id").alias("basket_count")


def daily_totals(lines: DataFrame) -> DataFrame:
    """Aggregate sales by business date and channel. The lines must already be converted to eaches."""
    return lines.groupBy(*DAILY_KEY).agg(
        *_sum_amounts(),
        F.sum("eaches").alias("units_sold_eaches"),
        _count_baskets(),
        F.sum("unresolved_uom").alias("unresolved_uom_lines"),
    )


def sales_daily(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Build the daily sales mart: :func:`daily_totals` with each date's fiscal period."""
    daily_sales = with_fiscal_period(daily_totals(lines), calendar)
    return daily_sales.select(
        "business_date", *FISCAL_COLUMNS, "channel", *DAILY_MEASURES
    )


def outlet_sales_daily(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate sales by business date, channel and outlet, including outlets missing from the master data."""
    grain = (*DAILY_KEY, "outlet_code")
    daily_sales = lines.groupBy(*grain).agg(
        *_sum_amounts(), count("*").alias("line_count"), _count_baskets()
    )
    return with_fiscal_period(daily_sales, calendar).select(
        *grain,
        "fiscal_year",
        "fiscal_quarter",
        "gross_sales",
        "net_sales",
        "line_count",
        "basket_count",
    )


def fiscal_rollup(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Roll up sales per channel by fiscal month, quarter, year and total, with distinct basket counts at each grain.

    Lines are pre-aggregated by basket, so the fan-out to four grouping sets applies to far fewer rows.
    """
    baskets = (
        with_fiscal_period(lines, calendar)
        .groupBy(*ROLLUP_PERIODS, "channel", "basket_id")
        .agg(*_sum_amounts())
    )
    grouping_sets = [
        [*ROLLUP_PERIODS[:depth], "channel"] for depth in range(len(ROLLUP_GRAINS))
    ]
    depth = sum(1 - grouping(period) for period in ROLLUP_PERIODS)
    return (
        baskets.groupingSets(grouping_sets, *ROLLUP_PERIODS, "channel")
        .agg(
            lit(list(ROLLUP_GRAINS))[depth].alias("grain"),
            *_sum_amounts(),
            _count_baskets(),
        )
        .select(
            "grain",
            *ROLLUP_PERIODS,
            "channel",
            "gross_sales",
            "net_sales",
            "basket_count",
        )
    )


def sales_lineage(lines: DataFrame) -> DataFrame:
    """Break down daily line counts and gross sales by ingest date and source file."""
    return lines.groupBy(*DAILY_KEY, "ingest_date", "source_file").agg(
        count("*").alias("line_count"), F.sum("gross_sales").alias("gross_sales")
    )


def unresolved_uom_by_sku(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return SKUs whose cases cannot be converted, with the current product's pack size as a proposed factor."""
    unresolved_skus = (
        lines.where(col("unresolved_uom") == 1)
        .groupBy("sku_code")
        .agg(
            count("*").alias("unresolved_lines"),
            F.sum("quantity").alias("case_quantity"),
            F.sum("gross_sales").alias("gross_sales"),
        )
    )
    proposed_factors = products.select(
        "sku_code", col("case_pack").alias("proposed_factor")
    )
    return unresolved_skus.join(proposed_factors, "sku_code", "left").withColumn(
        "recoverable_eaches", col("case_quantity") * col("proposed_factor")
    )
