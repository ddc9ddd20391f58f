"""Read-only analyst queries over published marts. They do not read raw data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from larder.functions.fiscal import calendar_attributes
from larder.operators.combine import union_all
from larder.reporting import analyst
from larder.sales.lines import FISCAL_COLUMNS, with_fiscal_period
from larder.sales.marts import DAILY_MEASURES
from larder.sources.filesystem import Folder
from larder.sources.publish import read_published
from larder.sources.tables import CALENDAR

REPORT_COLUMNS = (
    "metric",
    "fiscal_year",
    "fiscal_quarter",
    "period_date",
    "code",
    "metric_value",
)


def read_mart(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read a published table with a consistent schema, regardless of which job wrote it.

    Incremental loads and streams store daily sales without fiscal periods, which would go stale when the
    calendar is extended. They are added here from the published calendar if it exists, and otherwise
    derived from the business date.
    """
    df = read_published(spark, output_dir, name)
    if name != "sales_daily" or "fiscal_year" in df.columns:
        return df
    if Folder(spark, output_dir).exists(CALENDAR.name):
        df = with_fiscal_period(df, read_published(spark, output_dir, CALENDAR.name))
    else:
        df = df.withColumns(calendar_attributes(col("business_date")))
    return df.select("business_date", *FISCAL_COLUMNS, "channel", *DAILY_MEASURES)


def gross_sales(
    spark: SparkSession, output_dir: str, start: date | None, end: date | None
) -> DataFrame:
    """Sum gross sales by fiscal year, quarter and channel."""
    return analyst.gross_sales(read_mart(spark, output_dir, "sales_daily"), start, end)


def units_sold(
    spark: SparkSession, output_dir: str, start: date | None, end: date | None
) -> DataFrame:
    """Sum units sold in eaches by business date and channel."""
    return analyst.units_sold(read_mart(spark, output_dir, "sales_daily"), start, end)


def finance_variance(
    spark: SparkSession, output_dir: str, start: date | None, end: date | None
) -> DataFrame:
    """Return the finance reconciliation for weeks ending in the date range."""
    return analyst.finance_variance(
        read_mart(spark, output_dir, "finance_reconciliation"), start, end
    )


def cold_chain_excursion(
    spark: SparkSession, output_dir: str, start: date | None, end: date | None
) -> DataFrame:
    """Return excursion rates for months starting in the date range."""
    return analyst.cold_chain_excursion(
        read_mart(spark, output_dir, "cold_chain_monthly"), start, end
    )


def warehouse_cycle_time(
    spark: SparkSession, output_dir: str, *_period: date | None
) -> DataFrame:
    """Return cycle times for all warehouses. The date range is ignored because the mart has no date column."""
    return analyst.warehouse_cycle_time(
        read_mart(spark, output_dir, "warehouse_cycle_summary")
    )


ANALYST_QUERIES = {
    "gross_sales": gross_sales,
    "units_sold": units_sold,
    "finance_variance": finance_variance,
    "cold_chain_excursion_rate": cold_chain_excursion,
    "warehouse_cycle_time": warehouse_cycle_time,
}
# Select expressions that map each query's output to the report schema.
REPORT_PROJECTIONS = {
    "gross_sales": (
        "fiscal_year",
        "fiscal_quarter",
        "channel AS code",
        "gross_sales AS metric_value",
    ),
    "units_sold": (
        "business_date AS period_date",
        "channel AS code",
        "units_sold_eaches AS metric_value",
    ),
    "finance_variance": (
        "week_ending AS period_date",
        "channel AS code",
        "variance_inr AS metric_value",
    ),
    "cold_chain_excursion_rate": (
        "month AS period_date",
        "warehouse_code AS code",
        "excursion_rate_pct AS metric_value",
    ),
    "warehouse_cycle_time": (
        "warehouse_code AS code",
        "median_cycle_minutes AS metric_value",
    ),
}


def metric_report(
    spark: SparkSession, output_dir: str, start: date | None, end: date | None
) -> DataFrame:
    """Union the results of all five queries. Period columns that a metric does not use are null."""
    return union_all(
        query(spark, output_dir, start, end).selectExpr(
            f"'{metric}' AS metric", *REPORT_PROJECTIONS[metric]
        )
        for metric, query in ANALYST_QUERIES.items()
    ).select(*REPORT_COLUMNS)
