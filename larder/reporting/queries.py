"""Reports computed directly from the raw data directory.

Queries with a date range filter the raw feeds before the main shuffle. If a refresh has already
published the marts, ``published`` returns the same results without reading raw data.
"""

from calendar import monthrange
from collections.abc import Sequence
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.coldchain.queries import cold_chain_monthly, read_trip_outcomes
from larder.coldchain.readings import normalise
from larder.coldchain.trips import cold_chain_trips, excursion_monthly, excursion_rates
from larder.functions.clock import is_near_date_range
from larder.masters.queries import read_current
from larder.quality.queries import check_partition_rows
from larder.reporting import analyst, published, summaries
from larder.reporting.governed import Question, evaluate_queries
from larder.sales.finance import DAYS_PER_WEEK, reconcile_finance
from larder.sales.lines import (
    filter_deliveries_for_range,
    trusted_lines,
    with_eaches,
    with_fiscal_period,
)
from larder.sales.marts import DAILY_KEY, daily_totals, sales_daily
from larder.sales.queries import read_lines, read_lines_in_eaches
from larder.session import materialize, new_shared_path, run_concurrently
from larder.sources.publish import publish_sized_by_source, publish_table
from larder.sources.tables import (
    CALENDAR,
    CONVERSIONS,
    FINANCE_REPORT,
    OUTLET_LOG,
    POS,
    TELEMETRY,
    WAREHOUSES,
)
from larder.warehouse.cycles import cycle_statistics
from larder.warehouse.queries import read_cycles, warehouse_cycle_summary

# Default reporting periods.
PERIOD_START = date(2025, 9, 15)
SALES_PERIOD_END = date(2026, 4, 28)
FINANCE_PERIOD_END = date(2026, 3, 31)
COLD_CHAIN_PERIOD_END = date(2026, 3, 15)
REPORT_START = date(2025, 10, 10)
REPORT_END = date(2026, 4, 30)

STANDING_QUESTIONS = (
    Question("gross_sales", by=("fiscal_year", "fiscal_quarter", "channel")),
    Question("net_sales", by=("month",)),
    Question("units_sold", by=("month", "channel")),
    Question("finance_variance", by=("channel",)),
    Question("excursion_rate", by=("warehouse_code",)),
    Question("cycle_time", by=("warehouse_code",)),
    Question("partition_completeness", by=("feed", "month")),
)


def _read_lines_in_range(
    spark: SparkSession, data_dir: str, start: date | None, end: date | None
) -> DataFrame:
    lines_df = trusted_lines(
        filter_deliveries_for_range(POS.read(spark, data_dir), start, end)
    )
    return analyst.filter_date_range(lines_df, "business_date", start, end)


def gross_sales_by_quarter(
    spark: SparkSession,
    data_dir: str,
    start: date | None = PERIOD_START,
    end: date | None = SALES_PERIOD_END,
) -> DataFrame:
    """Sum gross sales by fiscal year, quarter and channel for a range of business dates."""
    lines_df = _read_lines_in_range(spark, data_dir, start, end)
    daily_df = lines_df.groupBy(*DAILY_KEY).agg(
        F.sum("gross_sales").alias("gross_sales")
    )
    return analyst.gross_sales(
        with_fiscal_period(daily_df, CALENDAR.read(spark, data_dir))
    )


def units_sold(
    spark: SparkSession,
    data_dir: str,
    start: date | None = PERIOD_START,
    end: date | None = SALES_PERIOD_END,
) -> DataFrame:
    """Sum units sold in eaches by business date and channel for a date range."""
    lines_df = with_eaches(
        _read_lines_in_range(spark, data_dir, start, end),
        CONVERSIONS.read(spark, data_dir),
    )
    return analyst.units_sold(lines_df.withColumnRenamed("eaches", "units_sold_eaches"))


def finance_variance(
    spark: SparkSession,
    data_dir: str,
    start: date | None = PERIOD_START,
    end: date | None = FINANCE_PERIOD_END,
) -> DataFrame:
    """Return the finance reconciliation for report weeks ending in the date range."""
    lookback_start = start and date.fromordinal(
        max(start.toordinal() - DAYS_PER_WEEK + 1, 1)
    )
    lines_df = with_eaches(
        _read_lines_in_range(spark, data_dir, lookback_start, end),
        CONVERSIONS.read(spark, data_dir),
    )
    reconciliation_df = reconcile_finance(
        daily_totals(lines_df), FINANCE_REPORT.read(spark, data_dir)
    )
    return analyst.finance_variance(reconciliation_df, start, end)


def cold_chain_excursion(
    spark: SparkSession,
    data_dir: str,
    start: date | None = PERIOD_START,
    end: date | None = COLD_CHAIN_PERIOD_END,
) -> DataFrame:
    """Return monthly excursion rates per warehouse for months starting in the date range."""
    month_end = end and end.replace(day=monthrange(end.year, end.month)[1])
    readings_df = normalise(
        TELEMETRY.read(spark, data_dir).where(
            is_near_date_range("reading_ts", start, month_end)
        )
    )
    monthly_df = excursion_monthly(
        cold_chain_trips(readings_df), WAREHOUSES.read(spark, data_dir)
    )
    return analyst.cold_chain_excursion(monthly_df, start, end)


def published_mart_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date | None = REPORT_START,
    end: date | None = REPORT_END,
) -> DataFrame:
    """Publish the four analyst marts, then compute the five business metrics using only those marts."""
    output_dir = output_dir or new_shared_path(spark, "published")

    def publish_sales() -> None:
        daily_df = sales_daily(
            read_lines_in_eaches(spark, data_dir), CALENDAR.read(spark, data_dir)
        )
        daily_df = publish_sized_by_source(
            POS.read(spark, data_dir), daily_df, "sales_daily", output_dir
        )
        reconciliation_df = reconcile_finance(
            daily_df, FINANCE_REPORT.read(spark, data_dir)
        )
        publish_table(reconciliation_df, "finance_reconciliation", output_dir)

    other_jobs = [
        partial(job, spark, data_dir, output_dir)
        for job in (cold_chain_monthly, warehouse_cycle_summary)
    ]
    run_concurrently(spark, publish_sales, *other_jobs)
    return published.metric_report(spark, output_dir, start, end)


def sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum trusted gross sales by business date across all channels."""
    return analyst.sales_trend(read_lines(spark, data_dir))


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five top-level KPIs across sales, cold chain and warehouses."""
    return summaries.executive_summary(
        daily_totals(read_lines_in_eaches(spark, data_dir)),
        excursion_rates(read_trip_outcomes(spark, data_dir)),
        cycle_statistics(read_cycles(spark, data_dir), ["warehouse_code"]),
    )


def warehouse_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly scorecard per warehouse: sales at the outlets it supplies, excursion rate and cycle time."""
    return summaries.warehouse_scorecard(
        read_lines(spark, data_dir),
        read_current(spark, data_dir, OUTLET_LOG),
        read_trip_outcomes(spark, data_dir),
        read_cycles(spark, data_dir),
        WAREHOUSES.read(spark, data_dir),
    )


def governed_metric_query(
    spark: SparkSession,
    data_dir: str,
    questions: Sequence[Question] = STANDING_QUESTIONS,
) -> DataFrame:
    """Evaluate catalogue metric queries, building only the required marts without publishing them."""
    builders = {
        "sales_daily": lambda: materialize(
            sales_daily(
                read_lines_in_eaches(spark, data_dir), CALENDAR.read(spark, data_dir)
            ),
            "sales-daily",
        ),
        "finance_reconciliation": lambda: reconcile_finance(
            get_mart("sales_daily"), FINANCE_REPORT.read(spark, data_dir)
        ),
        "cold_chain_monthly": lambda: cold_chain_excursion(
            spark, data_dir, start=None, end=None
        ),
        "order_cycles": lambda: read_cycles(spark, data_dir),
        "data_quality_report": lambda: check_partition_rows(spark, data_dir),
    }

    @cache
    def get_mart(name: str) -> DataFrame:
        return builders[name]()

    return evaluate_queries(questions, get_mart)
