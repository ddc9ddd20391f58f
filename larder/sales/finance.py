"""Reconcile trusted sales with the legacy weekly finance report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, date_sub, explode, lit, when

from larder.functions.clock import dates_between
from larder.functions.measures import percent, sum_or_zero
from larder.operators.combine import union_all
from larder.sales.lines import conform_pos, dedup_pos, priced_sales
from larder.sales.marts import DAILY_KEY

REPORT_KEY = ("week_ending", "channel")
DAYS_PER_WEEK = 7

# Three ways to compute weekly gross sales, ordered from the legacy method to the trusted one.
BRIDGE_STEPS = (
    "raw_by_ingest_date",
    "deduplicated_by_ingest_date",
    "trusted_gross_sales",
)


def explode_report_dates(report: DataFrame, days: int = DAYS_PER_WEEK) -> DataFrame:
    """Explode each report row to one row per date of its week, turning the range join into an equi-join.

    The report defines the weeks. They need not end on the same weekday, and they may overlap.
    """
    week_dates = dates_between(date_sub("week_ending", days - 1), col("week_ending"))
    return report.withColumn("business_date", explode(week_dates))


def weekly_sales(
    daily_sales: DataFrame, report: DataFrame, days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Aggregate daily sales over the report's weeks. A basket that spans two days is counted twice."""
    return (
        daily_sales.join(
            explode_report_dates(report.select(*REPORT_KEY), days), list(DAILY_KEY)
        )
        .groupBy(*REPORT_KEY)
        .agg(
            F.sum("gross_sales").alias("trusted_gross_sales"),
            F.sum("units_sold_eaches").alias("trusted_units_sold"),
            F.sum("basket_count").alias("trusted_basket_count"),
        )
    )


def reconcile_finance(daily_sales: DataFrame, report: DataFrame) -> DataFrame:
    """Compare every report row with the trusted figures, which are null for a week without sales."""
    variance = col("trusted_gross_sales") - col("gross_sales_inr")
    return report.join(
        weekly_sales(daily_sales, report), list(REPORT_KEY), "left"
    ).select(
        *REPORT_KEY,
        "trusted_gross_sales",
        col("gross_sales_inr").alias("finance_gross_sales"),
        variance.alias("variance_inr"),
        percent(variance, "gross_sales_inr").alias("variance_pct"),
        "trusted_units_sold",
        col("units_sold").alias("finance_units_sold"),
        "trusted_basket_count",
        col("basket_count").alias("finance_basket_count"),
    )


def variance_bridge(raw: DataFrame, report: DataFrame) -> DataFrame:
    """Return each report row's gross sales with the totals for the three ``BRIDGE_STEPS``.

    The first difference between steps is due to duplicates; the second to using ingest date instead of business date.
    """
    legacy_step, dedup_step, trusted_step = BRIDGE_STEPS
    gross_sales_sum = F.sum("gross_sales").alias("gross_sales")
    staged = conform_pos(raw)
    raw_totals = (
        priced_sales(staged)
        .groupBy(col("ingest_date").alias("business_date"), "channel")
        .agg(gross_sales_sum)
        .withColumn("step", lit(legacy_step))
    )
    date_by_step = create_map(
        lit(dedup_step), "ingest_date", lit(trusted_step), "business_date"
    )
    deduplicated_totals = (
        priced_sales(dedup_pos(staged))
        .groupBy("ingest_date", *DAILY_KEY)
        .agg(gross_sales_sum)
        .select(
            "channel",
            "gross_sales",
            explode(date_by_step).alias("step", "business_date"),
        )
    )
    return (
        explode_report_dates(
            report.select(
                *REPORT_KEY, col("gross_sales_inr").alias("finance_gross_sales")
            )
        )
        .join(union_all([raw_totals, deduplicated_totals]), list(DAILY_KEY), "left")
        .groupBy(*REPORT_KEY, "finance_gross_sales")
        .agg(
            *[
                sum_or_zero(when(col("step") == step, col("gross_sales"))).alias(step)
                for step in BRIDGE_STEPS
            ]
        )
    )
