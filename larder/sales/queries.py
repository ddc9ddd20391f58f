"""Sales jobs that read their inputs from a data directory.

A job with an ``output_dir`` argument overwrites its table there and returns the published rows.
"""

from pyspark.sql import DataFrame, SparkSession

from larder.masters.queries import read_current
from larder.sales import (
    anomalies,
    baskets,
    calendar,
    corrections,
    finance,
    lines,
    marts,
    point_in_time,
    sketches,
)
from larder.sources.publish import publish_sized_by_source, publish_table
from larder.sources.tables import (
    CALENDAR,
    CONVERSIONS,
    FINANCE_REPORT,
    OUTLET_LOG,
    POS,
    PRODUCT_LOG,
)


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trusted sales lines, the input to most sales jobs."""
    return lines.trusted_lines(POS.read(spark, data_dir))


def read_lines_in_eaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trusted sales lines with case quantities converted to eaches."""
    return lines.with_eaches(
        read_lines(spark, data_dir), CONVERSIONS.read(spark, data_dir)
    )


def staged_pos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all POS rows in the conformed schema, including duplicates and invalid rows."""
    return lines.conform_pos(POS.read(spark, data_dir))


def clean_pos(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the clean POS table: the latest version of each line, in the conformed schema."""
    raw = POS.read(spark, data_dir)
    return publish_sized_by_source(raw, lines.clean_pos(raw), "clean_pos", output_dir)


def sales_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the sales fact: valid lines with business date, fiscal period, amounts and eaches."""
    clean_lines = lines.clean_pos(POS.read(spark, data_dir))
    sales_fact = lines.sales_lines(
        clean_lines, CALENDAR.read(spark, data_dir), CONVERSIONS.read(spark, data_dir)
    )
    return publish_sized_by_source(
        POS.read(spark, data_dir), sales_fact, "sales_lines", output_dir
    )


def sales_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the daily sales mart by channel and fiscal period."""
    daily_sales = marts.sales_daily(
        read_lines_in_eaches(spark, data_dir), CALENDAR.read(spark, data_dir)
    )
    return publish_sized_by_source(
        POS.read(spark, data_dir), daily_sales, "sales_daily", output_dir
    )


def outlet_sales_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish daily gross and net sales per channel and outlet."""
    daily_sales = marts.outlet_sales_daily(
        read_lines(spark, data_dir), CALENDAR.read(spark, data_dir)
    )
    return publish_sized_by_source(
        POS.read(spark, data_dir), daily_sales, "outlet_sales_daily", output_dir
    )


def sales_fiscal_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish sales by fiscal month, quarter and year, with exact distinct basket counts at every level."""
    rollup = marts.fiscal_rollup(
        read_lines(spark, data_dir), CALENDAR.read(spark, data_dir)
    )
    return publish_sized_by_source(
        POS.read(spark, data_dir), rollup, "sales_fiscal_rollup", output_dir
    )


def sales_lineage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the source file lineage of each daily sales figure."""
    lineage = marts.sales_lineage(read_lines(spark, data_dir))
    return publish_sized_by_source(
        POS.read(spark, data_dir), lineage, "sales_lineage", output_dir
    )


def unresolved_uom_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SKUs missing a case conversion factor, with a proposed factor for each."""
    products = read_current(spark, data_dir, PRODUCT_LOG)
    return marts.unresolved_uom_by_sku(read_lines_in_eaches(spark, data_dir), products)


def weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trusted sales over the weeks defined by the finance report."""
    daily_sales = marts.daily_totals(read_lines_in_eaches(spark, data_dir))
    return finance.weekly_sales(daily_sales, FINANCE_REPORT.read(spark, data_dir))


def finance_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the weekly reconciliation of trusted sales with the finance report."""
    daily_sales = marts.daily_totals(read_lines_in_eaches(spark, data_dir))
    reconciliation = finance.reconcile_finance(
        daily_sales, FINANCE_REPORT.read(spark, data_dir)
    )
    return publish_sized_by_source(
        POS.read(spark, data_dir), reconciliation, "finance_reconciliation", output_dir
    )


def finance_variance_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how much of the finance report variance comes from duplicates and from grouping by ingest date."""
    return finance.variance_bridge(
        POS.read(spark, data_dir), FINANCE_REPORT.read(spark, data_dir)
    )


def extend_fiscal_calendar(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the calendar extended to every fiscal year with sales, and return the new rows."""
    existing = CALENDAR.read(spark, data_dir)
    extended = publish_table(
        calendar.extend_calendar(existing, POS.read(spark, data_dir)),
        CALENDAR.name,
        output_dir,
    )
    return extended.join(existing, CALENDAR.key, "left_anti")


def pos_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every rejected POS row in full, and return the columns that explain each rejection."""
    raw = POS.read(spark, data_dir)
    quarantine = publish_sized_by_source(
        raw, corrections.rejected_rows(raw), "pos_quarantine", output_dir
    )
    quantity = lines.raw_quantity(quarantine).alias("quantity")
    return quarantine.select(
        *lines.BUSINESS_KEY,
        *lines.DELIVERY_ORDER,
        "event_ts",
        quantity,
        "unit_price",
        "reason"
    )


def sales_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the returns excluded from gross sales by month and channel."""
    return corrections.sales_returns(lines.clean_pos(POS.read(spark, data_dir)))


def sales_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's sales as known on that day with the final figures."""
    return corrections.sales_restatement(POS.read(spark, data_dir))


def sales_by_outlet_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales by the outlet's city and format as of the time of sale."""
    return point_in_time.sales_by_outlet_as_of(
        read_lines(spark, data_dir), OUTLET_LOG.read(spark, data_dir)
    )


def price_realisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare selling prices with the maximum retail price at the time of sale, per month and category."""
    return point_in_time.price_realisation(
        read_lines(spark, data_dir), PRODUCT_LOG.read(spark, data_dir)
    )


def basket_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of products frequently bought together, with their lift."""
    return baskets.basket_affinity(read_lines(spark, data_dir))


def sales_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dates on which a channel's volume is an outlier for that weekday."""
    return anomalies.detect_volume_anomalies(read_lines(spark, data_dir))


def approx_basket_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish daily basket sketches and use them to estimate distinct baskets per month, quarter and in total."""
    daily_sketches = sketches.daily_basket_sketches(read_lines(spark, data_dir))
    return sketches.approx_basket_counts(
        publish_sized_by_source(
            POS.read(spark, data_dir), daily_sketches, "basket_sketches", output_dir
        )
    )


def approx_loyalty_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct loyalty members per date and channel over a trailing 28-day window."""
    return sketches.approx_loyalty_reach(read_lines(spark, data_dir))
