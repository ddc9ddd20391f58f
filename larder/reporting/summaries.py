"""Summary reports that combine sales, cold chain and warehouse metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, median

from larder.coldchain.trips import MONTHLY_KEY, excursion_rates
from larder.functions.clock import trunc_to_month
from larder.operators.combine import merge_by_key
from larder.warehouse.cycles import cycle_statistics
from larder.warehouse.names import with_warehouse_name

RUPEES_PER_CRORE = 10_000_000


def executive_summary(
    daily_sales: DataFrame, cold_chain_monthly: DataFrame, cycle_summary: DataFrame
) -> DataFrame:
    """Return the five headline KPIs in one row; a KPI with no input data is zero.

    The KPIs aggregate mart rows rather than the underlying facts: baskets are a sum of daily counts, the
    excursion rate is an unweighted mean of rates, and the cycle time is a median of medians.
    """
    sales = daily_sales.agg(
        (F.sum("gross_sales") / RUPEES_PER_CRORE).alias("gross_sales_crore"),
        F.sum("units_sold_eaches").alias("units_sold_eaches"),
        F.sum("basket_count").alias("basket_count"),
    )
    cold_chain = cold_chain_monthly.agg(
        avg("excursion_rate_pct").alias("mean_excursion_rate_pct")
    )
    cycles = cycle_summary.agg(
        (median("median_cycle_minutes") / 60).alias("median_cycle_hours")
    )
    return merge_by_key([sales, cold_chain, cycles]).fillna(0)


def warehouse_scorecard(
    lines: DataFrame,
    outlets: DataFrame,
    trips: DataFrame,
    cycles: DataFrame,
    warehouses: DataFrame,
) -> DataFrame:
    """Return sales, excursion rate and cycle time per month and warehouse, using each outlet's current warehouse."""
    gross_sales_sum = F.sum("gross_sales").alias("gross_sales")
    sales = (
        lines.groupBy(trunc_to_month("business_date").alias("month"), "outlet_code")
        .agg(gross_sales_sum)
        .join(outlets.select("outlet_code", "warehouse_code"), "outlet_code", "left")
        .groupBy(*MONTHLY_KEY)
        .agg(gross_sales_sum)
    )
    cold_chain = excursion_rates(trips).drop("breached_trips")
    cycle_times = cycle_statistics(
        cycles.withColumn("month", trunc_to_month("dispatch_ts")), MONTHLY_KEY
    )
    metrics = merge_by_key(
        [sales, cold_chain, cycle_times.drop("average_cycle_minutes")], MONTHLY_KEY
    )
    return with_warehouse_name(
        metrics.fillna(0, ["gross_sales", "observed_trips", "complete_orders"]),
        warehouses,
    )


def run_summary(*precomputed_counts: DataFrame, **tables: DataFrame) -> DataFrame:
    """Return one row with ``precomputed_counts`` followed by each table's row count, named after its keyword."""
    return merge_by_key(
        [
            *precomputed_counts,
            *(df.agg(count("*").alias(name)) for name, df in tables.items()),
        ]
    )
