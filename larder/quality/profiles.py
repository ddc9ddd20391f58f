"""Data profiling for raw tables: arrival lag and null counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    datediff,
    inline,
    lag,
    length,
    lit,
    struct,
    when,
)

from larder.functions.clock import to_local_date, parse_timestamp, parse_timestamp_ntz
from larder.functions.measures import percent, sum_or_zero
from larder.operators.changelog import changed_at
from larder.operators.combine import union_all
from larder.sources.tables import CHANGE_LOGS, POS, SCANS, Inputs, Table


def _lag_days(table: Table) -> Column:
    """Return the days between event and arrival, in the time zone used by the table's partitions."""
    if table is POS:
        event_date = to_local_date(parse_timestamp("event_ts"))
    elif table is SCANS:
        event_date = parse_timestamp_ntz("event_ts").cast("date")
    elif table in CHANGE_LOGS:
        event_date = to_local_date(changed_at(), "UTC")
    else:
        raise ValueError(f"{table.name} is not partitioned by day of arrival")
    return datediff(table.partition_column, event_date).alias("lag_days")


def late_arrival_profile(feeds: Inputs) -> DataFrame:
    """Return row counts and cumulative percentages by feed and arrival lag in days."""
    lags_df = union_all(
        df.select(lit(table.name).alias("feed"), _lag_days(table))
        for table, df in feeds.items()
    )
    # Drop rows with a null lag last: filtering earlier would parse every timestamp twice.
    non_null_count = when(col("lag_days").isNotNull(), col("row_count"))
    window = Window.partitionBy("feed")
    cumulative_pct = percent(
        F.sum(non_null_count).over(window.orderBy("lag_days")),
        F.sum(non_null_count).over(window),
    )
    histogram_df = lags_df.groupBy("feed", "lag_days").agg(
        count("*").alias("row_count")
    )
    return histogram_df.withColumn("cumulative_pct", cumulative_pct).dropna(
        subset="lag_days"
    )


def _null_counts(table: Table, df: DataFrame) -> DataFrame:
    columns = df.drop(table.partition_column).columns
    counts_df = df.groupBy(
        lit(table.name).alias("feed"),
        col(table.partition_column).alias("partition_date"),
    ).agg(
        count("*").alias("row_count"),
        *[(count("*") - count(name)).alias(name) for name in columns],
    )
    return counts_df.unpivot(
        ["feed", "partition_date", "row_count"], columns, "column_name", "null_count"
    )


def null_profile(feeds: Inputs) -> DataFrame:
    """Count nulls per feed, partition and column.

    ``drift`` flags a column that stopped being all null (``APPEARED``) or became all null (``VANISHED``)
    since the feed's previous partition.
    """
    is_all_null = col("null_count") == col("row_count")
    was_all_null = lag(is_all_null).over(
        Window.partitionBy("feed", "column_name").orderBy("partition_date")
    )
    drift = (
        when(was_all_null & ~is_all_null, "APPEARED")
        .when(~was_all_null & is_all_null, "VANISHED")
        .otherwise("NONE")
    )
    return union_all(_null_counts(table, df) for table, df in feeds.items()).select(
        "feed",
        "partition_date",
        "column_name",
        "row_count",
        "null_count",
        drift.alias("drift"),
    )


def _column_report(table: Table, df: DataFrame) -> DataFrame:
    def build_column_stats(name: str, dtype: str) -> Column:
        text_length = sum_or_zero(length(name)) if dtype == "string" else lit(None)
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            (count("*") - count(name)).alias("null_count"),
            count_distinct(name).alias("distinct_count"),
            text_length.cast("long").alias("text_length"),
        )

    stats_df = df.agg(
        array(*[build_column_stats(name, dtype) for name, dtype in df.dtypes]).alias(
            "figures"
        )
    )
    return stats_df.select(lit(table.name).alias("table_name"), inline("figures"))


def load_report(tables: Inputs) -> DataFrame:
    """Compute control totals per table and column for reconciling a load with its source."""
    return union_all(_column_report(table, df) for table, df in tables.items())
