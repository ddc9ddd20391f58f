"""Daily volume anomaly detection. Catches partial loads from a collector that still pass the manifest check."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    greatest,
    lead,
    lit,
    median,
    posexplode,
    weekday,
    when,
)

from larder.functions.clock import dates_between
from larder.sales.marts import DAILY_KEY


def detect_volume_anomalies(lines: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Return dates on which a channel's line count is more than ``threshold`` MADs from its weekday median.

    The MAD (median absolute deviation) has a floor of one line. Missing dates between a channel's
    first and last sale are filled with zero. Window partitions contain only one row per date.
    """
    next_date = lead("business_date").over(
        Window.partitionBy("channel").orderBy("business_date")
    )
    date_range = dates_between(
        col("business_date"), coalesce(date_sub("next_date", 1), "business_date")
    )
    daily_counts = (
        lines.dropna(subset="channel")
        .groupBy(*DAILY_KEY)
        .count()
        .withColumn("next_date", next_date)
        .select(
            "channel",
            "count",
            posexplode(date_range).alias("days_later", "business_date"),
        )
        .withColumn(
            "line_count", when(col("days_later") == 0, col("count")).otherwise(0)
        )
        .withColumn("weekday", weekday("business_date"))
    )
    weekday_window = Window.partitionBy("channel", "weekday")
    deviation = col("line_count") - col("typical_lines")
    return (
        daily_counts.withColumn(
            "typical_lines", median("line_count").over(weekday_window)
        )
        .withColumn(
            "score",
            deviation
            / greatest(median(F.abs(deviation)).over(weekday_window), lit(1.0)),
        )
        .where(F.abs("score") > threshold)
        .select("channel", "business_date", "line_count", "typical_lines", "score")
    )
