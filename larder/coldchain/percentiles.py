"""Approximate temperature percentiles using mergeable quantile sketches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from larder.coldchain.readings import LIMIT_C, drop_missing_temperatures
from larder.functions.measures import approx_percentiles


def route_temperature_percentiles(
    readings: DataFrame, limit_c: float = LIMIT_C
) -> DataFrame:
    """Compute exact total and above-limit reading counts and approximate p5, p50 and p95 temperatures per route."""
    return (
        drop_missing_temperatures(readings)
        .groupBy("route_code")
        .agg(
            count("*").alias("readings"),
            count_if(col("temperature_c") > limit_c).alias("warm_readings"),
            *approx_percentiles(
                "temperature_c", {"p05_c": 0.05, "p50_c": 0.5, "p95_c": 0.95}
            ),
        )
    )
