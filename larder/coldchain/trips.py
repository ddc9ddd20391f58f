"""Trips and excursion rates.

The feed has no trip ID, so a trip is identified by vehicle, route, clock-corrected reading date and
warehouse. Readings without a vehicle or route form one trip with a null ID per warehouse and month.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_if, lit

from larder.coldchain.readings import LIMIT_C, drop_missing_temperatures
from larder.functions.clock import trunc_to_month
from larder.functions.measures import percent
from larder.warehouse.names import with_warehouse_name

TRIP_KEY = ("trip_id", "warehouse_code", "month")
MONTHLY_KEY = ("month", "warehouse_code")


def with_trip(readings: DataFrame) -> DataFrame:
    """Add the ``trip_id`` and ``month`` of each reading."""
    reading_date = col("reading_ts").cast("date")
    trip_id = concat(
        "vehicle_registration",
        lit("|"),
        "route_code",
        lit("|"),
        reading_date.cast("string"),
    )
    return readings.withColumns(
        {"trip_id": trip_id, "month": trunc_to_month(reading_date)}
    )


def cold_chain_trips(readings: DataFrame, limit_c: float = LIMIT_C) -> DataFrame:
    """Aggregate each trip's time range, reading count and peak; flag it ``breached`` if the peak exceeds ``limit_c``."""
    return (
        with_trip(drop_missing_temperatures(readings))
        .groupBy(*TRIP_KEY)
        .agg(
            F.min("reading_ts").alias("trip_start"),
            F.max("reading_ts").alias("trip_end"),
            count("*").alias("valid_readings"),
            F.max("temperature_c").alias("max_temperature_c"),
        )
        .withColumn("breached", col("max_temperature_c") > limit_c)
    )


def excursion_rates(trips: DataFrame) -> DataFrame:
    """Compute the percentage of breached trips per month and warehouse."""
    return (
        trips.groupBy(*MONTHLY_KEY)
        .agg(
            count("*").alias("observed_trips"),
            count_if("breached").alias("breached_trips"),
        )
        .withColumn("excursion_rate_pct", percent("breached_trips", "observed_trips"))
    )


def excursion_monthly(trips: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Build the monthly cold-chain mart: :func:`excursion_rates` enriched with warehouse names."""
    return with_warehouse_name(excursion_rates(trips), warehouses)
