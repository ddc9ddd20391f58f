"""Temperature excursion risk per trip, predicted as of its first reading."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    log,
    log1p,
    pmod,
    struct,
    when,
)

from larder.coldchain.readings import LIMIT_C, drop_missing_temperatures
from larder.coldchain.trips import with_trip
from larder.functions.clock import DAY, HOUR, ntz_to_epoch_seconds
from larder.models.linear import (
    fit_logistic_regression,
    assign_fold,
    with_out_of_fold_totals,
)
from larder.session import materialize

TARGET_ENCODED_COLUMNS = ("vehicle_registration", "route_code", "warehouse_code")
# Target encoding prior weight, in trips. Shrinks rates with little history towards the fleet breach rate.
PRIOR_TRIPS = 20
# Trips are cut off at midnight, so those starting late in the day have less time to breach.
USUAL_TRIP_HOURS = 6


def excursion_risk(
    readings: DataFrame, holdout_from: date, limit_c: float = LIMIT_C
) -> DataFrame:
    """Return the risk and outcome of each trip with a known vehicle and route, on or after ``holdout_from``.

    Features are the vehicle, route and warehouse breach rates before that date, plus the time and
    temperature of the trip's first reading. A trip that starts above ``limit_c`` has a risk of 1.
    """
    trips = (
        with_trip(
            drop_missing_temperatures(readings).dropna(
                subset=["vehicle_registration", "route_code"]
            )
        )
        .groupBy("trip_id", "warehouse_code")
        .agg(
            F.min(
                struct(
                    "reading_ts", "temperature_c", "vehicle_registration", "route_code"
                )
            ).alias("first"),
            (F.max("temperature_c") > limit_c).alias("breached"),
        )
        .select("trip_id", "warehouse_code", "breached", "first.*")
    )
    is_training = col("reading_ts").cast("date") < holdout_from
    label = col("breached").cast("double")
    trips = materialize(trips, "trip-starts").withColumn(
        "fold", assign_fold(is_training, "trip_id")
    )
    training_trips = trips.where(is_training)
    fleet_rate = training_trips.agg(
        (count_if("breached") + 1) / (count("*") + 2)
    ).first()[0]

    hours_to_midnight = (DAY - pmod(ntz_to_epoch_seconds("reading_ts"), DAY)) / HOUR
    features = [
        least(greatest("temperature_c", lit(0.0)), lit(limit_c)),
        log1p(least(hours_to_midnight, lit(USUAL_TRIP_HOURS))),
    ]
    for key in TARGET_ENCODED_COLUMNS:
        trips = with_out_of_fold_totals(trips, key, {key: label}, training_trips)
        smoothed_rate = (col(f"{key}_sum") + PRIOR_TRIPS * fleet_rate) / (
            col(f"{key}_count") + PRIOR_TRIPS
        )
        features.append(log(smoothed_rate / (1 - smoothed_rate)))

    starts_above_limit = col("temperature_c") > limit_c
    probability = fit_logistic_regression(
        trips.where(is_training & ~starts_above_limit), features, label
    )
    risk = when(starts_above_limit, 1.0).otherwise(probability)
    return trips.where(~is_training).select(
        "trip_id", "warehouse_code", "breached", risk.alias("risk")
    )
