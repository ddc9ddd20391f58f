"""Distinguish sustained temperature excursions from sensor spikes.

All functions operate on *points*: the maximum temperature reported per device and timestamp.
Duplicate and relayed readings therefore do not affect the results, and the input need not be deduplicated.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    dense_rank,
    explode,
    greatest,
    lag,
    least,
    sequence,
    when,
)

from larder.coldchain.readings import LIMIT_C, drop_missing_temperatures
from larder.coldchain.trips import MONTHLY_KEY, TRIP_KEY, with_trip
from larder.functions.clock import (
    DAY,
    MINUTE,
    seconds_between,
    time_bucket,
    ntz_to_epoch_seconds,
)
from larder.functions.measures import percent
from larder.operators.sequences import consecutive_runs, with_adjacent_values

# Points further apart than this are not treated as consecutive.
MAX_GAP = 30 * MINUTE
# Minimum point count and duration for an excursion to count as sustained.
MIN_POINTS, MIN_SECONDS = 3, 15 * MINUTE


def max_temperature_per_timestamp(readings: DataFrame) -> DataFrame:
    """Return the maximum temperature per device and timestamp."""
    return (
        drop_missing_temperatures(readings)
        .groupBy("device_id", "reading_ts")
        .agg(F.max("temperature_c").alias("temperature_c"))
    )


def sustained_excursions(
    readings: DataFrame,
    limit_c: float = LIMIT_C,
    min_points: int = MIN_POINTS,
    min_seconds: int = MIN_SECONDS,
    max_gap: int = MAX_GAP,
) -> DataFrame:
    """Find each device's runs of consecutive above-limit points that meet the minimum point count and duration."""
    is_above_limit = col("temperature_c") > limit_c
    runs = consecutive_runs(
        max_temperature_per_timestamp(readings),
        ["device_id"],
        "reading_ts",
        is_above_limit,
        max_gap=max_gap,
        maxima=["temperature_c"],
    )
    excursions = runs.where("label").select(
        "device_id",
        col("run_start").alias("episode_start"),
        col("run_end").alias("episode_end"),
        seconds_between("run_start", "run_end").alias("duration_seconds"),
        col("run_length").alias("point_count"),
        col("temperature_c").alias("peak_temperature_c"),
    )
    return excursions.where(
        (col("point_count") >= min_points) & (col("duration_seconds") >= min_seconds)
    )


def excursion_rule_comparison(
    readings: DataFrame, limit_c: float = LIMIT_C
) -> DataFrame:
    """Compare monthly excursion rates under the any-breach and sustained-excursion rules in a single scan."""
    is_above_limit = col("temperature_c") > limit_c
    trip_readings = with_trip(drop_missing_temperatures(readings)).withColumn(
        "second", ntz_to_epoch_seconds("reading_ts")
    )
    flagged = _with_excursion_flag(
        trip_readings.groupBy("device_id", "second", *TRIP_KEY).agg(
            bool_or(is_above_limit).alias("warm")
        )
    )
    trips = flagged.groupBy(*TRIP_KEY).agg(
        bool_or("warm").alias("breached"), bool_or("in_episode").alias("sustained")
    )
    monthly = trips.groupBy(*MONTHLY_KEY).agg(
        count("*").alias("observed_trips"),
        count_if("breached").alias("breached_trips"),
        count_if("sustained").alias("sustained_trips"),
    )
    return monthly.select(
        "*",
        percent("breached_trips", "observed_trips").alias("excursion_rate_pct"),
        percent("sustained_trips", "observed_trips").alias("sustained_rate_pct"),
    )


def _with_excursion_flag(readings: DataFrame) -> DataFrame:
    """Flag above-limit readings that belong to a sustained excursion, partitioning by device and day.

    A sustained excursion is detectable within a fixed interval around each of its points, so readings that close to
    midnight are replicated into the adjacent day's partition. A replica may be a false negative, but never a false
    positive.
    """
    second = col("second")
    overlap_seconds = max(MIN_SECONDS + MAX_GAP, (MIN_POINTS - 1) * MAX_GAP)
    day_buckets = sequence(
        time_bucket(second - overlap_seconds, DAY),
        time_bucket(second + overlap_seconds, DAY),
    )
    day_window = Window.partitionBy("device_id", "day").orderBy(second)
    gap_seconds = second - lag(second).over(day_window)
    is_same_run = (gap_seconds <= MAX_GAP) & (
        col("warm_point") == lag("warm_point").over(day_window)
    )
    run_window = Window.partitionBy("device_id", "day", "run")

    def get_run_span(col_name: str) -> Column:
        return F.max(col_name).over(run_window) - F.min(col_name).over(run_window)

    is_sustained = (get_run_span("point") + 1 >= MIN_POINTS) & (
        get_run_span("second") >= MIN_SECONDS
    )
    return (
        readings.withColumn("day", explode(day_buckets))
        .withColumn("warm_point", bool_or("warm").over(day_window.rangeBetween(0, 0)))
        .withColumns(
            {
                "opens": when(is_same_run, 0).otherwise(1),
                "point": dense_rank().over(day_window),
            }
        )
        .withColumn("run", F.sum("opens").over(day_window))
        .withColumn("in_episode", col("warm") & is_sustained)
    )


def sensor_spikes(
    readings: DataFrame,
    spike_threshold_c: float = 5.0,
    limit_c: float = LIMIT_C,
    max_gap: int = MAX_GAP,
) -> DataFrame:
    """Find points more than ``spike_threshold_c`` above both adjacent points or below both.

    A spike is flagged as ``false_breach`` if it exceeds the limit and neither adjacent point does.
    """
    points = with_adjacent_values(
        max_temperature_per_timestamp(readings),
        ["device_id"],
        "reading_ts",
        "temperature_c",
        max_gap,
    )
    temperature = col("temperature_c")
    adjacent_max = greatest("previous", "next")
    adjacent_min = least("previous", "next")
    deviation = greatest(temperature - adjacent_max, adjacent_min - temperature)
    # Round away floating-point error from unit conversion. Rounding is slow, so a pre-check skips it for most rows.
    is_spike = when(
        deviation > spike_threshold_c - 1, F.round(deviation, 6) > spike_threshold_c
    )
    return (
        points.dropna(subset=["previous", "next"])
        .where(is_spike)
        .withColumn("false_breach", (temperature > limit_c) & (adjacent_max <= limit_c))
        .withColumnsRenamed({"previous": "previous_c", "next": "next_c"})
    )
