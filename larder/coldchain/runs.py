"""Sessionize telemetry into vehicle runs and match dispatched orders to those runs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    struct,
    timestamp_add,
    when,
)

from larder.coldchain.excursions import MAX_GAP
from larder.coldchain.readings import LIMIT_C, drop_missing_temperatures
from larder.functions.clock import (
    HOUR,
    from_local_timestamp,
    trunc_to_month,
    seconds_between,
    time_bucket,
    to_local_timestamp,
    ntz_to_epoch_seconds,
)
from larder.functions.measures import percent, sum_or_zero
from larder.operators.asof import as_of_join
from larder.operators.combine import join_per_key
from larder.operators.latest import latest_per_key
from larder.operators.ranges import aggregate_forward_window
from larder.operators.sequences import (
    cumulative_frame,
    with_adjacent_values,
    with_session_start,
)
from larder.session import materialize
from larder.warehouse.cycles import last_dispatches

VEHICLE = "vehicle_registration"
RUN_COLUMNS = ("run_end", "run_start", VEHICLE, "max_temperature_c")

# Session timeout: a longer gap between readings ends the vehicle's run.
RUN_GAP = 2 * HOUR
# Maximum time between an order's dispatch scan and its vehicle's departure.
MAX_DOCK_WAIT = 3 * HOUR
EXPOSURE_PERIOD = 6 * HOUR


def _aggregate_time_slots(
    readings: DataFrame, keys: Sequence[str], slot_seconds: int
) -> DataFrame:
    return readings.groupBy(
        *keys,
        time_bucket(ntz_to_epoch_seconds("reading_ts"), slot_seconds).alias("slot"),
    ).agg(
        F.min("reading_ts").alias("first_ts"),
        F.max("reading_ts").alias("last_ts"),
        count("*").alias("readings"),
        F.max("temperature_c").alias("max_temperature_c"),
    )


def _is_breached(limit_c: float) -> Column:
    return coalesce(col("max_temperature_c") > limit_c, lit(False))


def vehicle_sessions(
    readings: DataFrame, session_gap: int = RUN_GAP, limit_c: float = LIMIT_C
) -> DataFrame:
    """Sessionize each vehicle's readings, splitting only on gaps longer than ``session_gap`` seconds."""
    route_slots = materialize(
        _aggregate_time_slots(
            readings.dropna(subset=VEHICLE), [VEHICLE, "route_code"], session_gap
        ),
        "vehicle-slots",
    )
    slots = route_slots.groupBy(VEHICLE, "slot").agg(
        F.min("first_ts").alias("first"), F.max("last_ts").alias("last")
    )
    sessions = with_session_start(slots, [VEHICLE], "first", "last", session_gap).drop(
        "first", "last"
    )
    return (
        route_slots.join(sessions, [VEHICLE, "slot"])
        .groupBy(VEHICLE, "session_start")
        .agg(
            F.max("last_ts").alias("session_end"),
            F.sum("readings").alias("readings"),
            count_distinct("route_code").alias("route_count"),
            F.max("max_temperature_c").alias("max_temperature_c"),
        )
        .withColumn("breached", _is_breached(limit_c))
    )


def telemetry_coverage(
    readings: DataFrame, max_temperature_gap: int = MAX_GAP, session_gap: int = RUN_GAP
) -> DataFrame:
    """Compute the share of running time covered by temperature readings, per vehicle and month.

    Excursion rates do not account for unmeasured periods. An interval of up to ``session_gap`` seconds between
    two readings, with or without a temperature, counts as running time. It is covered if it lies between two
    temperatures at most ``max_temperature_gap`` seconds apart. Each uncovered period is a blind spot.
    """
    by_timestamp = readings.dropna(subset=VEHICLE).groupBy(VEHICLE, "reading_ts")
    deduplicated = materialize(
        by_timestamp.agg(F.max("temp_value").alias("temp_value")), "moments"
    )
    temperatures = with_adjacent_values(
        drop_missing_temperatures(deduplicated),
        [VEHICLE],
        "reading_ts",
        "reading_ts",
        max_temperature_gap,
    )
    coverage = temperatures.select(
        VEHICLE,
        col("reading_ts").alias("valid_from"),
        col("next").alias("covered_until"),
    )
    intervals = with_adjacent_values(
        deduplicated, [VEHICLE], "reading_ts", "reading_ts", session_gap
    )

    interval_seconds = seconds_between("reading_ts", "next")
    is_uncovered = col("next").isNotNull() & col("covered_until").isNull()
    is_period_start = col("temp_value").isNotNull() | col("previous").isNull()
    return (
        as_of_join(intervals, coverage, [VEHICLE], "reading_ts")
        .groupBy(VEHICLE, trunc_to_month("reading_ts").alias("month"))
        .agg(
            sum_or_zero(interval_seconds).alias("running_seconds"),
            count_if(is_uncovered & is_period_start).alias("blind_spots"),
            sum_or_zero(when(is_uncovered, interval_seconds)).alias("blind_seconds"),
        )
        .withColumn("coverage_pct", 100 - percent("blind_seconds", "running_seconds"))
    )


def route_runs(readings: DataFrame, session_gap: int = RUN_GAP) -> DataFrame:
    """Return runs per vehicle and route, with start, end and peak temperature. Duplicate readings have no effect."""
    keys = [VEHICLE, "route_code"]
    slots = with_session_start(
        _aggregate_time_slots(readings.dropna(subset=keys), keys, session_gap),
        keys,
        "first_ts",
        "last_ts",
        session_gap,
    )
    return slots.groupBy(*keys, col("session_start").alias("run_start")).agg(
        F.max("last_ts").alias("run_end"),
        F.max("max_temperature_c").alias("max_temperature_c"),
    )


def dispatched_orders(
    orders: DataFrame, scans: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return current dispatched orders with their route and last dispatch time, in UTC to match the telemetry."""
    dispatch_utc = to_local_timestamp(from_local_timestamp("dispatch_ts"), "UTC")
    return orders.join(last_dispatches(scans), "order_number").select(
        "order_number", "route_code", dispatch_utc.alias("dispatch_utc"), *extra_cols
    )


def order_cold_exposure(
    dispatches: DataFrame,
    readings: DataFrame,
    window_seconds: int = EXPOSURE_PERIOD,
    limit_c: float = LIMIT_C,
) -> DataFrame:
    """Aggregate readings from all vehicles on each order's route in the ``window_seconds`` after dispatch."""
    routed_orders = materialize(dispatches.dropna(subset="route_code"), "dispatches")
    route_readings = (
        drop_missing_temperatures(readings)
        .dropna(subset="route_code")
        .withColumnRenamed("reading_ts", "dispatch_utc")
    )
    exposure = aggregate_forward_window(
        routed_orders,
        route_readings,
        ["route_code"],
        "dispatch_utc",
        "temperature_c",
        window_seconds,
    )
    return join_per_key(routed_orders, exposure, ["route_code", "dispatch_utc"]).select(
        *routed_orders.columns,
        col("event_count").alias("readings"),
        col("extreme").alias("max_temperature_c"),
        (col("extreme") > limit_c).alias("exposed"),
    )


def _with_latest_ending_run(departures: DataFrame) -> DataFrame:
    """Add the latest-ending run among a route's departures so far. Partitioning by route and day bounds the sort."""
    dated_runs = departures.withColumns(
        {"day": col("run_start").cast("date"), "run": struct(*RUN_COLUMNS)}
    )
    prior_days_window = (
        Window.partitionBy("route_code")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_days_max = dated_runs.groupBy("route_code", "day").agg(
        F.max(F.max("run")).over(prior_days_window).alias("carried")
    )
    same_day_max = F.max("run").over(
        cumulative_frame(Window.partitionBy("route_code", "day").orderBy("run_start"))
    )
    joined = dated_runs.join(prior_days_max, ["route_code", "day"])
    return joined.select(
        *departures.columns, greatest("carried", same_day_max).alias("last_to_end")
    )


def assign_dispatches(
    dispatches: DataFrame,
    runs: DataFrame,
    max_wait: int = MAX_DOCK_WAIT,
    limit_c: float = LIMIT_C,
) -> DataFrame:
    """Match each dispatched order to the run that most likely carried it, keeping unmatched orders.

    ``assignment`` records the matching rule. ``NEXT_DEPARTURE`` is the first run to start on the
    order's route within ``max_wait`` seconds of the dispatch scan. The fallback, ``UNDER_WAY``, is the
    route's most recent run if it is still in progress (e.g. after a late scan), or else the latest-ending
    earlier run still in progress. Orders with ``NO_RUN`` or ``NO_ROUTE`` have null trip columns. If two runs
    start in the same second, the longer one is chosen.
    """
    departures = latest_per_key(runs, ["route_code", "run_start"], ["run_end", VEHICLE])
    departures = with_adjacent_values(
        departures, ["route_code"], "run_start", "run_start", max_wait
    )
    # A run's loading window opens just after the previous departure, at most max_wait seconds before its own.
    loading_start = coalesce(
        timestamp_add("SECOND", lit(1), "previous"),
        timestamp_add("SECOND", lit(-max_wait), "run_start"),
    )
    candidates = materialize(
        departures.withColumn("valid_from", loading_start).drop("previous", "next"),
        "departures",
    )
    matched = as_of_join(
        dispatches, _with_latest_ending_run(candidates), ["route_code"], "dispatch_utc"
    )

    dispatch_utc = col("dispatch_utc")
    selected_run = when(dispatch_utc <= col("run_end"), struct(*RUN_COLUMNS)).otherwise(
        col("last_to_end")
    )
    matched = matched.withColumns({name: selected_run[name] for name in RUN_COLUMNS})
    has_run = dispatch_utc <= col("run_end")
    assignment = (
        when(col("route_code").isNull(), "NO_ROUTE")
        .when(dispatch_utc <= col("run_start"), "NEXT_DEPARTURE")
        .when(has_run, "UNDER_WAY")
        .otherwise("NO_RUN")
    )
    trip_cols = {
        "trip_id": concat_ws(
            "|", VEHICLE, "route_code", col("run_start").cast("string")
        ),
        VEHICLE: col(VEHICLE),
        "run_start": col("run_start"),
        "run_end": col("run_end"),
        "dock_wait_seconds": greatest(
            seconds_between(dispatch_utc, "run_start"), lit(0)
        ),
        "max_temperature_c": col("max_temperature_c"),
        "breached": _is_breached(limit_c),
    }
    return matched.select(
        *dispatches.columns,
        assignment.alias("assignment"),
        *[when(has_run, value).alias(name) for name, value in trip_cols.items()],
    )
