"""Carrier service levels and freight costs, attributed using effective-dated route assignments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    col,
    cos,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    radians,
    sequence,
    sin,
    sqrt,
    struct,
    unix_date,
    unix_seconds,
    when,
)

from larder.coldchain.readings import LIMIT_C, drop_missing_temperatures
from larder.coldchain.runs import RUN_GAP, VEHICLE
from larder.coldchain.trips import TRIP_KEY, with_trip
from larder.functions.clock import (
    HOUR,
    from_local_timestamp,
    trunc_to_month,
    time_bucket,
    ntz_to_epoch_seconds,
)
from larder.functions.measures import percent
from larder.operators.changelog import changed_at
from larder.operators.combine import join_per_key, union_all
from larder.operators.latest import latest_per_key
from larder.operators.sequences import with_next_time, with_session_start
from larder.session import materialize
from larder.warehouse.cycles import last_dispatches

DELIVERED = "DELIVERED"
EARTH_RADIUS_KM = 6371
ROUTE_DAY = ("route_code", "day")
BLOCK_DAYS = 16


def with_carrier_assignment(df: DataFrame, assignments: DataFrame) -> DataFrame:
    """Add the ``carrier_id`` and ``agreed_hours`` effective for each ``route_code`` and ``day`` (null if unmatched).

    Overlapping assignments are resolved by latest ``valid_from``, then highest ``assignment_id``. The range join is
    binned by date, so each route-day is compared only with nearby periods, however many assignments the route has.
    """
    df = materialize(df, "route-days")
    min_day, max_day = df.agg(F.min("day"), F.max("day")).first()
    start = greatest("valid_from", lit(min_day))
    end = least("valid_to", lit(max_day))

    def to_bin(day: Column | str) -> Column:
        return time_bucket(unix_date(day), BLOCK_DAYS)

    periods = assignments.where(start <= end).withColumn(
        "block", explode(sequence(to_bin(start), to_bin(end)))
    )
    route_days = df.select(*ROUTE_DAY).distinct().withColumn("block", to_bin("day"))
    candidates = route_days.join(periods, ["route_code", "block"]).where(
        col("day").between(start, end)
    )
    effective_assignments = latest_per_key(
        candidates, ROUTE_DAY, ["valid_from", "assignment_id"]
    )
    carrier_lookup = effective_assignments.selectExpr(
        *ROUTE_DAY, "carrier_id", "sla_hours AS agreed_hours"
    )
    return join_per_key(df, carrier_lookup, ROUTE_DAY, "left")


def carrier_service(
    readings: DataFrame,
    orders: DataFrame,
    scans: DataFrame,
    assignments: DataFrame,
    carriers: DataFrame,
) -> DataFrame:
    """Compute the trip excursion rate and delivery SLA compliance per month and carrier.

    Transit time is measured from an order's last dispatch scan to its status change to delivered. The route's SLA
    overrides the carrier's default. Trips and deliveries without an assignment are reported under a null carrier.
    """
    trips = with_trip(drop_missing_temperatures(readings)).groupBy(*TRIP_KEY)
    trips = trips.agg(
        F.min(when(col("trip_id").isNotNull(), col("route_code"))).alias("route_code"),
        F.min("reading_ts").cast("date").alias("day"),
        (F.max("temperature_c") > LIMIT_C).alias("breached"),
    )
    transit_seconds = unix_seconds(changed_at()) - unix_seconds(
        from_local_timestamp("dispatch_ts")
    )
    deliveries = (
        orders.where(col("order_status") == DELIVERED)
        .join(last_dispatches(scans), "order_number")
        .select(
            "route_code",
            col("dispatch_ts").cast("date").alias("day"),
            transit_seconds.alias("transit"),
        )
        .where("transit >= 0")
    )
    is_on_time = col("transit") / HOUR <= coalesce("agreed_hours", "sla_hours")
    return (
        with_carrier_assignment(
            union_all([trips.drop(*TRIP_KEY), deliveries]), assignments
        )
        .join(carriers, "carrier_id", "left")
        .groupBy(trunc_to_month("day").alias("month"), "carrier_id", "carrier_name")
        .agg(
            count("breached").alias("observed_trips"),
            count_if("breached").alias("breached_trips"),
            percent(count_if("breached"), count("breached")).alias(
                "excursion_rate_pct"
            ),
            count("transit").alias("deliveries"),
            count(is_on_time).alias("rated_deliveries"),
            count_if(is_on_time).alias("on_time_deliveries"),
            percent(count_if(is_on_time), count(is_on_time)).alias(
                "sla_compliance_pct"
            ),
        )
    )


def _great_circle_km(start: Column, end: Column) -> Column:
    lat_term, lon_term = (
        sin(radians(end[axis] - start[axis]) / 2) ** 2
        for axis in ("gps_lat", "gps_lon")
    )
    haversine = (
        lat_term
        + cos(radians(start["gps_lat"])) * cos(radians(end["gps_lat"])) * lon_term
    )
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(haversine, lit(1.0))))


def driven_legs(readings: DataFrame, gap: int = RUN_GAP) -> DataFrame:
    """Compute the great-circle distance between consecutive valid GPS fixes in each vehicle session.

    Each leg is attributed to the route and day of its starting fix. Readings without a fix still extend the
    session. If several fixes share a timestamp, the minimum is used.
    """
    is_valid = col("gps_lat").between(-90, 90) & col("gps_lon").between(-180, 180)
    gps_fix = when(
        is_valid,
        struct(
            "gps_lat", "gps_lon", isnull("route_code").alias("unrouted"), "route_code"
        ),
    )
    points = (
        readings.dropna(subset=VEHICLE)
        .groupBy(VEHICLE, "reading_ts")
        .agg(F.min(gps_fix).alias("fix"))
    )
    points = materialize(points, "moments").withColumn(
        "slot", time_bucket(ntz_to_epoch_seconds("reading_ts"), gap)
    )
    buckets = points.groupBy(VEHICLE, "slot").agg(
        F.min("reading_ts").alias("first"), F.max("reading_ts").alias("last")
    )
    gps_fixes = points.where(col("fix").isNotNull())
    sessionized = gps_fixes.join(
        with_session_start(buckets, [VEHICLE], "first", "last", gap), [VEHICLE, "slot"]
    )
    next_fixes = gps_fixes.selectExpr(
        VEHICLE, "reading_ts AS next_ts", "fix AS next_fix"
    )
    legs = with_next_time(
        sessionized, [VEHICLE, "session_start"], "reading_ts", "next_ts"
    ).join(next_fixes, [VEHICLE, "next_ts"])
    distance = _great_circle_km(col("fix"), col("next_fix"))
    return legs.select(
        VEHICLE,
        "fix.route_code",
        col("reading_ts").cast("date").alias("day"),
        distance.alias("km"),
    )


def freight_cost(
    legs: DataFrame, assignments: DataFrame, carriers: DataFrame
) -> DataFrame:
    """Compute distance driven and freight cost per month and carrier, using the carrier's per-kilometre rate."""
    daily = legs.groupBy(VEHICLE, *ROUTE_DAY).agg(
        count("*").alias("legs"), F.sum("km").alias("km")
    )
    monthly = (
        with_carrier_assignment(daily, assignments)
        .groupBy(trunc_to_month("day").alias("month"), "carrier_id")
        .agg(
            count_distinct(VEHICLE).alias("vehicles"),
            F.sum("legs").alias("legs"),
            F.sum("km").alias("distance_km"),
        )
    )
    cost = (col("distance_km") * col("rate_per_km")).alias("freight_cost_inr")
    enriched = monthly.join(carriers, "carrier_id", "left")
    return enriched.select(
        "month", "carrier_id", "carrier_name", "vehicles", "legs", "distance_km", cost
    )
