"""Cold-chain jobs that run on a data directory.

Jobs that take an ``output_dir`` overwrite their table in that directory and return the published rows.
"""

from pyspark.sql import DataFrame, SparkSession

from larder.coldchain import (
    carriers,
    excursions,
    fleet,
    percentiles,
    readings,
    runs,
    trips,
)
from larder.masters.queries import read_current
from larder.sources.publish import publish_sized_by_source, publish_table
from larder.sources.tables import (
    ASSIGNMENTS,
    CARRIERS,
    ORDER_LINES,
    ORDER_LOG,
    PRODUCT_LOG,
    SCANS,
    TELEMETRY,
    WAREHOUSES,
)
from larder.warehouse import goods


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the telemetry in a data directory."""
    return readings.clean_telemetry(TELEMETRY.read(spark, data_dir))


def read_readings_with_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read telemetry with corrected timestamps and Celsius temperatures, for jobs unaffected by duplicates."""
    return readings.normalise(TELEMETRY.read(spark, data_dir))


def read_trip_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build trips from a data directory, omitting the reading count, the only column that needs deduplication."""
    return trips.cold_chain_trips(read_readings_with_duplicates(spark, data_dir)).drop(
        "valid_readings"
    )


def _read_dispatches(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    orders = read_current(spark, data_dir, ORDER_LOG)
    return runs.dispatched_orders(orders, SCANS.read(spark, data_dir), *extra)


def clean_telemetry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish deduplicated readings with corrected timestamps and Celsius temperatures."""
    return publish_sized_by_source(
        TELEMETRY.read(spark, data_dir),
        read_readings(spark, data_dir),
        "clean_telemetry",
        output_dir,
    )


def cold_chain_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the peak temperature and breach flag per vehicle, route and day."""
    mart = trips.cold_chain_trips(read_readings(spark, data_dir))
    return publish_sized_by_source(
        TELEMETRY.read(spark, data_dir), mart, "cold_chain_trips", output_dir
    )


def cold_chain_monthly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the monthly share of trips that exceeded 8 degrees Celsius, per warehouse."""
    monthly = trips.excursion_monthly(
        read_trip_outcomes(spark, data_dir), WAREHOUSES.read(spark, data_dir)
    )
    return publish_table(monthly, "cold_chain_monthly", output_dir)


def sustained_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sustained temperature excursions, excluding isolated spikes."""
    return excursions.sustained_excursions(
        read_readings_with_duplicates(spark, data_dir)
    )


def excursion_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly excursion rates under the any-breach and sustained-excursion rules."""
    return excursions.excursion_rule_comparison(
        read_readings_with_duplicates(spark, data_dir)
    )


def sensor_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find isolated readings that deviate sharply from both adjacent readings and may cause false breaches."""
    return excursions.sensor_spikes(read_readings_with_duplicates(spark, data_dir))


def vehicle_trip_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vehicle's readings, splitting on gaps in telemetry."""
    return runs.vehicle_sessions(read_readings(spark, data_dir))


def telemetry_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly share of each vehicle's operating time covered by temperature readings."""
    return runs.telemetry_coverage(read_readings_with_duplicates(spark, data_dir))


def order_cold_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise temperatures on each order's route in the six hours after dispatch."""
    return runs.order_cold_exposure(
        _read_dispatches(spark, data_dir), read_readings(spark, data_dir)
    )


def dispatch_assignment_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each dispatched order to its vehicle run and that run's peak temperature."""
    route_runs = runs.route_runs(read_readings_with_duplicates(spark, data_dir))
    return runs.assign_dispatches(_read_dispatches(spark, data_dir), route_runs)


def approx_temperature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate temperature percentiles per route to show how close each route is to the limit."""
    return percentiles.route_temperature_percentiles(read_readings(spark, data_dir))


def device_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise duplicates, sensor dropouts, missing units and battery level per device and month."""
    return fleet.device_health(TELEMETRY.read(spark, data_dir))


def firmware_clock_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each firmware version's clock offset against the partition date, before and after correction."""
    return fleet.firmware_clock_audit(TELEMETRY.read(spark, data_dir))


def gateway_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a gateway sent no data, which neither null checks nor the manifest reveal."""
    return fleet.gateway_outages(TELEMETRY.read(spark, data_dir))


def chilled_goods_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantify cold-chain failures by the case count and value of the affected chilled goods."""
    dispatches = _read_dispatches(spark, data_dir, "warehouse_code")
    exposure = runs.order_cold_exposure(
        dispatches, read_readings_with_duplicates(spark, data_dir)
    )
    order_lines = goods.clean_order_lines(ORDER_LINES.read(spark, data_dir))
    return goods.chilled_goods_at_risk(
        order_lines, exposure, PRODUCT_LOG.read(spark, data_dir)
    )


def carrier_excursion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each carrier's monthly excursion rate and SLA compliance."""
    orders = read_current(spark, data_dir, ORDER_LOG)
    other_inputs = [
        table.read(spark, data_dir) for table in (SCANS, ASSIGNMENTS, CARRIERS)
    ]
    return carriers.carrier_service(
        read_readings_with_duplicates(spark, data_dir), orders, *other_inputs
    )


def carrier_freight_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each carrier's monthly distance and freight cost for invoice reconciliation."""
    legs = carriers.driven_legs(read_readings_with_duplicates(spark, data_dir))
    return carriers.freight_cost(
        legs, ASSIGNMENTS.read(spark, data_dir), CARRIERS.read(spark, data_dir)
    )
