"""Clean readings, excursion alerts and gateway traffic from the telemetry stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, isnull, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from larder.coldchain.readings import (
    LIMIT_C,
    READING_KEY,
    dedup_readings,
    normalise,
    to_celsius,
    corrected_timestamp,
)
from larder.functions.clock import (
    HOUR,
    epoch_seconds_to_ntz,
    time_bucket,
    ntz_to_epoch_seconds,
)
from larder.operators.combine import join_per_key
from larder.session import working_tables
from larder.sources.filesystem import Folder
from larder.sources.journal import is_in_dates, read_maintained
from larder.sources.publish import scan_table, write_partitioned
from larder.sources.upsert import UpsertTable
from larder.streaming.runner import start_upserts, stream_writer
from larder.warehouse.names import with_warehouse_name

READINGS = "clean_telemetry"
ALERTS = "excursion_alerts"
GATEWAY_HOURS = "gateway_hourly"

READING_COLUMNS = {
    "device_id": "string",
    "vehicle_registration": "string",
    "route_code": "string",
    "warehouse_code": "string",
    "gateway_id": "string",
    "reading_ts": "timestamp_ntz",
    "temp_value": "double",
    "temperature_c": "double",
    "dt": "date",
}
# Also store the raw device timestamp string, because it is part of the deduplication key.
STORED_COLUMNS = READING_COLUMNS | {"device_ts": "string"}
STORED_KEY = tuple(
    "device_ts" if name == "reading_ts" else name for name in READING_KEY
)
ALERT_KEY = ("vehicle_registration", "route_code", "trip_date", "warehouse_code")


def start_clean_telemetry(
    telemetry: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append each reading to the clean table exactly once, no matter how late it or its duplicates arrive.

    The table is the job's only state. A duplicate has the same partition date and raw timestamp as the original, so
    each micro-batch is anti-joined against existing readings within its own dates and timestamp range. This also
    makes it idempotent to replay a batch that was fully or partially appended just before the query stopped.
    """
    Folder(telemetry.sparkSession, f"{output_dir}/{READINGS}").create()

    def append_new_readings(batch_df: DataFrame, _: int) -> None:
        with working_tables(batch_df.sparkSession, "readings") as materialize_temp:
            readings = normalise(
                dedup_readings(batch_df).withColumn("device_ts", col("reading_ts"))
            )
            readings = materialize_temp(readings.select(*STORED_COLUMNS))
            dates, min_ts, max_ts = readings.agg(
                collect_set("dt"), F.min("device_ts"), F.max("device_ts")
            ).first()
            in_batch_range = is_in_dates("dt", [*dates, None]) & (
                col("device_ts").between(min_ts, max_ts) | isnull("device_ts")
            )
            existing_keys = (
                _read_stored_readings(batch_df.sparkSession, output_dir)
                .where(in_batch_range)
                .select(*STORED_KEY)
            )
            write_partitioned(
                join_per_key(readings, existing_keys, STORED_KEY, "left_anti"),
                f"{output_dir}/{READINGS}",
                "dt",
            )

    return (
        stream_writer(telemetry, output_dir, interval)
        .foreachBatch(append_new_readings)
        .start()
    )


def _read_stored_readings(spark: SparkSession, output_dir: str) -> DataFrame:
    schema = StructType.fromDDL(
        ", ".join(f"{name} {dtype}" for name, dtype in STORED_COLUMNS.items())
    )
    return scan_table(spark, f"{output_dir}/{READINGS}", schema)


def read_clean_telemetry(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the clean readings appended so far."""
    return _read_stored_readings(spark, output_dir).select(*READING_COLUMNS)


def start_excursion_alerts(
    telemetry: DataFrame,
    warehouses: DataFrame,
    output_dir: str,
    interval: str | None = None,
    limit_c: float = LIMIT_C,
) -> StreamingQuery:
    """Emit one alert per trip in the first micro-batch with a reading above ``limit_c``, and keep it up to date.

    Only readings above the limit are stored, which is enough to deduplicate them.
    """

    def build_alerts(breaches: DataFrame) -> DataFrame:
        trips = breaches.groupBy(*ALERT_KEY).agg(
            F.min("true_ts").alias("first_breach_ts"),
            F.max("true_ts").alias("last_breach_ts"),
            count("*").alias("warm_readings"),
            F.max("temperature_c").alias("peak_temperature_c"),
        )
        return with_warehouse_name(trips, warehouses)

    breach_stream = (
        to_celsius(telemetry.dropna(subset=["vehicle_registration", "route_code"]))
        .where(col("temperature_c") > limit_c)
        .withColumn("true_ts", corrected_timestamp())
        .select(
            *READING_KEY,
            "dt",
            "vehicle_registration",
            "warehouse_code",
            "temperature_c",
            "true_ts",
        )
        .withColumn("trip_date", col("true_ts").cast("date"))
    )
    target = UpsertTable(
        "warm_readings", "trip_date", dedup_readings, derived={ALERTS: build_alerts}
    )
    return start_upserts(breach_stream, target, output_dir, interval)


def read_excursion_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the temperature excursion alerts emitted so far."""
    return read_maintained(spark, output_dir, ALERTS)


def _aggregate_traffic(traffic: DataFrame) -> DataFrame:
    return traffic.groupBy("gateway_id", "hour_start", "day").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("null_temperatures").alias("null_temperatures"),
        F.max("last_reading_ts").alias("last_reading_ts"),
    )


def start_gateway_hourly(
    telemetry: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Count rows and null temperatures per gateway and hour. Duplicates are included because they add to traffic."""
    traffic = telemetry.withColumn("last_reading_ts", corrected_timestamp()).select(
        "gateway_id",
        epoch_seconds_to_ntz(
            time_bucket(ntz_to_epoch_seconds("last_reading_ts"), HOUR) * HOUR
        ).alias("hour_start"),
        col("last_reading_ts").cast("date").alias("day"),
        lit(1).cast("long").alias("row_count"),
        col("temp_value").isNull().cast("long").alias("null_temperatures"),
        "last_reading_ts",
    )
    return start_upserts(
        traffic,
        UpsertTable(GATEWAY_HOURS, "day", _aggregate_traffic),
        output_dir,
        interval,
    )


def read_gateway_hourly(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the hourly gateway metrics, including hours still in progress."""
    return read_maintained(spark, output_dir, GATEWAY_HOURS).drop("day")
