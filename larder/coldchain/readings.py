"""Clean raw telemetry: deduplicate readings, correct timestamps and convert temperatures to Celsius."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from larder.functions.clock import parse_timestamp_ntz
from larder.functions.measures import fahrenheit_to_celsius
from larder.operators.latest import latest_per_key

# Deduplication key. A reading relayed by two gateways counts as two distinct readings.
READING_KEY = ("device_id", "reading_ts", "route_code", "gateway_id", "temp_value")

# Hours by which the device clock is ahead, keyed by firmware version.
FIRMWARE_CLOCK_OFFSET_HOURS = {"2.1.4": 7}
# Vendors whose readings default to Fahrenheit when the unit is null.
FAHRENHEIT_VENDORS = ("COLDEYE",)
# Maximum allowed temperature for chilled goods. There is no lower limit.
LIMIT_C = 8.0


def dedup_readings(raw: DataFrame) -> DataFrame:
    """Deduplicate readings on ``READING_KEY``. Retransmissions are copies of the original, so any row can be kept.

    Ranking is a third faster than ``dropDuplicates``, which carries string columns through an aggregate.
    """
    return latest_per_key(raw, READING_KEY, ["dt"])


def corrected_timestamp(
    time_col: str = "reading_ts",
    version_col: str = "firmware_version",
    offset_hours: Mapping[str, int] = FIRMWARE_CLOCK_OFFSET_HOURS,
) -> Column:
    """Parse a device's timestamp string as wall-clock time and subtract any known firmware clock offset."""
    reported_ts = parse_timestamp_ntz(time_col)
    corrections = [
        when(col(version_col) == version, reported_ts - timedelta(hours=offset))
        for version, offset in offset_hours.items()
    ]
    return coalesce(*corrections, reported_ts)


def correct_clock(
    df: DataFrame,
    time_col: str = "reading_ts",
    version_col: str = "firmware_version",
    offset_hours: Mapping[str, int] = FIRMWARE_CLOCK_OFFSET_HOURS,
) -> DataFrame:
    """Replace ``time_col`` with :func:`corrected_timestamp`, which may move a reading to another day or month."""
    return df.withColumn(
        time_col, corrected_timestamp(time_col, version_col, offset_hours)
    )


def to_celsius(
    df: DataFrame,
    value_col: str = "temp_value",
    unit_col: str = "temp_unit",
    vendor_col: str = "telemetry_vendor",
    fahrenheit_vendors: Sequence[str] = FAHRENHEIT_VENDORS,
) -> DataFrame:
    """Add ``temperature_c``. An explicit unit overrides the vendor default; unknown units are not converted."""
    is_fahrenheit = coalesce(
        col(unit_col).isin("F", "f"), col(vendor_col).isin(*fahrenheit_vendors)
    )
    degrees = col(value_col)
    return df.withColumn(
        "temperature_c",
        when(is_fahrenheit, fahrenheit_to_celsius(degrees)).otherwise(degrees),
    )


def normalise(raw: DataFrame) -> DataFrame:
    """Correct timestamps and convert temperatures to Celsius without deduplicating.

    Duplicates do not affect a minimum, a maximum or an any-breach check, so jobs that need only
    those can use this function and avoid the deduplication shuffle.
    """
    return to_celsius(correct_clock(raw))


def clean_telemetry(raw: DataFrame) -> DataFrame:
    """Deduplicate and normalise telemetry, keeping the raw value and unit alongside the converted temperature."""
    passthrough_cols = [name for name in raw.columns if name != "reading_ts"]
    readings = normalise(dedup_readings(raw))
    return readings.select(
        *passthrough_cols,
        col("dt").alias("partition_date"),
        "reading_ts",
        "temperature_c"
    )


def drop_missing_temperatures(readings: DataFrame) -> DataFrame:
    """Drop readings with a null temperature. Filtering on the raw column enables predicate pushdown."""
    return readings.where(col("temp_value").isNotNull())
