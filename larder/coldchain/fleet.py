"""Device, firmware and gateway health metrics computed from raw telemetry."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    lead,
    unix_date,
)

from larder.coldchain.readings import READING_KEY, dedup_readings, corrected_timestamp
from larder.functions.clock import (
    DAY,
    trunc_to_month,
    parse_timestamp_ntz,
    ntz_to_epoch_seconds,
)
from larder.functions.measures import percent


def device_health(raw: DataFrame) -> DataFrame:
    """Summarise duplicates, sensor dropouts, missing units, active days and minimum battery per device and month."""
    readings = raw.groupBy(*READING_KEY).agg(
        count("*").alias("copies"),
        F.min("dt").alias("dt"),
        bool_and(col("temp_unit").isNull()).alias("lacks_unit"),
        F.min("battery_pct").alias("battery_pct"),
    )
    dropout_count = count_if(col("temp_value").isNull())
    return readings.groupBy("device_id", trunc_to_month("dt").alias("month")).agg(
        F.sum("copies").alias("raw_rows"),
        count("*").alias("readings"),
        dropout_count.alias("null_temperatures"),
        count_if("lacks_unit").alias("null_units"),
        percent(dropout_count, count("*")).alias("dropout_pct"),
        count_distinct("dt").alias("active_days"),
        F.min("battery_pct").alias("min_battery_pct"),
    )


def firmware_clock_audit(raw: DataFrame) -> DataFrame:
    """Audit device timestamps against the partition date, per vendor and firmware version.

    An accurate timestamp falls 0 to 86,399 seconds into its partition date. A firmware version with a nonzero
    ``off_day_corrected`` count needs an entry in ``FIRMWARE_CLOCK_OFFSET_HOURS``.
    """
    readings = dedup_readings(raw).withColumns(
        {
            "as_sent": parse_timestamp_ntz("reading_ts"),
            "corrected": corrected_timestamp(),
        }
    )
    offset = ntz_to_epoch_seconds("as_sent") - unix_date("dt").cast("long") * DAY
    return readings.groupBy("telemetry_vendor", "firmware_version").agg(
        count("*").alias("readings"),
        count_distinct("device_id").alias("devices"),
        count_if(col("as_sent").cast("date") != col("dt")).alias("off_day_raw"),
        count_if(col("corrected").cast("date") != col("dt")).alias("off_day_corrected"),
        F.min(offset).alias("min_offset_seconds"),
        F.max(offset).alias("max_offset_seconds"),
    )


def gateway_outages(raw: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Find date ranges in which a gateway sent no data, with its mean daily row count just before each outage."""
    daily_counts = raw.dropna(subset="gateway_id").groupBy("gateway_id", "dt").count()
    gateway_window = Window.partitionBy("gateway_id").orderBy(unix_date("dt"))
    next_active_date = lead("dt").over(gateway_window)
    return daily_counts.select(
        "gateway_id",
        date_add("dt", 1).alias("silent_from"),
        date_sub(next_active_date, 1).alias("silent_to"),
        (datediff(next_active_date, "dt") - 1).alias("silent_days"),
        (
            F.sum("count").over(gateway_window.rangeBetween(1 - lookback_days, 0))
            / lookback_days
        ).alias("prior_daily_rows"),
    ).where(col("silent_days") > 0)
