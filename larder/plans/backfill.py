"""Load and backfill the cold-chain tables from new or redelivered telemetry partitions."""

import logging
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    concat_ws,
    count,
    when,
    xxhash64,
)

from larder.coldchain.readings import clean_telemetry, correct_clock
from larder.coldchain.trips import (
    MONTHLY_KEY,
    cold_chain_trips,
    excursion_rates,
    with_trip,
)
from larder.functions.clock import trunc_to_month
from larder.operators.combine import merge_by_key
from larder.session import materialize, tasks_sized_for
from larder.sources.inventory import audit_files, partition_date
from larder.sources.journal import Journal, is_in_dates, read_maintained
from larder.sources.landing import LandingZone
from larder.sources.tables import TELEMETRY

log = logging.getLogger(__name__)

READINGS = "clean_telemetry"
TRIPS = "cold_chain_trips"
MONTHLY = "cold_chain_monthly"
# Snapshot of the monthly mart before the last load that changed any data.
MONTHLY_SNAPSHOT_TABLE = "cold_chain_monthly_before"


def _trip_partition_date(timestamp_col: str) -> Column:
    """Return a trip's partition date. A trip without an ID spans its month and uses the first day of that month."""
    return when(col("trip_id").isNull(), col("month")).otherwise(
        col(timestamp_col).cast("date")
    )


def _summarise_partitions(telemetry: DataFrame) -> dict[str, dict]:
    """Return each partition's order-independent fingerprint and the trip dates of its readings."""
    hashed = telemetry.withColumn(
        "row_hash", xxhash64(*telemetry.columns).cast("decimal(38, 0)")
    )
    partitions = (
        with_trip(correct_clock(hashed))
        .groupBy("dt", _trip_partition_date("reading_ts").alias("trip_day"))
        .agg(count("*").alias("rows"), F.sum("row_hash").alias("row_hash"))
        .groupBy(col("dt").cast("string"))
        .agg(
            concat_ws(":", F.sum("rows"), F.sum("row_hash")),
            collect_list(col("trip_day").cast("string")),
        )
    )
    return {
        day: {"fingerprint": digest, "trip_days": sorted(dates)}
        for day, digest, dates in partitions.collect()
    }


def _parse_dates(iso_dates: Iterable[str]) -> set[date]:
    return {date.fromisoformat(iso_date) for iso_date in iso_dates}


def _affected_trip_dates(partitions: Iterable[dict]) -> set[date]:
    return _parse_dates(
        day for partition in partitions for day in partition["trip_days"]
    )


def _month_starts(days: Iterable[date]) -> set[date]:
    return {day.replace(day=1) for day in days}


def load_telemetry_partitions(telemetry: DataFrame, output_dir: str) -> list[date]:
    """Load the new or changed partitions of ``telemetry`` and return their dates.

    Each input partition must be complete; stored partitions absent from the input are retained. Clock skew
    can put a reading on a different date than its partition, so each partition's trip dates are recorded
    with it. Only those dates, before and after the change, and their months are recomputed.
    """
    journal = Journal(telemetry.sparkSession, output_dir)
    return _load_changed_partitions(journal, telemetry, journal.state)


def load_landed_telemetry(
    spark: SparkSession, landing_dir: str, output_dir: str
) -> list[date]:
    """Like :func:`load_telemetry_partitions`, but scan only the landed partitions whose files have changed.

    Unreadable files are skipped until they are redelivered.
    """
    zone = LandingZone(spark, landing_dir)
    journal = Journal(spark, output_dir)
    files = (
        materialize(zone.files([TELEMETRY]), "landed-files")
        .withColumn("dt", partition_date("dt"))
        .dropna()
    )
    metadata_hash = bit_xor(xxhash64("relative_path", "bytes", "modified_ns"))
    hashes = dict(files.groupBy(col("dt").cast("string")).agg(metadata_hash).collect())
    is_changed = is_in_dates(
        "dt",
        _parse_dates(
            day
            for day, _ in hashes.items() - journal.state.get("file_stamps", {}).items()
        ),
    )
    telemetry = zone.read(TELEMETRY, audit_files(files.where(is_changed))).where(
        is_changed
    )
    return _load_changed_partitions(
        journal, TELEMETRY.conform(telemetry), journal.state | {"file_stamps": hashes}
    )


def _load_changed_partitions(
    journal: Journal, telemetry: DataFrame, state: dict
) -> list[date]:
    """Overwrite the changed partitions, then recompute the affected trip dates and their months."""
    stored = state.get("partitions", {})
    changed = {
        day: summary
        for day, summary in _summarise_partitions(telemetry).items()
        if stored.get(day) != summary
    }
    if not changed and journal.has(READINGS):
        if state != journal.state:
            journal.commit(state)
        return []

    trip_days = _affected_trip_dates(changed.values()) | _affected_trip_dates(
        stored[day] for day in changed if day in stored
    )
    months = _month_starts(trip_days)
    overlapping_partitions = _parse_dates(
        day
        for day in stored.keys() - changed.keys()
        if trip_days & _affected_trip_dates([stored[day]])
    )

    def union_with_stored(
        df: DataFrame, table_name: str, predicate: Column
    ) -> DataFrame:
        return (
            df.unionByName(journal.read(table_name).where(predicate))
            if journal.has(table_name)
            else df
        )

    changed_dates = _parse_dates(changed)
    raw = telemetry.where(is_in_dates("dt", changed_dates))
    with tasks_sized_for(raw.sparkSession, raw.count()):
        readings = journal.stage(READINGS, clean_telemetry(raw), "dt", changed_dates)

    affected_readings = (
        with_trip(
            union_with_stored(
                readings, READINGS, is_in_dates("dt", overlapping_partitions)
            )
        )
        .withColumn("trip_day", _trip_partition_date("reading_ts"))
        .where(is_in_dates("trip_day", trip_days))
    )
    trips = cold_chain_trips(affected_readings).withColumn(
        "trip_day", _trip_partition_date("trip_start")
    )
    trips = journal.stage(TRIPS, trips, "trip_day", trip_days)

    other_days_filter = trunc_to_month("trip_day").isin(list(months)) & ~is_in_dates(
        "trip_day", trip_days
    )
    monthly = journal.stage(
        MONTHLY,
        excursion_rates(union_with_stored(trips, TRIPS, other_days_filter)),
        "month",
        months,
    )
    previous_monthly = (
        journal.read(MONTHLY) if journal.has(MONTHLY) else monthly.limit(0)
    )
    journal.stage(
        MONTHLY_SNAPSHOT_TABLE,
        previous_monthly,
        "month",
        _month_starts(_affected_trip_dates(stored.values())),
    )

    journal.commit(state | {"partitions": stored | changed})
    log.info(
        "Replaced %d partitions, %d trip days and %d months",
        len(changed_dates),
        len(trip_days),
        len(months),
    )
    return sorted(changed_dates)


def repair_cold_chain(telemetry: DataFrame, output_dir: str) -> DataFrame:
    """Load redelivered partitions and return the monthly mart joined with its counts from before the last change."""
    load_telemetry_partitions(telemetry, output_dir)
    previous, current = (
        read_maintained(telemetry.sparkSession, output_dir, name)
        for name in (MONTHLY_SNAPSHOT_TABLE, MONTHLY)
    )
    previous = previous.select(
        *MONTHLY_KEY,
        col("observed_trips").alias("trips_before"),
        col("breached_trips").alias("breached_before")
    )
    comparison = merge_by_key([previous, current], MONTHLY_KEY).dropna(
        subset="observed_trips"
    )
    return comparison.fillna(0, ["trips_before", "breached_before"])
