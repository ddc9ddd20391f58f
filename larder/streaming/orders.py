"""Order progress and dispatch confirmations from the scan stream."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from larder.functions.clock import (
    HOUR,
    to_local_date,
    dates_between,
    from_local_timestamp,
    count_minute_boundaries,
    parse_timestamp_ntz,
)
from larder.operators.changelog import changed_at, is_live
from larder.operators.combine import join_per_key, union_all
from larder.operators.ranges import aggregate_forward_window
from larder.sources.journal import read_maintained
from larder.sources.upsert import UpsertTable
from larder.streaming.runner import start_upserts
from larder.warehouse.cycles import (
    DISPATCH,
    RECEIVE,
    VISIT_KEY,
    is_complete,
    scanned_at,
)

PROGRESS = "order_progress"
CONFIRMATIONS = "dispatch_confirmations"

DISPATCHED_STATUS = "DISPATCHED"
CONFIRMATION_TOLERANCE = 2 * HOUR


def _aggregate_visits(visits: DataFrame) -> DataFrame:
    cycle_state = (
        when(is_complete(), "COMPLETE")
        .when(~is_complete(), "INVERTED")
        .otherwise("INCOMPLETE")
    )
    cycle_minutes = when(
        is_complete(), count_minute_boundaries("receive_ts", "dispatch_ts")
    )
    return (
        visits.groupBy(*VISIT_KEY)
        .agg(
            F.sum("scan_count").alias("scan_count"),
            F.min("receive_ts").alias("receive_ts"),
            F.max("dispatch_ts").alias("dispatch_ts"),
            F.max("upload_date").alias("upload_date"),
        )
        .withColumns({"cycle_state": cycle_state, "cycle_minutes": cycle_minutes})
    )


def start_order_progress(
    scans: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Track progress per order and warehouse. Late-arriving scans also update completed cycles."""
    visits = scans.select(
        *VISIT_KEY,
        lit(1).cast("long").alias("scan_count"),
        scanned_at(RECEIVE).alias("receive_ts"),
        scanned_at(DISPATCH).alias("dispatch_ts"),
        col("dt").alias("upload_date"),
    )
    target = UpsertTable(
        PROGRESS, "upload_date", _aggregate_visits, moving_key=VISIT_KEY
    )
    return start_upserts(visits, target, output_dir, interval)


def read_order_progress(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current state per order and warehouse, with the cycle time for completed visits."""
    return read_maintained(spark, output_dir, PROGRESS).drop("upload_date")


def _offset_event_time(seconds: int) -> Column:
    return timestamp_seconds(unix_seconds("happened_at") + seconds)


def _match_confirmations(events: DataFrame, tolerance: int) -> DataFrame:
    join_keys = ["order_number", "day"]
    scans = events.where(col("scan_id").isNotNull()).withColumn(
        "moment", _offset_event_time(-tolerance)
    )
    confirmations = events.where(col("scan_id").isNull()).withColumn(
        "moment", col("happened_at")
    )
    earliest_matches = aggregate_forward_window(
        scans,
        confirmations,
        join_keys,
        "moment",
        "happened_at",
        2 * tolerance + 1,
        F.min,
    )
    return join_per_key(scans, earliest_matches, [*join_keys, "moment"]).select(
        "scan_id",
        "order_number",
        col("happened_at").alias("scan_ts"),
        col("extreme").alias("confirmed_ts"),
        (col("event_count") > 0).alias("confirmed"),
        "day",
    )


def start_dispatch_confirmation(
    scans: DataFrame,
    order_changes: DataFrame,
    output_dir: str,
    interval: str | None = None,
    tolerance: int = CONFIRMATION_TOLERANCE,
) -> StreamingQuery:
    """Match each dispatch scan to the earliest order change that confirms it within ``tolerance`` seconds.

    Either side may arrive days after the other. A watermarked join would delay unconfirmed scans for
    that long, so they are instead written immediately and updated when a confirmation arrives. Both
    event types are partitioned by day, with each confirmation replicated to every day whose scans it could match.
    """
    dispatches = (
        scans.where((col("event_type") == DISPATCH) & col("order_number").isNotNull())
        .select(
            "scan_id",
            "order_number",
            from_local_timestamp(parse_timestamp_ntz("event_ts")).alias("happened_at"),
        )
        .withColumn("day", to_local_date("happened_at"))
    )
    candidate_dates = dates_between(
        to_local_date(_offset_event_time(-tolerance)),
        to_local_date(_offset_event_time(tolerance)),
    )
    confirmations = (
        order_changes.where(is_live() & (col("order_status") == DISPATCHED_STATUS))
        .select("order_number", changed_at().alias("happened_at"))
        .withColumn("day", explode(candidate_dates))
    )
    derived = {CONFIRMATIONS: lambda events: _match_confirmations(events, tolerance)}
    target = UpsertTable(
        "dispatch_evidence", "day", lambda events: events.distinct(), derived=derived
    )
    return start_upserts(
        union_all([dispatches, confirmations]), target, output_dir, interval
    )


def read_dispatch_confirmations(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all dispatch scans processed so far, with their confirmation status."""
    return read_maintained(spark, output_dir, CONFIRMATIONS).drop("day")
