"""Registry and launcher for streaming jobs that read from a landing zone."""

import logging
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from larder.session import materialize
from larder.sources.landing import LandingZone
from larder.sources.tables import (
    CONVERSIONS,
    CURRENT_TABLES,
    ORDER_LOG,
    POS,
    SCANS,
    TELEMETRY,
    WAREHOUSES,
)
from larder.streaming import masters, orders, sales, telemetry
from larder.streaming.runner import read_stream

log = logging.getLogger(__name__)

# Maps each job name to its start function and input tables.
STREAM_JOBS = {
    "sales_daily": (sales.start_sales_daily, POS, CONVERSIONS),
    "clean_telemetry": (telemetry.start_clean_telemetry, TELEMETRY),
    "excursion_alerts": (telemetry.start_excursion_alerts, TELEMETRY, WAREHOUSES),
    "gateway_hourly": (telemetry.start_gateway_hourly, TELEMETRY),
    "order_progress": (orders.start_order_progress, SCANS),
    "dispatch_confirmations": (orders.start_dispatch_confirmation, SCANS, ORDER_LOG),
    **{
        name: (partial(masters.start_current_table, log=table), table)
        for table, name in CURRENT_TABLES.items()
    },
}


def start_on_landing_zone(
    spark: SparkSession,
    job: str,
    landing_dir: str,
    output_dir: str,
    interval: str | None = None,
    max_files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start a job that streams files as they arrive in the landing zone. Lookup tables are read once, at startup.

    Spark's file source ignores names starting with ``_`` or a dot; a warning is logged if any exist at startup.
    """
    zone = LandingZone(spark, landing_dir)
    start_job, *tables = STREAM_JOBS[job]
    for feed in (table for table in tables if table.partition_column):
        hidden_count, example_path = (
            zone.hidden_files(feed).agg(count("*"), F.min("relative_path")).first()
        )
        if hidden_count:
            log.warning(
                "%d files of %s, such as %s, are not streamed until renamed",
                hidden_count,
                feed.name,
                example_path,
            )
    inputs = [
        (
            read_stream(spark, zone.folder(table), table, max_files_per_batch)
            if table.partition_column
            else materialize(zone.read(table), table.name)
        )
        for table in tables
    ]
    return start_job(*inputs, output_dir=output_dir, interval=interval)
