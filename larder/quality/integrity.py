"""Referential integrity checks and timestamp validation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from larder.operators.changelog import CHANGE_TIME, is_live, latest_changes
from larder.operators.combine import union_all
from larder.quality.manifest import count_by_partition
from larder.sources.tables import (
    CHANGE_LOGS,
    ORDER_LOG,
    OUTLET_LOG,
    POS,
    PRODUCT_LOG,
    SCANS,
    TELEMETRY,
    WAREHOUSES,
    Inputs,
    Table,
)

# Master tables referenced by each feed. A foreign key column always has the same name as the master's key.
MASTERS_BY_FEED = {
    POS: (OUTLET_LOG, PRODUCT_LOG),
    TELEMETRY: (WAREHOUSES,),
    SCANS: (PRODUCT_LOG, ORDER_LOG, WAREHOUSES),
}
MASTERS = (*CHANGE_LOGS, WAREHOUSES)

# A cast alone is too lenient: Spark defaults truncated timestamps to the first of the month or to midnight.
DATETIME_PATTERN = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?"
OFFSET_DATETIME_PATTERN = rf"{DATETIME_PATTERN}(Z|[+-]\d\d:\d\d)"
TIME_COLUMNS = {
    POS: ("event_ts", OFFSET_DATETIME_PATTERN),
    TELEMETRY: ("reading_ts", f"{DATETIME_PATTERN}Z?"),
    SCANS: ("event_ts", DATETIME_PATTERN),
} | dict.fromkeys(CHANGE_LOGS, (CHANGE_TIME, OFFSET_DATETIME_PATTERN))


class MalformedTimeError(ValueError):
    """Raised for malformed timestamps, since coercing them would assign rows to the wrong date."""


def _count_foreign_keys(feed: Table, df: DataFrame) -> DataFrame:
    keys_df = df.unpivot(
        [], [master.key for master in MASTERS_BY_FEED[feed]], "column_name", "code"
    )
    return keys_df.groupBy(lit(feed.name).alias("feed"), "column_name", "code").agg(
        F.count("*").alias("row_count")
    )


def _select_master_keys(master: Table, df: DataFrame) -> DataFrame:
    latest_df, live = (
        (latest_changes(df, [master.key]), is_live())
        if master in CHANGE_LOGS
        else (df, lit(True))
    )
    return latest_df.select(
        lit(master.key).alias("column_name"),
        col(master.key).alias("code"),
        live.alias("live"),
    )


def find_orphan_keys(inputs: Inputs) -> DataFrame:
    """Return foreign keys that are null, missing from their master table (``UNKNOWN``) or ``DELETED`` in it.

    Each feed is scanned once and aggregated to its distinct keys before the join to the master tables.
    """
    foreign_keys_df = union_all(
        _count_foreign_keys(feed, inputs[feed]) for feed in MASTERS_BY_FEED
    )
    master_keys_df = union_all(
        _select_master_keys(master, inputs[master]) for master in MASTERS
    )
    live = col("live")
    problem = (
        when(col("code").isNull(), "NULL_KEY")
        .when(live.isNull(), "UNKNOWN")
        .when(~live, "DELETED")
    )
    return (
        foreign_keys_df.join(master_keys_df, ["column_name", "code"], "left")
        .select("feed", "column_name", "code", problem.alias("problem"), "row_count")
        .dropna(subset="problem")
    )


def _has_malformed_time(table: Table) -> Column:
    column, pattern = TIME_COLUMNS[table]
    raw_ts = col(column)
    return raw_ts.isNotNull() & (
        ~raw_ts.rlike(rf"\A{pattern}\z") | raw_ts.try_cast("timestamp_ntz").isNull()
    )


def require_valid_times(inputs: Inputs) -> DataFrame:
    """Raise ``MalformedTimeError`` if any non-null timestamp is malformed, even in rows that no mart uses.

    Return per-partition row counts computed in the same pass, so reports do not need to rescan the feeds.
    """
    counts_df = union_all(
        count_by_partition(
            table, inputs[table], malformed=count_if(_has_malformed_time(table))
        )
        for table in TIME_COLUMNS
    )
    partition_counts = counts_df.toArrow()  # One row per feed and day.
    violations = []
    for table, (column, _) in TIME_COLUMNS.items():
        if malformed_count := sum(
            row["malformed"]
            for row in partition_counts.to_pylist()
            if row["feed"] == table.name
        ):
            (example,) = (
                inputs[table]
                .where(_has_malformed_time(table))
                .agg(F.min(column))
                .first()
            )
            violations.append((f"{table.name}.{column}", malformed_count, example))
    if violations:
        summary = "; ".join(
            f"{count} in {location}, such as {value!r}"
            for location, count, value in sorted(violations)
        )
        raise MalformedTimeError(f"Malformed times: {summary}")
    return counts_df.sparkSession.createDataFrame(
        partition_counts.drop_columns("malformed")
    )
