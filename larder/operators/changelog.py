"""Change data capture (CDC) logs: full row images with an operation, timestamp and sequence number.

Changes are ordered by timestamp and then by sequence number, never by arrival order, so late
extracts and replays do not affect the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from larder.functions.clock import parse_timestamp
from larder.operators.latest import latest_per_key

OPERATION = "__op"
CHANGE_TIME = "__op_ts"
SEQUENCE = "__seq"

INSERT, UPDATE, DELETE = "I", "U", "D"


def changed_at() -> Column:
    """Parse the change timestamp. UTC offsets can vary, so the raw strings do not sort chronologically."""
    return parse_timestamp(CHANGE_TIME)


def is_live(operation_col: str = OPERATION) -> Column:
    """Return whether the record exists after a change: false for deletes and null operations."""
    return coalesce(col(operation_col) != DELETE, lit(False))


def latest_changes(
    log: DataFrame, keys: Sequence[str], by_time: bool = True
) -> DataFrame:
    """Return the latest change per key, including deletes. ``by_time=False`` orders by sequence number only."""
    return latest_per_key(
        log, keys, [changed_at(), SEQUENCE] if by_time else [SEQUENCE]
    )


def current_state(
    log: DataFrame, keys: Sequence[str], by_time: bool = True
) -> DataFrame:
    """Return the live records. Deletes are filtered after deduplication so older versions do not reappear."""
    return latest_changes(log, keys, by_time).where(is_live())


def effective_changes(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``valid_from`` and keep the changes that took effect: the last one per key and timestamp."""
    return latest_per_key(
        log.withColumn("valid_from", changed_at()), [*keys, "valid_from"], [SEQUENCE]
    )
