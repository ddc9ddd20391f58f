"""Upserts into date-partitioned Parquet tables, shared by the incremental and the streaming jobs."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from larder.operators.combine import join_per_key
from larder.session import tasks_sized_for
from larder.sources.journal import Journal, is_in_dates

Transformation = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class UpsertTable:
    """A table that applies upserts by rewriting only the affected date partitions.

    It is partitioned by date rather than hash bucket because incoming rows are mostly recent: they
    affect only a few dates, but would affect every bucket.

    ``combine`` reduces the union of existing and incoming rows to the rows to keep. Set ``moving_key`` to
    the table's key if an update can move a row to a different date partition. Each ``derived`` table is
    computed from this one per partition, and is rewritten along with it.
    """

    name: str
    partition_column: str
    combine: Transformation
    moving_key: Sequence[str] = ()
    derived: Mapping[str, Transformation] = field(default_factory=dict)

    def stage(self, journal: Journal, updates: DataFrame) -> set[date | None]:
        """Merge ``updates`` into the affected partitions, stage the result and return the partition dates."""
        column = self.partition_column
        leading_key = self.moving_key[0] if self.moving_key else column
        key_bounds = F.min(leading_key).alias("low"), F.max(leading_key).alias("high")
        update_stats = (
            updates.groupBy(column).agg(*key_bounds, count("*").alias("rows")).collect()
        )
        affected_dates = {stats[column] for stats in update_stats}
        df = updates
        row_count = sum(stats.rows for stats in update_stats)
        if journal.has(self.name):
            existing = journal.read(self.name)
            if self.moving_key:
                affected_dates |= self._dates_holding(
                    existing.where(~is_in_dates(column, affected_dates)),
                    updates,
                    update_stats,
                )
            affected_rows = existing.where(is_in_dates(column, affected_dates))
            df = affected_rows.unionByName(updates, allowMissingColumns=True)
            row_count += affected_rows.count()

        with tasks_sized_for(df.sparkSession, row_count):
            merged = journal.stage(
                self.name, self.combine(df), column, affected_dates, self.moving_key
            )
            for name, transform in self.derived.items():
                journal.stage(name, transform(merged), column, affected_dates)
        return affected_dates

    def _dates_holding(
        self, existing: DataFrame, updates: DataFrame, update_stats: Sequence[Row]
    ) -> set[date | None]:
        """Return the dates of existing partitions that contain an updated key, regardless of age.

        Only key columns are read. Files are sorted by key, so Parquet statistics can skip data outside the updates'
        per-date key ranges. A single correction to an old row therefore does not force a scan of all later data.
        """
        leading_key = col(self.moving_key[0])
        key_ranges = _merge_ranges(
            (stats.low, stats.high) for stats in update_stats if stats.low is not None
        )
        in_range = _any_of(
            [
                leading_key.isNull(),
                *(leading_key.between(low, high) for low, high in key_ranges),
            ]
        )
        updated_keys = updates.select(*self.moving_key).distinct()
        matched = join_per_key(
            existing.where(in_range), updated_keys, self.moving_key, "left_semi"
        )
        return {
            row[0] for row in matched.select(self.partition_column).distinct().collect()
        }


def _merge_ranges(ranges: Iterable[tuple]) -> list[tuple]:
    """Merge overlapping closed ranges."""
    merged = []
    for low, high in sorted(ranges):
        if merged and low <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(high, merged[-1][1]))
        else:
            merged.append((low, high))
    return merged


def _any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR, using a balanced tree to keep the expression shallow."""
    mid = len(conditions) // 2
    return (
        _any_of(conditions[:mid]) | _any_of(conditions[mid:]) if mid else conditions[0]
    )
