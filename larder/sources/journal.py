"""Crash-recoverable overwrite of date partitions in plain Parquet tables, using a write-ahead log.

Spark's partition overwrite deletes a partition's old files before the new ones are in place. A job that
derives the new rows from the old ones would lose both if it failed in between. Each run therefore stages
all its new rows, writes a commit record, and only then overwrites. A failure before the commit record
leaves the tables unchanged; after it, the overwrite is replayed from the staged rows on restart.

Only one writer at a time is supported per output directory.
"""

import json
import logging
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from datetime import date
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from larder.session import run_concurrently, tasks_sized_for
from larder.sources.filesystem import Folder
from larder.sources.publish import partitioned_writer, scan_table
from larder.sources.tables import MissingInputError

log = logging.getLogger(__name__)

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def is_in_dates(column: str, dates: Iterable[date | None]) -> Column:
    """Return a null-safe ``IN`` predicate for a date column. Allows partition pruning on a partition column."""
    dates = set(dates)
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(dates - {None}))
    predicate = (
        expr(f"`{column}` IS NOT NULL AND `{column}` IN ({literals})")
        if literals
        else lit(False)
    )
    return (predicate | col(column).isNull()) if None in dates else predicate


class Journal:
    """Write-ahead log of the sequentially numbered runs that modified the tables in an output directory.

    Opening the journal completes any interrupted commit. ``state`` holds the metadata saved by the last run,
    such as the raw partitions loaded so far, and is committed atomically with the table changes.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = str(output_dir).rstrip("/")
        self._folder = Folder(spark, f"{self.output_dir}/_journal")
        self._staged = {}
        self._record = _read_latest_record(self._folder)
        if self.last_run and not self._folder.exists(_run_file(self.last_run, "done")):
            self._apply()

    @property
    def last_run(self) -> int:
        """The number of the last committed run, starting at 1; 0 if there is none."""
        return self._record["run_no"]

    @property
    def state(self) -> dict:
        """The state saved by the last run for the next one to resume from."""
        return self._record["state"]

    def has(self, name: str) -> bool:
        """Return whether a previous run has written the table."""
        return name in self._record["schemas"]

    def read(self, name: str) -> DataFrame:
        """Read a table as of the last committed run."""
        return _scan(
            self.spark, f"{self.output_dir}/{name}", self._record["schemas"][name]
        )

    def stage(
        self,
        name: str,
        df: DataFrame,
        column: str,
        dates: Iterable[date | None],
        sort_by: Sequence[str] = (),
    ) -> DataFrame:
        """Stage ``df`` as the full replacement for its partitions, and return a DataFrame of the staged rows.

        Partitions in ``dates`` that have no rows are truncated on commit. Output files are sorted by ``sort_by``.
        """
        if not self.has(name) and Folder(self.spark, self.output_dir).exists(name):
            raise FileExistsError(
                f"{self.output_dir}/{name} belongs to another job; use a folder of its own"
            )
        df.write.mode("overwrite").parquet(self._staging_path(name))
        staged_df = _scan(self.spark, self._staging_path(name), df.schema.jsonValue())
        staged_dates = {day for (day,) in staged_df.select(column).distinct().collect()}
        self._staged[name] = {
            "schema": df.schema.jsonValue(),
            "column": column,
            "sort_by": list(sort_by),
            "emptied": [
                day.isoformat() if day else NULL_PARTITION
                for day in dates
                if day not in staged_dates
            ],
        }
        return staged_df

    def commit(self, state: dict | None = None) -> None:
        """Write the commit record for the next run, then apply the staged changes."""
        changes, self._staged = self._staged, {}
        record = {
            "run_no": self.last_run + 1,
            "state": state or {},
            "schemas": self._record["schemas"]
            | {name: change.pop("schema") for name, change in changes.items()},
            "changes": changes,
        }
        self._folder.write_text(_run_file(record["run_no"], "json"), json.dumps(record))
        self._record = record
        self._apply()

    def _staging_path(self, name: str) -> str:
        return f"{self._folder.path}/staged/{name}"

    def _apply(self) -> None:
        changes = self._record["changes"]
        run_concurrently(
            self.spark,
            *[
                partial(self._overwrite, name, **change)
                for name, change in changes.items()
            ],
        )
        self._folder.write_text(_run_file(self.last_run, "done"), "")

    def _overwrite(
        self, name: str, column: str, emptied: list[str], sort_by: Sequence[str] = ()
    ) -> None:
        path = f"{self.output_dir}/{name}"
        staged_df = _scan(
            self.spark, self._staging_path(name), self._record["schemas"][name]
        )
        Folder(self.spark, path).create()
        with tasks_sized_for(self.spark, staged_df.count()):
            writer = partitioned_writer(staged_df, column, sort_by)
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                path, "overwrite"
            )
        for partition_value in emptied:
            staged_df.drop(column).limit(0).write.mode("overwrite").parquet(
                f"{path}/{column}={partition_value}"
            )


def read_maintained(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read a table maintained by an incremental or streaming job, without triggering recovery or any other write."""
    folder = Folder(spark, f"{output_dir}/_journal")
    record = _read_latest_record(folder)
    if name not in record["schemas"]:
        raise MissingInputError(f"No run has written {name} to {output_dir} yet")
    if not folder.exists(_run_file(record["run_no"], "done")):
        log.warning(
            "Run %d in %s has not finished, so %s may be incomplete",
            record["run_no"],
            output_dir,
            name,
        )
    return _scan(spark, f"{output_dir}/{name}", record["schemas"][name])


def _run_file(run_no: int, extension: str) -> str:
    return f"run-{run_no:012d}.{extension}"


def _read_latest_record(folder: Folder) -> dict:
    """Return the latest commit record. Run numbers are contiguous, so exponential search avoids a full listing."""

    def is_missing(run_no: int) -> bool:
        return not folder.exists(_run_file(run_no, "json"))

    upper_bound = next(2**exponent for exponent in count() if is_missing(2**exponent))
    latest = (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )
    return (
        json.loads(folder.read_text(_run_file(latest, "json")))
        if latest
        else {"run_no": 0, "state": {}, "schemas": {}}
    )


def _scan(spark: SparkSession, path: str, schema: dict) -> DataFrame:
    return scan_table(spark, path, StructType.fromJson(schema))
