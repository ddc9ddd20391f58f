"""Helpers for building small tables and for comparing results."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from functools import cache
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.sources.journal import Journal
from larder.sources.tables import ALL_TABLES, CHANGE_LOGS, POS, SCANS, TELEMETRY, Table

DAY_ONE = date(2026, 1, 5)

# Synthetic default values for each feed, so tests only need to specify the relevant columns.
DEFAULTS = {
    POS: {
        "txn_line_no": 1,
        "basket_id": "B1",
        "outlet_code": "O1",
        "channel": "GT",
        "sku_code": "S1",
        "event_ts": "2026-01-05T06:00:00Z",
        "quantity_units": 1,
        "uom": "EA",
        "unit_price": 10.0,
        "source_file": "a",
        "ingest_date": DAY_ONE,
    },
    TELEMETRY: {
        "device_id": "D1",
        "vehicle_registration": "V1",
        "route_code": "R1",
        "warehouse_code": "W1",
        "gateway_id": "G1",
        "reading_ts": "2026-01-05T06:00:00Z",
        "temp_value": 4.0,
        "temp_unit": "C",
        "dt": DAY_ONE,
    },
    SCANS: {
        "warehouse_code": "W1",
        "order_number": "N1",
        "event_ts": "2026-01-05 06:00:00",
        "dt": DAY_ONE,
    },
    **{
        log: {"__op": "U", "__op_ts": "2026-01-05T00:00:00Z", "extract_date": DAY_ONE}
        for log in CHANGE_LOGS
    },
}


def make_raw_table(spark: SparkSession, table: Table, *rows: Mapping) -> DataFrame:
    """Build a raw table from partial rows, filling in defaults and sequential IDs where omitted."""
    records = [
        {"txn_id": f"T{seq}", "scan_id": f"SC{seq}", "__seq": seq}
        | DEFAULTS.get(table, {})
        | dict(row)
        for seq, row in enumerate(rows, start=1)
    ]
    return make_df(
        spark,
        table.schema,
        [[row.get(name) for name in table.column_types] for row in records],
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a JVM-backed DataFrame via Arrow, so scanning it does not start a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def write_data_folder(
    spark: SparkSession, data_dir: Path, tables: Mapping[Table, DataFrame]
) -> str:
    """Write the given tables to ``data_dir`` as Parquet and return its path. All other tables are written empty."""
    for table in ALL_TABLES:
        df = tables[table] if table in tables else make_raw_table(spark, table)
        df.coalesce(1).write.parquet(str(data_dir / table.file_name))
    return str(data_dir)


@cache
def _connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in ALL_TABLES:
        path = Path(data_dir, table.file_name)
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table.name)
    return connection


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    return _connect_duckdb(data_dir).sql(sql).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (value is None, float(f"{value:.7g}") if isinstance(value, float) else value)
        for value in row
    )


def _to_tuples(result: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in result.columns)))


def rows_of(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    result = result.select(list(columns)) if columns else result
    return sorted(
        _to_tuples(result.toArrow() if isinstance(result, DataFrame) else result),
        key=_sort_key,
    )


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right


def assert_results_equal(
    actual: DataFrame, expected: DataFrame | pa.Table, ordered: bool = False
) -> None:
    """Assert equal column names, types and rows. Doubles use a tolerance because summation order can vary."""
    left = actual.toArrow()
    right = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert list(zip(left.schema.names, left.schema.types)) == list(
        zip(right.schema.names, right.schema.types)
    )
    assert left.num_rows == right.num_rows
    to_rows = _to_tuples if ordered else rows_of
    for left_row, right_row in zip(to_rows(left), to_rows(right)):
        assert left_row == right_row or all(
            map(_is_close, left_row, right_row)
        ), f"{left_row} != {right_row}"


def get_physical_plan(result: DataFrame) -> str:
    """Return the physical plan as text. Once the result has been collected, this is the final adaptive plan."""
    return result._jdf.queryExecution().executedPlan().toString()


def assert_percentiles(
    values: Sequence[float], estimates: Mapping[float, float]
) -> None:
    """Assert that each percentile estimate occurs in ``values`` and has a rank error of at most 1%."""
    for quantile, estimate in estimates.items():
        assert estimate in values
        assert sum(value < estimate for value in values) <= (quantile + 0.01) * len(
            values
        )
        assert sum(value <= estimate for value in values) >= (quantile - 0.01) * len(
            values
        )


def file_states(root: str | Path) -> dict[Path, tuple[int, int]]:
    """Return the size and modification time of every file under ``root``."""
    return {
        file: (file.stat().st_size, file.stat().st_mtime_ns)
        for file in Path(root).rglob("*")
        if file.is_file()
    }


def rows_per_writing_task(root: str | Path) -> list[int]:
    """Count the rows each task wrote under ``root``. A file name up to the first dot identifies the task and job."""
    rows_by_task = Counter()
    for file in Path(root).rglob("*.parquet"):
        rows_by_task[file.name.partition(".")[0]] += pq.read_metadata(file).num_rows
    return list(rows_by_task.values())


def changed_folders(before: Mapping[Path, tuple], root: str | Path) -> set[str]:
    """Return the names of partition directories whose files changed since a :func:`file_states` snapshot."""
    return {
        file.parent.name
        for file, _ in before.items() ^ file_states(root).items()
        if "=" in file.parent.name
    }


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stopping_at(moment: str) -> Iterator[None]:
    """Make a journalled run stop ``before recording``, ``while overwriting`` or ``after overwriting``.

    The stop while overwriting is the worst case: the old files are gone and the new ones not yet there.
    """

    def crash(*_):
        raise SimulatedCrash(moment)

    def delete_partitions_and_crash(journal: Journal, name: str, column: str, **_):
        staged = pq.read_table(journal._staging_path(name), columns=[column])
        for day in staged[column].unique().to_pylist():
            for file in Path(journal.output_dir, name, f"{column}={day}").glob(
                "*.parquet"
            ):
                file.unlink()
        crash()

    def apply_and_crash(journal: Journal, original_apply=Journal._apply):
        original_apply(journal)
        crash()

    method, replacement = {
        "before recording": ("commit", crash),
        "while overwriting": ("_overwrite", delete_partitions_and_crash),
        "after overwriting": ("_apply", apply_and_crash),
    }[moment]
    with mock.patch.object(Journal, method, replacement), pytest.raises(
        Exception, match=moment
    ):
        yield


CRASH_POINTS = ("before recording", "while overwriting", "after overwriting")
