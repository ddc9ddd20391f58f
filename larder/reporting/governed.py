"""Ad hoc metric queries, restricted to approved marts and catalogue formulas.

A query specifies a metric, dimensions and filter values. It never contains SQL, so it cannot modify data
or access tables or definitions outside the catalogue.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    struct,
    substring_index,
    to_json,
)

from larder.functions.clock import trunc_to_month
from larder.operators.combine import union_all
from larder.reporting.analyst import filter_date_range, sort_nulls_last
from larder.reporting.catalogue import CATALOGUE
from larder.reporting.published import read_mart

TableReader = Callable[[str], DataFrame]


class NotApprovedError(ValueError):
    """Raised when a query uses a metric or dimension that the catalogue does not allow."""


@dataclass(frozen=True)
class Question:
    """A query for one metric, grouped ``by`` dimensions and filtered by date range and ``where`` values."""

    metric: str
    by: Sequence[str] = ()
    start: date | None = None
    end: date | None = None
    where: Mapping[str, Sequence] = field(default_factory=dict)

    def __post_init__(self):
        if self.metric not in CATALOGUE:
            raise NotApprovedError(
                f"Unknown metric {self.metric!r}; choose from {', '.join(CATALOGUE)}"
            )
        allowed = CATALOGUE[self.metric].dimensions
        if invalid := [name for name in (*self.by, *self.where) if name not in allowed]:
            raise NotApprovedError(
                f"{self.metric} has no dimension {invalid[0]!r}; choose from {', '.join(allowed)}"
            )

    def __str__(self) -> str:
        parts = [self.metric]
        if self.by:
            parts.append(f"by {', '.join(self.by)}")
        parts += [
            f"{label} {bound}"
            for label, bound in (("from", self.start), ("to", self.end))
            if bound
        ]
        parts += [
            f"for {name} {' or '.join(map(str, values))}"
            for name, values in self.where.items()
        ]
        return " ".join(parts)


def _read_approved_mart(name: str, read_table: TableReader) -> DataFrame:
    """Read a published table, or one of two derived views that add a date column to a published table."""
    if name == "cycle_time_histogram":
        dispatch_date = col("dispatch_ts").cast("date").alias("dispatch_date")
        grouped_cycles = read_table("order_cycles").groupBy(
            dispatch_date, "warehouse_code", "cycle_minutes"
        )
        return grouped_cycles.agg(count("*").alias("orders"))
    if name == "partition_findings":
        partition_date = substring_index("partition_name", "=", -1).try_cast("date")
        return read_table("data_quality_report").withColumn(
            "partition_date", partition_date
        )
    return read_table(name)


def evaluate_query(query: Question, read_table: TableReader) -> DataFrame:
    """Return the metric by the query's dimensions, recomputed at that grain rather than averaged."""
    metric = CATALOGUE[query.metric]
    df = _read_approved_mart(metric.mart, read_table).where(metric.row_filter)
    df = filter_date_range(df, metric.date_column, query.start, query.end)
    df = df.withColumn("month", trunc_to_month(metric.date_column))
    for dimension, values in query.where.items():
        df = df.where(col(dimension).isin(list(values)))
    result_df = df.groupBy(*query.by).agg(expr(metric.formula).alias(metric.name))
    return sort_nulls_last(result_df, *query.by) if query.by else result_df


def query_published_tables(
    spark: SparkSession, output_dir: str, query: Question
) -> DataFrame:
    """Evaluate a query against tables published by a refresh, an incremental load or a stream."""
    return evaluate_query(query, partial(read_mart, spark, output_dir))


def evaluate_queries(queries: Sequence[Question], read_table: TableReader) -> DataFrame:
    """Evaluate queries and union the results. Each row includes its dimensions as JSON, formula and owner."""

    def build_result(query: Question) -> DataFrame:
        metric = CATALOGUE[query.metric]
        return evaluate_query(query, read_table).select(
            lit(str(query)).alias("question"),
            lit(metric.name).alias("metric"),
            to_json(struct(*query.by), {"ignoreNullFields": "false"}).alias(
                "dimensions"
            ),
            col(metric.name).alias("value"),
            lit(metric.formula).alias("formula"),
            lit(metric.mart).alias("mart"),
            lit(metric.owner).alias("owner"),
        )

    return union_all(map(build_result, queries))
