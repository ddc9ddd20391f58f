"""Reconciliation of landed data against the counts recorded in the ingestion manifest.

The manifest has one row per load, so a partition's expected counts are summed across its loads.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_if, format_string, lit, when

from larder.functions.measures import percent
from larder.operators.combine import union_all
from larder.quality.findings import FAIL, PASS
from larder.sources.tables import Inputs, Table

PARTITION_KEY = ("feed", "partition_name")
MANIFEST_CHECK = "manifest_reconciliation"


def get_expected_counts(manifest_df: DataFrame) -> DataFrame:
    """Return the expected file and row counts for each partition in the manifest."""
    return manifest_df.groupBy(*PARTITION_KEY).agg(
        F.sum("file_count").alias("files_expected"),
        F.sum("row_count").alias("expected_rows"),
    )


def count_by_partition(table: Table, df: DataFrame, **counts: Column) -> DataFrame:
    """Compute ``actual_rows`` and any additional ``counts``, keyed by feed and partition directory name."""
    extra_aggs = [count.alias(name) for name, count in counts.items()]
    counts_df = df.groupBy(table.partition_column).agg(
        F.count("*").alias("actual_rows"), *extra_aggs
    )
    dir_name = concat(lit(f"{table.partition_column}="), table.partition_column)
    return counts_df.select(
        lit(table.name).alias("feed"),
        dir_name.alias("partition_name"),
        "actual_rows",
        *counts,
    )


def partition_row_counts(feeds: Inputs) -> DataFrame:
    """Count the raw rows in each partition of each feed."""
    return union_all(count_by_partition(table, df) for table, df in feeds.items())


def _join_expected_and_actual(
    manifest_df: DataFrame, counts_df: DataFrame, how: str
) -> DataFrame:
    return (
        get_expected_counts(manifest_df)
        .join(counts_df, list(PARTITION_KEY), how)
        .fillna({"actual_rows": 0})
    )


def manifest_findings(partitions_df: DataFrame, details: Column) -> DataFrame:
    """Build one finding per reconciled partition."""
    return partitions_df.select(
        lit(MANIFEST_CHECK).alias("check_name"),
        *PARTITION_KEY,
        "status",
        col("expected_rows").alias("expected"),
        col("actual_rows").alias("actual"),
        details.alias("details"),
    )


def check_partition_rows(manifest_df: DataFrame, feeds: Inputs) -> DataFrame:
    """Check each manifest partition by row count only, for feeds stored as tables rather than landed files."""
    return check_row_counts(manifest_df, partition_row_counts(feeds))


def check_row_counts(manifest_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Return the same findings as :func:`check_partition_rows`, using precomputed row counts."""
    status = when(col("expected_rows") == col("actual_rows"), PASS).otherwise(FAIL)
    details = format_string(
        "%d of %d expected rows arrived", "actual_rows", "expected_rows"
    )
    return manifest_findings(
        _join_expected_and_actual(manifest_df, counts_df, "left").withColumn(
            "status", status
        ),
        details,
    )


def partition_completeness(findings_df: DataFrame) -> DataFrame:
    """Compute the percentage of manifest partitions that passed reconciliation, per feed."""
    return (
        findings_df.where(col("check_name") == MANIFEST_CHECK)
        .groupBy("feed")
        .agg(
            F.count("*").alias("listed_partitions"),
            count_if(col("status") == PASS).alias("passing_partitions"),
        )
        .withColumn(
            "completeness_pct", percent("passing_partitions", "listed_partitions")
        )
    )


def find_partition_discrepancies(manifest_df: DataFrame, feeds: Inputs) -> DataFrame:
    """Return partitions that differ from the manifest, as ``UNLISTED``, ``MISSING``, ``SHORT`` or ``SURPLUS``."""
    expected = col("expected_rows")
    actual = col("actual_rows")
    problem = (
        when(expected.isNull(), "UNLISTED")
        .when(actual == 0, "MISSING")
        .when(actual < expected, "SHORT")
        .otherwise("SURPLUS")
    )
    mismatched_df = _join_expected_and_actual(
        manifest_df, partition_row_counts(feeds), "full"
    ).where(~expected.eqNullSafe(actual))
    return mismatched_df.select(
        *PARTITION_KEY, problem.alias("problem"), expected, actual
    )
