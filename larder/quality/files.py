"""Checks on the file inventory produced by :func:`larder.sources.inventory.audit_files`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    format_string,
    lit,
    when,
)

from larder.functions.measures import sum_or_zero
from larder.quality.findings import FAIL, PASS, quality_report
from larder.quality.manifest import (
    PARTITION_KEY,
    get_expected_counts,
    manifest_findings,
)
from larder.sources.inventory import is_unfinished
from larder.sources.tables import MissingInputError


def folder_totals(inventory: DataFrame) -> DataFrame:
    """Count the files, readable files, rows and bytes in each directory, excluding subdirectories."""
    return inventory.groupBy("feed", col("folder").alias("partition_name")).agg(
        count("*").alias("files_found"),
        count_if("readable").alias("files_readable"),
        sum_or_zero("row_count").alias("actual_rows"),
        F.sum("bytes").alias("bytes"),
    )


def build_manifest(inventory: DataFrame) -> DataFrame:
    """Build a manifest from the inventory, excluding unfinished files."""
    return folder_totals(inventory.where(~is_unfinished())).select(
        *PARTITION_KEY,
        col("files_found").alias("file_count"),
        col("actual_rows").alias("row_count"),
        "bytes",
    )


def reconcile_manifest(manifest: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return each manifest partition's ``status``: it passes if file and row counts match and all files are readable.

    Bytes are not compared, since the same rows may be compressed differently.
    """
    is_valid = (
        (col("files_expected") == col("files_found"))
        & (col("files_found") == col("files_readable"))
        & (col("expected_rows") == col("actual_rows"))
    )
    return (
        get_expected_counts(manifest)
        .join(folder_totals(inventory), list(PARTITION_KEY), "left")
        .fillna(0, ["files_found", "files_readable", "actual_rows"])
        .select(
            *PARTITION_KEY,
            when(is_valid, PASS).otherwise(FAIL).alias("status"),
            "expected_rows",
            "actual_rows",
            (col("files_readable") < col("files_found")).alias("has_unreadable"),
            "files_expected",
            "files_found",
            "files_readable",
        )
    )


def landing_findings(reconciled: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return one finding per manifest partition and one per unreadable file."""
    details = format_string(
        "%d files of %d found, %d readable",
        "files_found",
        "files_expected",
        "files_readable",
    )
    unreadable_findings = inventory.where(~col("readable")).select(
        lit("parquet_readable").alias("check_name"),
        *PARTITION_KEY,
        lit(FAIL).alias("status"),
        lit(None).cast("long").alias("expected"),
        col("row_count").alias("actual"),
        concat_ws(": ", "file_name", "error_text").alias("details"),
    )
    return quality_report(manifest_findings(reconciled, details), unreadable_findings)


def require_feeds(inventory: DataFrame, feeds: Sequence[str]) -> dict[str, int]:
    """Return the number of loadable files per feed, raising ``MissingInputError`` if a required feed has none."""
    file_counts = dict(
        inventory.where(col("readable") & ~is_unfinished())
        .groupBy("feed")
        .count()
        .collect()
    )
    if missing := [feed for feed in feeds if feed not in file_counts]:
        raise MissingInputError(f"No readable Parquet file for {', '.join(missing)}")
    return file_counts
