"""Data quality jobs that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from larder.coldchain.queries import read_readings
from larder.quality import findings, integrity, manifest, profiles
from larder.sales.queries import read_lines_in_eaches
from larder.session import materialize, new_shared_path
from larder.sources.tables import (
    CONVERSIONS,
    CHANGE_LOGS,
    EVENT_FEEDS,
    MANIFEST,
    POS,
    SCANS,
    read_tables,
)


def check_partition_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each partition in the manifest has its expected row count."""
    return manifest.check_partition_rows(
        MANIFEST.read(spark, data_dir), read_tables(spark, data_dir, *EVENT_FEEDS)
    )


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for duplicate business keys in the POS feed."""
    return findings.check_duplicate_keys(POS.read(spark, data_dir))


def check_unresolved_uom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for case sales that cannot be converted to eaches."""
    return findings.check_unresolved_uom(read_lines_in_eaches(spark, data_dir))


def check_null_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for null temperature readings (sensor dropouts)."""
    return findings.check_null_temperature(read_readings(spark, data_dir))


def check_incomplete_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for orders that are missing a receipt or dispatch scan."""
    return findings.check_incomplete_orders(SCANS.read(spark, data_dir))


def data_quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the manifest findings and the four business-rule checks, as a table and as CSV."""
    feeds = read_tables(spark, data_dir, *EVENT_FEEDS)
    counts_df = materialize(manifest.partition_row_counts(feeds), "row-counts")
    report_df = findings.quality_report(
        manifest.check_row_counts(MANIFEST.read(spark, data_dir), counts_df),
        findings.check_pos_lines(
            feeds[POS], CONVERSIONS.read(spark, data_dir), counts_df
        ),
        check_null_temperature(spark, data_dir),
        findings.check_incomplete_orders(feeds[SCANS]),
    )
    return findings.publish_quality_report(
        report_df, output_dir or new_shared_path(spark, "published")
    )


def partition_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of manifest partitions with the expected row count, per feed."""
    return manifest.partition_completeness(check_partition_rows(spark, data_dir))


def partition_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return partitions that are missing, have too few or too many rows, or are not in the manifest."""
    return manifest.find_partition_discrepancies(
        MANIFEST.read(spark, data_dir), read_tables(spark, data_dir, *EVENT_FEEDS)
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed's arrival lag in days, to help size the reprocessing window."""
    return profiles.late_arrival_profile(
        read_tables(spark, data_dir, POS, SCANS, *CHANGE_LOGS)
    )


def feed_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column and partition to detect schema drift and dropouts on the day they start."""
    return profiles.null_profile(read_tables(spark, data_dir, *EVENT_FEEDS))


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign keys in the event feeds that are null or reference a missing or deleted master record."""
    return integrity.find_orphan_keys(
        read_tables(spark, data_dir, *EVENT_FEEDS, *integrity.MASTERS)
    )
