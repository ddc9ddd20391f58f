"""Landing zone ingestion jobs: land and audit feeds, quarantine unreadable files, and load lookup tables."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_replace, substring_index

from larder.operators.combine import union_all
from larder.quality.files import (
    build_manifest,
    landing_findings,
    reconcile_manifest,
    require_feeds,
)
from larder.quality.profiles import load_report
from larder.session import materialize, new_shared_path, run_concurrently
from larder.sources.inventory import audit_files, copy_files, is_unfinished
from larder.sources.landing import LandingZone, read_audited
from larder.sources.publish import publish_table
from larder.sources.tables import (
    CHANGE_LOGS,
    EVENT_FEEDS,
    LOOKUPS,
    MANIFEST,
    Inputs,
    MissingInputError,
    Table,
    read_tables,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LandingAudit:
    """Published audit results: the file inventory, the reconciled manifest partitions, and the findings for both."""

    inventory: DataFrame
    partitions: DataFrame
    findings: DataFrame


def land_tables(zone: LandingZone, tables: Inputs) -> DataFrame:
    """Append a batch to the landing zone and its manifest, and return the new manifest rows.

    These rows are built from the new event files only. Existing manifest rows are left unchanged, so the
    next audit still detects corruption in an earlier batch.
    """
    existing_files = materialize(zone.files(), "landed-files")
    run_concurrently(
        zone.spark, *[partial(zone.land, table, df) for table, df in tables.items()]
    )
    manifest = build_manifest(
        audit_files(
            zone.files().join(existing_files, ["feed", "relative_path"], "left_anti")
        )
    )
    zone.land(MANIFEST, manifest)
    return manifest


def land_feeds(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Write the three event feeds into a date-partitioned landing zone and return its manifest."""
    zone = LandingZone(spark, landing_dir or new_shared_path(spark, "landing"))
    return land_tables(zone, read_tables(spark, data_dir, *EVENT_FEEDS))


def audit_landing_zone(
    spark: SparkSession, landing_dir: str, output_dir: str
) -> LandingAudit:
    """Check every landed event file and every manifest partition, and publish the results.

    Corrupt files are reported without failing the audit. A missing manifest raises an error. So does a feed
    with no readable files, but only after the findings that explain the failure are published.
    """
    zone = LandingZone(spark, landing_dir)
    manifest = zone.read(MANIFEST)
    inventory = audit_files(zone.files())
    partitions = reconcile_manifest(manifest, inventory)
    published = run_concurrently(
        spark,
        partial(publish_table, inventory, "file_inventory", output_dir),
        partial(publish_table, partitions, "partition_audit", output_dir),
        partial(
            publish_table,
            landing_findings(partitions, inventory),
            "landing_findings",
            output_dir,
        ),
    )
    log.info(
        "Readable files: %s",
        require_feeds(inventory, [feed.name for feed in EVENT_FEEDS]),
    )
    return LandingAudit(*published)


def audit_extracts(zone: LandingZone) -> DataFrame:
    """Return the change log file inventory. Raise on an unreadable extract, since skipping it could lose deletes."""
    extracts = audit_files(zone.files(CHANGE_LOGS))
    if unreadable := extracts.where(~extracts.readable & ~is_unfinished()).first():
        raise MissingInputError(
            f"Cannot read {unreadable.relative_path} of {unreadable.feed}: {unreadable.error_text}"
        )
    return extracts


def load_event_feeds(
    spark: SparkSession, landing_dir: str, output_dir: str
) -> DataFrame:
    """Load every readable event file, regardless of name or directory depth, and return per-file row counts.

    Each feed is published with every row's source ``relative_path``. ``loaded_rows`` is counted from the
    published tables, so it equals ``footer_rows`` only if no rows were dropped.
    """
    zone = LandingZone(spark, landing_dir)
    inventory = audit_files(zone.files())

    def load_feed(feed: Table) -> DataFrame:
        df = publish_table(
            read_audited(spark, zone.folder(feed), feed, inventory),
            feed.name,
            output_dir,
        )
        return df.groupBy(lit(feed.name).alias("feed"), "relative_path").count()

    loaded_counts = union_all(
        run_concurrently(spark, *[partial(load_feed, feed) for feed in EVENT_FEEDS])
    )
    return inventory.join(loaded_counts, ["feed", "relative_path"], "left").select(
        "feed",
        substring_index("folder", "/", 1).alias("partition_name"),
        regexp_replace("relative_path", "^[^/]*/", "").alias("file_name"),
        "readable",
        col("row_count").alias("footer_rows"),
        coalesce("count", lit(0)).alias("loaded_rows"),
    )


def quarantine_unreadable(
    spark: SparkSession, landing_dir: str, feed: Table, output_dir: str
) -> DataFrame:
    """Copy a feed's unreadable files to ``output_dir/quarantine``, and publish and return its inventory.

    Source files are left in place, and a rerun skips files that are already quarantined.
    """
    files = LandingZone(spark, landing_dir).files([feed])
    inventory = publish_table(audit_files(files), f"{feed.name}_files", output_dir)
    copied_count = copy_files(
        inventory.where(~col("readable")), f"{output_dir}/quarantine"
    )
    log.info("Newly quarantined %d files of %s", copied_count, feed.name)
    return inventory


def load_lookups(spark: SparkSession, landing_dir: str, output_dir: str) -> DataFrame:
    """Publish the lookups, the finance report and the manifest as typed tables, and return control totals."""
    zone = LandingZone(spark, landing_dir)

    def load_table(table: Table) -> tuple[Table, DataFrame]:
        return table, publish_table(zone.read(table), table.name, output_dir)

    return load_report(
        dict(
            run_concurrently(
                spark, *[partial(load_table, table) for table in (*LOOKUPS, MANIFEST)]
            )
        )
    )
