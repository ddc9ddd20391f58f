"""The data quality report and its business-rule checks. Findings are informational and never fail a run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, when

from larder.functions.measures import sum_or_zero
from larder.operators.combine import merge_by_key, union_all
from larder.sales.lines import BUSINESS_KEY, clean_pos, is_valid_sale, with_eaches
from larder.session import materialize
from larder.sources.csv_files import export_csv
from larder.sources.publish import publish_table
from larder.sources.tables import POS, SCANS, TELEMETRY, Table
from larder.warehouse.cycles import DISPATCH, RECEIVE

REPORT_NAME = "data_quality_report"
FINDING_COLUMNS = (
    "check_name",
    "feed",
    "partition_name",
    "status",
    "expected",
    "actual",
    "details",
)

PASS, WARNING, FAIL = "PASS", "WARNING", "FAIL"


def _build_rule_finding(
    violation_count: DataFrame, check_name: str, feed: Table, details: str
) -> DataFrame:
    """Build the finding for a feed-level rule from a single row with the violation count in ``actual``."""
    return violation_count.select(
        lit(check_name).alias("check_name"),
        lit(feed.name).alias("feed"),
        lit("ALL").alias("partition_name"),
        when(col("actual") == 0, PASS).otherwise(WARNING).alias("status"),
        lit(0).cast("long").alias("expected"),
        "actual",
        lit(details).alias("details"),
    )


def check_duplicate_keys(raw: DataFrame, clean: DataFrame | None = None) -> DataFrame:
    """Report the number of duplicate POS rows by business key. Rows with a null key column always count as duplicates.

    Passing the already deduplicated ``clean`` table avoids a shuffle.
    """
    keys = (
        raw.select(*BUSINESS_KEY).distinct()
        if clean is None
        else clean.select(*BUSINESS_KEY)
    )
    return check_duplicate_count(
        raw.agg(count("*").alias("raw_pos_rows")), count_keys(keys)
    )


def count_keys(clean: DataFrame) -> DataFrame:
    """Return a single row with ``keys``, the number of fully non-null business keys in a deduplicated table."""
    return clean.dropna(subset=list(BUSINESS_KEY)).agg(count("*").alias("keys"))


def count_raw_pos_rows(row_counts: DataFrame) -> DataFrame:
    """Return a single row with ``raw_pos_rows``, the sum of the POS feed's partition row counts."""
    return row_counts.where(col("feed") == POS.name).agg(
        sum_or_zero("actual_rows").alias("raw_pos_rows")
    )


def check_duplicate_count(row_count: DataFrame, key_count: DataFrame) -> DataFrame:
    """Build the :func:`check_duplicate_keys` finding from precomputed ``raw_pos_rows`` and ``keys`` counts."""
    duplicates = merge_by_key([row_count, key_count]).select(
        (col("raw_pos_rows") - col("keys")).alias("actual")
    )
    return _build_rule_finding(
        duplicates,
        "duplicate_pos_business_keys",
        POS,
        "Only the latest delivery of a till line counts",
    )


def check_pos_lines(
    raw: DataFrame, conversions: DataFrame, row_counts: DataFrame
) -> DataFrame:
    """Run the duplicate key and unresolved unit-of-measure checks with a single deduplication pass."""
    has_key = col("txn_id").isNotNull() & col("txn_line_no").isNotNull()
    counts = with_eaches(clean_pos(raw), conversions).agg(
        count_if(has_key).alias("keys"),
        F.sum(when(is_valid_sale(), col("unresolved_uom"))).alias("unresolved_uom"),
    )
    counts = materialize(counts, "till-counts")
    return check_duplicate_count(
        count_raw_pos_rows(row_counts), counts.select("keys")
    ).union(check_unresolved_uom(counts))


def check_unresolved_uom(lines: DataFrame) -> DataFrame:
    """Report the number of sales lines sold by the case with an unknown pack size."""
    unresolved_count = lines.agg(sum_or_zero("unresolved_uom").alias("actual"))
    return _build_rule_finding(
        unresolved_count,
        "unresolved_uom_lines",
        POS,
        "Cases of unknown size add nothing to units sold",
    )


def check_null_temperature(readings: DataFrame) -> DataFrame:
    """Report the number of clean readings with a null temperature."""
    null_count = readings.where(col("temp_value").isNull()).agg(
        count("*").alias("actual")
    )
    return _build_rule_finding(
        null_count,
        "null_temperature_readings",
        TELEMETRY,
        "Dropouts neither make nor breach trips",
    )


def check_incomplete_orders(scans: DataFrame) -> DataFrame:
    """Report how many orders lack a receive or dispatch scan across all warehouses. Null event types are ignored."""
    event_type = col("event_type")
    orders = (
        scans.where(event_type.isNotNull())
        .groupBy("order_number")
        .agg(
            (bool_or(event_type == RECEIVE) & bool_or(event_type == DISPATCH)).alias(
                "has_both"
            )
        )
    )
    incomplete_count = orders.agg(count_if(~col("has_both")).alias("actual"))
    return _build_rule_finding(
        incomplete_count,
        "incomplete_wms_orders",
        SCANS,
        "An order needs both scans to have a cycle time",
    )


def quality_report(*findings: DataFrame) -> DataFrame:
    """Union all findings into a single report."""
    return union_all(finding.select(*FINDING_COLUMNS) for finding in findings)


def publish_quality_report(report: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the data quality table and its CSV export, which lists failures first."""
    published = publish_table(report, REPORT_NAME, output_dir).orderBy(
        "status", "feed", "partition_name", "check_name"
    )
    export_csv(published, output_dir, REPORT_NAME)
    return published
