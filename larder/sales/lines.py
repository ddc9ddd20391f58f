"""Transform raw POS rows into the line-level sales fact table."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, every, lit, when

from larder.functions.clock import (
    BUSINESS_ZONE,
    to_local_date,
    parse_timestamp,
    to_local_timestamp,
    is_near_date_range,
)
from larder.operators.latest import latest_per_key

BUSINESS_KEY = ("txn_id", "txn_line_no")
DELIVERY_ORDER = ("ingest_date", "source_file")
FISCAL_COLUMNS = ("fiscal_year", "fiscal_quarter", "fiscal_month_no", "iso_week")

EACH, CASE = "EA", "CS"


def _optional_column(raw: DataFrame, name: str) -> Column:
    """Return the column, or null if it is absent. Some columns exist in only one of the feed's two schemas."""
    return col(name) if name in raw.columns else lit(None).cast("string")


def raw_quantity(raw: DataFrame) -> Column:
    """Coalesce the old and new quantity columns, taking the first that casts to a number."""
    return coalesce(
        _optional_column(raw, "qty").try_cast("double"),
        _optional_column(raw, "quantity_units").try_cast("double"),
    )


def with_business_time(
    df: DataFrame, timestamp_col: str = "event_ts", timezone: str = BUSINESS_ZONE
) -> DataFrame:
    """Add the UTC timestamp, local timestamp and business date. Late-arriving rows keep their sale date."""
    return df.withColumn("event_ts_utc", parse_timestamp(timestamp_col)).withColumns(
        {
            "event_ts_local": to_local_timestamp("event_ts_utc", timezone),
            "business_date": to_local_date("event_ts_utc", timezone),
        }
    )


def conform_pos(raw: DataFrame, *extra_cols: Column) -> DataFrame:
    """Conform POS rows from either source schema to a common schema, followed by any ``extra_cols``.

    Non-numeric amounts become null, while malformed timestamps raise an error. A missing unit of measure
    defaults to ``EACH``. Strings are never trimmed or case-folded.
    """
    return with_business_time(raw).select(
        *BUSINESS_KEY,
        "basket_id",
        "outlet_code",
        "channel",
        "sku_code",
        "event_ts_utc",
        "event_ts_local",
        raw_quantity(raw).alias("quantity"),
        coalesce(_optional_column(raw, "uom"), lit(EACH)).alias("uom"),
        *[
            col(name).try_cast("double").alias(name)
            for name in ("unit_price", "discount_amount", "tax_amount")
        ],
        "source_file",
        "ingest_date",
        *extra_cols,
    )


def dedup_pos(pos: DataFrame) -> DataFrame:
    """Deduplicate POS lines by business key, keeping the latest version of each."""
    return latest_per_key(pos, BUSINESS_KEY, DELIVERY_ORDER)


def filter_deliveries_for_range(
    raw: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Prefilter raw POS rows to those that can affect a range of business dates.

    A correction may move a line into or out of the range, and may arrive at any time. Only in-range rows and
    rows that supersede them matter, so the min and max ``txn_id`` and earliest ``ingest_date`` of the in-range
    rows bound the search. One pass over a few columns finds these bounds, which are pushed down to the file scan.
    Other lines within the bounds are also returned: filter the result to the range after deduplicating it.
    """
    if start is None and end is None:
        return raw
    txn_id = col("txn_id")
    ingest_date = col("ingest_date")
    bounds = (
        F.min(txn_id),
        F.max(txn_id),
        when(every(ingest_date.isNotNull()), F.min(ingest_date)),
    )
    min_txn_id, max_txn_id, min_ingest_date = (
        raw.where(is_near_date_range("event_ts", start, end)).agg(*bounds).first()
    )
    candidates = raw.where(txn_id.isNull() | txn_id.between(min_txn_id, max_txn_id))
    return (
        candidates
        if min_ingest_date is None
        else candidates.where(ingest_date >= min_ingest_date)
    )


def clean_pos(raw: DataFrame) -> DataFrame:
    """Conform and deduplicate raw POS lines. Returns and incomplete rows are retained."""
    return dedup_pos(conform_pos(raw))


def is_valid_sale() -> Column:
    """Return a predicate for valid sales: a non-null timestamp, a positive quantity and a non-negative price."""
    return (
        (col("quantity") > 0)
        & (col("unit_price") >= 0)
        & col("event_ts_utc").isNotNull()
    )


def filter_valid_sales(pos: DataFrame) -> DataFrame:
    """Keep valid sales. Apply after :func:`dedup_pos` so that a correction voiding a line supersedes the original."""
    return pos.where(is_valid_sale())


def with_line_amounts(pos: DataFrame) -> DataFrame:
    """Add gross (before discount and tax, with no case conversion) and net (after discount) sales."""
    gross = col("quantity") * col("unit_price")
    return pos.withColumns(
        {
            "gross_sales": gross,
            "net_sales": gross - coalesce("discount_amount", lit(0.0)),
        }
    )


def priced_sales(pos: DataFrame) -> DataFrame:
    """Filter conformed POS rows to valid sales and add their business date and amounts."""
    return with_line_amounts(
        filter_valid_sales(pos).withColumn(
            "business_date", to_local_date("event_ts_utc")
        )
    )


def trusted_lines(raw: DataFrame) -> DataFrame:
    """Return the sales fact lines without lookup joins, plus the unmodified ``raw_uom`` and ``loyalty_id``.

    This is the base for downstream analyses; Spark prunes unused columns before the deduplication shuffle.
    """
    passthrough_cols = _optional_column(raw, "uom").alias("raw_uom"), _optional_column(
        raw, "loyalty_id"
    ).alias("loyalty_id")
    return priced_sales(dedup_pos(conform_pos(raw, *passthrough_cols)))


def with_fiscal_period(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the fiscal period of ``business_date``; it is null for dates missing from the calendar."""
    periods = calendar.select(
        col("calendar_date").alias("business_date"), *FISCAL_COLUMNS
    )
    return df.join(periods, "business_date", "left").select(
        *df.columns, *FISCAL_COLUMNS
    )


def with_eaches(lines: DataFrame, conversions: DataFrame) -> DataFrame:
    """Add the quantity in ``eaches`` and an ``unresolved_uom`` flag, set to 1 for cases with an unknown pack size."""
    is_case = col("uom") == CASE
    eaches = when(col("uom") == EACH, col("quantity")).when(
        is_case, col("quantity") * col("eaches_per_case")
    )
    unresolved_flag = when(is_case & col("eaches_per_case").isNull(), 1).otherwise(0)
    return lines.join(
        conversions.select("sku_code", "eaches_per_case"), "sku_code", "left"
    ).select(
        *lines.columns, eaches.alias("eaches"), unresolved_flag.alias("unresolved_uom")
    )


def sales_lines(
    clean_lines: DataFrame, calendar: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Build the sales fact: valid clean lines with business date, fiscal period, amounts and eaches."""
    lines = with_eaches(
        with_fiscal_period(priced_sales(clean_lines), calendar), conversions
    )
    return lines.select(
        *clean_lines.columns,
        "business_date",
        *FISCAL_COLUMNS,
        "gross_sales",
        "net_sales",
        "eaches",
        "unresolved_uom",
    )
