"""The impact of duplicates, corrections, returns and invalid rows on sales figures."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lead,
    struct,
    when,
    xxhash64,
)

from larder.functions.clock import to_local_date, trunc_to_month
from larder.functions.measures import percent, sum_or_zero
from larder.operators.combine import join_per_key, repeat_rows
from larder.operators.latest import latest_per_key
from larder.sales.lines import (
    BUSINESS_KEY,
    DELIVERY_ORDER,
    conform_pos,
    with_line_amounts,
    priced_sales,
    raw_quantity,
)
from larder.sales.marts import DAILY_KEY
from larder.session import materialize


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Return every raw POS row excluded from the sales fact, with all its columns and a ``reason``.

    ``DUPLICATE`` marks an extra copy of a line's latest version and ``SUPERSEDED`` any older version. The
    latest version is rejected for ``NO_TIME``, ``BAD_QUANTITY`` or ``BAD_PRICE``, whichever applies first.

    A first pass over key hashes finds the few duplicated keys; a hash collision only sends a valid row
    on to the exact comparison. Copies are then counted and re-expanded instead of being ranked with
    ``row_number``, which would send all rows of a skewed key through one task.
    """
    key_hash = xxhash64(*BUSINESS_KEY)
    duplicate_hashes = (
        raw.groupBy(key_hash.alias("_repeated"))
        .count()
        .where(col("count") > 1)
        .drop("count")
    )
    quantity = raw_quantity(raw)
    price = col("unit_price")
    invalid_reason = (
        when(col("event_ts").isNull(), "NO_TIME")
        .when(quantity.isNull() | (quantity <= 0), "BAD_QUANTITY")
        .when(price.isNull() | (price < 0), "BAD_PRICE")
    )
    candidates = (
        raw.join(
            materialize(duplicate_hashes, "repeated-keys"),
            key_hash == col("_repeated"),
            "left",
        )
        .where(col("_repeated").isNotNull() | invalid_reason.isNotNull())
        .groupBy(*raw.columns)
        .agg(count("*").alias("_copies"))
    )
    candidates = materialize(candidates, "suspect-deliveries")
    version = struct(*DELIVERY_ORDER)
    latest = candidates.groupBy(*BUSINESS_KEY).agg(F.max(version).alias("_latest"))
    versions = join_per_key(candidates, latest, BUSINESS_KEY).withColumn(
        "_won", version == col("_latest")
    )

    latest_count = col("_won").cast("long")
    dedup_reason = when(col("_won"), "DUPLICATE").otherwise("SUPERSEDED")
    reason_counts = array(
        struct(invalid_reason.alias("reason"), latest_count.alias("_times")),
        struct(
            dedup_reason.alias("reason"),
            (col("_copies") - latest_count).alias("_times"),
        ),
    )
    return repeat_rows(
        versions.select(*raw.columns, inline(reason_counts)).dropna(subset="reason"),
        "_times",
    )


def sales_returns(clean_lines: DataFrame) -> DataFrame:
    """Aggregate the returns excluded from gross sales by month and channel, valued at each line's unit price."""
    is_return = col("quantity") < 0
    return (
        with_line_amounts(
            clean_lines.where((col("quantity") != 0) & (col("unit_price") >= 0)).dropna(
                subset="event_ts_utc"
            )
        )
        .groupBy(
            trunc_to_month(to_local_date("event_ts_utc")).alias("month"), "channel"
        )
        .agg(
            sum_or_zero(when(~is_return, col("gross_sales"))).alias("gross_sales"),
            count_if(is_return).alias("return_lines"),
            sum_or_zero(when(is_return, -col("gross_sales"))).alias("returned_value"),
        )
        .withColumn("return_rate_pct", percent("returned_value", "gross_sales"))
    )


def sales_restatement(raw: DataFrame) -> DataFrame:
    """Compare each day's sales as known on that day with the final figures after late-arriving data.

    A line's last version on an ingest date is current until the line's next ingest date. It counts towards
    the first figures if it was current on its own business date, and the final figures if it still is.
    Each window partition has at most one row per ingest date, regardless of the number of duplicates.
    """
    daily_versions = latest_per_key(
        conform_pos(raw), [*BUSINESS_KEY, "ingest_date"], ["source_file"]
    )
    replaced_on = lead("ingest_date").over(
        Window.partitionBy(*BUSINESS_KEY).orderBy("ingest_date")
    )
    business_date = col("business_date")
    in_final = col("replaced_on").isNull()
    in_first = (col("ingest_date") <= business_date) & (
        in_final | (col("replaced_on") > business_date)
    )
    return (
        priced_sales(daily_versions.withColumn("replaced_on", replaced_on))
        .where(in_first | in_final)
        .groupBy(*DAILY_KEY)
        .agg(
            count_if(in_first).alias("first_lines"),
            sum_or_zero(when(in_first, col("gross_sales"))).alias("first_gross"),
            count_if(in_final).alias("final_lines"),
            sum_or_zero(when(in_final, col("gross_sales"))).alias("final_gross"),
        )
    )
