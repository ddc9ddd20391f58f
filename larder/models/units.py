"""Unit of measure (UOM) imputation for POS lines that predate the schema change."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, log, log1p, when

from larder.models.linear import (
    fit_logistic_regression,
    assign_fold,
    with_out_of_fold_totals,
)
from larder.sales.lines import BUSINESS_KEY, CASE, EACH
from larder.session import materialize


def infer_missing_uom(lines: DataFrame, holdout_from: date) -> DataFrame:
    """Predict the probability of a case sale for lines with a missing UOM and for a labelled holdout set.

    A case costs several times as much as a single unit, so the main feature is the price relative to the
    SKU's typical single-unit price. SKUs seen only in cases use their case price as the baseline, and unseen
    SKUs use the price alone. Labels on or after ``holdout_from`` are used only for evaluation.
    """
    uom = col("raw_uom")
    log_price = log1p("unit_price")
    is_training = uom.isNotNull() & (col("business_date") < holdout_from)
    eligible = lines.where(uom.isNull() | uom.isin(EACH, CASE))
    columns = (
        *BUSINESS_KEY,
        "business_date",
        "sku_code",
        "quantity",
        "unit_price",
        "raw_uom",
    )
    eligible = materialize(eligible.select(*columns), "unit-lines").withColumn(
        "fold", assign_fold(is_training, *BUSINESS_KEY)
    )

    is_paid = col("unit_price") > 0
    log_prices = {
        "each": when(uom == EACH, log_price),
        "case": when(uom == CASE, log_price),
    }
    enriched = with_out_of_fold_totals(
        eligible, "sku_code", log_prices, eligible.where(is_training & is_paid)
    )

    has_each_history = is_paid & (col("each_count") > 0)
    has_only_case_history = is_paid & ~has_each_history & (col("case_count") > 0)
    has_no_history = is_paid & ~has_each_history & ~has_only_case_history
    features = [
        when(
            has_each_history, log_price - col("each_sum") / col("each_count")
        ).otherwise(0.0),
        when(
            has_only_case_history, log_price - col("case_sum") / col("case_count")
        ).otherwise(0.0),
        when(has_no_history, log_price).otherwise(0.0),
        *[
            indicator.cast("double")
            for indicator in (has_only_case_history, has_no_history, ~is_paid)
        ],
        log("quantity"),
    ]
    probability = fit_logistic_regression(
        enriched.where(is_training), features, uom == CASE, balanced=True
    )
    return (
        enriched.where(~is_training)
        .select(
            *BUSINESS_KEY,
            when(uom.isNull(), "MISSING").otherwise("HOLDOUT").alias("line_set"),
            uom.alias("actual_uom"),
            probability.alias("case_probability"),
        )
        .withColumn(
            "predicted_uom", when(col("case_probability") >= 0.5, CASE).otherwise(EACH)
        )
    )
