"""Predict an order's warehouse cycle time from features available at receipt."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expm1, hour, lit, log1p, struct, when

from larder.functions.clock import from_local_timestamp, parse_timestamp_ntz
from larder.models.linear import (
    fit_ridge_regression,
    assign_fold,
    with_out_of_fold_totals,
)
from larder.operators.asof import as_of_join
from larder.operators.changelog import effective_changes
from larder.operators.combine import join_per_key
from larder.session import materialize
from larder.warehouse.cycles import RECEIVE, VISIT_KEY, cycle_statistics, order_cycles

# Pseudo-count for target encoding. Shrinks warehouse and hour effects toward the baseline to dampen a few outliers.
PRIOR_ORDERS = 3


def cycles_at_receipt(scans: DataFrame, order_log: DataFrame) -> DataFrame:
    """Return cycles of known orders, with the first receive scan's case count and the line count as of receipt."""
    scans = scans.dropna(subset="order_number")
    first_scan = F.min(struct(parse_timestamp_ntz("event_ts"), "qty_cases"))
    cases = (
        scans.where(col("event_type") == RECEIVE)
        .groupBy(*VISIT_KEY)
        .agg(first_scan["qty_cases"].alias("cases"))
    )
    cycles = join_per_key(order_cycles(scans), cases, VISIT_KEY).withColumn(
        "received_at", from_local_timestamp("receive_ts")
    )
    versions = effective_changes(order_log, ["order_number"]).select(
        "order_number", "valid_from", "line_count"
    )
    return as_of_join(
        cycles, materialize(versions, "order-versions"), ["order_number"], "received_at"
    )


def predict_cycle_times(
    scans: DataFrame, order_log: DataFrame, holdout_start: date
) -> DataFrame:
    """Return predicted, actual and baseline (median) minutes for cycles received on or after ``holdout_start``.

    The model trains on cycles dispatched before that date. Warehouse, hour of receipt and order size have
    multiplicative effects, so the model is log-linear. Fitting in log space also targets the median,
    which minimizes the absolute error in minutes.
    """
    is_training = col("dispatch_ts").cast("date") < holdout_start
    cycles = materialize(
        cycles_at_receipt(scans, order_log), "cycles-at-receipt"
    ).withColumns(
        {"fold": assign_fold(is_training, "order_number"), "hour": hour("receive_ts")}
    )
    train_df = cycles.where(is_training)
    baseline = lit(
        cycle_statistics(train_df, []).agg(F.max("median_cycle_minutes")).first()[0]
    ).cast("double")
    log_ratio = log1p("cycle_minutes") - log1p(baseline)

    features = []
    for key in ("warehouse_code", "hour"):
        cycles = with_out_of_fold_totals(cycles, key, {key: log_ratio}, train_df)
        features.append(col(f"{key}_sum") / (col(f"{key}_count") + PRIOR_ORDERS))
    for size_col in ("line_count", "cases"):
        is_known = coalesce(col(size_col) > 0, lit(False))
        features += [
            when(is_known, log1p(size_col)).otherwise(0.0),
            is_known.cast("double"),
        ]

    prediction = expm1(
        log1p(baseline)
        + fit_ridge_regression(cycles.where(is_training), features, log_ratio)
    )
    return cycles.where(col("receive_ts").cast("date") >= holdout_start).select(
        *VISIT_KEY,
        col("cycle_minutes").alias("actual_minutes"),
        baseline.alias("baseline_minutes"),
        when(prediction < 0, 0.0).otherwise(prediction).alias("predicted_minutes"),
    )
