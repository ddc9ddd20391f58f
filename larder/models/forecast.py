"""Forecast daily gross sales per channel using a robust weekly trend and multiplicative day-of-week seasonality."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, lit

from larder.session import register_pickle_by_value

register_pickle_by_value(__name__)

DAYS_PER_WEEK = 7
# The full history is used, with weights that decay exponentially at this half-life.
HALF_LIFE_WEEKS = 13
MIN_SELLING_DAYS = 28
# Huber tuning constant, and the factor that converts a median absolute deviation to a standard deviation.
HUBER_LIMIT = 1.345
MAD_TO_SIGMA = 1.4826
# A level shift is detected when this many latest weeks all deviate from the trend by this many sigmas in one direction.
LEVEL_SHIFT_WEEKS = 2
LEVEL_SHIFT_SIGMAS = 3

FORECAST_SCHEMA = "channel string, day int, forecast_gross double, actual_gross double, baseline_gross double"


def _recency_weights(num_weeks: int) -> np.ndarray:
    return 0.5 ** (np.arange(num_weeks)[::-1] / HALF_LIFE_WEEKS)


def forecast_weekly_totals(
    totals: np.ndarray, horizon_weeks: int, coverage: np.ndarray | float = 1.0
) -> np.ndarray:
    """Extrapolate weekly totals. ``coverage`` is the fraction of each total that was observed rather than imputed.

    Outliers such as festival weeks are downweighted, and the slope is shrunk according to its signal-to-noise
    ratio. After a level shift, the mean of the latest weeks is used instead of the trend.
    """
    week_offsets = np.arange(-len(totals), 0)
    weights = base_weights = _recency_weights(len(totals)) * coverage
    for _ in range(10):
        slope, intercept = np.polyfit(week_offsets, totals, 1, w=np.sqrt(weights))
        residuals = totals - (intercept + slope * week_offsets)
        mad = np.quantile(
            np.abs(residuals), 0.5, weights=base_weights, method="inverted_cdf"
        )
        sigma = max(MAD_TO_SIGMA * mad, 1e-6 * totals.mean(), 1e-9)
        weights = (
            base_weights
            * HUBER_LIMIT
            / np.maximum(np.abs(residuals) / sigma, HUBER_LIMIT)
        )

    recent_z_scores = residuals[-LEVEL_SHIFT_WEEKS:] / sigma
    if (
        recent_z_scores.min() > LEVEL_SHIFT_SIGMAS
        or recent_z_scores.max() < -LEVEL_SHIFT_SIGMAS
    ):
        return np.full(horizon_weeks, totals[-LEVEL_SHIFT_WEEKS:].mean())
    centre = np.average(week_offsets, weights=base_weights)
    shrunk_slope = slope**3 / (
        slope**2 + sigma**2 / (base_weights @ (week_offsets - centre) ** 2)
    )
    return np.maximum(
        intercept + slope * centre + shrunk_slope * (np.arange(horizon_weeks) - centre),
        0,
    )


def forecast_daily_sales(gross: pd.Series, horizon_weeks: int) -> np.ndarray:
    """Forecast from day 0 onward, using all sales at negative day offsets. The oldest week may be partial."""
    first_day = gross.index.min()
    days = np.arange(first_day // DAYS_PER_WEEK * DAYS_PER_WEEK, 0).reshape(
        -1, DAYS_PER_WEEK
    )
    history = gross.reindex(days.ravel(), fill_value=0.0).to_numpy().reshape(days.shape)
    is_observed = days >= first_day
    weekday_means = (_recency_weights(len(days)) @ history) / (
        _recency_weights(len(days)) @ is_observed
    )
    shares = (
        weekday_means / weekday_means.sum()
        if weekday_means.any()
        else np.full(DAYS_PER_WEEK, 1 / DAYS_PER_WEEK)
    )
    coverage = is_observed @ shares
    totals = history.sum(axis=1) / np.where(coverage > 0, coverage, 1)
    return np.outer(
        forecast_weekly_totals(totals, horizon_weeks, coverage), shares
    ).ravel()


def forecast_sales(lines: DataFrame, origin: date, horizon_weeks: int = 4) -> DataFrame:
    """Forecast ``horizon_weeks`` weeks from ``origin`` for each channel with enough sales history.

    The model is fitted on all dates strictly before ``origin``. Each forecast date also includes the actual gross
    and a seasonal naive baseline: the gross for the same weekday in the last training week.
    Spark aggregates the lines to one row per channel and date, so only those series are sent to Python.
    """

    def forecast_channel(daily_sales: pd.DataFrame) -> pd.DataFrame:
        gross = daily_sales.set_index("day")["gross"]
        forecast_days = np.arange(horizon_weeks * DAYS_PER_WEEK)
        if (gross.index < 0).sum() < MIN_SELLING_DAYS:
            return pd.DataFrame()
        return pd.DataFrame(
            {
                "channel": daily_sales["channel"].iloc[0],
                "day": forecast_days,
                "forecast_gross": forecast_daily_sales(gross, horizon_weeks),
                "actual_gross": gross.reindex(forecast_days, fill_value=0.0).to_numpy(),
                "baseline_gross": np.tile(
                    gross.reindex(range(-DAYS_PER_WEEK, 0), fill_value=0.0),
                    horizon_weeks,
                ),
            }
        )

    return (
        lines.where(
            col("channel").isNotNull()
            & (col("business_date") < origin + timedelta(weeks=horizon_weeks))
        )
        .groupBy("channel", datediff("business_date", lit(origin)).alias("day"))
        .agg(F.sum("gross_sales").alias("gross"))
        .groupBy("channel")
        .applyInPandas(forecast_channel, FORECAST_SCHEMA)
        .withColumn("day", date_add(lit(origin), "day"))
        .withColumnRenamed("day", "business_date")
    )
