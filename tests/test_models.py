"""Tests for model holdout accuracy on the sample tables and for data leakage."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, translate, when

from larder.coldchain.queries import read_readings
from larder.coldchain.readings import normalise
from larder.masters.sql import CURRENT_PRODUCTS_SQL
from larder.models import cycle_time, forecast, queries, segments, trip_risk, units
from larder.sales.lines import trusted_lines
from larder.sales.queries import read_lines
from larder.sales.sql import TRUSTED_LINES_SQL
from larder.sources.tables import ORDER_LOG, POS, PRODUCT_LOG, SCANS, TELEMETRY
from larder.warehouse.sql import ORDER_CYCLES_SQL
from tests.support import (
    DAY_ONE,
    assert_results_equal,
    make_df,
    rows_of,
    run_sql,
    make_raw_table,
)

APRIL = queries.NEW_FISCAL_YEAR
MARCH = queries.OPERATIONS_HOLDOUT


def test_uom_inference_has_high_recall_for_both_labels(spark, small_data):
    result = queries.infer_missing_uom(spark, small_data).toArrow().to_pandas()
    scoring_filter = (
        f"raw_uom IS NULL OR raw_uom IN ('EA', 'CS') AND business_date >= '{APRIL}'"
    )
    assert (
        len(result)
        == run_sql(
            f"FROM ({TRUSTED_LINES_SQL}) WHERE {scoring_filter}", small_data
        ).num_rows
    )
    assert result.case_probability.between(0, 1).all()
    assert (result.actual_uom.isna() == (result.line_set == "MISSING")).all()
    recall = (
        (result.predicted_uom == result.actual_uom).groupby(result.actual_uom).mean()
    )
    assert list(recall.index) == ["CS", "EA"] and recall.min() >= 0.95


def test_uom_inference_interprets_price_per_product(spark):
    labelled_rows = [
        ("cheap", "EA", 5.0),
        ("cheap", "CS", 60.0),
        ("dear", "EA", 60.0),
        ("dear", "CS", 700.0),
    ]
    unlabelled_rows = [
        ("cheap", None, 60.0),
        ("dear", None, 60.0),
        (None, None, 60.0),
        ("new", None, 0.0),
    ]
    raw_df = make_raw_table(
        spark,
        POS,
        *[
            dict(zip(("sku_code", "uom", "unit_price"), line))
            for line in unlabelled_rows + labelled_rows * 20
        ],
    )
    result = rows_of(
        units.infer_missing_uom(trusted_lines(raw_df), APRIL),
        "txn_id",
        "predicted_uom",
        "case_probability",
    )
    assert [line[:2] for line in result[:2]] == [("T1", "CS"), ("T2", "EA")]
    assert len(result) == 4 and all(0 <= line[2] <= 1 for line in result)


def test_uom_inference_ignores_holdout_labels(spark, tiny_data):
    lines_df = read_lines(spark, tiny_data)
    swapped_uom = when(
        lines_df.business_date >= APRIL, translate("raw_uom", "EACS", "CSEA")
    ).otherwise(lines_df.raw_uom)
    results = [
        units.infer_missing_uom(df, APRIL)
        for df in (lines_df, lines_df.withColumn("raw_uom", swapped_uom))
    ]
    assert_results_equal(*[result.drop("actual_uom") for result in results])


def test_uom_inference_falls_back_to_only_known_label_or_default(spark):
    edge_case_rows = [{"uom": None, "sku_code": None, "unit_price": 0.0}, {"uom": "KG"}]
    for labelled_rows, expected in (([], "EA"), ([{"uom": "CS"}], "CS")):
        result = units.infer_missing_uom(
            trusted_lines(make_raw_table(spark, POS, *edge_case_rows, *labelled_rows)),
            APRIL,
        )
        assert rows_of(result, "txn_id", "line_set", "predicted_uom") == [
            ("T1", "MISSING", expected)
        ]


@pytest.mark.parametrize("data", ["small_data", "large_data"])
def test_forecast_beats_seasonal_naive_baseline(spark, request, data):
    result = (
        queries.sales_forecast(spark, request.getfixturevalue(data))
        .toArrow()
        .to_pandas()
    )
    assert (
        set(result.groupby("channel").size()) == {28}
        and (result.forecast_gross >= 0).all()
    )
    errors = (
        result[["forecast_gross", "baseline_gross"]]
        .sub(result.actual_gross, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_gross <= 0.95 * errors.baseline_gross


def test_forecast_repeats_stable_weekly_pattern_and_ignores_holdout_sales(spark):
    stable_rows = [
        ("steady", APRIL + timedelta(day), 10.0 * (day % 7))
        for day in range(-35, 0)
        if day % 7
    ]
    short_history_rows = [
        (channel, APRIL + timedelta(day), 5.0)
        for day in range(-27, 9)
        for channel in ("young", None)
    ]
    holdout_outlier = ("steady", APRIL, 1e9)
    lines_df = make_df(
        spark,
        "channel string, business_date date, gross_sales double",
        [*stable_rows, *short_history_rows, holdout_outlier],
    )
    result = rows_of(forecast.forecast_sales(lines_df, APRIL))
    assert [row[:2] for row in result] == [
        ("steady", APRIL + timedelta(day)) for day in range(28)
    ]
    expected = [10.0 * (day % 7) for day in range(28)]
    assert [row[2] for row in result] == pytest.approx(expected) and [
        row[4] for row in result
    ] == expected
    assert [row[3] for row in result] == [1e9] + [0.0] * 27


def test_forecast_uses_sales_from_partial_first_week():
    gross_sales = pd.Series(100.0, range(-243, 0))
    assert forecast.forecast_daily_sales(gross_sales, 1) == pytest.approx([100] * 7)
    gross_sales[-243] *= 10
    assert forecast.forecast_daily_sales(gross_sales, 1) != pytest.approx(
        [100] * 7, rel=0.01
    )


def test_weekly_forecast_follows_trends_and_level_shifts_but_ignores_outliers():
    linear_trend = 100.0 + 2 * np.arange(20)
    trend_with_outlier = np.where(np.arange(20) == 5, 400.0, linear_trend)
    assert forecast.forecast_weekly_totals(trend_with_outlier, 2) == pytest.approx(
        [140, 142], rel=0.01
    )
    assert forecast.forecast_weekly_totals(
        np.append(linear_trend, [0, 0]), 2
    ) == pytest.approx([0, 0])
    assert forecast.forecast_weekly_totals(np.zeros(6), 2) == pytest.approx([0, 0])


def test_risk_ranks_breached_trips_higher(spark, large_data):
    result = queries.excursion_risk(spark, large_data).toArrow().to_pandas()
    assert (
        result.risk.between(0, 1).all()
        and (result.trip_id.str[-10:] >= str(MARCH)).all()
    )
    n_positive = result.breached.sum()
    n_negative = (~result.breached).sum()
    roc_auc = (
        result.risk.rank()[result.breached].sum() - n_positive * (n_positive + 1) / 2
    ) / (n_positive * n_negative)
    assert roc_auc >= 0.65


def test_risk_reflects_breach_history_and_scores_unseen_vehicles(spark):
    def make_trip_readings(
        vehicle: str | None,
        day_offset: int,
        first_temp: float,
        second_temp: float | None,
        **columns,
    ) -> list[dict]:
        base_row = {
            "device_id": vehicle or "spare",
            "vehicle_registration": vehicle,
            **columns,
        }
        timestamps = [
            f"{MARCH + timedelta(day_offset)}T0{hour}:00:00Z" for hour in (6, 7)
        ]
        return [
            base_row | {"reading_ts": ts, "temp_value": value}
            for ts, value in zip(timestamps, (first_temp, second_temp))
        ]

    rows = [
        *make_trip_readings("new", 0, 4.0, None, warehouse_code=None),
        *make_trip_readings("warm", 0, 9.0, 4.0),
        *make_trip_readings(None, 0, 4.0, 9.0),
    ]
    for day in range(-40, 1):
        rows += make_trip_readings(
            "leaky", day, 4.0, 9.0 if day % 5 else 4.0
        ) + make_trip_readings("sound", day, 4.0, 4.0 if day % 5 else 9.0)
    result = trip_risk.excursion_risk(
        normalise(make_raw_table(spark, TELEMETRY, *rows, *rows)), MARCH
    )
    risk_by_vehicle = {
        trip_id.split("|")[0]: risk
        for trip_id, risk in rows_of(result, "trip_id", "risk")
    }
    assert (
        sorted(risk_by_vehicle, key=risk_by_vehicle.get)
        == ["sound", "new", "leaky", "warm"]
        and risk_by_vehicle["warm"] == 1
    )


def test_risk_ignores_readings_after_trip_start(spark, small_data):
    readings_df = read_readings(spark, small_data).dropna(subset="temp_value")
    trip_window = "PARTITION BY vehicle_registration, route_code, warehouse_code, date(reading_ts)"
    is_later_reading = expr(
        f"date(reading_ts) >= '{MARCH}' AND reading_ts > min(reading_ts) OVER ({trip_window})"
    )
    perturbed_df = readings_df.withColumn(
        "temperature_c", when(is_later_reading, 30.0).otherwise(col("temperature_c"))
    )
    assert_results_equal(
        *[
            trip_risk.excursion_risk(df, MARCH).drop("breached")
            for df in (readings_df, perturbed_df)
        ]
    )


def test_cycle_predictions_beat_median_baseline(spark, large_data):
    result = queries.cycle_time_prediction(spark, large_data).toArrow().to_pandas()
    reference_sql = f"""
    SELECT count(*) FILTER (receive_ts >= '{MARCH}'), median(cycle_minutes) FILTER (dispatch_ts < '{MARCH}')
    FROM ({ORDER_CYCLES_SQL}) WHERE order_number IS NOT NULL
    """
    assert [(len(result), *result.baseline_minutes.unique())] == rows_of(
        run_sql(reference_sql, large_data)
    )
    assert (result.predicted_minutes >= 0).all()
    errors = (
        result[["predicted_minutes", "baseline_minutes"]]
        .sub(result.actual_minutes, axis=0)
        .abs()
        .sum()
    )
    assert errors.predicted_minutes <= 0.6 * errors.baseline_minutes


def test_cycle_model_learns_warehouse_effects_with_empty_order_log(spark):
    def make_order_scans(
        warehouse: str | None, day_offset: int, cycle_minutes: int
    ) -> list[dict]:
        receive_ts = datetime(2026, 3, 1, 8) + timedelta(day_offset)
        timestamps = {
            "RECEIVE": receive_ts,
            "DISPATCH": receive_ts + timedelta(minutes=cycle_minutes),
        }
        base_row = {
            "order_number": f"{warehouse}{day_offset}",
            "warehouse_code": warehouse,
        }
        return [
            base_row | {"event_type": event_type, "event_ts": str(ts)}
            for event_type, ts in timestamps.items()
        ]

    rows = make_order_scans(None, 0, 0)
    for day in range(-60, 1):
        rows += make_order_scans("fast", day, 60) + make_order_scans("slow", day, 600)
    result = cycle_time.predict_cycle_times(
        make_raw_table(spark, SCANS, *rows), make_raw_table(spark, ORDER_LOG), MARCH
    )
    fast_minutes, slow_minutes, unknown_minutes = (
        minutes for _, minutes in rows_of(result, "warehouse_code", "predicted_minutes")
    )
    assert (fast_minutes, slow_minutes) == pytest.approx(
        (60, 600), rel=0.1
    ) and fast_minutes < unknown_minutes < slow_minutes


def test_cycle_features_are_as_of_receipt_and_prediction_is_null_without_history(spark):
    scans_df = make_raw_table(
        spark,
        SCANS,
        {
            "event_type": "RECEIVE",
            "event_ts": "2026-01-05 05:30:00",
            "qty_cases": 1,
            "warehouse_code": None,
        },
        {"event_type": "RECEIVE", "qty_cases": 9, "warehouse_code": None},
        {"event_type": "DISPATCH", "warehouse_code": None},
    )
    order_log_df = make_raw_table(
        spark,
        ORDER_LOG,
        {"order_number": "N1", "__op_ts": "2026-01-05T00:00:00Z", "line_count": 2},
        {"order_number": "N1", "__op_ts": "2026-01-05T00:00:01Z", "line_count": 9},
    )
    assert rows_of(
        cycle_time.cycles_at_receipt(scans_df, order_log_df), "cases", "line_count"
    ) == [(1, 2)]
    assert rows_of(cycle_time.predict_cycle_times(scans_df, order_log_df, DAY_ONE)) == [
        ("N1", None, 30, None, None)
    ]


def test_segments_are_compact_and_report_distance_to_centroid(spark, large_data):
    result = (
        queries.outlet_segments(spark, large_data)
        .toArrow()
        .to_pandas()
        .set_index("outlet_code")
        .sort_index()
    )
    sales_sql = f"""
    SELECT outlet_code, category, sum(gross_sales) AS gross FROM ({TRUSTED_LINES_SQL}) JOIN ({CURRENT_PRODUCTS_SQL})
    USING (sku_code) WHERE gross_sales > 0 AND outlet_code || category IS NOT NULL GROUP BY 1, 2
    """
    category_sales = (
        run_sql(sales_sql, large_data)
        .to_pandas()
        .pivot(index="outlet_code", columns="category")
        .fillna(0)
    )
    category_mix = category_sales.div(category_sales.sum(axis=1), axis=0)
    centroids = category_mix.groupby(result.segment).mean()
    distances = np.linalg.norm(
        category_mix.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert list(centroids.index) == list(range(6)) and list(result.index) == list(
        category_mix.index
    )
    assert list(result.gross_sales) == pytest.approx(list(category_sales.sum(axis=1)))
    assert list(result.distance) == pytest.approx(
        list(distances[np.arange(len(category_mix)), result.segment])
    )
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.95
    assert (result.distance**2).sum() <= 0.65 * (
        (category_mix - category_mix.mean()) ** 2
    ).to_numpy().sum()


def test_outlets_with_same_category_mix_share_segment_regardless_of_volume(spark):
    products_df = make_raw_table(
        spark,
        PRODUCT_LOG,
        *[
            {"sku_code": str(category), "category": category}
            for category in (*"abcdef", None)
        ],
    )
    sales = [
        {
            "outlet_code": f"{category}{quantity}",
            "sku_code": sku,
            "quantity_units": quantity,
        }
        for category in "abcdef"
        for quantity in (1, 100)
        for sku in (category, "None", None)
    ]
    result = rows_of(
        segments.outlet_segments(
            trusted_lines(make_raw_table(spark, POS, *sales)), products_df
        )
    )
    assert sorted(
        segment
        for _, segment in {(outlet[0], segment) for outlet, _, segment, _ in result}
    ) == [*range(6)]
    assert {(gross_sales, distance) for _, gross_sales, _, distance in result} == {
        (10.0, 0.0),
        (1000.0, 0.0),
    }


@pytest.mark.parametrize("outlets", [[], ["O1", "O2", None]])
def test_segment_count_is_reduced_when_too_few_outlets(spark, outlets):
    lines_df = trusted_lines(
        make_raw_table(spark, POS, *[{"outlet_code": outlet} for outlet in outlets])
    )
    result = segments.outlet_segments(
        lines_df,
        make_raw_table(spark, PRODUCT_LOG, {"sku_code": "S1", "category": "Tea"}),
    )
    assert rows_of(result) == [(outlet, 10.0, 0, 0.0) for outlet in outlets if outlet]
