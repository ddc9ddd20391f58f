import json
from dataclasses import asdict
from datetime import date

import pytest

from larder.reporting import analyst, queries, summaries
from larder.reporting.catalogue import CATALOGUE
from larder.reporting.governed import NotApprovedError, Question, evaluate_query
from larder.sales.sql import SALES_DAILY_SQL
from larder.warehouse.sql import WAREHOUSE_CYCLE_SUMMARY_SQL
from tests.support import make_df, rows_of, run_sql

JANUARY = date(2026, 1, 1)
FEBRUARY = date(2026, 2, 1)


@pytest.fixture
def monthly(spark):
    return make_df(
        spark,
        "month date, warehouse_code string, observed_trips long, breached_trips long, excursion_rate_pct double",
        [
            (FEBRUARY, None, 2, 1, 50.0),
            (FEBRUARY, "W1", 9, 0, 0.0),
            (JANUARY, "W1", 1, 1, 100.0),
        ],
    )


def test_date_range_filters_on_month_start_and_nulls_sort_last(monthly):
    filtered_df = analyst.cold_chain_excursion(monthly, date(2026, 1, 15), FEBRUARY)
    assert [row[:2] for row in filtered_df.collect()] == [
        (FEBRUARY, "W1"),
        (FEBRUARY, None),
    ]
    assert analyst.cold_chain_excursion(monthly).count() == 3


def test_executive_summary_uses_unweighted_rates_and_defaults_missing_metrics_to_zero(
    spark, monthly
):
    empty_sales_df = make_df(
        spark, "gross_sales double, units_sold_eaches double, basket_count long", []
    )
    medians_df = make_df(spark, "median_cycle_minutes double", [(60.0,), (120.0,)])
    assert rows_of(
        summaries.executive_summary(empty_sales_df, monthly, medians_df)
    ) == [(0.0, 0.0, 0, 50.0, 1.5)]


def test_every_metric_has_complete_metadata():
    assert all(
        value for metric in CATALOGUE.values() for value in asdict(metric).values()
    )


def test_governed_rate_is_recomputed_not_averaged(monthly):
    query = Question(
        "excursion_rate", by=["warehouse_code"], where={"warehouse_code": ["W1"]}
    )
    assert rows_of(evaluate_query(query, {"cold_chain_monthly": monthly}.get)) == [
        ("W1", 10.0)
    ]


def test_metric_query_prevents_sql_injection(monthly):
    # The injection payloads are synthetic test data.
    with pytest.raises(NotApprovedError, match="Unknown metric"):
        Question("sum(credit_limit)")
    with pytest.raises(NotApprovedError, match="no dimension 'loyalty_id'"):
        Question("gross_sales", by=["loyalty_id"])
    query = Question(
        "excursion_rate", by=["month"], where={"warehouse_code": ["W1' OR '1' = '1"]}
    )
    assert evaluate_query(query, {"cold_chain_monthly": monthly}.get).isEmpty()


def test_governed_query_results_match_marts(spark, small_data):
    metric_queries = (
        *queries.STANDING_QUESTIONS,
        Question("gross_sales", start=JANUARY, where={"channel": ["GT", "MT"]}),
    )
    results = queries.governed_metric_query(spark, small_data, metric_queries).collect()
    assert {row.metric for row in results} == CATALOGUE.keys()

    medians = {
        json.loads(row.dimensions)["warehouse_code"]: row.value
        for row in results
        if row.metric == "cycle_time"
    }
    summary = run_sql(WAREHOUSE_CYCLE_SUMMARY_SQL, small_data)
    assert medians == dict(rows_of(summary, "warehouse_code", "median_cycle_minutes"))

    (total,) = [
        row.value
        for row in results
        if row.question == "gross_sales from 2026-01-01 for channel GT or MT"
    ]
    predicate = "year(business_date) = 2026 AND channel IN ('GT', 'MT')"
    reference_sql = (
        f"SELECT sum(gross_sales) FROM ({SALES_DAILY_SQL}) WHERE {predicate}"
    )
    assert total == pytest.approx(rows_of(run_sql(reference_sql, small_data))[0][0])
