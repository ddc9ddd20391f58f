import random
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from larder.sales import (
    corrections,
    finance,
    lines,
    marts,
    point_in_time,
    queries,
    sketches,
    sql,
)
from larder.sources.tables import CALENDAR, CONVERSIONS, FINANCE_REPORT, OUTLET_LOG, POS
from tests.support import DAY_ONE, make_df, rows_of, run_sql, make_raw_table

DAY_TWO = date(2026, 1, 6)


@pytest.fixture
def conversions(spark):
    return make_raw_table(
        spark,
        CONVERSIONS,
        {"sku_code": "S1", "eaches_per_case": 12},
        {"sku_code": "S2"},
    )


def test_old_and_new_pos_schemas_conform_to_same_columns(spark):
    raw_df = make_raw_table(spark, POS, {"qty": 3, "quantity_units": 2, "uom": "CS"})
    old_df = lines.conform_pos(raw_df.drop("quantity_units", "uom", "loyalty_id"))
    new_df = lines.conform_pos(raw_df.drop("qty"))
    assert old_df.dtypes == new_df.dtypes
    assert rows_of(old_df.union(new_df), "quantity", "uom") == [
        (2.0, "CS"),
        (3.0, "EA"),
    ]


@pytest.mark.parametrize("undated_arrivals", [[], [None]])
def test_date_filtered_deliveries_yield_same_lines_as_full_feed(
    spark, undated_arrivals
):
    rng, rows = random.Random(3), []
    for i in range(600):
        day = rng.randint(4, 24)
        ingest_dates = [
            date(2026, 1, day + lag) for lag in (-1, 0, 0, 1, 7)
        ] + undated_arrivals
        sale_date = date(2026, 1, day + rng.choice([-3, 0, 0, 0, 3]))
        line = {
            "txn_id": rng.choice(
                [None, *(f"T{day:02}{suffix}" for suffix in range(9))]
            ),
            "source_file": f"f{i}",
        }
        rows.append(
            line
            | {
                "event_ts": f"{sale_date}T{rng.randrange(24):02}:00:00Z",
                "ingest_date": rng.choice(ingest_dates),
            }
        )
    raw_df = make_raw_table(spark, POS, *rows)
    all_lines = rows_of(lines.trusted_lines(raw_df), "business_date", "source_file")
    for day in (date(2026, 1, 10), date(2026, 1, 20), date(2026, 6, 1)):
        filtered_df = lines.filter_deliveries_for_range(raw_df, day, day)
        filtered_lines = rows_of(
            lines.trusted_lines(filtered_df), "business_date", "source_file"
        )
        assert [line for line in filtered_lines if line[0] == day] == [
            line for line in all_lines if line[0] == day
        ]
        assert filtered_df.count() < 0.6 * len(rows)


def test_malformed_amounts_become_null_but_malformed_timestamps_raise(spark):
    # The malformed values are synthetic test data.
    malformed_df = make_raw_table(spark, POS, {}).withColumns(
        {"qty": lit("n/a"), "unit_price": lit("n/a")}
    )
    assert rows_of(lines.conform_pos(malformed_df), "quantity", "unit_price") == [
        (1.0, None)
    ]
    with pytest.raises(PySparkException, match="CAST_INVALID_INPUT"):
        lines.conform_pos(
            make_raw_table(spark, POS, {"event_ts": "the fifth, at noon"})
        ).collect()


def test_deduplication_keeps_latest_by_ingest_date_then_source_file(spark):
    raw_df = make_raw_table(
        spark,
        POS,
        {"txn_id": "T", "source_file": "z", "quantity_units": 1},
        {
            "txn_id": "T",
            "source_file": "B",
            "quantity_units": 2,
            "ingest_date": DAY_TWO,
        },
        {
            "txn_id": "T",
            "source_file": "a",
            "quantity_units": 3,
            "ingest_date": DAY_TWO,
        },
        {"txn_id": None, "quantity_units": 4},
        {"txn_id": None, "quantity_units": 5, "source_file": "b"},
    )
    assert rows_of(lines.clean_pos(raw_df.union(raw_df)), "txn_id", "quantity") == [
        ("T", 3.0),
        (None, 5.0),
    ]


def test_trusted_lines_keeps_only_valid_rows_after_deduplication(spark):
    raw_df = make_raw_table(
        spark,
        POS,
        {"quantity_units": -1},
        {"unit_price": None},
        {"unit_price": -0.01},
        {"event_ts": None},
        {"txn_id": "voided"},
        {"txn_id": "voided", "quantity_units": 0, "ingest_date": DAY_TWO},
        {"txn_id": "free", "unit_price": 0.0},
    )
    assert rows_of(lines.trusted_lines(raw_df), "txn_id") == [("free",)]


def test_sales_lines_computes_amounts_and_eaches_with_missing_lookups(
    spark, conversions
):
    raw_df = make_raw_table(
        spark,
        POS,
        {"quantity_units": 2, "uom": "CS", "discount_amount": 25.0},
        {"quantity_units": 2, "uom": "CS", "sku_code": "S2"},
        {"quantity_units": 2, "uom": "CS", "sku_code": None},
        {"quantity_units": 2, "uom": "cs"},
        {"quantity_units": 2, "uom": None},
    )
    fact_df = lines.sales_lines(
        lines.clean_pos(raw_df), make_raw_table(spark, CALENDAR), conversions
    )
    assert rows_of(
        fact_df,
        "txn_id",
        "fiscal_year",
        "gross_sales",
        "net_sales",
        "eaches",
        "unresolved_uom",
    ) == [
        ("T1", None, 20.0, -5.0, 24.0, 0),
        ("T2", None, 20.0, 20.0, None, 1),
        ("T3", None, 20.0, 20.0, None, 1),
        ("T4", None, 20.0, 20.0, None, 0),
        ("T5", None, 20.0, 20.0, 2.0, 0),
    ]


def test_multi_day_basket_counts_once_per_day_and_once_per_rollup_grain(
    spark, conversions
):
    raw_df = make_raw_table(
        spark, POS, {}, {}, {"event_ts": "2026-01-05T18:30:00Z"}, {"basket_id": None}
    )
    sales_df = lines.with_eaches(lines.trusted_lines(raw_df), conversions)
    assert rows_of(marts.daily_totals(sales_df), "business_date", "basket_count") == [
        (DAY_ONE, 1),
        (DAY_TWO, 1),
    ]
    rollup_df = marts.fiscal_rollup(sales_df, make_raw_table(spark, CALENDAR))
    assert rows_of(rollup_df, "grain", "gross_sales", "basket_count") == [
        (grain, 40.0, 1) for grain in sorted(marts.ROLLUP_GRAINS)
    ]


def test_finance_reconciliation_handles_overlapping_empty_and_zero_reported_weeks(
    spark,
):
    daily_df = make_df(
        spark,
        "business_date date, channel string, gross_sales double, units_sold_eaches double, basket_count long",
        [
            (date(2026, 1, day), "GT", gross, None, 1)
            for day, gross in ((1, 1.0), (2, 2.0), (8, 4.0), (9, 8.0))
        ],
    )
    report_df = make_raw_table(
        spark,
        FINANCE_REPORT,
        {"week_ending": date(2026, 1, 8), "channel": "GT", "gross_sales_inr": 4.0},
        {"week_ending": date(2026, 1, 9), "channel": "GT", "gross_sales_inr": 0.0},
        {"week_ending": date(2026, 1, 9), "channel": "MT", "gross_sales_inr": 4.0},
    )
    metric_columns = (
        "trusted_gross_sales",
        "variance_inr",
        "variance_pct",
        "trusted_units_sold",
        "trusted_basket_count",
    )
    assert rows_of(finance.reconcile_finance(daily_df, report_df), *metric_columns) == [
        (6.0, 2.0, 50.0, None, 2),
        (12.0, 12.0, None, None, 2),
        (None, None, None, None, None),
    ]


def test_every_raw_row_is_either_accepted_or_rejected(spark):
    raw_df = make_raw_table(
        spark,
        POS,
        *[{"txn_id": "repeated"}] * 3,
        *[{"txn_id": "voided"}] * 2,
        *[{"txn_id": "voided", "quantity_units": 0, "source_file": "b"}] * 2,
        {"txn_id": None, "event_ts": None, "quantity_units": None},
        {"txn_id": "unpriced", "unit_price": None},
        {"txn_id": "sound"},
    )
    rejected_df = corrections.rejected_rows(raw_df)
    assert rejected_df.columns == [*raw_df.columns, "reason"]
    assert rows_of(rejected_df, "txn_id", "reason") == [
        *[("repeated", "DUPLICATE")] * 2,
        ("unpriced", "BAD_PRICE"),
        ("voided", "BAD_QUANTITY"),
        ("voided", "DUPLICATE"),
        *[("voided", "SUPERSEDED")] * 2,
        (None, "NO_TIME"),
    ]


def test_restatement_applies_corrections_to_final_totals_only(spark):
    raw_df = make_raw_table(
        spark,
        POS,
        {"txn_id": "moved"},
        {"txn_id": "moved", "channel": "MT", "unit_price": 7.0, "ingest_date": DAY_TWO},
        {"txn_id": "late", "unit_price": 1.0, "ingest_date": DAY_TWO},
    )
    assert rows_of(corrections.sales_restatement(raw_df)) == [
        (DAY_ONE, "GT", 1, 10.0, 1, 1.0),
        (DAY_ONE, "MT", 0, 0.0, 1, 7.0),
    ]


def test_sales_join_outlet_version_as_of_sale_time(spark):
    outlet_log_df = make_raw_table(
        spark,
        OUTLET_LOG,
        {"outlet_code": "O1", "__op_ts": "2026-01-05T02:00:00Z", "city": "Outvoted"},
        {"outlet_code": "O1", "__op_ts": "2026-01-05T07:30:00+05:30", "city": "Old"},
        {
            "outlet_code": "O1",
            "__op_ts": "2026-01-05T04:00:00Z",
            "city": "Old",
            "__op": "D",
        },
        {"outlet_code": "O1", "__op_ts": "2026-01-05T05:00:00Z", "city": "New"},
    )
    raw_df = make_raw_table(
        spark,
        POS,
        *[{"event_ts": f"2026-01-05T0{hour}:00:00Z"} for hour in range(1, 6)],
    )
    result = point_in_time.sales_by_outlet_as_of(
        lines.trusted_lines(raw_df), outlet_log_df
    )
    assert rows_of(result, "matched", "city", "line_count") == [
        (False, None, 2),
        (True, "New", 1),
        (True, "Old", 2),
    ]


def test_sketches_count_empty_strings_ignore_nulls_and_look_back_27_days(spark):
    january = date(2026, 1, 1)
    february = date(2026, 2, 1)
    sales_df = make_df(
        spark,
        "business_date date, channel string, basket_id string, loyalty_id string",
        [
            *[(DAY_ONE, None, "B", "M")] * 2,
            *[
                (february, None, "B", ""),
                (february, None, "", None),
                (date(2026, 2, 2), None, None, None),
            ],
            (DAY_ONE, "GT", None, None),
        ],
    )
    basket_counts_df = sketches.approx_basket_counts(
        sketches.daily_basket_sketches(sales_df)
    )
    assert rows_of(basket_counts_df) == [
        *[
            ("MONTH", january, "GT", 1, 0),
            ("MONTH", january, None, 2, 1),
            ("MONTH", february, None, 3, 2),
        ],
        *[("QUARTER", january, "GT", 1, 0), ("QUARTER", january, None, 5, 2)],
        *[("TOTAL", None, "GT", 1, 0), ("TOTAL", None, None, 5, 2)],
    ]
    assert rows_of(sketches.approx_loyalty_reach(sales_df)) == [
        (DAY_ONE, "GT", 0, 0),
        (DAY_ONE, None, 2, 1),
        (february, None, 3, 2),
        (date(2026, 2, 2), None, 1, 1),
    ]


@pytest.mark.parametrize(
    ("query", "exact_sql"),
    [
        (queries.approx_basket_counts, sql.EXACT_BASKET_COUNTS_SQL),
        (queries.approx_loyalty_reach, sql.EXACT_LOYALTY_REACH_SQL),
    ],
    ids=["baskets", "members"],
)
def test_approx_distinct_counts_are_within_five_percent(
    spark, large_data, query, exact_sql
):
    approx_rows = rows_of(query(spark, large_data))
    exact_rows = rows_of(run_sql(exact_sql, large_data))
    assert [row[:-1] for row in approx_rows] == [row[:-1] for row in exact_rows]
    assert all(
        abs(approx[-1] - exact[-1]) <= max(2, 0.05 * exact[-1])
        for approx, exact in zip(approx_rows, exact_rows)
    )
    assert all(
        approx[-1] == 0
        for approx, exact in zip(approx_rows, exact_rows)
        if exact[-1] == 0
    )
