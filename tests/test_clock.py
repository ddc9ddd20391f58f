from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, explode, lit

from larder.functions import clock
from larder.sales.calendar import fiscal_calendar
from tests.support import make_df, rows_of


def evaluate(spark, expression):
    return rows_of(spark.range(1).select(expression))[0][0]


@pytest.mark.parametrize(
    ("text", "local"),
    [
        ("2025-03-31T18:29:59Z", datetime(2025, 3, 31, 23, 59, 59)),
        ("2025-03-31T18:30:00Z", datetime(2025, 4, 1)),
        ("2025-04-01T00:00:00+05:30", datetime(2025, 4, 1)),
        ("2026-03-07T21:00:00Z", datetime(2026, 3, 8, 2, 30)),
        ("2025-11-02T09:30:00Z", datetime(2025, 11, 2, 15)),
        ("1969-12-31T18:29:59Z", datetime(1969, 12, 31, 23, 59, 59)),
    ],
)
def test_local_time_ignores_session_timezone_and_dst(spark, text, local):
    instant = clock.parse_timestamp(lit(text))
    assert evaluate(spark, clock.to_local_timestamp(instant)) == local
    assert evaluate(spark, clock.to_local_date(instant)) == local.date()
    assert evaluate(
        spark, clock.from_local_timestamp(clock.to_local_timestamp(instant))
    ) == datetime.fromisoformat(text)


@pytest.mark.parametrize(
    ("start", "end", "minutes"),
    [
        ("10:00:59", "10:01:00", 1),
        ("10:00:00", "10:00:59", 0),
        ("01:30:00", "03:30:00", 120),
    ],
)
def test_counts_minute_boundaries_crossed(spark, start, end, minutes):
    timestamps = [
        clock.parse_timestamp_ntz(lit(f"2026-03-08 {time}")) for time in (start, end)
    ]
    assert evaluate(spark, clock.count_minute_boundaries(*timestamps)) == minutes


def test_dates_between_yields_no_dates_for_reversed_or_null_ranges(spark):
    first = date(2026, 2, 28)
    second = date(2026, 3, 1)
    ranges_df = make_df(
        spark, "a date, b date", [(first, second), (second, first), (first, None)]
    )
    assert rows_of(
        ranges_df.select(explode(clock.dates_between(col("a"), col("b"))))
    ) == [(first,), (second,)]


def test_fiscal_year_starts_in_april_and_is_named_by_end_year(spark):
    days = {
        row[0]: row[1:]
        for row in rows_of(
            fiscal_calendar(spark, date(2025, 3, 30), date(2025, 12, 29))
        )
    }
    assert len(days) == 275
    assert days[date(2025, 3, 30)] == ("FY25", "Q4", 12, 13, "Sunday", 1)
    assert days[date(2025, 3, 31)] == ("FY25", "Q4", 12, 14, "Monday", 0)
    assert days[date(2025, 4, 1)] == ("FY26", "Q1", 1, 14, "Tuesday", 0)
    assert days[date(2025, 12, 29)] == ("FY26", "Q3", 9, 1, "Monday", 0)


def test_fiscal_year_can_match_calendar_year(spark):
    calendar = fiscal_calendar(
        spark, date(2008, 12, 31), date(2009, 1, 1), first_month=1
    )
    periods = rows_of(calendar, "fiscal_year", "fiscal_quarter", "fiscal_month_no")
    assert periods == [("FY08", "Q4", 12), ("FY09", "Q1", 1)]
