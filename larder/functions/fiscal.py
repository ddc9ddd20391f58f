"""Fiscal calendar expressions. The fiscal year starts in April and is named for the calendar year it ends in."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    ceil,
    date_format,
    date_sub,
    format_string,
    month,
    pmod,
    trunc,
    weekday,
    weekofyear,
    year,
)

FIRST_MONTH = 4
SATURDAY = 5


def fiscal_month(date_col: Column, first_month: int = FIRST_MONTH) -> Column:
    """Return the fiscal month number, from 1 to 12."""
    return pmod(month(date_col) - first_month, 12) + 1


def fiscal_year_start(date_col: Column, first_month: int = FIRST_MONTH) -> Column:
    """Return the first date of the fiscal year containing ``date_col``."""
    return add_months(trunc(date_col, "month"), 1 - fiscal_month(date_col, first_month))


def fiscal_year_end(date_col: Column, first_month: int = FIRST_MONTH) -> Column:
    """Return the last date of the fiscal year containing ``date_col``."""
    return date_sub(add_months(fiscal_year_start(date_col, first_month), 12), 1)


def calendar_attributes(
    date_col: Column, first_month: int = FIRST_MONTH
) -> dict[str, Column]:
    """Return the fiscal calendar expressions for a date, keyed by column name."""
    month_no = fiscal_month(date_col, first_month)
    return {
        "fiscal_year": format_string(
            "FY%02d", year(fiscal_year_end(date_col, first_month)) % 100
        ),
        "fiscal_quarter": format_string("Q%d", ceil(month_no / 3)),
        "fiscal_month_no": month_no.cast("long"),
        "iso_week": weekofyear(date_col).cast("long"),
        "day_of_week": date_format(date_col, "EEEE"),
        "is_weekend": (weekday(date_col) >= SATURDAY).cast("long"),
    }
