"""Date keys, calendar parts and date ranges."""

import calendar
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_format,
    dayofmonth,
    dayofweek,
    expr,
    extract,
    floor,
    lit,
    make_date,
    pmod,
    sequence,
    to_date,
    trunc,
)

UNDATED_MONTH = 0


class DateRange(NamedTuple):
    """An inclusive date range from `first` to `last`."""

    first: date
    last: date

    @classmethod
    def month(cls, year: int, month: int) -> "DateRange":
        return cls(
            date(year, month, 1), date(year, month, calendar.monthrange(year, month)[1])
        )

    @classmethod
    def years(cls, first: int, last: int | None = None) -> "DateRange":
        return cls(date(first, 1, 1), date(last or first, 12, 31))

    def year_earlier(self) -> "DateRange":
        """Shift the range back one year, mapping 29 February to 28 February."""
        bounds = (
            bound.replace(day=28) if (bound.month, bound.day) == (2, 29) else bound
            for bound in self
        )
        return DateRange(*(bound.replace(year=bound.year - 1) for bound in bounds))

    def contains(self, column: str = "order_date") -> Column:
        """Return a range predicate on the raw column. Truncating the date would prevent Parquet predicate pushdown."""
        return col(column).between(_date_literal(self.first), _date_literal(self.last))

    def days(self) -> Column:
        """Return an array of all dates in the range."""
        return sequence(
            _date_literal(self.first), _date_literal(self.last), expr("INTERVAL 1 DAY")
        )

    def months(self) -> Column:
        """Return an array with the start date of each month that overlaps the range."""
        return sequence(
            _date_literal(self.first.replace(day=1)),
            _date_literal(self.last),
            expr("INTERVAL 1 MONTH"),
        )


def period_start(date_col: Column | str, grain: str) -> Column:
    """Truncate a date to the start of its `day`, `week`, `month`, `quarter` or `year`."""
    if grain not in ("day", "week", "month", "quarter", "year"):
        raise ValueError(f"Unknown grain: {grain}")
    return to_date(date_col) if grain == "day" else trunc(date_col, grain)


def order_month() -> Column:
    return trunc("order_date", "month").alias("order_month")


def date_key(date_col: Column | str) -> Column:
    """Convert a date to a yyyyMMdd integer key, e.g. 20190307."""
    return F.year(date_col) * 10000 + F.month(date_col) * 100 + dayofmonth(date_col)


def key_to_date(key_col: str) -> Column:
    """Convert a yyyyMMdd integer key to a date. This is the inverse of `date_key`."""
    month_and_day = pmod(key_col, lit(10000))
    return make_date(
        floor(col(key_col) / 10000), floor(month_and_day / 100), month_and_day % 100
    )


def month_key(date_col: Column | str) -> Column:
    """Convert a date to a yyyyMM integer key. It is used for partitioning, so null maps to `UNDATED_MONTH`."""
    return coalesce(F.year(date_col) * 100 + F.month(date_col), lit(UNDATED_MONTH))


def year_month(date_col: Column | str) -> Column:
    """Format a date as a yyyy-MM string, e.g. `2019-03`."""
    return date_format(date_col, "yyyy-MM")


def iso_year(date_col: Column | str) -> Column:
    """Return the ISO week-numbering year, e.g. 2015 for 3 January 2016."""
    return extract(lit("YEAROFWEEK"), date_col)


def week_day(date_col: Column | str) -> Column:
    """Return the day of the week as a string, from `0` (Sunday) to `6` (Saturday)."""
    return (dayofweek(date_col) - 1).cast("string")


def _date_literal(value: date) -> Column:
    """Build a SQL date literal. `F.lit` uses Java's legacy calendar, which fails on mistyped years such as 0219."""
    return expr(f"DATE '{value.isoformat()}'")
