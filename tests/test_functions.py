"""Test date and ratio column expressions against Python's datetime and exact Fraction arithmetic."""

from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql.functions import signum

from tests.builders import make_dataframe, values
from tillhouse.functions.dates import (
    DateRange,
    date_key,
    key_to_date,
    month_key,
    period_start,
)
from tillhouse.functions.ratios import (
    percent_change,
    ratio,
    ratio_difference,
    ratio_percent_change,
)
from tillhouse.sources.inputs import MONEY_TOTAL
from tillhouse.warehouse.dimensions import calendar_dim

OPERAND_TYPES = dict.fromkeys("abcd", MONEY_TOTAL)


def to_tenths(compute):
    try:
        value = compute()
    except ZeroDivisionError:
        return None
    return (
        Decimal(int(abs(value) * 10 + Fraction(1, 2)) * (1 if value > 0 else -1)) / 10
    )


def test_calendar_dim_matches_python_datetime(spark):
    days = [date(2000, 1, 1) + timedelta(offset) for offset in range(10_959)]
    expected = [
        (
            int(f"{day:%Y%m%d}"),
            day,
            int(f"{day:%G}"),
            f"{day:%Y-%m}",
            (day.month + 2) // 3,
            day.month,
        )
        + (int(f"{day:%V}"), f"{day:%w}")
        for day in days
    ]
    assert [tuple(row) for row in calendar_dim(spark).collect()] == expected
    assert days[-1] == date(2030, 1, 1)


def test_date_keys_round_trip(spark):
    days = ["0001-01-01", "1970-01-01", "2016-02-29", "2019-03-07", "9999-12-31", None]
    df = make_dataframe(spark, {"day": "date"}, [(day,) for day in days]).withColumn(
        "key", date_key("day")
    )
    assert (
        values(df.withColumn("back", key_to_date("key").cast("string")), "back") == days
    )
    assert values(df.withColumn("month", month_key("day")), "month")[-3:] == [
        201903,
        999912,
        0,
    ]


def test_year_earlier_maps_leap_day_to_february_28():
    assert DateRange.month(2016, 2).year_earlier() == DateRange(
        date(2015, 2, 1), date(2015, 2, 28)
    )


def test_unknown_grain_raises(spark):
    with pytest.raises(ValueError, match="fortnight"):
        period_start("day", "fortnight")


def test_ratio_rounding_matches_exact_fractions(spark):
    rng = Random(1)
    # Small multiples of powers of two and five produce many rounding ties and zeros.
    operands = [
        Decimal(number)
        for number in (0, 1, -1, 3, 8, 16, -40, 60, 125, 400, 2000, 2001, 1999)
    ]
    rows = [tuple(rng.choices(operands, k=4)) for _ in range(1500)]
    for limit in [10**digits for digits in range(18)] * 50:
        rows.append(tuple(Decimal(rng.randint(-limit, limit)) / 10**4 for _ in "abcd"))
    result_df = make_dataframe(spark, OPERAND_TYPES, rows).select(
        ratio("a", "b"),
        percent_change("a", "c"),
        ratio_percent_change(("a", "b"), ("c", "d")),
    )

    def compute_expected(a, b, c, d):
        return tuple(
            map(
                to_tenths,
                (
                    lambda: a / b,
                    lambda: (a / c - 1) * 100,
                    lambda: ((a / b) / (c / d) - 1) * 100,
                ),
            )
        )

    assert [tuple(row) for row in result_df.collect()] == [
        compute_expected(*map(Fraction, row)) for row in rows
    ]


def test_ties_round_correctly_up_to_max_precision(spark):
    rng, rows = Random(2), []
    for digits in [*range(1, 25)] * 20:
        # With equal denominators, the percent change in margin is exactly on or just off a rounding tie (x.x5).
        unit = rng.randrange(1, 10**digits)
        sales = rng.randrange(1, 10 ** (digits + 4))
        profit = unit * (2000 + rng.randrange(-5001, 5001, 2)) + rng.choice(
            [0, 0, 1, -1]
        )
        rows.append((profit, sales, unit * 2000, sales))
        rows.append(
            tuple(
                rng.choice([1, -1]) * rng.randrange(1, 10 ** (digits + 4))
                for _ in "abcd"
            )
        )
    current, base = ("a", "b"), ("c", "d")
    amounts_df = make_dataframe(
        spark, OPERAND_TYPES, [tuple(f"{value}e-4" for value in row) for row in rows]
    )
    actual = amounts_df.select(
        ratio_percent_change(current, base), ratio_difference(current, base)
    ).collect()
    for (a, b, c, d), (change, difference) in zip(rows, actual, strict=True):
        exact = Fraction(a * d, b * c) * 100 - 100
        assert change == to_tenths(lambda exact=exact: exact)
        assert difference == pytest.approx(
            float(Fraction(a, b) - Fraction(c, d)), rel=1e-12, abs=0
        )


def test_ratio_difference_detects_changes_below_double_precision(spark):
    df = make_dataframe(
        spark,
        OPERAND_TYPES,
        [
            ("1000000000000.0001", 3, "1000000000000", 3),
            ("0.1", "0.3", 1, 3),
            (1, 0, 1, 1),
        ],
    )
    signs_df = df.withColumn("sign", signum(ratio_difference(("a", "b"), ("c", "d"))))
    assert values(signs_df, "sign") == [1, 0, None]
