"""Exactly rounded ratios and percent changes for counts and amounts.

Spark's decimal division can reduce the scale to six digits, so a percentage computed from quotients can
round incorrectly. These functions express each result as a single integer fraction before rounding.
Intermediate products never exceed 38 digits of precision, so the arithmetic is exact for all operands
below 10^27. The result is null for a null operand, division by zero or overflow of the result type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    lit,
    nullifzero,
    signum,
    split,
    struct,
    try_add,
    try_divide,
    try_mod,
    try_multiply,
)

Operand = Column | str
Fraction = tuple[Operand, Operand]

RATIO_TYPE = "decimal(28,1)"
INTEGER_DECIMAL_TYPE = "decimal(38,0)"
# Integers are split into two limbs of this many digits for multi-precision multiplication.
LIMB_DIGITS = 16


def round_amount(amount: Operand, scale: int) -> Column:
    """Round an exact amount to `decimal(28, scale)`, with ties rounded away from zero."""
    return F.round(amount, scale).cast(f"decimal(28,{scale})")


def quotient(numerator: Operand, denominator: Operand) -> Column:
    """Return `numerator / denominator` as an unrounded double."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def percent(part: Operand, total: Operand) -> Column:
    """Return `100 * part / total` as an unrounded double."""
    return quotient(_to_column(part) * 100, total)


def ratio(numerator: Operand, denominator: Operand) -> Column:
    """Return `numerator / denominator` rounded to one decimal place."""
    scaled_ratio, _ = _truncated_divmod(
        _to_scaled_integer(numerator) * 20, _to_scaled_integer(denominator)
    )
    return _round_to_tenths(scaled_ratio, 20)


def percent_change(current: Operand, base: Operand) -> Column:
    """Return `(current / base - 1) * 100` to one decimal place. A negative base keeps its sign: -40 to 60 gives -250."""
    return ratio((_to_column(current) - _to_column(base)) * 100, base)


def ratio_percent_change(current: Fraction, base: Fraction) -> Column:
    """Return the `percent_change` between two ratios, each given as a (numerator, denominator) pair."""
    (a, b), (c, d) = map(_to_scaled_integer, current), map(_to_scaled_integer, base)
    sign = (signum(a) * signum(b) * signum(c) * nullifzero(signum(d))).cast("int")
    scaled_percent = _product_ratio_in_halves(
        F.abs(a), F.abs(d) * 2000, F.abs(b), F.abs(c)
    )
    return _round_to_tenths(sign * scaled_percent - 4000, 40)


def ratio_difference(current: Fraction, base: Fraction) -> Column:
    """Return `current - base` as a double that is zero only if the two ratios are exactly equal."""
    (a, b), (c, d) = map(_to_scaled_integer, current), map(_to_scaled_integer, base)
    high, middle, low = (
        left - right
        for left, right in zip(
            _multiply_into_limbs(a, d), _multiply_into_limbs(c, b), strict=True
        )
    )
    # Carry to the nearest multiple of the radix so the limbs can be summed as doubles without catastrophic cancellation.
    radix = 10**LIMB_DIGITS
    middle = middle + (F.round(low, -LIMB_DIGITS) / radix).cast(INTEGER_DECIMAL_TYPE)
    high = high + (F.round(middle, -LIMB_DIGITS) / radix).cast(INTEGER_DECIMAL_TYPE)
    middle, low = (
        (limb - F.round(limb, -LIMB_DIGITS)).cast("double") for limb in (middle, low)
    )
    return quotient(
        (high.cast("double") * radix + middle) * radix + low,
        b.cast("double") * d.cast("double"),
    )


def _product_ratio_in_halves(a: Column, d: Column, b: Column, c: Column) -> Column:
    """Return `a * d / (b * c)` in units of 1/2. Any remainder counts as 1/2 (a sticky bit), which suffices for rounding.

    Uses long multiplication over the digits of `d`, storing the running product as `(whole * c + by_c) * b + by_b`.
    """

    def make_state(*values: Column) -> Column:
        return struct(*values).cast(
            f"struct<whole: {INTEGER_DECIMAL_TYPE}, by_c: {INTEGER_DECIMAL_TYPE}, by_b: {INTEGER_DECIMAL_TYPE}>"
        )

    def accumulate_digit(acc: Column, digit: Column) -> Column:
        carry, remainder_b = _truncated_divmod(acc.by_b * 10 + a * digit.cast("int"), b)
        carry, remainder_c = _truncated_divmod(acc.by_c * 10 + carry, c)
        return make_state(
            try_add(try_multiply(acc.whole, lit(10)), carry), remainder_c, remainder_b
        )

    def finalize(acc: Column) -> Column:
        return try_multiply(acc.whole, lit(2)) + (acc.by_c + acc.by_b > 0).cast("int")

    return aggregate(
        split(d.cast("string"), ""),
        make_state(*[lit(0)] * 3),
        accumulate_digit,
        finalize,
    )


def _multiply_into_limbs(left: Column, right: Column) -> tuple[Column, Column, Column]:
    """Return the product as the limbs of `(high * radix + middle) * radix + low`, where radix is `10 ** LIMB_DIGITS`."""
    (left_high, left_low), (right_high, right_low) = (
        _truncated_divmod(x, lit(10**LIMB_DIGITS)) for x in (left, right)
    )
    return (
        left_high * right_high,
        left_high * right_low + left_low * right_high,
        left_low * right_low,
    )


def _truncated_divmod(dividend: Column, divisor: Column) -> tuple[Column, Column]:
    """Return the integer quotient, truncated towards zero, and the remainder."""
    remainder = try_mod(dividend, divisor)
    return (
        try_divide(dividend - remainder, divisor).cast(INTEGER_DECIMAL_TYPE),
        remainder,
    )


def _round_to_tenths(scaled_value: Column, scale_factor: int) -> Column:
    return F.round(try_divide(scaled_value, lit(scale_factor)), 1).try_cast(RATIO_TYPE)


def _to_scaled_integer(operand: Operand) -> Column:
    """Convert a number with at most four decimal places to an integer by scaling it by 10,000."""
    return (_to_column(operand).cast("decimal(31,4)") * 10000).cast(
        INTEGER_DECIMAL_TYPE
    )


def _to_column(operand: Operand) -> Column:
    return col(operand) if isinstance(operand, str) else operand
