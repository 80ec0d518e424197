"""Exact arithmetic on monetary amounts.

Amounts stay decimal wherever they are summed, rounded, compared or ranked. Only ratios used for
display become doubles: in binary floating point 2.10 / 3 is above 0.70, which would flag a
correctly priced line.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    lit,
    nullifzero,
    struct,
    try_divide,
    when,
)

from tillbook.functions.nulls import sum_or_zero

TOTAL_TYPE = "decimal(38,4)"

# Fits any 64-bit integer, including the absolute value of the minimum.
_QUANTITY_TYPE = "decimal(19,0)"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def decimal_literal(number: Decimal | float | str) -> Column:
    """Build a decimal literal from the number's string form, so that 0.7 is represented exactly."""
    return lit(Decimal(str(number)))


def sum_money(amount: Column | str) -> Column:
    """Sum an amount exactly, returning 0 if there are no non-null values."""
    return sum_or_zero(amount).cast(TOTAL_TYPE)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as a double, or null where `denominator` is 0."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def rounded_share(part: Column | str, total: Column | str) -> Column:
    """Return the ratio of two positive counts, rounded exactly to two decimal places, half up."""
    part, total = _to_column(part), _to_column(total)
    hundredths = call_function("div", part * 200 + total, total * 2)
    return (hundredths * decimal_literal("0.01")).cast("decimal(3,2)")


def share_at_most(
    part: Column | str, total: Column | str, limit: Decimal | float
) -> Column:
    """Check `part / total <= limit` by cross-multiplying; false where `total` is 0."""
    numerator, denominator = Decimal(str(limit)).as_integer_ratio()
    part, total = _to_column(part), _to_column(total)
    scaled_part = part * denominator
    scaled_limit = total * numerator
    return ((total > 0) & (scaled_part <= scaled_limit)) | (
        (total < 0) & (scaled_part >= scaled_limit)
    )


def unit_price() -> Column:
    """Return a line's unrounded unit price, or null where the quantity is 0."""
    return safe_divide("line_total", "quantity")


def unit_price_in_cents() -> Column:
    """Return a line's unit price rounded exactly to cents, half away from zero."""
    # Spark's division rounds, and double rounding could cross a half-cent boundary. Truncate to
    # three decimal places instead, using fast integer division when the amount is small enough.
    total = col("line_total")
    quantity = nullifzero("quantity")
    scaled_total = total * 1000
    truncated_price = when(
        F.abs(total) < 10**15,
        call_function("div", scaled_total.cast("bigint"), quantity),
    ).otherwise(
        ((scaled_total - scaled_total % quantity) / quantity).cast("decimal(32,0)")
    )
    return F.round(truncated_price * decimal_literal("0.001"), 2)


def price_is_positive() -> Column:
    """Check whether a line's unit price is positive, which also holds for valid returns."""
    total = col("line_total")
    quantity = col("quantity")
    return ((total > 0) & (quantity > 0)) | ((total < 0) & (quantity < 0))


def list_value(list_price: Column | str) -> Column:
    """Return a line's total at list price."""
    return _to_column(list_price) * col("quantity").cast(_QUANTITY_TYPE)


def price_flag(list_price: Column | str) -> Column:
    """Return 'valid' if 0 < unit price <= list price; 'invalid' otherwise or if either is null."""
    abs_quantity = F.abs(col("quantity").cast(_QUANTITY_TYPE))
    within_list_price = F.abs("line_total") <= _to_column(list_price) * abs_quantity
    return when(price_is_positive() & within_list_price, "valid").otherwise("invalid")


def min_valid_list_price() -> Column:
    """Return the lowest scale-4 list price at which a line is 'valid', or null if there is none."""
    abs_quantity = F.abs(col("quantity").cast(_QUANTITY_TYPE))
    scaled_total = (F.abs("line_total") * 10**4).cast("decimal(32,0)")
    remainder = scaled_total % abs_quantity
    rounded_up = ((scaled_total - remainder) / abs_quantity).cast("decimal(32,0)") + (
        remainder > 0
    ).cast("int")
    return when(
        price_is_positive(),
        (rounded_up * decimal_literal("0.0001")).try_cast("decimal(18,4)"),
    )


def quotient_sort_key(amount: Column | str, count: Column | str) -> Column:
    """Build a sort key that orders exactly like `amount / count`; null where `count` is 0.

    The key holds enough long-division digits to distinguish any two different quotients of a
    scale-4 decimal amount and a 64-bit count.
    """
    amount = _to_column(amount)
    count = _to_column(count)
    divisor = F.abs(count.cast(_QUANTITY_TYPE))
    dividend = (when(count < 0, -amount).otherwise(amount) * 10**4).cast(
        "decimal(32,0)"
    )
    remainder = dividend % divisor
    digits = [(dividend - remainder) / divisor]
    for _ in range(3):
        scaled_remainder = remainder * decimal_literal(10**13)
        digits.append(call_function("div", scaled_remainder, divisor))
        remainder = scaled_remainder % divisor
    return when(count != 0, struct(*digits))
