"""Column functions for parsing numbers from strings and handling invalid numeric values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from talentlake.functions.text import as_column

_NUMERIC_TEXT = r"^\s*[+-]?((\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?|NaN|Infinity)\s*$"


def to_double(text: Column | str) -> Column:
    """Parse a numeric string as a double, returning null for non-numeric input.

    A plain cast would also accept Java literals and parse the day rate `450d` as 450.
    """
    text = as_column(text).cast("string")
    return F.when(text.rlike(_NUMERIC_TEXT), text.try_cast("double"))


def written_amount(text: Column | str) -> Column:
    """Parse an amount like `to_double`, also accepting salary formats such as `52,000` and `45k`."""
    text = F.trim(text)
    amount = F.translate(text, ",kK", "").try_cast("double")
    return (
        F.when(text.rlike(r"^\d{1,3}(,\d{3})++(\.\d++)?\z"), amount)
        .when(text.rlike(r"^\d++(\.\d++)?[kK]\z"), amount * 1000)
        .otherwise(to_double(text))
    )


def to_int(value: Column | str) -> Column:
    """Cast to a 32-bit integer, returning null on overflow or for strings such as `12.0` and `1.2k`."""
    return as_column(value).try_cast("int")


def to_long(value: Column | str) -> Column:
    """Cast to a 64-bit integer, returning null on overflow or invalid input."""
    return as_column(value).try_cast("bigint")


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null."""
    return F.when(~F.isnan(value), as_column(value))


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), as_column(value))


def is_valid_amount(amount: Column | str) -> Column:
    """Check that a salary amount is finite and positive. Returns null for null input."""
    amount = as_column(amount)
    return (amount > 0) & (amount < float("inf"))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity, with full 64-bit precision."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def years_of_experience(answer: Column | str) -> Column:
    """Parse a trimmed survey answer as years. Accepts one or two digits, or either open-ended choice."""
    answer = as_column(answer)
    return (
        F.when(answer == "Under 1 year", 0)
        .when(answer == "Over 50 years", 51)
        .when(answer.rlike(r"^\d\d?\z"), to_int(answer))
    )
