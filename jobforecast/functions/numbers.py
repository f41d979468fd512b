"""Column expressions for parsing numbers and converting predictions to counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stricter than Spark's cast, which also accepts "NaN", "Infinity", "12d" and hexadecimal floats.
DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"


def to_number(value: Column) -> Column:
    """Parse a finite decimal, allowing an exponent and surrounding spaces; null if invalid."""
    text = value.cast("string")
    number = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def to_count(value: Column) -> Column:
    """Parse a non-negative whole number; null if invalid."""
    number = to_number(value)
    return F.when(F.abs(F.rint(number)) == number, F.abs(number))


def round_to_count(prediction: Column) -> Column:
    """Round half up and clamp negative values to zero. Null and NaN pass through."""
    return F.when(prediction < 0.5, 0.0).otherwise(F.round(prediction))


def floor_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer floor division. The divisor must be positive."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def sum_or_zero(value: Column | str) -> Column:
    """Sum a group, returning zero if it has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def has_multiple_values(value: Column | str) -> Column:
    """Check for multiple distinct values in a group, avoiding the rounding error of a variance."""
    return F.min(value) < F.max(value)
