"""Column expression helpers shared across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Data type for totals of money and hours.
AMOUNT_TYPE = "DECIMAL(28,2)"


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide as doubles, returning null when the divisor is 0."""
    return F.try_divide(_to_double(dividend), _to_double(divisor))


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null when ``total`` is 0."""
    return safe_divide(100 * _to_double(part), total)


def exact_sum(column: Column | str) -> Column:
    """Sum money or hours to two decimal places. The result is null if there are no non-null values."""
    return F.sum(column).cast(AMOUNT_TYPE)


def null_as_false(condition: Column | str) -> Column:
    """Coalesce a boolean column or SQL predicate to false when it is null."""
    return F.coalesce(
        F.expr(condition) if isinstance(condition, str) else condition, F.lit(False)
    )


def _to_double(column: Column | str) -> Column:
    return (F.col(column) if isinstance(column, str) else column).cast("double")
