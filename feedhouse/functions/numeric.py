"""Null and NaN handling, rounding, and means that are reproducible regardless of partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_string,
    isnan,
    isnotnull,
    lit,
    nanvl,
    raise_error,
    rint,
    try_divide,
    when,
)

_MILLIONTHS = 1e6
_LONG_LIMIT = 2.0**63
_COARSE_GRID = 2.0**20


def nan_to_null(column: Column | str) -> Column:
    """Replace NaN with null. Spark orders NaN above every number, so it would pass ``x > 0``."""
    return nanvl(column, lit(None))


def is_not_null_or_nan(column: str) -> Column:
    """Check that a value is neither null nor NaN. The explicit null check pushes down to Parquet."""
    return isnotnull(column) & ~isnan(column)


def is_finite(column: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite. Returns null for null input."""
    return F.abs(column) < float("inf")


def round_half_away(value: Column, digits: int) -> Column:
    """Scale by ``10 ** digits``, round half away from zero to an integer, and scale back.

    Rounding directly would use the number's decimal representation, and so round 1.005 up even
    though that double is just below the midpoint.
    """
    return F.round(value * 10.0**digits) / 10.0**digits


def round_to_bigint(column: str) -> Column:
    """Round half to even and cast to bigint. Raises on overflow regardless of ANSI mode."""
    rounded = rint(column)
    overflows = (rounded >= _LONG_LIMIT) | (rounded < -_LONG_LIMIT)
    error = raise_error(format_string(f"{column} %s does not fit in 64 bits", column))
    return when(overflows, error).otherwise(rounded.cast("long"))


def to_int(column: str) -> Column:
    """Cast a bigint to int. Raises on overflow regardless of ANSI mode."""
    int_value = col(column).try_cast("int")
    error = raise_error(format_string(f"{column} %s does not fit in 32 bits", column))
    return when(isnotnull(column) & int_value.isNull(), error).otherwise(int_value)


def round_as_decimal(value: Column, digits: int) -> Column:
    """Round half away from zero, treating the value as a decimal with six places."""
    return _round_millionths(rint(value * _MILLIONTHS), 1, digits)


def mean_as_decimal(column: str, digits: int) -> Column:
    """Compute a group's exact mean, treating values as six-place decimals, rounded to ``digits``.

    Means of one-decimal readings often land on a rounding tie, which floating-point error could
    break either way. Integer millionths sum exactly in a double, at a fraction of the cost of
    decimal arithmetic.
    """
    total = F.sum(rint(col(column) * _MILLIONTHS))
    return _round_millionths(total, F.count(column), digits)


def _round_millionths(total: Column, count: Column | int, digits: int) -> Column:
    scale = 10.0**digits
    return F.round(try_divide(total, lit(_MILLIONTHS / scale) * count)) / scale


def stable_mean(column: str) -> Column:
    """Compute a group's mean of doubles with almost no dependence on row order.

    Each value is split into a part on a coarse binary grid, which sums exactly, and a small
    remainder with negligible summation error. This keeps a mean on a rounding tie from changing
    when a mart is recomputed.
    """
    value = col(column)
    coarse = rint(value * _COARSE_GRID) / _COARSE_GRID
    remainder = nanvl(value - coarse, lit(0.0))
    return try_divide(F.sum(coarse) + F.sum(remainder), F.count(column))
