"""Order-preserving bit packing of up to three instrument readings into one bigint.

Spark uses hash aggregation for numbers, but has to sort its whole input to take the maximum of a
struct. Readings have few decimal places, so three of them fit in a single bigint.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    rint,
    shiftleft,
    shiftright,
    struct,
    when,
)

MAX_READINGS = 3

# Readings are encoded as integer thousandths, offset to be positive so zero can represent null.
_STEPS_PER_UNIT = 1000.0
_BITS = 63 // MAX_READINGS
_OFFSET = 1 << (_BITS - 1)


@cache
def pack(*columns: str) -> Column:
    """Pack ``columns`` into a reversible bigint sort key that orders nulls first.

    Returns null if a reading has more than three decimal places or a magnitude above about 1,000.
    """
    if len(columns) > MAX_READINGS:
        raise ValueError(
            f"at most {MAX_READINGS} readings fit in a bigint, got {len(columns)}"
        )
    packed = lit(0).cast("long")
    for column in columns:
        scaled = rint(col(column) * _STEPS_PER_UNIT)
        fits = (F.abs(scaled) < _OFFSET) & (scaled / _STEPS_PER_UNIT == col(column))
        encoded = when(isnull(column), 0).when(fits, scaled.cast("long") + _OFFSET)
        packed = shiftleft(packed, _BITS) + encoded
    return packed


@cache
def unpack(packed: str, *columns: str) -> Column:
    """Decode the output of ``pack`` into a struct of ``columns``. Returns null for null input."""
    fields = []
    for index, column in enumerate(reversed(columns)):
        encoded = shiftright(packed, index * _BITS).bitwiseAND((1 << _BITS) - 1)
        fields.append(
            when(encoded != 0, (encoded - _OFFSET) / _STEPS_PER_UNIT).alias(column)
        )
    return when(isnotnull(packed), struct(*reversed(fields)))
