"""Aggregate functions that select the top-ranked value in a group."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, struct, when


def first_name_by(name: str, rank: Column) -> Column:
    """Return a group's non-null ``name`` with the lowest ``rank``, breaking ties by name.

    ``min_by`` breaks ties nondeterministically, and would return a null name if it ranked first.
    """
    return F.min(when(isnotnull(name), struct(rank, name)))[name]
