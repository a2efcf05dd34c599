"""Data quality checks as aggregate expressions, so all checks on a table run in a single pass."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    inline,
    isnan,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from feedhouse.functions.temporal import timestamp_ntz_lit


@dataclass(frozen=True, eq=False)
class Check:
    """A data quality rule on one column. ``failures`` is an aggregate that is 0 when it passes.

    Table-level checks set ``evidence``, an aggregate for the observed metric.
    Row-level checks set ``broken``, a predicate that is true for failing rows.
    """

    name: str
    column: str
    failures: Column
    evidence: Column | None = None
    broken: Column | None = None


def row_check(name: str, column: str, is_invalid: Column) -> Check:
    """Build a check that counts one failure per row where ``is_invalid`` is true."""
    return Check(name, column, count_if(is_invalid), broken=is_invalid)


def not_null(column: str) -> Check:
    """Build a check that counts each null as a failure."""
    return row_check("not_null", column, isnull(column))


def not_empty(column: str) -> Check:
    """Build a check that counts each empty string as a failure."""
    return row_check("not_empty", column, col(column) == "")


def is_out_of_range(
    column: str,
    low: float | None = None,
    high: float | None = None,
    strictly: bool = False,
) -> Column:
    """Return a predicate for NaN or out-of-range values. ``strictly`` makes the bounds exclusive."""
    value, is_invalid = col(column), isnan(column)
    if low is not None:
        is_invalid |= (value <= low) if strictly else (value < low)
    if high is not None:
        is_invalid |= (value >= high) if strictly else (value > high)
    return is_invalid


def between(
    column: str,
    low: float | None = None,
    high: float | None = None,
    strictly: bool = False,
) -> Check:
    """Build a check that counts each NaN or out-of-range value as a failure. Nulls pass."""
    return row_check("between", column, is_out_of_range(column, low, high, strictly))


def min_rows(min_count: int) -> Check:
    """Build a minimum row count check. A table left empty by an outage passes all other checks."""
    row_count = count("*")
    return Check("row_count", "*", (row_count < min_count).cast("long"), row_count)


def freshness_check(column: str, max_age: timedelta, as_of: datetime) -> Check:
    """Build a check that fails if a non-empty table has no row within ``max_age`` of ``as_of``.

    Timestamps later than ``as_of`` do not count as fresh.
    """
    event_time = col(column).cast("timestamp_ntz")
    latest_time = F.max(when(event_time <= timestamp_ntz_lit(as_of), event_time))
    passes = (count("*") == 0) | (latest_time >= timestamp_ntz_lit(as_of - max_age))
    return Check(
        "freshness", column, when(passes, 0).otherwise(1).cast("long"), latest_time
    )


def check_result_columns(
    table: str, check: Check, evidence: str | None = None
) -> list[Column]:
    """Return a check's result columns, plus its observed metric aliased as ``evidence`` if given."""
    fields = [
        lit(table).alias("table_name"),
        lit(check.name).alias("check_name"),
        lit(check.column).alias("column_name"),
        check.failures.alias("failures"),
        (check.failures == 0).alias("passed"),
    ]
    return [*fields, check.evidence.alias(evidence)] if evidence else fields


def report(df: DataFrame, result_columns: Sequence[Sequence[Column]]) -> DataFrame:
    """Aggregate ``df`` in a single pass and return one row per check result."""
    result_structs = array(*(struct(*fields) for fields in result_columns))
    return df.agg(result_structs.alias("outcomes")).select(inline("outcomes"))


def run_checks(
    df: DataFrame, table: str, checks: Sequence[Check], evidence: str | None = None
) -> DataFrame:
    """Return one row per check with its failure count. All checks run even if some fail."""
    return report(
        df, [check_result_columns(table, check, evidence) for check in checks]
    )


def find_violations(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return each row once per failed row-level check, with the check and its value if numeric."""

    def build_violation(check: Check) -> Column:
        is_numeric = isinstance(df.schema[check.column].dataType, NumericType)
        value = col(check.column) if is_numeric else lit(None)
        fields = struct(
            lit(check.name).alias("check_name"),
            lit(check.column).alias("column_name"),
            value.cast("double").alias("bad_value"),
        )
        return when(check.broken, fields)

    invalid_df = df.filter(reduce(or_, (check.broken for check in checks)))
    return invalid_df.select(
        "*", inline(array_compact(array(*map(build_violation, checks))))
    )
