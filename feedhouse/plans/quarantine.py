"""Recovery from a failed price quality gate: quarantine invalid raw rows and publish the rest."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    isnotnull,
    isnull,
    struct,
    when,
)

from feedhouse.functions.numeric import is_not_null_or_nan
from feedhouse.plans.build import write_unchecked_drafts
from feedhouse.schemas import RAW_PRICES
from feedhouse.sources.tally import WriteMetrics
from feedhouse.sources.versions import TableState
from feedhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_QUARANTINE_TABLE = "quarantined_prices"


@dataclass(frozen=True)
class QuarantineCounts:
    """Raw row counts by outcome, which sum to the input count. Dropped rows had no close price."""

    dropped: int
    quarantined: int
    kept: int


def _quarantine_rules() -> dict[str, Column]:
    return {
        "non_positive_close": col("close") <= 0,
        "negative_volume": isnotnull("volume") & (col("volume") < 0),
        "missing_sector": isnull("sector"),
    }


def quarantine_table(warehouse: Warehouse) -> TableState:
    """Return the raw prices excluded from the published tables, with the rules each violates."""
    return warehouse.published("prices").get(
        _QUARANTINE_TABLE, warehouse.blank(_QUARANTINE_TABLE)
    )


def exclude_quarantined(raw: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the raw prices that are not in the published quarantine table."""
    row_struct = struct(*RAW_PRICES.names).alias("_row")
    quarantined = quarantine_table(warehouse).read().select(row_struct)
    return (
        raw.select(row_struct).join(quarantined, "_row", "left_anti").select("_row.*")
    )


def quarantine_and_build(
    raw: DataFrame,
    warehouse: Warehouse,
    as_of: datetime,
    sources: Mapping[str, int] | None = None,
) -> QuarantineCounts:
    """Quarantine invalid prices and publish the staging table and mart built from the valid ones.

    Rows are quarantined before deduplication, so a valid duplicate replaces an invalid row.
    ``sources`` holds the fingerprints of the lake partitions that ``raw`` contains in full.
    """
    rules = _quarantine_rules()
    has_close = is_not_null_or_nan("close")
    violates_rule = reduce(or_, rules.values())
    is_invalid = has_close & violates_rule
    is_valid = has_close & ~violates_rule

    violations = array_compact(
        array(*(when(rule, name) for name, rule in rules.items()))
    )
    metrics = WriteMetrics(
        count_if(~has_close), count_if(is_invalid), count_if(is_valid)
    )
    invalid_rows = (
        metrics.watch(raw).filter(is_invalid).withColumn("broken_rules", violations)
    )
    quarantined = warehouse.draft(_QUARANTINE_TABLE, invalid_rows)
    tables = write_unchecked_drafts("prices", raw.filter(is_valid), warehouse)
    warehouse.publish(
        "prices", {**tables, _QUARANTINE_TABLE: quarantined}, as_of, sources=sources
    )

    counts = QuarantineCounts(*metrics.figures())
    log.info("prices: %s", counts)
    return counts
