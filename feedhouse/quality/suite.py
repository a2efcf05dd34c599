"""Quality gate checks for warehouse tables, and validation rules for manually maintained catalogs."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, lower

from feedhouse.models import staging
from feedhouse.models.market import MARKET_SUMMARY_KEY
from feedhouse.models.weather import WEATHER_SUMMARY_KEY
from feedhouse.quality.checks import (
    Check,
    between,
    freshness_check,
    min_rows,
    row_check,
    not_empty,
    not_null,
    find_violations,
)

# Tables that an upstream outage would leave empty.
STAGING_TABLES = ("stg_prices", "stg_weather", "stg_indicators")

# Maximum age of a feed's latest row. Seven days allows for a weekend followed by a holiday.
PRICE_FRESHNESS = timedelta(days=7)
WEATHER_FRESHNESS = timedelta(hours=6)
FRESHNESS_RULES = {
    "stg_prices": ("trade_date", PRICE_FRESHNESS),
    "stg_weather": ("observed_at", WEATHER_FRESHNESS),
}

# Valid value ranges (inclusive).
TEMPERATURE_RANGE = (-15, 60)
HUMIDITY_RANGE = (0, 100)
YEAR_RANGE = (1960, 2100)
HOURS_PER_DAY_RANGE = (1, 24)

# The exchange's ticker suffix and the bounding box for the country's cities.
TICKER_SUFFIX = ".SR"
LATITUDE_RANGE = (16, 33)
LONGITUDE_RANGE = (34, 56)

# The (period, entity) primary key of each warehouse table.
ROW_KEYS = {
    "stg_prices": staging.PRICE_KEY,
    "stg_weather": staging.WEATHER_KEY,
    "stg_indicators": staging.INDICATOR_KEY,
    "market_summary": MARKET_SUMMARY_KEY,
    "weather_summary": WEATHER_SUMMARY_KEY,
}


def has_non_positive_close() -> Column:
    """Return a predicate for staged prices with a non-positive close, which indicates a corrupt feed."""
    return col("close_price") <= 0


def row_checks(table: str) -> list[Check]:
    """Return the row-level checks for a warehouse table."""
    match table:
        case "stg_prices":
            return [
                *map(not_null, ["trade_date", "ticker", "close_price", "sector"]),
                between("close_price", low=0, strictly=True),
                between("volume", low=0),
                row_check("positive_close", "close_price", has_non_positive_close()),
            ]
        case "market_summary":
            return [*map(not_null, ["trade_date", "sector", "total_volume"])]
        case "stg_weather":
            return [
                *map(not_null, ["observed_at", "city"]),
                between("temperature_c", *TEMPERATURE_RANGE),
                between("humidity_pct", *HUMIDITY_RANGE),
            ]
        case "weather_summary":
            return [
                *map(not_null, ["obs_date", "city"]),
                between("hours_reported", *HOURS_PER_DAY_RANGE),
            ]
        case "stg_indicators":
            return [
                *map(not_null, ["indicator_code", "year", "value"]),
                between("year", *YEAR_RANGE),
            ]
    raise ValueError(f"no such warehouse table: {table}")


def table_checks(table: str, as_of: datetime) -> list[Check]:
    """Return all checks for a warehouse table, with freshness evaluated at local time ``as_of``."""
    checks = row_checks(table)
    if table in STAGING_TABLES:
        checks.append(min_rows(1))
    if table in FRESHNESS_RULES:
        checks.append(freshness_check(*FRESHNESS_RULES[table], as_of))
    return checks


def find_failing_rows(df: DataFrame, table: str) -> DataFrame:
    """Return a warehouse table's row-level check violations in a schema common to all tables."""
    period_col, entity_col = ROW_KEYS[table]
    return find_violations(df, row_checks(table)).select(
        lit(table).alias("table_name"),
        "check_name",
        "column_name",
        col(entity_col).alias("entity"),
        col(period_col).cast("string").alias("period"),
        "bad_value",
    )


def catalog_checks() -> dict[str, list[Check]]:
    """Return the checks for each catalog, keyed by input table name."""
    return {
        "ticker_catalog": [
            min_rows(25),
            row_check("suffix", "ticker", ~col("ticker").endswith(TICKER_SUFFIX)),
            not_empty("company"),
            not_empty("sector"),
        ],
        "city_catalog": [
            min_rows(5),
            row_check("lower_case", "city", col("city") != lower("city")),
            between("lat", *LATITUDE_RANGE),
            between("lon", *LONGITUDE_RANGE),
        ],
        "indicator_catalog": [
            min_rows(4),
            row_check(
                "has_dot", "indicator_code", ~col("indicator_code").contains(".")
            ),
            not_empty("indicator_name"),
        ],
    }
