"""Explicit schemas for every table that is read or written.

Schemas are never inferred: declaring one avoids a scan of file footers, and casting to it before
each write prevents column types from drifting between daily files.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
LOCAL_TIME = TimestampNTZType()


def record(*bases: StructType, **fields: DataType) -> StructType:
    """Build a struct with the fields of ``bases`` followed by ``fields``, all nullable."""
    inherited = [field for base in bases for field in base]
    return StructType(
        inherited + [StructField(name, dtype) for name, dtype in fields.items()]
    )


# Manually maintained catalogs and labels.
TICKER_CATALOG = record(ticker=TEXT, company=TEXT, sector=TEXT)
CITY_CATALOG = record(city=TEXT, lat=DOUBLE, lon=DOUBLE)
INDICATOR_CATALOG = record(indicator_code=TEXT, indicator_name=TEXT, card_format=TEXT)
DISPLAY_LABELS = record(kind=TEXT, label_key=TEXT, lang=TEXT, label=TEXT)

# Source payloads as landed by the fetchers, one per row, and read API requests.
PRICE_DOWNLOADS = record(
    download_id=LONG,
    fetched_at=LOCAL_TIME,
    start_date=DATE,
    end_date=DATE,
    header=ArrayType(record(field_name=TEXT, ticker=TEXT)),
    frame=ArrayType(record(trade_date=DATE, cells=ArrayType(DOUBLE))),
)
WEATHER_RESPONSES = record(
    response_id=LONG,
    run_id=LONG,
    provider=TEXT,
    city=TEXT,
    fetched_at=LOCAL_TIME,
    ok=BOOLEAN,
    body=TEXT,
)
INDICATOR_RESPONSES = record(
    response_id=LONG,
    run_id=LONG,
    indicator_code=TEXT,
    fetched_at=LOCAL_TIME,
    ok=BOOLEAN,
    body=TEXT,
)
API_REQUESTS = record(
    request_id=LONG, requested_at=LOCAL_TIME, endpoint=TEXT, lookup=TEXT, row_limit=INT
)

# Normalized records for the three feeds.
PRICE_MEASURES = ("open", "high", "low", "close", "volume")
WEATHER_MEASURES = ("temperature_c", "humidity_pct", "wind_speed_kmh")

PRICES = record(
    trade_date=DATE,
    ticker=TEXT,
    company=TEXT,
    sector=TEXT,
    **dict.fromkeys(PRICE_MEASURES, DOUBLE)
)
WEATHER = record(
    observed_at=LOCAL_TIME, city=TEXT, **dict.fromkeys(WEATHER_MEASURES, DOUBLE)
)
INDICATORS = record(indicator_code=TEXT, indicator_name=TEXT, year=LONG, value=DOUBLE)

# Raw rows add an ingestion timestamp. For a loaded row, it is the fetch time of its payload.
RAW_PRICES = record(PRICES, landed_at=LOCAL_TIME)
RAW_WEATHER = record(WEATHER, landed_at=LOCAL_TIME)
RAW_INDICATORS = record(INDICATORS, landed_at=LOCAL_TIME)

# The lake also stores the payload ID, so a late-arriving older payload cannot replace a newer one.
LAKE_PRICES = record(RAW_PRICES, download_id=LONG)
LAKE_WEATHER = record(RAW_WEATHER, source=TEXT, response_id=LONG)

# Warehouse tables.
STG_PRICES = record(
    trade_date=DATE,
    ticker=TEXT,
    company=TEXT,
    sector=TEXT,
    open_price=DOUBLE,
    high_price=DOUBLE,
    low_price=DOUBLE,
    close_price=DOUBLE,
    volume=LONG,
)
QUARANTINED_PRICES = record(RAW_PRICES, broken_rules=ArrayType(TEXT))
CLOSES = record(trade_date=DATE, ticker=TEXT, close_price=DOUBLE)
STG_WEATHER = WEATHER
STG_INDICATORS = record(
    indicator_code=TEXT, indicator_name=TEXT, year=INT, value=DOUBLE
)
MARKET_SUMMARY = record(
    trade_date=DATE,
    sector=TEXT,
    tickers=LONG,
    total_volume=LONG,
    avg_change_pct=DOUBLE,
    top_gainer=TEXT,
    top_gainer_change_pct=DOUBLE,
    top_loser=TEXT,
    top_loser_change_pct=DOUBLE,
)
WEATHER_SUMMARY = record(
    obs_date=DATE,
    city=TEXT,
    min_temperature_c=DOUBLE,
    max_temperature_c=DOUBLE,
    avg_temperature_c=DOUBLE,
    avg_humidity_pct=DOUBLE,
    max_wind_speed_kmh=DOUBLE,
    hours_reported=LONG,
)
