"""Reference DuckDB SQL that the tests use to verify the results of this package's queries."""

from feedhouse.feeds.queries_sql import LATEST_PRICES
from feedhouse.models import queries_sql as models
from feedhouse.plans.queries_sql import LATEST_FETCHED_HOURS

ON_TIME_WEATHER = """
FROM raw_weather WHERE landed_at >= observed_at AND landed_at < observed_at + INTERVAL 72 HOUR
"""

# The deduplicating stream emits one of these rows per city and time, whichever it processes first.
DEDUP_CANDIDATES = models.substitute_table(
    models.NON_NULL_WEATHER, "raw_weather", ON_TIME_WEATHER
)

STREAM_LOAD_PRICES = LATEST_PRICES

STREAM_INGEST = LATEST_FETCHED_HOURS

STREAM_DAILY_WEATHER = models.substitute_table(
    models.WEATHER_DAILY_SUMMARY, "raw_weather", ON_TIME_WEATHER
)

STREAM_SECTOR_SUMMARY = models.SECTOR_DAILY_SUMMARY

STREAM_QUALITY_MONITOR = f"""
SELECT date_trunc('hour', landed_at) AS window_start, count(*) AS row_count,
       count(*) - count(temperature_c) AS missing_temperature,
       count(*) FILTER (temperature_c NOT BETWEEN -15 AND 60 OR humidity_pct NOT BETWEEN 0 AND 100)
           AS out_of_range,
       count(*) FILTER (observed_at > landed_at) AS future_rows,
       count(*) FILTER (landed_at >= observed_at + INTERVAL 72 HOUR) AS late_rows,
       out_of_range = 0 AS passed
FROM (
    SELECT landed_at, observed_at, {models.nan_to_null("temperature_c", "humidity_pct")}
    FROM raw_weather
)
GROUP BY window_start
"""
