"""DuckDB reference SQL for this package's queries, used to compute expected results in tests."""


def nan_to_null(*columns: str) -> str:
    """Build a select list that converts NaN to null."""
    return ", ".join(f"if(isnan({name}), NULL, {name}) AS {name}" for name in columns)


def substitute_table(statement: str, table: str, subquery: str) -> str:
    """Wrap ``statement`` so that it reads from ``subquery`` instead of ``table``."""
    return f"WITH stand_in AS ({subquery}) FROM (WITH {table} AS (FROM stand_in) FROM ({statement}))"


NON_NULL_PRICES = f"""
SELECT trade_date, ticker, company, sector, {nan_to_null("open", "high", "low", "close", "volume")}
FROM raw_prices WHERE NOT isnan(close)
"""

NON_NULL_WEATHER = f"""
SELECT observed_at, city, {nan_to_null("temperature_c", "humidity_pct", "wind_speed_kmh")}
FROM raw_weather WHERE NOT isnan(temperature_c)
"""

DEDUP_BY_PRIORITY = f"""
SELECT DISTINCT ON (trade_date, ticker) * FROM ({NON_NULL_PRICES})
ORDER BY volume DESC, close DESC, open DESC, high DESC, low DESC, company DESC, sector DESC
"""

DEDUP_BY_KEY = """
SELECT DISTINCT ON (city, observed_at) * FROM raw_weather
ORDER BY landed_at DESC, temperature_c DESC, humidity_pct DESC, wind_speed_kmh DESC
"""

STAGE_PRICES = f"""
SELECT trade_date, ticker, company, sector, open AS open_price, high AS high_price,
       low AS low_price, close AS close_price, round_even(volume, 0)::BIGINT AS volume
FROM ({DEDUP_BY_PRIORITY})
"""

STAGE_WEATHER = f"""
SELECT DISTINCT ON (city, observed_at) * FROM ({NON_NULL_WEATHER})
ORDER BY temperature_c DESC, humidity_pct DESC, wind_speed_kmh DESC
"""

STAGE_INDICATORS = """
SELECT DISTINCT ON (indicator_code, year) indicator_code, indicator_name, year::INT AS year, value
FROM raw_indicators WHERE NOT isnan(value)
ORDER BY value DESC, indicator_name DESC
"""

PRICES_WITH_PREVIOUS = f"""
WITH staged AS ({STAGE_PRICES})
SELECT today.*, earlier.trade_date AS prev_trade_date, earlier.close_price AS prev_close
FROM staged AS today ASOF LEFT JOIN staged AS earlier
  ON today.ticker = earlier.ticker AND today.trade_date > earlier.trade_date
"""

PREVIOUS_CLOSE = f"""
SELECT trade_date, ticker, close_price, prev_trade_date, prev_close FROM ({PRICES_WITH_PREVIOUS})
"""

DAILY_CHANGE = f"""
SELECT trade_date, ticker, company, sector, close_price, prev_close, volume,
       (close_price - prev_close) / prev_close * 100 AS change_pct
FROM ({PRICES_WITH_PREVIOUS}) WHERE prev_close > 0
"""

MOVER_COLUMNS = """
first(company ORDER BY change_pct DESC, company) FILTER (company IS NOT NULL) AS top_gainer,
round(max(change_pct) * 100) / 100 + 0 AS top_gainer_change_pct,
first(company ORDER BY change_pct, company) FILTER (company IS NOT NULL) AS top_loser,
round(min(change_pct) * 100) / 100 + 0 AS top_loser_change_pct
"""

SECTOR_DAILY_SUMMARY = f"""
SELECT trade_date, sector, count(DISTINCT ticker) AS tickers, sum(volume)::BIGINT AS total_volume,
       round(favg(change_pct) * 100) / 100 + 0 AS avg_change_pct, {MOVER_COLUMNS}
FROM ({DAILY_CHANGE}) GROUP BY trade_date, sector
"""

TOP_MOVERS = (
    f"SELECT trade_date, {MOVER_COLUMNS} FROM ({DAILY_CHANGE}) GROUP BY trade_date"
)

WEATHER_DAILY_SUMMARY = f"""
SELECT obs_date, city,
       round(min(temperature), 1)::DOUBLE AS min_temperature_c,
       round(max(temperature), 1)::DOUBLE AS max_temperature_c,
       round((sum(temperature) * 10)::DOUBLE / count(temperature)) / 10 + 0 AS avg_temperature_c,
       round((sum(humidity) * 10)::DOUBLE / count(humidity)) / 10 + 0 AS avg_humidity_pct,
       round(max(wind), 1)::DOUBLE AS max_wind_speed_kmh,
       count(*) AS hours_reported
FROM (
    SELECT observed_at::DATE AS obs_date, city, temperature_c::DECIMAL(18, 6) AS temperature,
           humidity_pct::DECIMAL(18, 6) AS humidity, wind_speed_kmh::DECIMAL(18, 6) AS wind
    FROM ({STAGE_WEATHER})
)
GROUP BY obs_date, city
"""
