"""DuckDB reference SQL for this package's queries, used by tests to compute expected results."""

from feedhouse.models.queries_sql import nan_to_null
from feedhouse.scenario import BACKFILL_RANGE

PRICE_COLUMNS = "trade_date, ticker, company, sector, open, high, low, close, volume"
WEATHER_COLUMNS = "observed_at, city, temperature_c, humidity_pct, wind_speed_kmh"
NUMBER_TYPES = "['UBIGINT', 'BIGINT', 'DOUBLE']"

DOWNLOADED_PRICES = f"""
WITH lines AS (
    SELECT download_id, fetched_at, unnest(frame) AS line, generate_subscripts(frame, 1) AS line_no
    FROM price_downloads
), names AS (
    SELECT download_id, unnest(header) AS name, generate_subscripts(header, 1) AS cell_no
    FROM price_downloads
), cells AS (
    SELECT download_id, fetched_at, line_no, line.trade_date, name.ticker, cell_no,
           lower(name.field_name) AS field,
           if(isnan(line.cells[cell_no]), NULL, line.cells[cell_no]) AS cell
    FROM lines JOIN names USING (download_id)
), tidy AS (
    SELECT download_id, fetched_at, line_no, trade_date, ticker,
           first(cell ORDER BY cell_no) FILTER (field = 'open') AS open,
           first(cell ORDER BY cell_no) FILTER (field = 'high') AS high,
           first(cell ORDER BY cell_no) FILTER (field = 'low') AS low,
           first(cell ORDER BY cell_no) FILTER (field = 'close') AS close,
           first(cell ORDER BY cell_no) FILTER (field = 'volume') AS volume
    FROM cells GROUP BY ALL
)
SELECT download_id, fetched_at, {PRICE_COLUMNS}
FROM tidy JOIN ticker_catalog USING (ticker)
WHERE close IS NOT NULL AND trade_date IS NOT NULL
"""

OHLCV_UNPIVOT = f"SELECT download_id, {PRICE_COLUMNS} FROM ({DOWNLOADED_PRICES})"

LATEST_PRICES = f"""
SELECT download_id, {PRICE_COLUMNS} FROM ({DOWNLOADED_PRICES})
QUALIFY (fetched_at, download_id)
        = max((fetched_at, download_id)) OVER (PARTITION BY trade_date, ticker)
"""

BACKFILL_ROWS = f"""
SELECT {PRICE_COLUMNS} FROM ({LATEST_PRICES})
WHERE trade_date BETWEEN '{BACKFILL_RANGE[0]}' AND '{BACKFILL_RANGE[1]}'
"""

BACKFILL_STATS = f"""
SELECT if(grouping(trade_date) = 1, 'total', 'day') AS scope, trade_date,
       count(*) AS row_count, count(DISTINCT trade_date) AS trading_days
FROM ({BACKFILL_ROWS}) GROUP BY ROLLUP (trade_date)
"""

PRICE_LOAD_STATS = f"""
SELECT download_id, start_date, end_date, count(ticker) AS row_count,
       count(DISTINCT ticker) AS tickers, count(DISTINCT trade_date) AS trading_days
FROM price_downloads LEFT JOIN ({OHLCV_UNPIVOT}) USING (download_id) GROUP BY ALL
"""

CATALOG_ENRICH = """
SELECT trade_date, ticker, listed.company, listed.sector, open, high, low, close, volume
FROM raw_prices JOIN ticker_catalog AS listed USING (ticker)
"""

WEATHER_DOCUMENTS = """
SELECT DISTINCT response_id, run_id, provider, city, fetched_at,
       if(ok AND json_valid(body), body, NULL) AS document
FROM weather_responses
"""

PRIMARY_REPLIES = f"""
WITH arrays AS (
    SELECT *,
           json_extract_string(document, '$.hourly.time[*]') AS times,
           json_extract(document, '$.hourly.temperature_2m[*]') AS temperatures,
           json_extract(document, '$.hourly.relative_humidity_2m[*]') AS humidities,
           json_extract(document, '$.hourly.wind_speed_10m[*]') AS winds
    FROM ({WEATHER_DOCUMENTS}) WHERE provider = 'primary'
)
SELECT *, coalesce(
    json_type(document, ['$.hourly.time', '$.hourly.temperature_2m',
                         '$.hourly.relative_humidity_2m', '$.hourly.wind_speed_10m'])
        = ['ARRAY', 'ARRAY', 'ARRAY', 'ARRAY']
    AND len(times) = len(temperatures) AND len(times) = len(humidities) AND len(times) = len(winds)
    AND len([t FOR t IN times IF try_cast(t AS TIMESTAMP) IS NULL]) = 0
    AND len([v FOR v IN temperatures || humidities || winds
             IF json_type(v) NOT IN {NUMBER_TYPES} AND json_type(v) <> 'NULL']) = 0,
    false) AS usable
FROM arrays
"""

PRIMARY_ROWS = f"""
SELECT run_id, provider AS source, response_id, fetched_at, entry_no::INT AS entry_no,
       try_cast(times[entry_no] AS TIMESTAMP) AS observed_at, city,
       try_cast(temperatures[entry_no] AS DOUBLE) AS temperature_c,
       try_cast(humidities[entry_no] AS DOUBLE) AS humidity_pct,
       try_cast(winds[entry_no] AS DOUBLE) AS wind_speed_kmh
FROM (SELECT *, generate_subscripts(times, 1) AS entry_no FROM ({PRIMARY_REPLIES}) WHERE usable)
WHERE temperature_c IS NOT NULL
"""

FALLBACK_REPLIES = f"""
SELECT *, coalesce(
    json_type(document, '$.properties.timeseries') = 'ARRAY'
    AND len([e FOR e IN entries
             IF try_cast(json_extract_string(e, '$.time') AS TIMESTAMP) IS NULL
             OR json_type(e, '$.data.instant.details') IS DISTINCT FROM 'OBJECT'
             OR NOT list_has_all({NUMBER_TYPES} || ['NULL'],
                                 json_type(e, '$.data.instant.details.*'))]) = 0,
    false) AS usable
FROM (
    SELECT *, json_extract(document, '$.properties.timeseries[*]')[1:3] AS entries
    FROM ({WEATHER_DOCUMENTS}) WHERE provider = 'fallback'
)
"""

FALLBACK_ROWS = f"""
WITH counted AS (
    SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_no
    FROM ({FALLBACK_REPLIES}) WHERE usable
)
SELECT run_id, provider AS source, response_id, fetched_at, entry_no::INT AS entry_no,
       try_cast(entry ->> 'time' AS TIMESTAMP) + INTERVAL 3 HOUR AS observed_at, city,
       try_cast(details ->> 'air_temperature' AS DOUBLE) AS temperature_c,
       try_cast(details ->> 'relative_humidity' AS DOUBLE) AS humidity_pct,
       round_even(coalesce(try_cast(details ->> 'wind_speed' AS DOUBLE), 0) * 3.6, 1)
           AS wind_speed_kmh
FROM (SELECT *, json_extract(entry, '$.data.instant.details') AS details FROM counted)
WHERE 'air_temperature' IN json_keys(details)
"""

HOURLY_ARRAYS_EXPLODE = (
    f"SELECT response_id, entry_no, {WEATHER_COLUMNS} FROM ({PRIMARY_ROWS})"
)

NESTED_TIMESERIES_FLATTEN = f"""
SELECT response_id, entry_no, {WEATHER_COLUMNS} FROM ({FALLBACK_ROWS})
"""

PROVIDER_ROWS = f"({PRIMARY_ROWS}) UNION ALL ({FALLBACK_ROWS})"

WEATHER_RUNS = f"""
SELECT run_id,
       CASE WHEN bool_and(usable) FILTER (provider = 'primary') THEN 'primary'
            WHEN bool_and(usable) FILTER (provider = 'fallback') THEN 'fallback' END AS source,
       count(*) FILTER (NOT usable) AS bad_responses, max(fetched_at) AS last_fetched_at
FROM ({WEATHER_DOCUMENTS}) LEFT JOIN (
    SELECT response_id, usable FROM ({PRIMARY_REPLIES})
    UNION ALL SELECT response_id, usable FROM ({FALLBACK_REPLIES})
) USING (response_id)
GROUP BY run_id
"""

SELECTED_PROVIDER_ROWS = (
    f"FROM ({PROVIDER_ROWS}) SEMI JOIN ({WEATHER_RUNS}) USING (run_id, source)"
)

OBSERVED_ROWS = f"FROM ({SELECTED_PROVIDER_ROWS}) WHERE observed_at <= fetched_at"

PROVIDER_FALLBACK = f"SELECT * EXCLUDE (fetched_at) FROM ({SELECTED_PROVIDER_ROWS})"

WEATHER_LOAD_STATS = f"""
SELECT run_id, source, count(*) AS row_count, count(DISTINCT city) AS cities,
       max(observed_at) AS latest_observation
FROM ({OBSERVED_ROWS}) GROUP BY ALL
"""

UNION_FEEDS = f"""
SELECT 'lake' AS origin, landed_at AS received_at, observed_at, city,
       {nan_to_null("temperature_c", "humidity_pct", "wind_speed_kmh")}
FROM raw_weather
UNION ALL SELECT source, fetched_at, {WEATHER_COLUMNS} FROM ({PROVIDER_ROWS})
"""

DROP_FUTURE_ROWS = "SELECT * FROM raw_weather WHERE observed_at <= landed_at"

INDICATOR_DOCUMENTS = """
SELECT *, if(ok AND json_valid(body), body, NULL) AS document FROM indicator_responses
"""

ENVELOPE_UNWRAP = f"""
SELECT response_id, entry_no::INT AS entry_no, indicator_code, entry ->> 'date' AS date_text,
       if(json_type(entry, '$.value') IN {NUMBER_TYPES},
          try_cast(entry ->> 'value' AS DOUBLE), NULL) AS value
FROM (
    SELECT response_id, indicator_code, unnest(entries) AS entry,
           generate_subscripts(entries, 1) AS entry_no
    FROM (SELECT *, json_extract(document, '$[1][*]') AS entries FROM ({INDICATOR_DOCUMENTS}))
)
"""

INDICATOR_FLATTEN = f"""
SELECT response_id, entry_no, indicator_code, indicator_name,
       try_cast(date_text AS BIGINT) AS year, value
FROM ({ENVELOPE_UNWRAP}) JOIN indicator_catalog USING (indicator_code)
WHERE value IS NOT NULL AND regexp_full_match(date_text, '[0-9]{{1,18}}')
"""

INDICATOR_RUNS = f"""
SELECT run_id, count(year) AS row_count,
       count(DISTINCT indicator_code) FILTER (year IS NOT NULL) AS indicators,
       max(year) AS latest_year, max(fetched_at) AS last_fetched_at,
       count(DISTINCT response_id) FILTER (json_type(document) IS DISTINCT FROM 'ARRAY')
           AS bad_responses
FROM ({INDICATOR_DOCUMENTS}) LEFT JOIN ({INDICATOR_FLATTEN}) USING (response_id, indicator_code)
GROUP BY run_id
"""

INDICATOR_LOAD_STATS = f"""
SELECT run_id, row_count, indicators, latest_year FROM ({INDICATOR_RUNS})
WHERE bad_responses = 0 AND row_count > 0
"""

INDICATOR_SNAPSHOT = f"""
SELECT indicator_code, indicator_name, year, value, fetched_at AS landed_at
FROM ({INDICATOR_FLATTEN}) JOIN (
    SELECT DISTINCT ON (indicator_code) response_id, fetched_at
    FROM indicator_responses SEMI JOIN ({INDICATOR_LOAD_STATS}) USING (run_id)
    ORDER BY fetched_at DESC, response_id DESC
) USING (response_id)
"""
