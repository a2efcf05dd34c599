"""DuckDB reference SQL that the tests use to verify this package's exact queries."""

from feedhouse.feeds.queries_sql import PROVIDER_ROWS
from feedhouse.models.queries_sql import (
    DAILY_CHANGE,
    SECTOR_DAILY_SUMMARY,
    STAGE_INDICATORS,
    STAGE_PRICES,
    WEATHER_DAILY_SUMMARY,
)
from feedhouse.quality.queries_sql import union_all

SECTOR_MONTHLY_ROLLUP = f"""
SELECT ['sector', 'month', 'total'][grouping(month_start) + grouping(sector) + 1] AS scope,
       month_start, sector, count(DISTINCT ticker) AS tickers, sum(volume)::BIGINT AS total_volume,
       count(*) FILTER (change_pct > 0) AS advances, count(*) FILTER (change_pct < 0) AS declines,
       avg(change_pct) AS avg_change_pct
FROM (SELECT *, date_trunc('month', trade_date)::DATE AS month_start FROM ({DAILY_CHANGE}))
GROUP BY ROLLUP (month_start, sector) HAVING count(*) > 0
"""

SECTOR_INDEX = f"""
SELECT *,
       greatest(100, max(index_level) OVER (PARTITION BY sector ORDER BY trade_date)) AS peak_level
FROM (
    SELECT sector, trade_date,
           100 * product(1 + avg(change_pct) / 100) OVER (PARTITION BY sector ORDER BY trade_date)
               AS index_level
    FROM ({DAILY_CHANGE}) WHERE sector IS NOT NULL AND close_price > 0 GROUP BY sector, trade_date
)
"""

SMOOTHED_CLOSE = f"""
SELECT ticker, trade_date, close_price,
       list_reduce(list(close_price) OVER (PARTITION BY ticker ORDER BY trade_date),
                   lambda level, price: 0.1::DOUBLE * price + 0.9::DOUBLE * level) AS smoothed_close
FROM ({STAGE_PRICES}) WHERE close_price > 0
"""

DAILY_FEED_OVERVIEW = f"""
SELECT * FROM (
    SELECT trade_date AS calendar_date, sum(tickers)::BIGINT AS tickers,
           sum(total_volume)::BIGINT AS total_volume,
           first(sector ORDER BY avg_change_pct DESC, sector) FILTER (sector IS NOT NULL)
               AS best_sector
    FROM ({SECTOR_DAILY_SUMMARY}) GROUP BY trade_date
) FULL JOIN (
    SELECT obs_date AS calendar_date, count(*) AS cities,
           avg(avg_temperature_c) AS avg_temperature_c,
           first(city ORDER BY max_temperature_c DESC, city) AS hottest_city
    FROM ({WEATHER_DAILY_SUMMARY}) GROUP BY obs_date
) USING (calendar_date)
"""

HEAT_WAVE_REGIONS = f"""
WITH RECURSIVE hot AS (
    SELECT row_number() OVER (ORDER BY obs_date, city) AS id, city, obs_date,
           floor(2 * lat) AS y, floor(2 * lon) AS x
    FROM ({WEATHER_DAILY_SUMMARY}) JOIN city_catalog USING (city)
    WHERE max_temperature_c BETWEEN 45 AND 60 AND isfinite(lat) AND isfinite(lon)
), touching AS (
    SELECT a.id AS one, b.id AS other FROM hot AS a JOIN hot AS b
      ON b.obs_date BETWEEN a.obs_date - 1 AND a.obs_date + 1
     AND abs(a.x - b.x) <= 1 AND abs(a.y - b.y) <= 1
), reached(id, origin) AS (
    SELECT one, one FROM touching GROUP BY one HAVING one = min(other)
    UNION SELECT other, origin FROM reached JOIN touching ON id = one
)
SELECT city, obs_date, min(obs_date) OVER w AS wave_start, max(obs_date) OVER w AS wave_end,
       arg_min(city, id) OVER w AS wave_city, count(*) OVER w AS wave_size
FROM hot JOIN (SELECT id, min(origin) AS wave FROM reached GROUP BY id) USING (id)
WINDOW w AS (PARTITION BY wave)
"""

LATEST_READINGS = f"""
SELECT DISTINCT ON (source, city, observed_at) * FROM ({PROVIDER_ROWS})
WHERE observed_at <= fetched_at ORDER BY fetched_at DESC, response_id DESC, entry_no DESC
"""

CALIBRATE_FALLBACK = union_all(
    f"""
    WITH readings AS ({LATEST_READINGS}), pairs AS (
        SELECT f.{measure} AS x, p.{measure} AS y
        FROM readings AS p JOIN readings AS f USING (city, observed_at)
        WHERE p.source = 'primary' AND f.source = 'fallback' AND {predicate} AND y IS NOT NULL
    ), fitted AS (
        SELECT *, if(min(x) OVER () < max(x) OVER (), regr_slope(y, x) OVER (), NULL) AS a,
               avg(y) OVER () - a * avg(x) OVER () AS b
        FROM pairs
    )
    SELECT '{measure}' AS measure, count(*) AS pairs, max(a) AS slope, max(b) AS intercept,
           sqrt(avg((y - a * x - b) ** 2)) AS rmse
    FROM fitted
    """
    for measure, predicate in [
        ("temperature_c", "x IS NOT NULL"),
        ("humidity_pct", "x IS NOT NULL"),
        ("wind_speed_kmh", "x <> 0"),
    ]
)

INDICATOR_TREND = f"""
SELECT indicator_code, count(*) AS years, regr_slope(value, year) AS slope,
       max(year) + 1 AS next_year,
       regr_intercept(value, year - 2000) + slope * (next_year - 2000) AS projected_value
FROM ({STAGE_INDICATORS}) WHERE year >= 2000 GROUP BY indicator_code HAVING years >= 3
"""
