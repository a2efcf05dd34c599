"""DuckDB reference SQL for this package's queries, used by the tests for expected results."""

from feedhouse.models.queries_sql import (
    SECTOR_DAILY_SUMMARY,
    STAGE_INDICATORS,
    STAGE_PRICES,
    STAGE_WEATHER,
    WEATHER_DAILY_SUMMARY,
)

NUMBERED_MARKET_SUMMARY = f"""
SELECT row_number() OVER (ORDER BY trade_date DESC, sector NULLS LAST) AS row_no, *
FROM ({SECTOR_DAILY_SUMMARY})
"""

RECENT_MARKET_SUMMARY = f"SELECT * FROM ({NUMBERED_MARKET_SUMMARY}) WHERE row_no <= 500"

TICKER_HISTORY = f"""
SELECT row_number() OVER (ORDER BY trade_date DESC) AS row_no, * FROM ({STAGE_PRICES})
WHERE ticker = 'ZOQAV.SR' QUALIFY row_no <= 365
"""

CITY_HISTORY = f"""
SELECT row_number() OVER (ORDER BY observed_at DESC) AS row_no, * FROM ({STAGE_WEATHER})
WHERE city = 'orvessa' QUALIFY row_no <= 168
"""

LATEST_PER_INDICATOR = f"""
SELECT DISTINCT ON (indicator_code) * FROM ({STAGE_INDICATORS}) ORDER BY year DESC
"""


def _build_response_sql(
    endpoint: str,
    staged_sql: str,
    key_col: str,
    time_col: str,
    case_func: str,
    limit: str,
) -> str:
    return f"""
    SELECT request_id, coalesce(age, 0) AS row_no,
           CASE WHEN age IS NOT NULL THEN 'ok'
                WHEN row_limit < 0 THEN 'invalid' ELSE 'not_found' END AS status,
           staged.* EXCLUDE (age)
    FROM api_requests LEFT JOIN (
        SELECT *, row_number() OVER (PARTITION BY {key_col} ORDER BY {time_col} DESC) AS age FROM ({staged_sql})
    ) AS staged ON {key_col} = {case_func}(lookup) AND age <= {limit}
    WHERE endpoint = '{endpoint}'
    """


SERVE_PRICE_REQUESTS = _build_response_sql(
    "prices",
    STAGE_PRICES,
    "ticker",
    "trade_date",
    "upper",
    "least(coalesce(row_limit, 30), 365)",
)

SERVE_WEATHER_REQUESTS = _build_response_sql(
    "weather",
    STAGE_WEATHER,
    "city",
    "observed_at",
    "lower",
    "least(coalesce(row_limit, 24), 168)",
)

PARAMETERIZED_SQL = f"""
SELECT sector, ticker, count(*) AS sessions, sum(volume)::BIGINT AS total_volume,
       min(close_price) AS min_close, max(close_price) AS max_close
FROM ({STAGE_PRICES})
WHERE sector IN ('Lending', 'Fuels', 'x'' or ''1''=''1') AND trade_date >= '2026-01-01'
GROUP BY ALL
"""

TRAILING_DAYS = """
SELECT * FROM raw_weather QUALIFY max(observed_at::DATE) OVER () - observed_at::DATE <= 7
"""

MARKET_EXTRACT = f"""
SELECT * FROM ({NUMBERED_MARKET_SUMMARY}) QUALIFY max(trade_date) OVER () - trade_date <= 14
"""

WEATHER_EXTRACT = f"""
SELECT row_number() OVER (ORDER BY obs_date, city) AS row_no, *
FROM (FROM ({WEATHER_DAILY_SUMMARY}) QUALIFY max(obs_date) OVER () - obs_date <= 7)
"""

INDICATOR_EXTRACT = f"""
SELECT row_number() OVER (ORDER BY indicator_code, year) AS row_no, *
FROM ({STAGE_INDICATORS}) WHERE year >= 2000
"""

LATEST_MARKET_SUMMARY = (
    f"FROM ({SECTOR_DAILY_SUMMARY}) QUALIFY trade_date = max(trade_date) OVER ()"
)

LATEST_SESSION = (
    f"SELECT trade_date, sector, tickers, total_volume FROM ({LATEST_MARKET_SUMMARY})"
)

UNNEST_LANGUAGES = "unnest(['en', 'ar']) AS lang"


def _build_label_sql(kind: str, key: str) -> str:
    return f"""coalesce((
        SELECT nullif(l.label, '') FROM display_labels AS l
        WHERE l.kind = {kind} AND l.label_key = {key} AND l.lang = shown.lang
          AND (l.lang = 'ar' OR l.kind IN ('city', 'indicator'))
    ), {key})"""


def _build_mover_columns_sql(side: str) -> str:
    change_col = f"top_{side}_change_pct"
    return f"""
    {_build_label_sql("'company'", f"shown.top_{side}")} AS {side}_label,
    rtrim(rtrim(printf('%+.2f', {change_col}), '0'), '.') || '%' AS {side}_text,
    if({change_col} < 0, 'down', 'up') AS {side}_direction
    """


MOVERS_TABLE = f"""
SELECT lang, trade_date, sector, {_build_label_sql("'sector'", "shown.sector")} AS sector_label,
       {_build_mover_columns_sql("gainer")}, {_build_mover_columns_sql("loser")}
FROM (SELECT *, {UNNEST_LANGUAGES} FROM ({LATEST_MARKET_SUMMARY})) AS shown
"""


def _build_fixed_point_sql(value: str, digits: int) -> str:
    is_rounding_tie = f"abs({value}) * {2 ** (digits + 1)} % 2 = 1"
    return f"printf('%.{digits}f', if({is_rounding_tie}, nextafter({value}, 2 * {value}), {value}))"


INDICATOR_CARDS = f"""
SELECT lang, indicator_code, {_build_label_sql("'indicator'", "shown.indicator_code")} AS label,
       CASE card_format
           WHEN 'percent2' THEN {_build_fixed_point_sql("value", 2)} || '%'
           WHEN 'percent1' THEN {_build_fixed_point_sql("value", 1)} || '%'
           ELSE {_build_fixed_point_sql("(value / 1e6)", 1)} || if(lang = 'en', 'M', ' مليون')
       END AS value_text,
       year
FROM (
    SELECT *, {UNNEST_LANGUAGES}
    FROM ({LATEST_PER_INDICATOR}) JOIN indicator_catalog USING (indicator_code)
    WHERE year >= 2000 AND card_format IN ('percent2', 'percent1', 'millions')
) AS shown
"""

DENSE_SERIES = f"""
WITH recent AS ({WEATHER_EXTRACT}), axis AS (
    SELECT city, unnest((SELECT list(DISTINCT obs_date) FROM recent)) AS obs_date
    FROM (SELECT DISTINCT city FROM recent)
)
SELECT city, obs_date, (dense_rank() OVER (ORDER BY obs_date))::INT AS point_no, avg_temperature_c
FROM axis LEFT JOIN recent USING (city, obs_date)
"""

LOCALIZE_LABELS = f"""
WITH keys AS (
    SELECT 'sector' AS kind, sector AS label_key FROM ({STAGE_PRICES})
    UNION SELECT 'company', company FROM ({STAGE_PRICES})
    UNION SELECT 'city', city FROM ({STAGE_WEATHER})
), asked AS (
    SELECT *, unnest(['en', 'ar', 'fr']) AS requested_lang FROM keys WHERE label_key IS NOT NULL
)
SELECT *, {_build_label_sql("shown.kind", "shown.label_key")} AS label
FROM (SELECT *, if(requested_lang = 'ar', 'ar', 'en') AS lang FROM asked) AS shown
"""
