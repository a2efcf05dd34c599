"""DuckDB reference SQL for this package's queries, used to compute expected results in tests."""

from feedhouse.feeds.queries_sql import INDICATOR_SNAPSHOT, LATEST_PRICES
from feedhouse.models import queries_sql as models
from feedhouse.scenario import CURRENT_BUILD, FRESHNESS_CHECK_TIMES

TABLE_ROWS = {
    "stg_prices": models.STAGE_PRICES,
    "stg_weather": models.STAGE_WEATHER,
    "stg_indicators": models.STAGE_INDICATORS,
    "market_summary": models.SECTOR_DAILY_SUMMARY,
    "weather_summary": models.WEATHER_DAILY_SUMMARY,
}

REQUIRED_COLUMNS = {
    "stg_prices": ["trade_date", "ticker", "close_price", "sector"],
    "stg_weather": ["observed_at", "city"],
    "stg_indicators": ["indicator_code", "year", "value"],
    "market_summary": ["trade_date", "sector", "total_volume"],
    "weather_summary": ["obs_date", "city"],
}

# Each rule is (table, check name, column, predicate that matches failing rows).
ROW_RULES = [
    ("stg_prices", "between", "close_price", "close_price <= 0"),
    ("stg_prices", "between", "volume", "volume < 0"),
    ("stg_prices", "positive_close", "close_price", "close_price <= 0"),
    ("stg_weather", "between", "temperature_c", "temperature_c NOT BETWEEN -15 AND 60"),
    ("stg_weather", "between", "humidity_pct", "humidity_pct NOT BETWEEN 0 AND 100"),
    ("stg_indicators", "between", "year", "year NOT BETWEEN 1960 AND 2100"),
    (
        "weather_summary",
        "between",
        "hours_reported",
        "hours_reported NOT BETWEEN 1 AND 24",
    ),
    ("ticker_catalog", "suffix", "ticker", "ticker NOT LIKE '%.SR'"),
    ("ticker_catalog", "not_empty", "company", "company = ''"),
    ("ticker_catalog", "not_empty", "sector", "sector = ''"),
    ("city_catalog", "lower_case", "city", "city <> lower(city)"),
    ("city_catalog", "between", "lat", "isnan(lat) OR lat NOT BETWEEN 16 AND 33"),
    ("city_catalog", "between", "lon", "isnan(lon) OR lon NOT BETWEEN 34 AND 56"),
    ("indicator_catalog", "has_dot", "indicator_code", "indicator_code NOT LIKE '%.%'"),
    ("indicator_catalog", "not_empty", "indicator_name", "indicator_name = ''"),
]

MIN_ROW_COUNTS = {
    "stg_prices": 1,
    "stg_weather": 1,
    "stg_indicators": 1,
    "ticker_catalog": 25,
    "city_catalog": 5,
    "indicator_catalog": 4,
}

FRESHNESS_RULES = {
    "stg_prices": ("trade_date", "7 DAY"),
    "stg_weather": ("observed_at", "6 HOUR"),
}

NOW = f"TIMESTAMP '{CURRENT_BUILD}'"


def union_all(statements) -> str:
    return " UNION ALL ".join(f"({statement})" for statement in statements)


def _latest_timestamp(table: str, clock: str) -> str:
    column = FRESHNESS_RULES[table][0]
    return f"max({column}::TIMESTAMP) FILTER ({column} <= {clock})"


def _is_stale(table: str, clock: str) -> str:
    is_fresh = f"{_latest_timestamp(table, clock)} >= {clock} - INTERVAL {FRESHNESS_RULES[table][1]}"
    return f"count(*) > 0 AND NOT coalesce({is_fresh}, false)"


def table_report(table: str, clock: str = NOW) -> str:
    """Build the SQL that evaluates every check on a table as of the timestamp ``clock``."""
    checks = [
        ("not_null", c, f"count(*) - count({c})")
        for c in REQUIRED_COLUMNS.get(table, [])
    ]
    checks += [
        (n, c, f"count(*) FILTER ({predicate})")
        for t, n, c, predicate in ROW_RULES
        if t == table
    ]
    if table in MIN_ROW_COUNTS:
        checks.append(("row_count", "*", f"count(*) < {MIN_ROW_COUNTS[table]}"))
    if table in FRESHNESS_RULES:
        checks.append(("freshness", FRESHNESS_RULES[table][0], _is_stale(table, clock)))
    results_sql = union_all(
        f"SELECT '{table}' AS table_name, '{name}' AS check_name, '{column}' AS column_name,"
        f" ({failures})::BIGINT AS failures FROM checked"
        for name, column, failures in checks
    )
    source_sql = TABLE_ROWS.get(table, f"FROM {table}")
    return f"WITH checked AS ({source_sql}) SELECT *, failures = 0 AS passed FROM ({results_sql})"


QUALITY_REPORT = union_all(map(table_report, TABLE_ROWS))

CHECK_NOT_NULL = f"SELECT * FROM ({QUALITY_REPORT}) WHERE check_name = 'not_null'"

CHECK_BETWEEN = f"SELECT * FROM ({QUALITY_REPORT}) WHERE check_name = 'between'"

ROW_KEY_COLUMNS = {
    "stg_prices": ("ticker", "trade_date"),
    "stg_weather": ("city", "observed_at"),
    "stg_indicators": ("indicator_code", "year"),
    "market_summary": ("sector", "trade_date"),
    "weather_summary": ("city", "obs_date"),
}


def _failing_rows(table: str) -> str:
    entity, period = ROW_KEY_COLUMNS[table]
    rules = [("not_null", c, f"{c} IS NULL", "NULL") for c in REQUIRED_COLUMNS[table]]
    rules += [
        (name, c, predicate, c) for t, name, c, predicate in ROW_RULES if t == table
    ]
    violations_sql = union_all(f"""
        SELECT '{table}' AS table_name, '{name}' AS check_name, '{column}' AS column_name,
               {entity} AS entity, {period}::VARCHAR AS period, {value}::DOUBLE AS bad_value
        FROM checked WHERE {predicate}
        """ for name, column, predicate, value in rules)
    return f"WITH checked AS ({TABLE_ROWS[table]}) FROM ({violations_sql})"


CHECK_FAILING_ROWS = union_all(map(_failing_rows, TABLE_ROWS))

CHECK_ROW_COUNT = union_all(f"""
    SELECT '{table}' AS table_name, 'row_count' AS check_name, '*' AS column_name,
           (count(*) = 0)::BIGINT AS failures, count(*) > 0 AS passed, count(*) AS row_count
    FROM ({TABLE_ROWS[table]})
    """ for table in ("stg_prices", "stg_weather", "stg_indicators"))

CHECK_FRESHNESS = union_all(
    f"""
    SELECT {as_of_sql} AS as_of, '{table}' AS table_name, 'freshness' AS check_name,
           '{column}' AS column_name, ({_is_stale(table, as_of_sql)})::BIGINT AS failures,
           failures = 0 AS passed, {_latest_timestamp(table, as_of_sql)} AS newest_at
    FROM ({TABLE_ROWS[table]})
    """
    for table, (column, _) in FRESHNESS_RULES.items()
    for as_of_sql in (f"TIMESTAMP '{as_of}'" for as_of in FRESHNESS_CHECK_TIMES)
)

CHECK_VIOLATIONS = f"SELECT * FROM ({models.STAGE_PRICES}) WHERE close_price <= 0"

CHECK_CATALOGS = union_all(
    map(table_report, ["ticker_catalog", "city_catalog", "indicator_catalog"])
)

DUPLICATE_KEY_AUDIT = f"""
SELECT feed, entity, period, count(*) AS copies, count(DISTINCT version) AS versions
FROM (
    SELECT 'prices' AS feed, ticker AS entity, trade_date::VARCHAR AS period, r::VARCHAR AS version
    FROM ({models.NON_NULL_PRICES}) AS r
    UNION ALL
    SELECT 'weather', city, replace(strftime(observed_at, '%Y-%m-%d %H:%M:%S.%f'), '.000000', ''),
           r::VARCHAR
    FROM ({models.NON_NULL_WEATHER}) AS r
    UNION ALL
    SELECT 'indicators', indicator_code, year::VARCHAR, (indicator_name, value)::VARCHAR
    FROM raw_indicators WHERE NOT isnan(value)
)
GROUP BY ALL HAVING copies > 1
"""

STALE_SERIES = union_all(
    f"""
    SELECT '{feed}' AS feed, {entity} AS entity, {_latest_timestamp(f"stg_{feed}", NOW)} AS newest_at,
           CASE WHEN newest_at IS NULL THEN 'missing'
                WHEN {_is_stale(f"stg_{feed}", NOW)} THEN 'stale' ELSE 'fresh' END AS status
    FROM {entity}_catalog LEFT JOIN ({source_sql}) USING ({entity}) GROUP BY {entity}
    """
    for feed, entity, source_sql in [
        ("prices", "ticker", models.NON_NULL_PRICES),
        ("weather", "city", models.NON_NULL_WEATHER),
    ]
)

MISSING_PRICE_DAYS = f"""
WITH sessions AS (SELECT DISTINCT trade_date AS day FROM ({models.NON_NULL_PRICES}))
SELECT ticker, min(day) AS gap_start, max(day) AS gap_end, count(*) AS missing_sessions
FROM ({models.PREVIOUS_CLOSE}) JOIN sessions ON day > prev_trade_date AND day < trade_date
GROUP BY ticker, trade_date
"""

WEATHER_GAPS = f"""
SELECT city, hour + INTERVAL 1 HOUR AS gap_start,
       lead(hour) OVER (PARTITION BY city ORDER BY hour) - INTERVAL 1 HOUR AS gap_end,
       date_diff('hour', gap_start, gap_end) + 1 AS missing_hours
FROM (
    SELECT DISTINCT city, date_trunc('hour', observed_at) AS hour FROM ({models.NON_NULL_WEATHER})
)
QUALIFY missing_hours > 0
"""

RECONCILE_PRICES = f"""
SELECT trade_date, ticker, if(kept.close_price IS NULL, 'missing', 'revised') AS status,
       kept.close_price AS stored_close, fetched.close_price AS downloaded_close,
       kept.volume AS stored_volume, fetched.volume AS downloaded_volume
FROM ({models.substitute_table(models.STAGE_PRICES, "raw_prices", LATEST_PRICES)}) AS fetched
LEFT JOIN ({models.STAGE_PRICES}) AS kept USING (trade_date, ticker)
WHERE stored_close IS DISTINCT FROM downloaded_close
   OR stored_volume IS DISTINCT FROM downloaded_volume
"""

INDICATOR_SNAPSHOT_DIFF = f"""
SELECT indicator_code, year,
       CASE WHEN kept.value IS NULL THEN 'added'
            WHEN fetched.value IS NULL THEN 'removed' ELSE 'revised' END AS change_type,
       kept.value AS old_value, fetched.value AS new_value
FROM ({models.substitute_table(models.STAGE_INDICATORS, "raw_indicators", INDICATOR_SNAPSHOT)}) AS fetched
FULL JOIN ({models.STAGE_INDICATORS}) AS kept USING (indicator_code, year)
WHERE old_value IS DISTINCT FROM new_value
"""
