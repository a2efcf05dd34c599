"""DuckDB reference SQL for this package's queries, used by tests to compute expected results."""

from datetime import datetime

from feedhouse.feeds import queries_sql as feeds
from feedhouse.feeds.queries_sql import PRICE_COLUMNS, WEATHER_COLUMNS
from feedhouse.models.queries_sql import (
    SECTOR_DAILY_SUMMARY,
    STAGE_PRICES,
    STAGE_WEATHER,
    substitute_table,
)
from feedhouse.quality.queries_sql import TABLE_ROWS, table_report, union_all
from feedhouse.scenario import (
    CLOSED_DAY,
    CURRENT_BUILD,
    POLL_BOUNDARIES,
    PREVIOUS_BUILD,
    RELOAD_RANGE,
    TRADING_DAY,
)
from feedhouse.serving.queries_sql import (
    INDICATOR_EXTRACT,
    MARKET_EXTRACT,
    WEATHER_EXTRACT,
)

FEED_TABLES = {
    "prices": ["stg_prices", "market_summary"],
    "weather": ["stg_weather", "weather_summary"],
    "indicators": ["stg_indicators"],
}

FEED_EXTRACTS = {
    "prices": ("market_summary.json", MARKET_EXTRACT),
    "weather": ("weather_daily.json", WEATHER_EXTRACT),
    "indicators": ("econ.json", INDICATOR_EXTRACT),
}

LOAD_PRICES_DAY = f"""
SELECT {PRICE_COLUMNS} FROM ({feeds.LATEST_PRICES})
WHERE trade_date IN ('{TRADING_DAY}', '{CLOSED_DAY}')
"""

BACKFILL_PRICES = feeds.BACKFILL_ROWS

PARTITION_OVERWRITE = f"""
WITH batch AS (
    SELECT {PRICE_COLUMNS} FROM ({feeds.LATEST_PRICES})
    WHERE trade_date BETWEEN '{RELOAD_RANGE[0]}' AND '{RELOAD_RANGE[1]}'
)
SELECT {PRICE_COLUMNS} FROM raw_prices ANTI JOIN batch USING (trade_date)
UNION ALL SELECT * FROM batch
"""

LOAD_WEATHER = f"""
SELECT {WEATHER_COLUMNS} FROM ({feeds.OBSERVED_ROWS})
QUALIFY (fetched_at, response_id)
        = max((fetched_at, response_id)) OVER (PARTITION BY city, observed_at::DATE)
"""

LOAD_NEW_WEATHER_POLLS = f"""
WITH windows AS (
    SELECT run_id, 1 + (max(fetched_at) >= '{POLL_BOUNDARIES[0]}')::INT
                     + (max(fetched_at) >= '{POLL_BOUNDARIES[1]}')::INT AS loaded_in
    FROM weather_responses GROUP BY run_id
), offered AS (
    SELECT observed_at, city, temperature_c, loaded_in, fetched_at, response_id
    FROM ({feeds.OBSERVED_ROWS}) JOIN windows USING (run_id)
    UNION ALL
    SELECT observed_at, city, if(isnan(temperature_c), NULL, temperature_c),
           0, TIMESTAMP 'epoch', 0
    FROM raw_weather
), stored AS (
    SELECT * FROM offered JOIN (VALUES (1), (2), (3)) AS loads(load_no) ON loaded_in <= load_no
    QUALIFY rank() OVER (PARTITION BY load_no, city, observed_at::DATE
                         ORDER BY loaded_in DESC, fetched_at DESC, response_id DESC) = 1
)
SELECT load_no, observed_at::DATE AS obs_date, city, count(*) AS row_count,
       max(observed_at) AS latest_observation, avg(temperature_c) AS avg_temperature_c
FROM stored GROUP BY ALL
"""

LATEST_FETCHED_HOURS = f"""
SELECT DISTINCT ON (city, observed_at) {WEATHER_COLUMNS}, source, fetched_at
FROM ({feeds.OBSERVED_ROWS}) WHERE temperature_c IS NOT NULL
ORDER BY fetched_at DESC, response_id DESC, entry_no DESC
"""

MERGE_WEATHER_HOURS = f"""
WITH batch AS (SELECT {WEATHER_COLUMNS} FROM ({LATEST_FETCHED_HOURS}))
SELECT * FROM ({STAGE_WEATHER}) ANTI JOIN batch USING (city, observed_at)
UNION ALL SELECT * FROM batch
"""

LOAD_INDICATORS = f"SELECT * EXCLUDE (landed_at) FROM ({feeds.INDICATOR_SNAPSHOT})"

SNAPSHOT_OVERWRITE = feeds.INDICATOR_SNAPSHOT

LAKE_SCAN = union_all(
    f"""
    SELECT '{feed}' AS dataset, {partition} AS partition_name, count(*) AS row_count,
           count(DISTINCT {entity}) AS entities,
           count(*) FILTER (NOT isnan({measure})) AS measured_rows, max(landed_at) AS last_landed_at
    FROM raw_{feed} GROUP BY 1, 2
    """
    for feed, partition, entity, measure in [
        ("prices", "'date=' || trade_date", "ticker", "close"),
        ("weather", "'date=' || observed_at::DATE", "city", "temperature_c"),
        ("indicators", "'snapshot'", "indicator_code", "value"),
    ]
)

FAILED_RUN_ALERTS = f"""
SELECT *, printf('Job %s failed in run %d: %s', job_name, run_id, reason) AS message
FROM (
    SELECT 'weather_ingestion' AS job_name, run_id, last_fetched_at AS failed_at,
           if(source IS NULL, 'bad_response', 'no_rows') AS reason, bad_responses
    FROM ({feeds.WEATHER_RUNS}) ANTI JOIN ({feeds.OBSERVED_ROWS}) USING (run_id)
    UNION ALL
    SELECT 'indicator_ingestion', run_id, last_fetched_at,
           if(bad_responses > 0, 'bad_response', 'no_rows'), bad_responses
    FROM ({feeds.INDICATOR_RUNS}) WHERE bad_responses > 0 OR row_count = 0
)
"""

TICKER_DIMENSION_HISTORY = f"""
WITH runs AS (
    SELECT ticker, company, sector, min(trade_date) AS valid_from, count(*) AS sessions
    FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date)
                - row_number() OVER (PARTITION BY ticker, company, sector ORDER BY trade_date)
                AS others_before
        FROM ({STAGE_PRICES}) WHERE company IS NOT NULL AND sector IS NOT NULL
    )
    GROUP BY ticker, company, sector, others_before
)
SELECT ticker, (row_number() OVER history)::INT AS version_no, company, sector, valid_from,
       lead(valid_from) OVER history AS valid_to, sessions
FROM runs WINDOW history AS (PARTITION BY ticker ORDER BY valid_from)
"""

TABLE_MATERIALIZE = TABLE_ROWS["weather_summary"]


def _landed_by(query: str, feed: str, as_of: datetime) -> str:
    return substitute_table(
        query, f"raw_{feed}", f"FROM raw_{feed} WHERE landed_at <= '{as_of}'"
    )


def _count_failed_checks(table: str, as_of_sql: str) -> str:
    return f"(SELECT count(*) FROM ({table_report(table, as_of_sql)}) WHERE NOT passed)"


def _all_checks_pass(feed: str, as_of_sql: str) -> str:
    return " AND ".join(
        f"{_count_failed_checks(table, as_of_sql)} = 0" for table in FEED_TABLES[feed]
    )


def _table_status(feed: str, table: str, as_of: datetime) -> str:
    as_of_sql = f"TIMESTAMP '{as_of}'"
    staging_table = FEED_TABLES[feed][0]
    status_sql = f"""
    SELECT {as_of_sql} AS as_of, '{table}' AS table_name,
           CASE WHEN skipped THEN 'skipped' WHEN failing > 0 THEN 'failed' ELSE 'passed' END
               AS status,
           if(skipped, NULL, size) AS row_count, if(skipped, NULL, failing) AS failed_checks
    FROM (
        SELECT {table != staging_table} AND {_count_failed_checks(staging_table, as_of_sql)} > 0 AS skipped,
               {_count_failed_checks(table, as_of_sql)} AS failing, count(*) AS size
        FROM ({TABLE_ROWS[table]})
    )
    """
    return _landed_by(status_sql, feed, as_of)


BUILD_WAREHOUSE = union_all(
    _table_status(feed, table, as_of)
    for as_of in (PREVIOUS_BUILD, CURRENT_BUILD)
    for feed, tables in FEED_TABLES.items()
    for table in tables
)

PASSING_MARKET_BUILDS = union_all(
    _landed_by(
        f"""
        SELECT *, TIMESTAMP '{as_of}' AS published_as_of FROM ({SECTOR_DAILY_SUMMARY})
        WHERE {_all_checks_pass("prices", f"TIMESTAMP '{as_of}'")}
        """,
        "prices",
        as_of,
    )
    for as_of in (PREVIOUS_BUILD, CURRENT_BUILD)
)

GATED_PUBLISH = f"""
SELECT * FROM ({PASSING_MARKET_BUILDS}) QUALIFY published_as_of = max(published_as_of) OVER ()
"""

QUARANTINE_AND_BUILD = substitute_table(
    SECTOR_DAILY_SUMMARY,
    "raw_prices",
    "FROM raw_prices WHERE close > 0 AND (volume < 0) IS NOT TRUE AND sector IS NOT NULL",
)


def _mart_changes(feed: str, date_column: str, entity_column: str) -> str:
    mart_sql = TABLE_ROWS[FEED_TABLES[feed][-1]]
    return f"""
    SELECT coalesce(later.{date_column}, earlier.{date_column}) AS {date_column},
           coalesce(later.{entity_column}, earlier.{entity_column}) AS {entity_column},
           later.* EXCLUDE ({date_column}, {entity_column}),
           CASE WHEN earlier.{date_column} IS NULL THEN 'inserted'
                WHEN later.{date_column} IS NULL THEN 'deleted' ELSE 'updated' END AS change_type
    FROM ({_landed_by(mart_sql, feed, PREVIOUS_BUILD)}) AS earlier FULL JOIN ({mart_sql}) AS later
      ON earlier.{date_column} = later.{date_column} AND earlier.{entity_column} IS NOT DISTINCT FROM later.{entity_column}
    WHERE earlier IS DISTINCT FROM later
    """


INCREMENTAL_MARKET_MART = _mart_changes("prices", "trade_date", "sector")

INCREMENTAL_WEATHER_MART = _mart_changes("weather", "obs_date", "city")

JSON_EXPORT = union_all(f"""
    SELECT '{file_name}' AS file_name, row_no AS record_no, field_name,
           if(json_type(fields -> field_name) = 'VARCHAR', fields ->> field_name, NULL)
               AS text_value,
           if(text_value IS NULL, try_cast(fields ->> field_name AS DOUBLE), NULL) AS number_value
    FROM (
        SELECT row_no, to_json(r) AS fields, unnest(json_keys(to_json(r))) AS field_name
        FROM ({extract}) AS r
    )
    WHERE field_name <> 'row_no'
    """ for file_name, extract in FEED_EXTRACTS.values())

LOADED_ROWS = {
    "prices": feeds.LATEST_PRICES,
    "weather": LOAD_WEATHER,
    "indicators": LOAD_INDICATORS,
}

LAST_FETCH = {
    "prices": "(SELECT max(fetched_at) FROM price_downloads)",
    "weather": "(SELECT max(fetched_at) FROM weather_responses)",
    "indicators": "(SELECT max(fetched_at) FROM indicator_responses)",
}


def _refreshed_mart(feed: str) -> str:
    mart_sql = TABLE_ROWS[FEED_TABLES[feed][-1]]
    gated_sql = f"FROM ({mart_sql}) WHERE {_all_checks_pass(feed, LAST_FETCH[feed])}"
    return substitute_table(gated_sql, f"raw_{feed}", LOADED_ROWS[feed])


REFRESH_MARKET_FEED = _refreshed_mart("prices")

REFRESH_WEATHER_FEED = _refreshed_mart("weather")

SCHEDULED_REFRESH = union_all(
    substitute_table(
        f"""
        SELECT '{feed}' AS feed, (SELECT count(*) FROM raw_{feed}) AS lake_rows,
               (SELECT count(*) FROM ({TABLE_ROWS[tables[0]]})) AS staged_rows, published,
               if(published, (SELECT count(*) FROM ({FEED_EXTRACTS[feed][1]})), 0) AS exported_rows
        FROM (SELECT {_all_checks_pass(feed, LAST_FETCH[feed])} AS published)
        """,
        f"raw_{feed}",
        LOADED_ROWS[feed],
    )
    for feed, tables in FEED_TABLES.items()
)
