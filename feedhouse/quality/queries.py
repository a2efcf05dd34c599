"""Checks and audits that run directly on a directory of input tables, without a quality gate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedhouse.feeds import indicators
from feedhouse.feeds.landed import read_indicator_replies, read_price_inputs
from feedhouse.feeds.prices import get_latest_prices, since_first_download
from feedhouse.functions.temporal import timestamp_ntz_lit
from feedhouse.models import queries as models
from feedhouse.models import staging
from feedhouse.models.tables import build_table_dataframes
from feedhouse.operators.combine import union_by_name
from feedhouse.operators.prefilter import prefilter_by_keys
from feedhouse.quality import audits
from feedhouse.quality.checks import check_result_columns, report, run_checks
from feedhouse.quality.suite import (
    catalog_checks,
    find_failing_rows,
    has_non_positive_close,
    table_checks,
)
from feedhouse.scenario import CURRENT_BUILD, FRESHNESS_CHECK_TIMES
from feedhouse.sources.inputs import FlatLake, read_input
from feedhouse.sources.scratch import materialize


def _run_suite(
    spark: SparkSession,
    data_dir: str,
    only: str | None = None,
    evidence: str | None = None,
) -> DataFrame:
    reports = []
    for table, df in build_table_dataframes(FlatLake(spark, data_dir)).items():
        checks = [
            c for c in table_checks(table, CURRENT_BUILD) if only in (None, c.name)
        ]
        if checks:
            reports.append(run_checks(df, table, checks, evidence))
    return union_by_name(reports)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all 26 checks on the three staging tables and both marts, in one pass per table."""
    return _run_suite(spark, data_dir)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each required column of the staging tables and marts."""
    return _run_suite(spark, data_dir, only="not_null")


def check_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-range values in each column that has a range check."""
    return _run_suite(spark, data_dir, only="between")


def check_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count of each staging table. Empty tables fail."""
    return _run_suite(spark, data_dir, only="row_count", evidence="row_count")


def check_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check price and weather freshness as of now, one day later and one week later."""

    def run_freshness_checks(table: str, df: DataFrame) -> DataFrame:
        result_columns = [
            [
                timestamp_ntz_lit(as_of).alias("as_of"),
                *check_result_columns(table, check, evidence="newest_at"),
            ]
            for as_of in FRESHNESS_CHECK_TIMES
            for check in table_checks(table, as_of)
            if check.name == "freshness"
        ]
        return report(df, result_columns)

    # Staging preserves every timestamp that has a measurement, so deduplication can be skipped.
    prices = staging.drop_null_prices(read_input(spark, data_dir, "raw_prices"))
    weather = staging.drop_null_weather(read_input(spark, data_dir, "raw_weather"))
    return union_by_name(
        [
            run_freshness_checks("stg_prices", prices),
            run_freshness_checks("stg_weather", weather),
        ]
    )


def check_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged prices with a non-positive close. An empty result means the check passes."""
    raw_df = read_input(spark, data_dir, "raw_prices")
    candidates_df = prefilter_by_keys(
        raw_df, raw_df.filter(col("close") <= 0), staging.PRICE_KEY
    )
    return staging.stage_prices(candidates_df).filter(has_non_positive_close())


def check_failing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key and value of each row that fails a check, to debug quality gate failures."""
    tables = build_table_dataframes(FlatLake(spark, data_dir))
    return union_by_name(find_failing_rows(df, table) for table, df in tables.items())


def check_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the row counts and values of the ticker, city and indicator catalogs."""
    return union_by_name(
        run_checks(read_input(spark, data_dir, catalog), catalog, checks)
        for catalog, checks in catalog_checks().items()
    )


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys in each feed and whether their rows conflict."""
    tables = ("raw_prices", "raw_weather", "raw_indicators")
    return audits.find_duplicate_keys(
        *(read_input(spark, data_dir, name) for name in tables)
    )


def stale_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the freshness status of each ticker and city in the catalogs."""
    tables = ("raw_prices", "ticker_catalog", "raw_weather", "city_catalog")
    inputs = (read_input(spark, data_dir, name) for name in tables)
    return audits.series_freshness(*inputs, as_of=CURRENT_BUILD)


def missing_price_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of trading sessions to backfill for each ticker."""
    return audits.find_missing_sessions(read_input(spark, data_dir, "raw_prices"))


def weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of hours with no reading from any fetch, per city."""
    return audits.find_missing_hours(read_input(spark, data_dir, "raw_weather"))


def reconcile_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest downloaded prices that are missing from the lake or differ from it."""
    downloads, catalog = read_price_inputs(spark, data_dir)
    raw_df = read_input(spark, data_dir, "raw_prices").filter(
        since_first_download(downloads)
    )
    downloaded_df = staging.stage_prices(get_latest_prices(downloads, catalog))
    return audits.find_price_discrepancies(staging.stage_prices(raw_df), downloaded_df)


def indicator_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return values that loading the indicator responses would add, revise or silently remove."""
    responses = materialize(read_indicator_replies(spark, data_dir))
    snapshot = indicators.build_snapshot(
        responses, indicators.summarize_runs(responses)
    )
    existing_df = models.stage_indicators(spark, data_dir)
    return audits.find_indicator_changes(
        existing_df, staging.stage_indicators(snapshot)
    )
