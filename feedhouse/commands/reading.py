"""Read-only CLI commands."""

import json
from argparse import Namespace
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from feedhouse.catalog import QUERIES
from feedhouse.serving.api import ReadApi, Record
from feedhouse.serving.published import build_api_responses
from feedhouse.serving.sql import run_query
from feedhouse.sources.inputs import read_input
from feedhouse.sources.lake import FEEDS
from feedhouse.sources.warehouse import Warehouse


def market_summary(spark: SparkSession, args: Namespace) -> int:
    """Print the latest rows of the market mart as JSON lines."""
    return _print_records(_api(spark, args).market_summary(args.limit))


def ticker_history(spark: SparkSession, args: Namespace) -> int:
    """Print the latest prices for a ticker as JSON lines."""
    return _print_records(_api(spark, args).ticker_history(args.lookup, args.limit))


def city_history(spark: SparkSession, args: Namespace) -> int:
    """Print the latest observations for a city as JSON lines."""
    return _print_records(_api(spark, args).city_history(args.lookup, args.limit))


def latest_indicators(spark: SparkSession, args: Namespace) -> int:
    """Print the latest value of each indicator as JSON lines."""
    return _print_records(_api(spark, args).latest_indicators())


def answer_requests(spark: SparkSession, args: Namespace) -> int:
    """Serve a table of API requests, plus the market and indicator queries, from the warehouse."""
    requests = read_input(spark, args.input, "api_requests")
    return _output_rows(
        build_api_responses(Warehouse(spark, args.warehouse), requests), args.output
    )


def run_sql(spark: SparkSession, args: Namespace) -> int:
    """Run read-only SQL over the published tables."""
    return _output_rows(
        run_query(Warehouse(spark, args.warehouse), args.text, args.values), args.output
    )


def run_named_query(spark: SparkSession, args: Namespace) -> int:
    """Run a predefined query over the input tables."""
    return _output_rows(QUERIES[args.name](spark, args.input), args.output)


def status(spark: SparkSession, args: Namespace) -> int:
    """Print each feed's latest release number and as-of time. Fail if any feed is unpublished."""
    warehouse = Warehouse(spark, args.warehouse)
    releases = {feed: warehouse.release(feed) for feed in FEEDS}
    for feed, release in releases.items():
        state = (
            f"release {release.number} as of {release.as_of}"
            if release
            else "not published"
        )
        print(feed, state, sep="\t")
    return 0 if all(releases.values()) else 1


def unused_folders(spark: SparkSession, args: Namespace) -> int:
    """List table folders that no recent release references, without deleting them."""
    for folder in Warehouse(spark, args.warehouse).unused_folders(args.keep):
        print(folder)
    return 0


def _api(spark: SparkSession, args: Namespace) -> ReadApi:
    return ReadApi(Warehouse(spark, args.warehouse))


def _print_records(records: Iterable[Record]) -> int:
    for record in records:
        print(json.dumps(record, ensure_ascii=False, default=str))
    return 0


def _output_rows(df: DataFrame, output_path: str | None) -> int:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=40)
    return 0
