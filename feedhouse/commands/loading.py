"""Commands that write to the lake."""

from argparse import Namespace
from dataclasses import astuple

from pyspark.sql import SparkSession

from feedhouse.feeds.landed import read_price_inputs
from feedhouse.plans import ingest, refresh
from feedhouse.plans.adopt import import_dataset
from feedhouse.plans.resume import ResumableBackfill
from feedhouse.plans.upkeep import compact_and_archive
from feedhouse.sources.inputs import read_input
from feedhouse.sources.lake import Lake


def load_prices(spark: SparkSession, args: Namespace) -> int:
    """Overwrite one trading day's partition in the price lake."""
    ingest.load_prices_day(
        *read_price_inputs(spark, args.input), args.day, Lake(spark, args.lake)
    )
    return 0


def backfill(spark: SparkSession, args: Namespace) -> int:
    """Backfill a range of trading days into the price lake."""
    lake = Lake(spark, args.lake)
    inputs = read_price_inputs(spark, args.input)
    if args.resume:
        result = ResumableBackfill(lake, args.resume).run(*inputs, args.start, args.end)
    else:
        result = ingest.backfill_prices(*inputs, args.start, args.end, lake)
    for load in result.days:
        print(load.day, load.rows, load.tickers, load.path, sep="\t")
    return 0


def load_weather(spark: SparkSession, args: Namespace) -> int:
    """Load weather responses into the lake, optionally limited to polls in one fetch window."""
    responses = read_input(spark, args.input, "weather_responses")
    lake = Lake(spark, args.lake)
    fetch_window = (args.fetched_from, args.fetched_before)
    if not any(fetch_window):
        (ingest.merge_weather if args.merge else ingest.load_weather)(responses, lake)
    elif args.merge:
        with ingest.polls_between(responses, *fetch_window) as polls:
            ingest.merge_weather(polls, lake)
    else:
        ingest.load_weather_polls(responses, lake, *fetch_window)
    return 0


def load_indicators(spark: SparkSession, args: Namespace) -> int:
    """Overwrite the indicator snapshot in the lake."""
    refresh.ingest_feed("indicators", args.input, Lake(spark, args.lake))
    return 0


def adopt(spark: SparkSession, args: Namespace) -> int:
    """Import a feed's existing Parquet files into the lake, regardless of source column types."""
    import_dataset(args.feed, args.source, Lake(spark, args.lake))
    return 0


def upkeep(spark: SparkSession, args: Namespace) -> int:
    """Compact weather partitions, archive old ones, and print before/after row and file counts."""
    lake = Lake(spark, args.lake)
    archive = Lake(spark, args.archive)
    for partition_stats in compact_and_archive(
        lake, archive, args.cutoff, args.file_bytes
    ):
        print(*astuple(partition_stats), sep="\t")
    return 0
