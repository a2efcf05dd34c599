"""Command-line interface with one subcommand per job, for scheduled or manual runs.

The exit status is 0 on success, and 1 if a job failed or a quality gate blocked a feed.
"""

import argparse
import json
import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException

from feedhouse.catalog import QUERIES
from feedhouse.commands import building, loading, reading, streams
from feedhouse.errors import FeedhouseError
from feedhouse.plans.upkeep import TARGET_FILE_BYTES
from feedhouse.session import start_local_session, start_session
from feedhouse.sources.lake import FEEDS

log = logging.getLogger(__name__)

ARGUMENTS = {
    # Storage paths
    "--input": dict(
        required=True, help="folder with one <name>.parquet per input table"
    ),
    "--lake": dict(required=True, help="root of the raw lake"),
    "--warehouse": dict(required=True, help="root of the warehouse"),
    "--export": dict(required=True, help="folder for the dashboard's JSON files"),
    "--source": dict(
        required=True, help="folder with the feed's Parquet files, at any depth"
    ),
    # Ingestion and maintenance
    "--day": dict(
        required=True, type=date.fromisoformat, help="trading day, YYYY-MM-DD"
    ),
    "--start": dict(type=date.fromisoformat, help="first day (default: the earliest)"),
    "--end": dict(
        type=date.fromisoformat, help="last day, included (default: the latest)"
    ),
    "--resume": dict(
        metavar="NAME", help="record progress under NAME and skip its completed days"
    ),
    "--merge": dict(
        action="store_true", help="upsert single hours instead of replacing city-days"
    ),
    "--fetched-from": dict(
        type=datetime.fromisoformat, help="take polls that ended then or later"
    ),
    "--fetched-before": dict(
        type=datetime.fromisoformat, help="take polls that ended before then"
    ),
    "--archive": dict(
        required=True, help="root of the archive, on the lake's file system"
    ),
    "--cutoff": dict(
        required=True, type=date.fromisoformat, help="first day that the lake keeps"
    ),
    "--file-bytes": dict(
        type=int, default=TARGET_FILE_BYTES, help="size to merge files up to"
    ),
    # Builds, releases and exports
    "feed": dict(choices=FEEDS),
    "mart_feed": dict(choices=["prices", "weather"]),
    "--feeds": dict(
        nargs="+", choices=FEEDS, default=FEEDS, help="feeds to build (default: all)"
    ),
    "--as-of": dict(
        type=datetime.fromisoformat, help="local time of the build (default: now)"
    ),
    "--release": dict(
        required=True, type=int, help="number of the release to go back to"
    ),
    "--keep": dict(
        type=int, default=3, help="releases to keep per feed (default: %(default)s)"
    ),
    "--in-parts": dict(
        action="store_true", help="write folders of JSON Lines, not single arrays"
    ),
    # Streaming
    "stream": dict(choices=list(streams.STREAM_INPUTS)),
    "--landing": dict(
        required=True, help="folder in which Parquet files keep arriving"
    ),
    "--checkpoint": dict(required=True, help="shared folder for the stream's progress"),
    "--target": dict(
        required=True, help="the lake, warehouse or table that the stream writes"
    ),
    "--catalogs": dict(
        help="folder with ticker_catalog.parquet, which the prices stream needs"
    ),
    "--every": dict(
        metavar="INTERVAL", help="keep running, e.g. '5 minutes' (default: catch up)"
    ),
    "--batch-bytes": dict(
        type=int, help="cut a backlog into batches of about this size"
    ),
    "--state-partitions": dict(
        type=int, help="for dedup and monitor; fixed by the first start"
    ),
    # Queries
    "lookup": dict(help="the ticker or city, in any case"),
    "--limit": dict(type=int, help="rows wanted, up to the question's cap"),
    "text": dict(help="one read-only query"),
    "--values": dict(
        type=json.loads, default=[], help="JSON list for ?, or object for :name"
    ),
    "name": dict(choices=sorted(QUERIES), metavar="name", help="one of: %(choices)s"),
    "--output": dict(
        help="write all rows to this new Parquet folder instead of showing a few"
    ),
}

# Maps each command to its handler and arguments. The handler's docstring is used as help text.
COMMANDS = {
    "load-prices": (loading.load_prices, "--input --lake --day"),
    "backfill": (loading.backfill, "--input --lake --start --end --resume"),
    "load-weather": (
        loading.load_weather,
        "--input --lake --merge --fetched-from --fetched-before",
    ),
    "load-indicators": (loading.load_indicators, "--input --lake"),
    "adopt": (loading.adopt, "feed --source --lake"),
    "upkeep": (loading.upkeep, "--lake --archive --cutoff --file-bytes"),
    "build": (building.build_warehouse, "--lake --warehouse --feeds --as-of"),
    "catch-up": (building.catch_up, "mart_feed --lake --warehouse --as-of"),
    "quarantine": (building.quarantine_prices, "--lake --warehouse --as-of"),
    "restore": (building.restore, "feed --warehouse --release"),
    "profile": (building.profile, "--warehouse"),
    "dimension": (building.ticker_dimension, "--warehouse"),
    "export": (building.export_dashboard, "--warehouse --export --in-parts"),
    "refresh": (building.refresh_all, "--input --lake --warehouse --export --as-of"),
    "stream": (
        streams.run_stream,
        "stream --landing --checkpoint --target --catalogs --every --batch-bytes"
        " --state-partitions",
    ),
    "market": (reading.market_summary, "--warehouse --limit"),
    "prices": (reading.ticker_history, "lookup --warehouse --limit"),
    "weather": (reading.city_history, "lookup --warehouse --limit"),
    "indicators": (reading.latest_indicators, "--warehouse"),
    "answer": (reading.answer_requests, "--warehouse --input --output"),
    "sql": (reading.run_sql, "text --warehouse --values --output"),
    "query": (reading.run_named_query, "name --input --output"),
    "status": (reading.status, "--warehouse"),
    "unused": (reading.unused_folders, "--warehouse --keep"),
}


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    """Parse command-line arguments, setting ``handler`` to the selected subcommand's function."""
    parser = argparse.ArgumentParser(prog="feedhouse", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine alone"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for argument in arguments.split():
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("feedhouse").setLevel(logging.INFO)
    spark = start_local_session(args.local) if args.local else start_session()
    try:
        return args.handler(spark, args)
    except (FeedhouseError, AnalysisException) as error:
        # Expected errors, including missing inputs and invalid user SQL, need no stack trace.
        log.error("%s", error)
        return 1
