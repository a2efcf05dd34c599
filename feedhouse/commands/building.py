"""Commands that write warehouse tables and dashboard exports."""

from argparse import Namespace

from pyspark.sql import SparkSession

from feedhouse.functions.temporal import local_now
from feedhouse.plans import build, dimensions, export, incremental, quarantine, refresh
from feedhouse.quality.profile import profile_warehouse
from feedhouse.sources.lake import Lake
from feedhouse.sources.warehouse import Warehouse


def build_warehouse(spark: SparkSession, args: Namespace) -> int:
    """Rebuild the warehouse from the lake, publishing the feeds that pass their quality checks."""
    lake = Lake(spark, args.lake)
    warehouse = Warehouse(spark, args.warehouse)
    results = build.build_warehouse(
        lake, warehouse, args.as_of or local_now(), args.feeds
    )
    return 0 if all(result.published for result in results) else 1


def catch_up(spark: SparkSession, args: Namespace) -> int:
    """Incrementally apply rows loaded since a feed's last release if they pass row-level checks."""
    lake = Lake(spark, args.lake)
    warehouse = Warehouse(spark, args.warehouse)
    update = incremental.catch_up(
        args.mart_feed, lake, warehouse, args.as_of, gated=True
    )
    for change_type, row_count in sorted(
        update.changes().groupBy("change_type").count().collect()
    ):
        print(change_type, row_count, sep="\t")
    return 0


def quarantine_prices(spark: SparkSession, args: Namespace) -> int:
    """Quarantine invalid price rows and publish the valid ones."""
    lake = Lake(spark, args.lake)
    as_of = args.as_of or local_now()
    partitions = build.get_fully_landed_partitions(
        "prices", lake, lake.stamps("prices"), as_of
    )
    raw = lake.read("prices").filter(build.landed_by(as_of))
    quarantine.quarantine_and_build(
        raw, Warehouse(spark, args.warehouse), as_of, partitions
    )
    return 0


def restore(spark: SparkSession, args: Namespace) -> int:
    """Roll back a feed to an earlier release."""
    Warehouse(spark, args.warehouse).restore(args.feed, args.release)
    return 0


def profile(spark: SparkSession, args: Namespace) -> int:
    """Save and show the null count, distinct count and range of every published column."""
    profile_warehouse(Warehouse(spark, args.warehouse)).show(n=100, truncate=False)
    return 0


def ticker_dimension(spark: SparkSession, args: Namespace) -> int:
    """Write the ticker dimension with company and sector history (SCD Type 2)."""
    warehouse = Warehouse(spark, args.warehouse)
    dimensions.write_ticker_dimension(warehouse.read("stg_prices"), warehouse)
    return 0


def export_dashboard(spark: SparkSession, args: Namespace) -> int:
    """Write the dashboard's JSON files from the published tables."""
    export.export_dashboard(
        Warehouse(spark, args.warehouse), args.export, in_parts=args.in_parts
    )
    return 0


def refresh_all(spark: SparkSession, args: Namespace) -> int:
    """Ingest all feeds, rebuild the warehouse and export the dashboard files."""
    lake = Lake(spark, args.lake)
    warehouse = Warehouse(spark, args.warehouse)
    failures = []
    as_of = args.as_of or local_now()
    refresh.scheduled_refresh(
        args.input, lake, warehouse, args.export, as_of, failures.append
    )
    return 1 if failures else 0
