"""CLI command for running streaming jobs."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from feedhouse.errors import FeedhouseError
from feedhouse.sources.inputs import INPUT_SCHEMAS, read_input
from feedhouse.sources.lake import Lake
from feedhouse.sources.warehouse import Warehouse
from feedhouse.streaming import jobs
from feedhouse.streaming.landing import read_landing_stream, resume

# Maps each stream to the input table that defines the schema of its landing folder.
STREAM_INPUTS = {
    "prices": "price_downloads",
    "weather": "weather_responses",
    "market-mart": "raw_prices",
    "weather-mart": "raw_weather",
    "dedup": "raw_weather",
    "monitor": "raw_weather",
}


def run_stream(spark: SparkSession, args: Namespace) -> int:
    """Run a streaming job over a landing folder."""
    schema = INPUT_SCHEMAS[STREAM_INPUTS[args.stream]]
    stream_df = read_landing_stream(spark, args.landing, schema, args.batch_bytes)
    resume(
        _build_stream_writer(spark, stream_df, args),
        args.checkpoint,
        args.every,
        args.state_partitions,
    )
    return 0


def _build_stream_writer(
    spark: SparkSession, stream_df: DataFrame, args: Namespace
) -> DataStreamWriter:
    match args.stream:
        case "prices":
            if not args.catalogs:
                raise FeedhouseError("the prices stream needs --catalogs")
            catalog = read_input(spark, args.catalogs, "ticker_catalog")
            return jobs.load_prices(stream_df, catalog, Lake(spark, args.target))
        case "weather":
            return jobs.load_weather(stream_df, Lake(spark, args.target))
        case "market-mart":
            return jobs.maintain_market_mart(stream_df, Warehouse(spark, args.target))
        case "weather-mart":
            return jobs.maintain_weather_mart(stream_df, Warehouse(spark, args.target))
        case "dedup":
            return jobs.deduplicate_weather(stream_df, args.target)
        case "monitor":
            return jobs.monitor_weather(
                stream_df, jobs.get_arrival_report_table(spark, args.target)
            )
    raise ValueError(f"no such stream: {args.stream}")
