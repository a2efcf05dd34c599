"""Input tables, stored under one root with a ``<name>.parquet`` file or directory per table."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from feedhouse import schemas
from feedhouse.sources.stamps import compute_file_fingerprints

INPUT_SCHEMAS = {
    "ticker_catalog": schemas.TICKER_CATALOG,
    "city_catalog": schemas.CITY_CATALOG,
    "indicator_catalog": schemas.INDICATOR_CATALOG,
    "display_labels": schemas.DISPLAY_LABELS,
    "price_downloads": schemas.PRICE_DOWNLOADS,
    "weather_responses": schemas.WEATHER_RESPONSES,
    "indicator_responses": schemas.INDICATOR_RESPONSES,
    "raw_prices": schemas.RAW_PRICES,
    "raw_weather": schemas.RAW_WEATHER,
    "raw_indicators": schemas.RAW_INDICATORS,
    "api_requests": schemas.API_REQUESTS,
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


@dataclass(frozen=True)
class FlatLake:
    """A read-only lake backed by the input tables ``raw_prices``, ``raw_weather`` and so on."""

    spark: SparkSession
    root: str

    def read(self, feed: str) -> DataFrame:
        """Read all raw rows for ``prices``, ``weather`` or ``indicators``."""
        return read_input(self.spark, self.root, f"raw_{feed}")

    def stamps(self, feed: str) -> dict[str, int]:
        """Return the fingerprint of the feed's single partition, which changes on every write."""
        return compute_file_fingerprints(
            self.spark, f"{self.root}/raw_{feed}.parquet", self.partition(feed)
        )

    def partition(self, feed: str) -> Column:
        """Return the name of the feed's single partition as a literal column."""
        return lit(feed)

    def read_partitions(self, feed: str, partition_names: Collection[str]) -> DataFrame:
        """Read all rows if the feed's partition is requested, otherwise none."""
        return self.read(feed).filter(lit(feed in partition_names))
