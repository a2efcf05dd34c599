"""Read each feed's landed data from a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from feedhouse.feeds import indicators, weather
from feedhouse.sources.inputs import read_input


def read_price_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the downloads and ticker catalog required by every price load."""
    downloads = read_input(spark, data_dir, "price_downloads")
    return downloads, read_input(spark, data_dir, "ticker_catalog")


def read_weather_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the responses from both weather providers."""
    return weather.parse_replies(read_input(spark, data_dir, "weather_responses"))


def read_indicator_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the responses and indicator catalog required by every indicator load."""
    responses = read_input(spark, data_dir, "indicator_responses")
    return responses, read_input(spark, data_dir, "indicator_catalog")


def read_indicator_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the indicator responses, adding indicator names and yearly values."""
    responses, catalog = read_indicator_inputs(spark, data_dir)
    return indicators.with_years(indicators.parse_replies(responses), catalog)
