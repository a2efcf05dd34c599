"""All read API responses as one table, built from each feed's last successful release."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from feedhouse import schemas
from feedhouse.functions.temporal import timestamp_ntz_lit
from feedhouse.operators.combine import union_by_name
from feedhouse.operators.ordering import number_rows
from feedhouse.schemas import LOCAL_TIME, LONG, TEXT, record
from feedhouse.serving import history
from feedhouse.session import run_concurrently
from feedhouse.sources.lake import FEEDS
from feedhouse.sources.tables import conform_to_schema
from feedhouse.sources.warehouse import TABLES, Warehouse

_SERVED_SCHEMAS = (
    schemas.STG_PRICES,
    schemas.STG_WEATHER,
    schemas.MARKET_SUMMARY,
    schemas.STG_INDICATORS,
)
API_RESPONSES = record(
    record(
        endpoint=TEXT,
        request_id=LONG,
        row_no=LONG,
        status=TEXT,
        published_as_of=LOCAL_TIME,
    ),
    **{field.name: field.dataType for schema in _SERVED_SCHEMAS for field in schema},
)


def build_api_responses(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Serve each ``prices`` and ``weather`` request, plus ``market`` and ``indicators`` once each.

    Only published tables are read, and each row carries the as-of timestamp of its build. If a
    feed was never published, each request to it gets one row with the status ``unavailable``.
    """
    spark = warehouse.spark
    releases = {feed: warehouse.release(feed) for feed in FEEDS}

    def serve_market(mart_df: DataFrame) -> DataFrame:
        recent_df = history.recent_market_summary(mart_df, history.SUMMARY_LIMITS.cap)
        return recent_df.withColumn("status", lit("ok"))

    def serve_indicators(staged_df: DataFrame) -> DataFrame:
        latest_df = number_rows(
            history.latest_per_indicator(staged_df), ["indicator_code"]
        )
        return latest_df.withColumn("status", lit("ok"))

    endpoints: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
        "prices": (
            "stg_prices",
            lambda df: history.answer_requests(requests, df, history.PRICES),
        ),
        "weather": (
            "stg_weather",
            lambda df: history.answer_requests(requests, df, history.WEATHER),
        ),
        "market": ("market_summary", serve_market),
        "indicators": ("stg_indicators", serve_indicators),
    }

    def serve_endpoint(endpoint: str) -> DataFrame:
        table, handler = endpoints[endpoint]
        release = releases[TABLES[table].feed]
        if release and table in release.tables:
            response_df = handler(release.tables[table].read())
            response_df = response_df.withColumn(
                "published_as_of", timestamp_ntz_lit(release.as_of)
            )
        else:
            per_request = endpoint in (history.PRICES.name, history.WEATHER.name)
            df = (
                requests.filter(col("endpoint") == endpoint)
                if per_request
                else spark.range(1)
            )
            response_df = df.withColumns(
                {"row_no": lit(0), "status": lit("unavailable")}
            )
        return conform_to_schema(
            response_df.withColumn("endpoint", lit(endpoint)), API_RESPONSES
        )

    return union_by_name(run_concurrently(spark, serve_endpoint, endpoints))
