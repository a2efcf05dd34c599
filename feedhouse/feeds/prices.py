"""Unpivot wide price downloads, with one column per field and ticker, into long format."""

from datetime import date, datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    count,
    count_distinct,
    exists,
    explode,
    explode_outer,
    get,
    isnotnull,
    lit,
    lower,
    sort_array,
    struct,
    transform,
)

from feedhouse.functions.arrays import split_on_field_change
from feedhouse.functions.numeric import nan_to_null
from feedhouse.functions.temporal import timestamp_ntz_lit
from feedhouse.operators.dedup import keep_latest_version
from feedhouse.schemas import PRICE_DOWNLOADS, PRICE_MEASURES, PRICES


def as_download(
    wide_df: DataFrame, download_id: int, fetched_at: datetime
) -> DataFrame:
    """Convert a table with ``Date`` and ``<field>__<ticker>`` columns to the download schema.

    Each row becomes its own frame with the same download ID, so the table is never collected.
    """
    price_columns = [name for name in wide_df.columns if "__" in name]
    header_entries = [struct(*map(lit, name.split("__", 1))) for name in price_columns]
    trade_date = col("Date").cast("date")
    frame_row = struct(
        trade_date, array(*(col(f"`{name}`").cast("double") for name in price_columns))
    )
    return wide_df.select(
        lit(download_id).cast("long").alias("download_id"),
        timestamp_ntz_lit(fetched_at).alias("fetched_at"),
        trade_date.alias("start_date"),
        trade_date.alias("end_date"),
        array(*header_entries).cast(PRICE_DOWNLOADS["header"].dataType).alias("header"),
        array(frame_row).cast(PRICE_DOWNLOADS["frame"].dataType).alias("frame"),
    )


def unpivot(
    downloads: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Unpivot downloads to one row per frame row and ticker within the inclusive date range.

    Rows without a date or close are dropped. The header is stored as data, so one query plan handles
    frames of any width without a shuffle. Missing fields, missing cells and NaN become null.
    """

    def is_in_date_range(frame_row: Column) -> Column:
        condition = frame_row["trade_date"].isNotNull()
        if start:
            condition &= frame_row["trade_date"] >= start
        if end:
            condition &= frame_row["trade_date"] <= end
        return condition

    measures = [
        nan_to_null(get("line.cells", f"at.{name}")).alias(name)
        for name in PRICE_MEASURES
    ]
    return (
        downloads.filter(exists("frame", is_in_date_range))
        .select(
            "download_id",
            "fetched_at",
            "frame",
            _ticker_column_indices("header").alias("positions"),
        )
        .withColumn("line", explode(F.filter("frame", is_in_date_range)))
        .withColumn("at", explode_outer("positions"))
        .select("download_id", "fetched_at", "line.trade_date", "at.ticker", *measures)
        .filter(isnotnull("close"))
    )


@cache
def _ticker_column_indices(header: str) -> Column:
    """Return the first cell index of each price field for every distinct ticker in the header.

    Sorting groups the entries by ticker, keeping the cost near linear in the header width.
    """

    def to_indexed_entry(entry: Column, index: Column) -> Column:
        field = lower(entry["field_name"])
        return struct(
            entry["ticker"].alias("ticker"), index.alias("cell"), field.alias("field")
        )

    def get_field_indices(group: Column) -> Column:
        indices = [
            get(
                group["cell"], (array_position(group["field"], name) - 1).cast("int")
            ).alias(name)
            for name in PRICE_MEASURES
        ]
        return struct(group[0]["ticker"].alias("ticker"), *indices)

    entries = F.filter(
        transform(header, to_indexed_entry), lambda entry: entry["ticker"].isNotNull()
    )
    return transform(
        split_on_field_change(sort_array(entries), "ticker"), get_field_indices
    )


def enrich(prices: DataFrame, catalog: DataFrame) -> DataFrame:
    """Inner join prices to the catalog on ticker, taking company and sector from the catalog.

    There is no broadcast hint because the catalog grows with the market. Spark broadcasts it while
    its measured size allows, and otherwise uses a shuffle join and splits skewed partitions.
    """
    extra_columns = [name for name in prices.columns if name not in PRICES.names]
    enriched_prices = prices.drop("company", "sector").join(catalog, "ticker")
    return enriched_prices.select(*extra_columns, *PRICES.names)


def get_latest_prices(
    downloads: DataFrame,
    catalog: DataFrame,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return the rows to load, using the latest download with data for each date and ticker."""
    rows = unpivot(downloads, start, end)
    latest_rows = keep_latest_version(
        rows, ["trade_date", "ticker"], ["fetched_at", "download_id"]
    )
    return enrich(latest_rows.withColumnRenamed("fetched_at", "landed_at"), catalog)


def since_first_download(downloads: DataFrame) -> Column:
    """Return a predicate for stored prices on or after the earliest trade date in any download."""
    min_trade_date = downloads.select(F.min(array_min("frame.trade_date")))
    return col("trade_date") >= min_trade_date.scalar()


def download_stats(downloads: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count rows, tickers and trading days per download, with zeros for non-trading days."""
    counts = (
        enrich(unpivot(downloads), catalog)
        .groupBy("download_id")
        .agg(
            count("*").alias("row_count"),
            count_distinct("ticker").alias("tickers"),
            count_distinct("trade_date").alias("trading_days"),
        )
    )
    requested_ranges = downloads.select("download_id", "start_date", "end_date")
    return requested_ranges.join(counts, "download_id", "left").fillna(0)


def day_stats(prices: DataFrame) -> DataFrame:
    """Count rows and distinct tickers per trading day."""
    return prices.groupBy("trade_date").agg(
        count("*").alias("row_count"), count_distinct("ticker").alias("tickers")
    )


def batch_row_counts(prices: DataFrame) -> DataFrame:
    """Count rows per trading day and append a total row, even for an empty batch."""
    daily_counts = prices.groupBy("trade_date").agg(count("*").alias("row_count"))
    one_day = lit(1).cast("long").alias("trading_days")
    per_day = daily_counts.select(lit("day").alias("scope"), "*", one_day)
    total = daily_counts.select(
        lit("total").alias("scope"),
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        count("*").alias("trading_days"),
    )
    return per_day.unionByName(total, allowMissingColumns=True)
