"""Audits that look past the table-wide checks: repeats, silent series, gaps and revisions."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, isnull, lit, struct, when

from feedhouse.functions.temporal import hour_number, hour_start, time_text, wall_clock
from feedhouse.models import staging
from feedhouse.operators.combine import change_type, differences, stack
from feedhouse.operators.series import find_gaps
from feedhouse.quality.suite import PRICE_FRESHNESS, WEATHER_FRESHNESS
from feedhouse.schemas import DATE, LONG, record
from feedhouse.session import small_frame


def repeated_keys(
    prices: DataFrame, weather: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Raw keys that landed more than once: their ``copies``, and how many ``versions`` differ."""

    def audit(feed: str, rows: DataFrame, period: Column) -> DataFrame:
        key = staging.FEED_KEYS[feed]
        versions = rows.groupBy(*rows.columns).count()
        keys = versions.groupBy(*key).agg(
            F.sum("count").alias("copies"), count("*").alias("versions")
        )
        return keys.filter(col("copies") > 1).select(
            lit(feed).alias("feed"),
            col(key[1]).alias("entity"),
            period.cast("string").alias("period"),
            "copies",
            "versions",
        )

    return stack(
        [
            audit("prices", staging.measured_prices(prices), col("trade_date")),
            audit(
                "weather", staging.measured_weather(weather), time_text("observed_at")
            ),
            audit("indicators", staging.measured_indicators(indicators), col("year")),
        ]
    )


def series_freshness(
    prices: DataFrame,
    tickers: DataFrame,
    weather: DataFrame,
    cities: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Whether each catalogued ticker and city is ``fresh``, ``stale`` or ``missing`` at ``as_of``.

    One live series is enough for a table to pass its freshness check, so this finds the others.
    """

    def assess(
        feed: str, times: DataFrame, catalog: DataFrame, limit: timedelta
    ) -> DataFrame:
        time = col("time").cast("timestamp_ntz")
        past = times.toDF("time", "entity").filter(time <= wall_clock(as_of))
        newest = past.groupBy("entity").agg(F.max(time).alias("newest_at"))
        status = (
            when(isnull("newest_at"), "missing")
            .when(col("newest_at") >= wall_clock(as_of - limit), "fresh")
            .otherwise("stale")
        )
        listed = catalog.toDF("entity").join(newest, "entity", "left")
        return listed.select(lit(feed).alias("feed"), "*", status.alias("status"))

    price_times = staging.measured_prices(prices).select(*staging.PRICE_KEY)
    weather_times = staging.measured_weather(weather).select(*staging.WEATHER_KEY)
    return assess(
        "prices", price_times, tickers.select("ticker"), PRICE_FRESHNESS
    ).unionByName(
        assess("weather", weather_times, cities.select("city"), WEATHER_FRESHNESS)
    )


def missing_sessions(raw_prices: DataFrame) -> DataFrame:
    """Each ticker's stretches of market sessions without a price, between its first and last.

    A session is a day on which any ticker has a close, so closed days neither make nor split a gap.
    The list of sessions is bounded by the calendar, and is therefore safe to collect and broadcast.
    """
    traded = staging.measured_prices(raw_prices).select(*staging.PRICE_KEY)
    days = sorted(day for (day,) in traded.select("trade_date").distinct().collect())
    sessions = broadcast(
        small_frame(
            traded.sparkSession, enumerate(days), record(session=LONG, trade_date=DATE)
        )
    )
    length = col("last_missing") - col("first_missing") + 1
    return (
        find_gaps(traded.join(sessions, "trade_date"), "ticker", col("session"))
        .join(sessions.toDF("first_missing", "gap_start"), "first_missing")
        .join(sessions.toDF("last_missing", "gap_end"), "last_missing")
        .select("ticker", "gap_start", "gap_end", length.alias("missing_sessions"))
    )


def missing_hours(raw_weather: DataFrame) -> DataFrame:
    """Each city's stretches of clock hours without a temperature, between its first and last."""
    first = col("first_missing")
    last = col("last_missing")
    gaps = find_gaps(
        staging.measured_weather(raw_weather), "city", hour_number("observed_at")
    )
    return gaps.select(
        "city",
        hour_start(first).alias("gap_start"),
        hour_start(last).alias("gap_end"),
        (last - first + 1).alias("missing_hours"),
    )


def price_discrepancies(stored: DataFrame, downloaded: DataFrame) -> DataFrame:
    """Staged downloads that the stored staged prices lack, or hold with another close or volume."""

    def side(prices: DataFrame, name: str) -> DataFrame:
        values = struct(col("close_price").alias("close"), "volume")
        return prices.select(*staging.PRICE_KEY, values.alias(name))

    status = when(isnull("stored"), "missing").otherwise("revised")
    values = [
        col(name)[measure].alias(f"{name}_{measure}")
        for measure in ("close", "volume")
        for name in ("stored", "downloaded")
    ]
    return (
        side(downloaded, "downloaded")
        .join(side(stored, "stored"), list(staging.PRICE_KEY), "left")
        .filter(~col("downloaded").eqNullSafe(col("stored")))
        .select(*staging.PRICE_KEY, status.alias("status"), *values)
    )


def indicator_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """The values that replacing staged indicators ``old`` by ``new`` adds, removes or revises."""
    key = ["indicator_code", "year"]
    return differences(
        old.select(*key, "value"), new.select(*key, "value"), key
    ).select(
        *key,
        change_type("added", "removed", "revised").alias("change_type"),
        col("old.value").alias("old_value"),
        col("new.value").alias("new_value"),
    )
