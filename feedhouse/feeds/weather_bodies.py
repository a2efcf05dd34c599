"""Parse the JSON response bodies of both weather providers into a common schema.

The primary sends parallel arrays in local time. The fallback sends nested entries in UTC, with wind
in metres per second. Each parser returns a struct of ``problem`` and ``hours``, one of which is null.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_size,
    bround,
    call_function,
    coalesce,
    col,
    exists,
    format_string,
    isnull,
    lit,
    map_contains_key,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, MapType

from feedhouse.feeds.replies import transport_error
from feedhouse.functions.arrays import let
from feedhouse.functions.strict_json import parse_json_strict
from feedhouse.functions.temporal import text_to_wall_clock, zoned_text_to_local
from feedhouse.schemas import DOUBLE, LOCAL_TIME, TEXT, WEATHER_MEASURES, record

PRIMARY, FALLBACK = "primary", "fallback"

# Only the fallback provider's first entries are current conditions. The rest are forecasts.
FALLBACK_HOURS = 3
KMH_PER_METRE_PER_SECOND = 3.6

# Schemas for the JSON fields that are read, using each provider's own key names.
PRIMARY_MEASURES = ("temperature_2m", "relative_humidity_2m", "wind_speed_10m")
PRIMARY_BODY = record(
    hourly=record(
        time=ArrayType(TEXT), **dict.fromkeys(PRIMARY_MEASURES, ArrayType(DOUBLE))
    )
)
FALLBACK_BODY = record(properties=record(timeseries=ArrayType(TEXT)))
FALLBACK_ENTRY = record(
    time=TEXT, data=record(instant=record(details=MapType(TEXT, DOUBLE)))
)

# Parallel arrays with one element per body entry. A null timestamp marks an entry to skip.
HOURS = record(
    observed_at=ArrayType(LOCAL_TIME),
    **dict.fromkeys(WEATHER_MEASURES, ArrayType(DOUBLE))
)


@cache
def parse_body(fallback_hours: int = FALLBACK_HOURS) -> Column:
    """Parse ``body`` using the format of its ``provider``. Return null for unknown providers."""
    provider, body = col("provider"), col("body")
    parsed = (
        when(transport_error().isNotNull(), _parse_result(transport_error(), lit(None)))
        .when(provider == PRIMARY, _parse_primary(body))
        .otherwise(_parse_fallback(body, fallback_hours))
    )
    return when(provider.isin(PRIMARY, FALLBACK), parsed)


def _parse_result(problem: Column, hours: Column) -> Column:
    def build_result(error_code: Column) -> Column:
        valid_hours = when(error_code.isNull(), hours.cast(HOURS))
        return struct(error_code.alias("problem"), valid_hours.alias("hours"))

    return let(problem, build_result)


def _parse_primary(body: Column) -> Column:
    def validate_hourly(hourly: Column, times: Column) -> Column:
        measures = [hourly[name] for name in PRIMARY_MEASURES]
        sizes = array(*map(array_size, [times, *measures]))
        problem = (
            when(hourly.isNull(), "malformed_body")
            .when(exists(sizes, isnull), "missing_array")
            .when(array_min(sizes) != array_max(sizes), "unequal_arrays")
            .when(exists(times, isnull), "invalid_time")
        )
        measured_times = zip_with(
            times, measures[0], lambda time, temp: when(temp.isNotNull(), time)
        )
        return _parse_result(problem, struct(measured_times, *measures))

    def parse_hourly(hourly: Column) -> Column:
        return let(
            transform(hourly["time"], text_to_wall_clock),
            lambda t: validate_hourly(hourly, t),
        )

    return let(parse_json_strict(body, PRIMARY_BODY)["hourly"], parse_hourly)


def _parse_fallback(body: Column, fallback_hours: int) -> Column:
    def parse_entry(entry_json: Column, index: Column) -> Column:
        # An object and a stringified object read as the same text, but the latter requires escapes.
        path = format_string("$.properties.timeseries[%d].time", index)
        has_time = call_function("get_json_object", body, path).isNotNull()
        return when(
            ~body.contains("\\") | has_time,
            parse_json_strict(entry_json, FALLBACK_ENTRY),
        )

    def flatten_entry(entry: Column) -> Column:
        details = entry["data"]["instant"]["details"]
        return struct(
            zoned_text_to_local(entry["time"]).alias("time"), details.alias("details")
        )

    def get_measured_time(entry: Column) -> Column:
        return when(
            map_contains_key(entry["details"], "air_temperature"), entry["time"]
        )

    def get_wind_speed_kmh(details: Column) -> Column:
        return bround(
            coalesce(details["wind_speed"], lit(0.0)) * KMH_PER_METRE_PER_SECOND, 1
        )

    def validate_entries(entries: Column) -> Column:
        problem = (
            when(entries.isNull(), "malformed_body")
            .when(exists(entries["details"], isnull), "malformed_entry")
            .when(exists(entries["time"], isnull), "invalid_time")
        )
        hours = struct(
            transform(entries, get_measured_time),
            transform(entries["details"], lambda details: details["air_temperature"]),
            transform(entries["details"], lambda details: details["relative_humidity"]),
            transform(entries["details"], get_wind_speed_kmh),
        )
        return _parse_result(problem, hours)

    # Slice the entries before parsing them, so the schema of later entries does not matter.
    raw_entries = F.slice(
        parse_json_strict(body, FALLBACK_BODY)["properties"]["timeseries"],
        1,
        fallback_hours,
    )
    return let(
        transform(transform(raw_entries, parse_entry), flatten_entry), validate_entries
    )
