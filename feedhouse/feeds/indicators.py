"""Normalise the indicator provider's ``[paging, entries]`` responses into yearly values."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    from_json,
    get,
    get_json_object,
    inline,
    isnull,
    lit,
    posexplode,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from feedhouse.feeds.replies import transport_error, with_parsed_fields
from feedhouse.functions.arrays import let
from feedhouse.functions.strict_json import STANDARD_JSON, parse_json_strict
from feedhouse.operators.dedup import deduplicate_by_priority
from feedhouse.schemas import DOUBLE, INDICATORS, TEXT, record

# The two envelope elements have different types, so they are first parsed as strings.
ENVELOPE = ArrayType(TEXT)
ENTRY = record(date=TEXT, value=DOUBLE)

# Digits only, limited to fit a bigint. Quarters, signs and surrounding whitespace do not match.
YEAR = r"\A[0-9]{1,18}\z"


def parse_replies(responses: DataFrame) -> DataFrame:
    """Parse each response into one row with either a ``problem`` or an ``entries`` array.

    An envelope whose second element is missing, null or not an array is valid but has no entries.
    """
    return with_parsed_fields(responses, _parse_body())


@cache
def _parse_body() -> Column:
    body = col("body")

    def parse_entries(entries_json: Column) -> Column:
        # One malformed entry fails the typed array parse, so fall back to lenient per-entry parsing.
        parsed_individually = transform(
            parse_json_strict(entries_json, ArrayType(TEXT)),
            lambda e: from_json(e, ENTRY, STANDARD_JSON),
        )
        return coalesce(
            parse_json_strict(entries_json, ArrayType(ENTRY)), parsed_individually
        )

    def parse_envelope(envelope: Column) -> Column:
        problem = coalesce(transport_error(), when(envelope.isNull(), "malformed_body"))
        # Read as text, an array is indistinguishable from a string containing a JSON array. The
        # body's suffix usually resolves this, which avoids reparsing it for a JSON path lookup.
        ends_in_array = (array_size(envelope) == 2) & body.endswith("]]")
        has_entries = ends_in_array | get_json_object(body, "$[1][0]").isNotNull()
        entries = when(has_entries, parse_entries(get(envelope, 1)))
        return struct(problem.alias("problem"), entries.alias("entries"))

    return let(when(col("ok"), parse_json_strict(body, ENVELOPE)), parse_envelope)


def explode_entries(replies: DataFrame) -> DataFrame:
    """Explode valid replies into one row per entry, without normalising the values."""
    return replies.select("*", posexplode("entries").alias("index", "entry")).select(
        "response_id",
        (col("index") + 1).alias("entry_no"),
        "indicator_code",
        col("entry.date").alias("date_text"),
        "entry.value",
    )


def with_years(replies: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add indicator names and convert the entries that have a year and a value into ``years``.

    Replies for codes missing from the catalog have null ``years`` but are kept for run statistics.
    """

    def to_year(entry: Column, index: Column) -> Column:
        year = struct(
            (index + 1).alias("entry_no"),
            entry["date"].try_cast("long").alias("year"),
            entry["value"].alias("value"),
        )
        return when(entry["value"].isNotNull() & entry["date"].rlike(YEAR), year)

    name_lookup = catalog.select(
        "indicator_code", "indicator_name", lit(True).alias("catalogued")
    )
    years = when(col("catalogued"), array_compact(transform("entries", to_year)))
    enriched_replies = replies.join(name_lookup, "indicator_code", "left")
    return enriched_replies.withColumn("years", years).drop("entries", "catalogued")


def explode_years(replies: DataFrame) -> DataFrame:
    """Explode the ``years`` array into one row per element."""
    rows = replies.select("*", inline("years"))
    return rows.select("response_id", "fetched_at", "entry_no", *INDICATORS.names)


def summarize_runs(replies: DataFrame) -> DataFrame:
    """Aggregate the output of ``with_years`` into load statistics and any failure reason per run."""
    row_count = coalesce(array_size("years"), lit(0))
    runs = replies.groupBy("run_id").agg(
        F.sum(row_count).alias("row_count"),
        count_distinct(when(row_count > 0, col("indicator_code"))).alias("indicators"),
        F.max(array_max("years.year")).alias("latest_year"),
        count("problem").alias("bad_responses"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    has_bad_responses = col("bad_responses") > 0
    is_empty = col("row_count") == 0
    return runs.withColumn(
        "failure", when(has_bad_responses, "bad_response").when(is_empty, "no_rows")
    )


def build_snapshot(replies: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the yearly values of each indicator's latest reply among the successful ``runs``.

    If that reply has no values, the indicator is omitted even if older replies had some.
    Deduplication uses only IDs and timestamps, so only the selected replies' entries are shuffled.
    """
    successful_runs = runs.filter(isnull("failure"))
    candidates = replies.join(successful_runs, "run_id", "left_semi")
    versions = candidates.select("indicator_code", "fetched_at", "response_id")
    latest_versions = deduplicate_by_priority(
        versions, ["indicator_code"], ["fetched_at", "response_id"]
    )
    rows = explode_years(replies.join(latest_versions, "response_id", "left_semi"))
    return rows.select(*INDICATORS.names, col("fetched_at").alias("landed_at"))
