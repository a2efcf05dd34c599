"""Response parsing helpers shared by all providers.

Parsers return one row per reply with a ``problem`` column, which is null for valid replies.
A malformed body therefore never fails a job and is never silently dropped.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, isnotnull, isnull, when

log = logging.getLogger(__name__)


def transport_error() -> Column:
    """Return the error code for a failed request or missing body, or null otherwise."""
    return when(~col("ok"), "request_failed").when(isnull("body"), "no_body")


def with_parsed_fields(responses: DataFrame, parsed: Column) -> DataFrame:
    """Replace ``ok`` and ``body`` with the fields of the struct ``parsed``.

    The struct is unpacked with a generator to block predicate pushdown. With a plain projection,
    Spark would push downstream filters below it and parse each body again to evaluate them.
    """
    return responses.select("*", inline(array(parsed))).drop("ok", "body")


def log_invalid_replies(replies: DataFrame, feed: str) -> dict[str, int]:
    """Log and return the number of invalid replies per failure reason."""
    invalid_replies = replies.filter(isnotnull("problem"))
    counts = dict(sorted(invalid_replies.groupBy("problem").count().collect()))
    if counts:
        log.warning("%s: %d unusable replies: %s", feed, sum(counts.values()), counts)
    return counts
