"""Import raw data from a lake written without explicit schemas, for example by pandas."""

import logging

from feedhouse.errors import EmptyFeedError
from feedhouse.models.staging import FEED_KEYS
from feedhouse.sources.drift import read_parquet_with_schema_drift
from feedhouse.sources.lake import Lake

log = logging.getLogger(__name__)


def import_dataset(feed: str, source_path: str, lake: Lake) -> None:
    """Copy a feed's Parquet files from ``source_path`` into the lake, cast to the lake's schema.

    Dates present in the source overwrite those in the lake. The source is not modified. Raises
    ``EmptyFeedError`` before writing if no source row has all of the feed's key columns populated.
    """
    table = lake.table(feed)
    df = read_parquet_with_schema_drift(lake.spark, source_path, table.schema)
    if df.dropna(subset=list(FEED_KEYS[feed])).isEmpty():
        raise EmptyFeedError(f"{source_path} holds no {feed}")
    table.overwrite(df)
    log.info("%s: copied %s to %s", feed, source_path, table.path)
