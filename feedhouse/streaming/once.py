"""Streaming deduplication and an idempotent sink, for emitting each key exactly once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    expr,
    posexplode,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter

from feedhouse.errors import ForeignStreamError
from feedhouse.sources.files import FileStore

# Spark stores the query ID in the checkpoint and sets this property on each micro-batch's jobs.
_QUERY_ID_PROPERTY = "sql.streaming.queryId"


def deduplicate_stream(
    df: DataFrame, keys: Sequence[str], slot_col: str | None = None, num_slots: int = 1
) -> DataFrame:
    """Emit one row per key, in the micro-batch where it first appears. Requires update output mode.

    ``dropDuplicates`` would shuffle every duplicate of a key to one task, whereas an aggregation
    combines them map-side. If one of the ``keys`` has a watermark, older keys are evicted.

    ``slot_col`` names an additional key column holding integers in ``[0, num_slots)``. Keys that
    differ only in that column share a state row, which is much cheaper than one row each.
    """
    value_cols = [name for name in df.columns if name not in (*keys, slot_col)]

    def aggregate_slot(slot_index: int) -> Column:
        slot_filter = f"FILTER (WHERE `{slot_col}` = {slot_index})" if slot_col else ""
        first_values = [
            expr(f"first(`{name}`) {slot_filter}").alias(name) for name in value_cols
        ]
        return struct(
            *first_values, expr(f"min(_batch_time) {slot_filter}").alias("_arrived")
        )

    slot_aggregates = array(*map(aggregate_slot, range(num_slots)))
    # In a stream, current_timestamp() is the micro-batch timestamp, which is stable across retries.
    return (
        df.withColumn("_batch_time", current_timestamp())
        .groupBy(*keys)
        .agg(slot_aggregates.alias("_places"), F.max("_batch_time").alias("_latest"))
        .select(
            *keys, "_latest", posexplode("_places").alias(slot_col or "_slot", "_first")
        )
        .filter(col("_first._arrived") == col("_latest"))
        .select(
            *(f"_first.`{name}`" if name in value_cols else name for name in df.columns)
        )
    )


def append_batches(updates_df: DataFrame, path: str) -> DataStreamWriter:
    """Append a stream to a Parquet table in update mode, which Spark's file sink does not support.

    Each micro-batch is committed to a ``batch=<id>`` directory with a single rename. A batch that
    is retried after a restart leaves an existing directory unchanged, as readers may already have
    seen it. Batch IDs restart from zero with a new checkpoint, so the table records which query
    owns it, and any other query fails with ``ForeignStreamError``.
    """
    file_store = FileStore(updates_df.sparkSession, path)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        _claim_output_path(
            file_store,
            path,
            batch_df.sparkSession.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY),
        )
        batch_dir = f"{path}/batch={batch_id}"
        with file_store.temporary_folder(path, "_pending") as staging_dir:
            batch_df.write.parquet(f"{staging_dir}/rows")
            if not file_store.exists(batch_dir):
                file_store.move(f"{staging_dir}/rows", batch_dir)

    return updates_df.writeStream.outputMode("update").foreachBatch(append_batch)


def _claim_output_path(file_store: FileStore, path: str, query_id: str) -> None:
    marker_path = f"{path}/_stream.json"
    if not file_store.exists(marker_path):
        file_store.write_json(marker_path, {"id": query_id})
    if (owner := file_store.read_json(marker_path)["id"]) != query_id:
        raise ForeignStreamError(
            f"{path} belongs to stream {owner}: resume from its checkpoint or write to a new table"
        )
