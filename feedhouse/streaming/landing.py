"""Helpers to read a landing directory as a stream and to replay a stored table through one."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, percentile_approx
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from feedhouse.session import brief_settings, clone_session
from feedhouse.sources.files import FileStore
from feedhouse.sources.scratch import work_folder

# Parquet row group size for replay batches. One row group can hold over a million readings.
PIECE_BYTES = 8 << 20

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Counting the keys for the progress report would cost a lookup for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_landing_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in ``folder`` and its subdirectories as a stream.

    Files must be added atomically, by renaming. ``max_batch_bytes`` splits a backlog into
    micro-batches at file boundaries, so when it is set, rows that must be processed together have
    to be in the same file.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(folder)


def resume(
    writer: DataStreamWriter,
    checkpoint: str,
    every: str | None = None,
    state_partitions: int | None = None,
) -> None:
    """Run a query from its checkpoint until caught up, or indefinitely at the interval ``every``.

    A stateful query commits each of its ``state_partitions`` in every micro-batch. The partition
    count is fixed on the first run and defaults to the session's number of shuffle partitions.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    settings = (
        {"spark.sql.shuffle.partitions": str(state_partitions)}
        if state_partitions
        else {}
    )
    with brief_settings(SparkSession.active(), settings):
        query = (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )
    query.awaitTermination()


def replay(
    rows: DataFrame,
    order_col: str,
    job: Callable[[DataFrame], DataStreamWriter],
    num_batches: int = 3,
    state_partitions: int | None = None,
    state_on_disk: bool = False,
) -> None:
    """Replay a stored table through a streaming job in batches of similar size.

    Batches land in ascending order of ``order_col``, and rows with equal values land together. The
    job stops after each batch and resumes from its checkpoint for the next. Each task reads about
    ``PIECE_BYTES``, so a larger table produces more tasks rather than larger ones. Set
    ``state_on_disk`` if the job's state grows with the table; otherwise it must all fit in the heap.
    """
    spark = rows.sparkSession
    work_dir = work_folder(spark, "replay")
    staging_dir = f"{work_dir}/held"
    landing_dir = f"{work_dir}/landing"
    batched_df = rows.withColumn(
        "delivery", _assign_batch_index(rows, order_col, num_batches)
    )
    # Allow more concurrent writers than there are batches, or each task would sort all its rows.
    with brief_settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(num_batches + 1)}
    ):
        writer = batched_df.write.option("parquet.block.size", PIECE_BYTES)
        writer.partitionBy("delivery").parquet(staging_dir)

    settings = {"spark.sql.files.maxPartitionBytes": str(PIECE_BYTES)}
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    if state_on_disk:
        settings |= _ROCKSDB_STATE_SETTINGS
    session = clone_session(spark, settings)

    file_store = FileStore(spark, work_dir)
    file_store.make_folder(landing_dir)
    for batch_index in range(num_batches):
        if file_store.exists(batch_dir := f"{staging_dir}/delivery={batch_index}"):
            file_store.move(batch_dir, f"{landing_dir}/{batch_index}")
            resume(
                job(read_landing_stream(session, landing_dir, rows.schema)),
                f"{work_dir}/checkpoint",
            )


def _assign_batch_index(rows: DataFrame, order_col: str, num_batches: int) -> Column:
    """Assign a zero-based batch index by quantile of ``order_col``. Nulls go in the last batch."""
    quantiles = percentile_approx(
        order_col, [(n + 1) / num_batches for n in range(num_batches)], accuracy=100
    )
    # Collect as strings so local timestamps round-trip through Python without time zone conversion.
    (values,) = rows.select(quantiles.cast("array<string>")).first()
    bounds = [
        lit(value).cast(rows.schema[order_col].dataType)
        for value in (values or [])[:-1]
    ]
    batch_index = sum(
        ((col(order_col) > bound).cast("int") for bound in bounds), lit(0)
    )
    return coalesce(batch_index, lit(num_batches - 1))
