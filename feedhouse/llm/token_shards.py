"""Read and write a corpus as a single stream of token ids in Simple-8b shards.

A token folder contains the shards, whose names sort in stream order, and a Parquet table named
``index``. Each index row covers a few megabytes of consecutive documents and records their ids,
lengths and location. Spark commits the index last, so its presence marks the folder as complete.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from feedhouse.llm import arrays
from feedhouse.llm.corpus import sanitize_text
from feedhouse.llm.shard_file import ShardWriter, read_ids
from feedhouse.llm.tasks import map_tasks, get_column_type
from feedhouse.llm.tokenizing import TextEncoder
from feedhouse.sources.files import FileStore


def write_token_shards(
    documents: DataFrame,
    encoder: TextEncoder,
    folder: str,
    end_id: int,
    shard_ids: int = 1 << 27,
) -> None:
    """Tokenize each text in full, append ``end_id`` and write shards in ascending ``doc_id`` order.

    ``folder`` must be new or empty, and on a file system PyArrow can access from the executors.
    Each task writes one range partition and rolls over to a new shard after ``shard_ids`` tokens.
    Documents never span shards. Task retries are idempotent.

    A null or empty text produces only the end id. Null document ids sort first. Rows with duplicate
    ids are all written, ordered by a hash of their text. Empty input produces an empty index. Other
    columns are ignored.
    """
    spark = documents.sparkSession
    file_store = FileStore(spark, folder)
    if file_store.names(folder):
        raise FileExistsError(f"{folder} is not empty")
    file_store.make_folder(folder)

    sort_keys = ["doc_id", "tie_break"]
    sorted_docs = (
        documents.select("doc_id", sanitize_text())
        .withColumn("tie_break", xxhash64("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    write_fn = partial(
        _write_range, broadcast_encoder, file_store.uri(folder), end_id, shard_ids
    )
    schema = (
        "range int, start_in_range long, shard string, start_in_shard long, ids long,"
        f" doc_ids array<{get_column_type(documents, 'doc_id')}>, lengths array<long>"
    )
    map_tasks(sorted_docs, write_fn, schema).write.parquet(f"{folder}/index")


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document, with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's offset in the token stream. ``ids`` includes the end id and is
    packed as little-endian unsigned 32-bit integers, the binary format data loaders expect.
    """
    index = spark.read.parquet(f"{folder}/index")
    # This unpartitioned window is safe: it has only one row per writer task.
    token_offset = F.sum("ids").over(Window.orderBy("range")) - col("ids")
    range_starts = (
        index.groupBy("range")
        .agg(F.sum("ids").alias("ids"))
        .select("range", token_offset.alias("range_start"))
    )
    # The index is much smaller than the shards, so its size alone would give too few partitions.
    num_partitions = max(len(index.inputFiles()), spark.sparkContext.defaultParallelism)
    segments = index.join(range_starts, "range").repartition(num_partitions)
    id_type = index.schema["doc_ids"].dataType.elementType.simpleString()
    read_fn = partial(_read_segments, FileStore(spark, folder).uri(folder))
    return map_tasks(
        segments, read_fn, f"doc_id {id_type}, start long, n_tokens long, ids binary"
    )


def _write_range(
    encoder: Broadcast,
    folder: str,
    end_id: int,
    shard_ids: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list]:
    partition_id = TaskContext.get().partitionId()
    shard_names = (f"tokens-{partition_id:07d}-{part:05d}.s8b" for part in count())
    writer, tokens_written = None, 0
    for batch in batches:
        if writer is None:
            shard_name = next(shard_names)
            writer = ShardWriter(f"{folder}/{shard_name}")
        ids, offsets = encoder.value.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        bounds = np.array([0, len(batch)])
        location = [
            [partition_id],
            [tokens_written],
            [shard_name],
            [writer.size],
            [len(ids)],
        ]
        writer.append(ids)
        tokens_written += len(ids)
        if writer.size >= shard_ids:
            writer.finish()
            writer = None
        yield [
            *location,
            arrays.lists_from_offsets(batch["doc_id"], bounds),
            [np.diff(offsets) + 1],
        ]
    if writer is not None:
        writer.finish()


def _read_segments(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in batches:
        for segment in batch.to_pylist():
            shard_path = f"{folder}/{segment['shard']}"
            ids = read_ids(shard_path, segment["start_in_shard"], segment["ids"])
            offsets = arrays.lengths_to_offsets(segment["lengths"])
            yield [
                segment["doc_ids"],
                segment["range_start"] + segment["start_in_range"] + offsets[:-1],
                segment["lengths"],
                arrays.strings_from_offsets(ids.astype("<u4"), offsets),
            ]
