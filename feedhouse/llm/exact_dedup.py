"""Exact deduplication by Grace hashing.

Records are hash-partitioned by content into buckets and spilled. A bucket that fits in memory is
deduplicated with an open-addressing hash table that compares full contents, so a hash collision
never merges different texts. An oversized bucket is salted into slices that fit. Each slice is
deduplicated, spilled again and repartitioned with a different hash at the next level. Rehashing
spreads out distinct texts, while a heavily duplicated text has fewer records at every level.

Each record represents a group of duplicates. Its ``members`` are the records merged into it from
the previous level, and each group's result is propagated through these lists to the documents.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    ceil,
    col,
    explode,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    struct,
    when,
    xxhash64,
)

from feedhouse.llm.arrays import lists_from_offsets, lengths_to_offsets
from feedhouse.llm.corpus import (
    Store,
    document_key,
    select_documents_by_key,
    sanitize_text,
    workspace,
)
from feedhouse.llm.tasks import map_batches, map_groups, get_column_type
from feedhouse.sources.scratch import materialize

# Well below a task's memory limit: many small buckets per task keep the load balanced.
BUCKET_BYTES = 2 << 20

_RECORD_OVERHEAD_BYTES = 128


def exact_duplicates(
    documents: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Group texts that are identical after ASCII lowercasing, marking the largest id as kept.

    Returns one row per input row with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``, the digest of the lowercased text. A task holds ``bucket_bytes`` of text at a
    time, or eight texts if those take more space.

    Null text is treated as empty, and null ids sort first. Duplicate rows each count towards
    ``group_size``, and are all ``kept`` if their id is. Empty input produces empty output, and
    other columns are ignored.
    """
    return _dedup_results(documents, bucket_bytes).select(
        "key.doc_id",
        col("outcome.best.doc_id").alias("keep_id"),
        col("outcome.copies").alias("group_size"),
        col("key.doc_id").eqNullSafe(col("outcome.best.doc_id")).alias("kept"),
        col("outcome.digest").alias("text_sha256"),
    )


def drop_exact_duplicates(
    documents: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return exactly one row per ``exact_duplicates`` group, with all columns unchanged."""
    results = _dedup_results(documents, bucket_bytes)
    return select_documents_by_key(
        documents, results.filter(col("key") == col("outcome.best"))
    )


def first_occurrence_indices(
    contents: Sequence[bytes], hashes: Sequence[int]
) -> np.ndarray:
    """Return the index of each value's first occurrence, using a linear-probing hash table."""
    mask = (2 << len(contents).bit_length()) - 1
    slots = [-1] * (mask + 1)
    first_indices = np.empty(len(contents), np.int64)
    for index, (content, content_hash) in enumerate(zip(contents, hashes, strict=True)):
        slot = content_hash & mask
        while slots[slot] >= 0 and contents[slots[slot]] != content:
            slot = (slot + 1) & mask
        if slots[slot] < 0:
            slots[slot] = index
        first_indices[index] = slots[slot]
    return first_indices


def _dedup_results(documents: DataFrame, bucket_bytes: int) -> DataFrame:
    """Return each row's ``key`` and the ``outcome`` of its duplicate group."""
    if bucket_bytes < 8:
        raise ValueError("a bucket needs at least 8 bytes")
    member = struct(
        lit(None).cast("long").alias("record"),
        lit(1).cast("long").alias("copies"),
        document_key().alias("best"),
    )
    rows = documents.select(sanitize_text(), member.alias("member"))
    schema = f"content binary, members array<{get_column_type(rows, 'member')}>, settled boolean"
    with workspace(documents.sparkSession) as store:
        merger = _RecursiveBucketMerger(store, schema, bucket_bytes)
        results = merger.resolve(map_batches(rows, _merge_batch, schema), depth=0)
        return materialize(results.select(col("member.best").alias("key"), "outcome"))


@dataclass(frozen=True)
class _RecursiveBucketMerger:
    store: Store
    schema: str
    bucket_bytes: int

    def resolve(self, merged: DataFrame, depth: int) -> DataFrame:
        """Merge recursively and return each ``member`` with the ``outcome`` of its final group."""
        records = self._spill(merged)
        outcome = struct("copies", "best", "digest").alias("outcome")
        resolved = records.filter("settled").select("members", outcome)
        pending = records.filter("NOT settled")
        if total_bytes := pending.agg(F.sum("bytes")).first()[0]:
            next_level = self.resolve(
                self._merge_buckets(pending, total_bytes, depth), depth + 1
            )
            propagated = pending.join(
                next_level.select("member.record", "outcome"), "record"
            )
            resolved = resolved.union(propagated.select("members", "outcome"))
        return resolved.select(explode("members").alias("member"), "outcome")

    def _spill(self, merged: DataFrame) -> DataFrame:
        size = length("content").cast("long") + _RECORD_OVERHEAD_BYTES
        copies = aggregate(
            "members.copies", lit(0).cast("long"), lambda acc, x: acc + x
        )
        return self.store(
            merged.select(
                monotonically_increasing_id().alias("record"),
                "members",
                "settled",
                copies.alias("copies"),
                array_max("members.best").alias("best"),
                sha2("content", 256).alias("digest"),
                # Cap the size so a bucket fits several records, or long duplicates never merge.
                least(size, lit(self.bucket_bytes // 8)).alias("bytes"),
                when(~col("settled"), col("content")).alias("content"),
            )
        )

    def _merge_buckets(
        self, records: DataFrame, total_bytes: int, depth: int
    ) -> DataFrame:
        target_bytes = self.bucket_bytes / 2
        fan_out = math.ceil(total_bytes / target_bytes)
        records = records.withColumn(
            "bucket", pmod(xxhash64("digest", lit(depth)), fan_out)
        )
        oversized = (
            records.groupBy("bucket")
            .agg(F.sum("bytes").alias("load"))
            .filter(col("load") > self.bucket_bytes)
            .select("bucket", ceil(col("load") / target_bytes).alias("slices"))
        )
        salt = pmod(xxhash64("record", lit(depth)), col("slices"))
        salted = records.join(self.store(oversized), "bucket", "left").select(
            struct("bucket", salt.alias("slice")).alias("part"),
            "content",
            struct("record", "copies", "best").alias("member"),
        )
        return map_groups(salted, ["part"], _merge_bucket, self.schema)


def _merge_batch(batch: pa.RecordBatch) -> tuple:
    return _merge(
        pc.ascii_lower(batch["text"]).cast(pa.binary()), batch["member"], settled=False
    )


def _merge_bucket(bucket: pa.RecordBatch) -> tuple:
    is_unsalted = not bucket["part"][0]["slice"].is_valid
    return _merge(bucket["content"], bucket["member"], settled=is_unsalted)


def _merge(contents: pa.Array, members: pa.Array, settled: bool) -> tuple:
    texts = contents.to_numpy(zero_copy_only=False)
    first_indices = first_occurrence_indices(
        texts, list(map(xxhash.xxh3_64_intdigest, texts))
    )
    unique_indices, sizes = np.unique(first_indices, return_counts=True)
    grouped = lists_from_offsets(
        members.take(np.argsort(first_indices)), lengths_to_offsets(sizes)
    )
    return contents.take(unique_indices), grouped, np.full(len(unique_indices), settled)
