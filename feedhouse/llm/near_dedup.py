"""Near-duplicate detection using LSH banding over SetSketch registers.

1. Sketch every text, and collapse texts with identical shingle sets into one node.
2. Assign nodes whose registers match in a band to the same bucket.
3. Compare each node with one hub, the best-connected node in its buckets. This resolves a cluster
   of near duplicates in a linear number of comparisons.
4. Compare unresolved nodes exhaustively: within each bucket, every node outside the hub's group is
   compared with every other node, in tiles of bounded size. No bucket is capped or skipped.
5. Take the connected components of the verified edges as the duplicate groups.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from feedhouse.llm import setsketch
from feedhouse.llm.arrays import strings_from_offsets
from feedhouse.llm.corpus import (
    Store,
    document_key,
    select_documents_by_key,
    sanitize_text,
    workspace,
)
from feedhouse.llm.graph import with_components
from feedhouse.llm.near_links import BOTH_SIDES, SimilarityConfig, find_verified_links
from feedhouse.llm.shingles import build_shingle_sets
from feedhouse.llm.tasks import map_batches, get_column_type
from feedhouse.sources.scratch import materialize

BLOCK_BYTES = 2 << 20

# Per-node overhead added to the text size when sizing blocks. Bounds the number of pairs per tile.
_ASSIGNMENT_BYTES = 3 << 10


def near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Group transitively connected near duplicates, marking the smallest id as kept.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.
    The threshold is inclusive. Each tile compares two blocks of about ``block_bytes`` of text.

    Text that is null or has no words matches nothing. Null ids sort last, so ``component_id`` is
    null only if the group has no other id. Duplicate rows get identical results. Empty input
    produces empty output, and other columns are ignored.
    """
    return _find_duplicate_groups(documents, similarity, block_bytes).select(
        "key.doc_id",
        col("size").alias("n_shingles"),
        col("leader.doc_id").alias("component_id"),
        col("key.doc_id").eqNullSafe(col("leader.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return exactly one row per ``near_duplicates`` group, with all columns unchanged."""
    groups = _find_duplicate_groups(documents, similarity, block_bytes)
    return select_documents_by_key(
        documents, groups.filter(col("key") == col("leader"))
    )


def _find_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Return each row's ``key``, shingle count (``size``) and canonical key (``leader``)."""
    texts = documents.select(document_key(), sanitize_text())
    min_key = min_by("key", struct(isnull("key.doc_id"), "key"))
    schema = f"key {get_column_type(texts, 'key')}, digest binary, size long, bytes long, registers binary"
    with workspace(documents.sparkSession) as store:
        sketches = store(
            map_batches(texts, partial(_compute_sketches, similarity), schema)
        )
        nodes = store(
            sketches.filter("size > 0")
            .groupBy("digest", "size")
            .agg(
                min_key.alias("key"),
                *[F.max(c).alias(c) for c in ("bytes", "registers")],
            )
            .withColumn("node", monotonically_increasing_id())
        )
        members = store(
            _with_hubs(store(_candidate_buckets(nodes, similarity, store)), store)
        )
        candidates = store(
            nodes.join(members.select("node").distinct(), "node")
            .join(texts.dropDuplicates(["key"]), "key")
            .select("node", "size", "registers", "text")
        )

        hub_edges = store(
            find_verified_links(_hub_tile_assignments(members), candidates, similarity)
        )
        assignments = _unresolved_tile_assignments(
            store(_with_labels(members, hub_edges)), block_bytes, store
        )
        edges = store(find_verified_links(assignments, candidates, similarity)).union(
            hub_edges
        )

        components = store(
            with_components(nodes.select("node", "digest", "key"), edges, store)
        )
        canonical_keys = store(
            components.groupBy("component").agg(min_key.alias("leader"))
        )
        digest_lookup = components.join(canonical_keys, "component").select(
            "digest", "leader"
        )
        return materialize(
            sketches.join(digest_lookup, "digest", "left").select(
                "key", "size", coalesce("leader", "key").alias("leader")
            )
        )


def _compute_sketches(similarity: SimilarityConfig, batch: pa.RecordBatch) -> tuple:
    shingle_sets = build_shingle_sets(batch["text"], similarity.shingle_words)
    registers = setsketch.compute_sketches(shingle_sets, similarity.registers)
    return (
        batch["key"],
        list(map(xxhash.xxh3_128_digest, shingle_sets)),
        list(map(len, shingle_sets)),
        pc.binary_length(batch["text"]),
        strings_from_offsets(
            registers.ravel(), np.arange(len(shingle_sets) + 1) * similarity.registers
        ),
    )


def _candidate_buckets(
    nodes: DataFrame, similarity: SimilarityConfig, store: Store
) -> DataFrame:
    """Assign nodes to LSH buckets, dropping singletons and adding the bucket size as ``crowd``."""
    band_bytes = similarity.band_width * setsketch.REGISTER.itemsize
    band_values = substring("registers", col("band") * band_bytes + 1, band_bytes)
    banded = nodes.withColumn(
        "band", explode(lit(list(range(similarity.bands))))
    ).select("node", "bytes", "band", xxhash64("band", band_values).alias("bucket"))
    bucket_sizes = (
        banded.groupBy("bucket").agg(count("*").alias("crowd")).filter("crowd > 1")
    )
    return banded.join(store(bucket_sizes), "bucket")


def _with_hubs(members: DataFrame, store: Store) -> DataFrame:
    """Add each bucket's ``hub``: the member whose buckets have the largest total size."""
    hub_scores = members.groupBy("node").agg(F.sum("crowd").alias("company"))
    hubs = (
        members.join(hub_scores, "node")
        .groupBy("bucket")
        .agg(F.max(struct("company", "node")).alias("hub"))
    )
    return members.join(store(hubs), "bucket").drop("crowd")


def _hub_tile_assignments(members: DataFrame) -> DataFrame:
    """Build one tile per node, pairing it with its highest-scoring hub and skipping self-pairs."""
    return (
        members.groupBy(col("node").alias("tile"))
        .agg(F.max("hub")["node"].alias("hub"))
        .filter(col("tile") != col("hub"))
        .select("tile", posexplode(array("tile", "hub")).alias("side", "node"))
        .withColumns({"label": col("node"), "band": lit(0)})
    )


def _with_labels(members: DataFrame, hub_edges: DataFrame) -> DataFrame:
    """Label nodes by their matched hub, marking them ``settled`` if the bucket's hub shares it."""
    label = coalesce("linked_to", "node")
    return (
        members.withColumn("hub", col("hub.node"))
        .join(hub_edges.toDF("node", "linked_to"), "node", "left")
        .join(hub_edges.toDF("hub", "hub_linked_to"), "hub", "left")
        .withColumns(
            {"label": label, "settled": label == coalesce("hub_linked_to", "hub")}
        )
        .select("bucket", "band", "node", "bytes", "label", "settled")
    )


def _unresolved_tile_assignments(
    members: DataFrame, block_bytes: int, store: Store
) -> DataFrame:
    """Split each bucket into blocks and build a tile for every pair with an unresolved block.

    Unresolved blocks are numbered first.
    """
    load = least((col("bytes") + _ASSIGNMENT_BYTES) / block_bytes, lit(1.0))
    is_resolved = col("settled")
    block_counts = (
        members.groupBy("bucket")
        .agg(
            ceil(F.sum(when(~is_resolved, load).otherwise(0))).alias("open_blocks"),
            ceil(F.sum(when(is_resolved, load).otherwise(0))).alias("settled_blocks"),
        )
        .filter("open_blocks > 0")
    )
    num_unresolved = col("open_blocks")
    num_resolved = col("settled_blocks")
    node_hash = xxhash64("node")
    resolved_block_id = num_unresolved + pmod(node_hash, num_resolved)
    block_id = when(is_resolved, resolved_block_id).otherwise(
        pmod(node_hash, num_unresolved)
    )
    num_tiles = when(is_resolved, num_unresolved).otherwise(
        num_unresolved + num_resolved
    )
    block, other = col("block"), col("other")
    return (
        members.join(store(block_counts), "bucket")
        .withColumn("block", block_id)
        .withColumn("other", explode(sequence(lit(0), num_tiles - 1)))
        .select(
            xxhash64("bucket", least(block, other), greatest(block, other)).alias(
                "tile"
            ),
            when(block == other, BOTH_SIDES)
            .otherwise((block > other).cast("int"))
            .alias("side"),
            "node",
            "label",
            "band",
        )
    )
