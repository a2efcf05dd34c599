"""Near-duplicate detection for embeddings using an epsilon grid order join.

See Böhm et al., "Epsilon Grid Order" (SIGMOD 2001). Two unit vectors meet a cosine similarity
threshold if and only if they are within some distance epsilon, and projecting onto orthogonal axes
never increases that distance. Vectors are therefore sorted by cell in an epsilon-wide grid over the
leading principal axes. The sorted sequence is self-joined by recursively splitting it into
intervals and pruning interval pairs whose bounding boxes are more than epsilon apart.

The join is exact, but the speedup depends on the data. Pruning works well when a few axes explain
most of the variance or the threshold is high, and poorly when the vectors are isotropic.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    exists,
    explode,
    floor,
    forall,
    greatest,
    lit,
    mode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from feedhouse.llm.corpus import Store, workspace
from feedhouse.llm.graph import with_components
from feedhouse.llm.grid_order import (
    Sequence,
    epsilon_for,
    join_sequences,
    matrices_by_dimension,
)
from feedhouse.llm.tasks import map_column, map_groups, map_tasks
from feedhouse.operators.ordering import number_rows
from feedhouse.sources.scratch import materialize

# Number of subintervals that each interval of blocks is split into per level.
_FAN_OUT = 16
# Maximum blocks per tile side, and maximum vector elements across all blocks in a tile.
_MAX_TILE_SIDE = 16
_MAX_TILE_VALUES = 1 << 23


def embedding_duplicates(
    embeddings: DataFrame, threshold: float = 0.9, axes: int = 8, block_rows: int = 4096
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity is at least ``threshold`` in double precision.

    Returns ``vec_id``, ``n_links`` (the number of other rows linked), ``component_id`` (the
    smallest id in the connected component) and ``kept`` for every input row. Blocks contain
    ``block_rows`` vectors. A task holds up to about eight million vector elements at a time, or
    two blocks if that is larger.

    Null, empty and zero vectors, and those with null or non-finite elements, are never linked.
    Vectors of different dimensions are not linked to each other. Identical valid vectors are always
    linked, including in duplicate rows. ``component_id`` is null only if every id in the component
    is null. Empty input returns an empty DataFrame, and other columns are ignored.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = is_finite & exists("embedding", lambda value: value != 0)
    vectors = embeddings.select(
        "vec_id", when(is_valid, col("embedding")).alias("vector")
    )

    with workspace(embeddings.sparkSession) as store:
        distinct = store(
            vectors.filter("vector IS NOT NULL")
            .groupBy("vector")
            .agg(count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        )
        points = _with_grid_order(distinct, axes, epsilon_for(threshold), store)
        matches = store(_join_blocks(points, threshold, block_rows, store))

        link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
        nodes = points.select("node", "copies", "first_id")
        components = store(
            with_components(nodes, matches.select("node", "linked_to"), store)
            .join(link_counts, "node", "left")
            .withColumn("n_links", col("copies") - 1 + coalesce("links", lit(0)))
        )
        min_ids = store(
            components.groupBy("component").agg(F.min("first_id").alias("leader"))
        )
        joined = components.join(min_ids, "component").join(
            points.select("node", "vector"), "node"
        )
        results = materialize(joined.select("vector", "n_links", "leader"))

    component_id = coalesce("leader", "vec_id")
    return vectors.join(results, "vector", "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def principal_axes(vectors: DataFrame, num_axes: int) -> np.ndarray:
    """Return the leading principal axes of the normalized ``vector`` values, as matrix columns.

    Only vectors with the most common dimension are used. Moments are summed on the executors, so
    only a single moment matrix is collected to the driver.
    """
    dim = vectors.agg(mode(F.size("vector"), deterministic=True)).first()[0] or 1

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        sums = np.zeros((dim + 1, dim + 1))
        for batch in batches:
            for _, matrix in matrices_by_dimension(batch["vector"]):
                augmented = np.column_stack(
                    [np.ones(len(matrix)), _normalize_rows(matrix)]
                )
                sums += augmented.T @ augmented
        yield np.flatnonzero(sums), sums[sums != 0]

    filtered = vectors.select("vector").filter(F.size("vector") == dim)
    cells = (
        map_tasks(filtered, sum_moments, "cell long, part double")
        .groupBy("cell")
        .sum("part")
    )
    indices, sums = (column.to_numpy() for column in cells.toArrow().columns)
    moments = np.zeros((dim + 1, dim + 1))
    moments.flat[indices] = sums
    moments /= max(moments[0, 0], 1)
    _, eigenvectors = np.linalg.eigh(
        moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    )
    return eigenvectors[:, ::-1][:, :num_axes]


def candidate_block_pairs(boxes: DataFrame, epsilon: float) -> DataFrame:
    """Return pairs ``a`` <= ``b`` of 0-based block ids whose bounding boxes are within ``epsilon``.

    Starting from the full sequence paired with itself, each level splits the remaining interval
    pairs and prunes those whose bounding boxes are too far apart.
    """
    num_blocks, num_axes = boxes.agg(count("*"), F.max(F.size("low"))).first()
    spans = [1]
    while spans[-1] * _FAN_OUT < num_blocks:
        spans.append(spans[-1] * _FAN_OUT)

    def sum_squared_gaps(low: str, high: str) -> Column:
        gaps = zip_with(low, high, lambda x, y: greatest(x - y, lit(0.0)))
        return aggregate(gaps, lit(0.0), lambda acc, x: acc + x * x)

    pairs = boxes.sparkSession.range(1).select(
        col("id").alias("a"), col("id").alias("b")
    )
    for span in reversed(spans):
        interval = floor(col("block") / span)
        intervals = boxes.groupBy(interval).agg(
            *_bounding_box("low", "high", num_axes or 1)
        )
        for side in "ab":
            subintervals = sequence(
                col(side) * _FAN_OUT, (col(side) + 1) * _FAN_OUT - 1
            )
            pairs = pairs.withColumn(side, explode(subintervals))
            pairs = pairs.join(
                intervals.toDF(side, f"{side}_low", f"{side}_high"), side
            )
        is_near = (
            sum_squared_gaps("a_low", "b_high") + sum_squared_gaps("b_low", "a_high")
            <= epsilon**2
        )
        pairs = pairs.filter(is_near & (col("a") <= col("b"))).select("a", "b")
    return pairs


def assign_blocks_to_tiles(pairs: DataFrame, side: int) -> DataFrame:
    """Group block pairs into square tiles, returning ``patch`` (tile id), ``block`` and ``partners``.

    Each block is then shuffled once for up to ``side`` partners, and a tile holds at most
    ``2 * side`` blocks, even if every block pair is a candidate.
    """
    tile = struct(*[floor(col(column) / side).alias(column) for column in "ab"])
    right_block = when(col("block") == col("a"), col("b"))
    return (
        pairs.withColumn("block", explode(array("a", "b")))
        .groupBy(tile.alias("patch"), "block")
        .agg(collect_set(right_block).alias("partners"))
    )


def _with_grid_order(
    vectors: DataFrame, num_axes: int, epsilon: float, store: Store
) -> DataFrame:
    """Add projected ``coordinates`` and a 1-based ``node`` id in grid cell order."""
    basis = principal_axes(vectors, num_axes)

    def project(batch: pa.Array) -> list:
        coordinates = np.zeros((len(batch), basis.shape[1]))
        for indices, matrix in matrices_by_dimension(batch):
            # Truncating on a dimension mismatch is safe: dropping elements never adds distance.
            coordinates[indices] = (
                _normalize_rows(matrix)[:, : len(basis)] @ basis[: matrix.shape[1]]
            )
        return list(coordinates)

    coordinates = map_column(col("vector"), project, "array<double>")
    cells = transform("coordinates", lambda value: floor(value / epsilon))
    sort_keys = [cells, "coordinates", xxhash64("vector")]
    return number_rows(
        store(vectors.withColumn("coordinates", coordinates)), sort_keys, "node"
    )


def _join_blocks(
    points: DataFrame, threshold: float, block_rows: int, store: Store
) -> DataFrame:
    sizes = points.agg(F.max(F.size("coordinates")), F.max(F.size("vector"))).first()
    num_axes, max_dim = (size or 1 for size in sizes)
    members = sort_array(
        collect_list(struct("node", "copies", "coordinates", "vector"))
    )
    blocks = store(
        points.groupBy(floor((col("node") - 1) / block_rows).alias("block")).agg(
            *_bounding_box("coordinates", "coordinates", num_axes),
            members.alias("members"),
        )
    )
    pairs = store(candidate_block_pairs(blocks.drop("members"), epsilon_for(threshold)))
    assignments = assign_blocks_to_tiles(
        pairs, _choose_tile_side(pairs, block_rows * max_dim)
    )
    tiled_blocks = assignments.join(blocks.select("block", "members"), "block")
    schema = "node long, links long, linked_to long"
    return map_groups(tiled_blocks, ["patch"], partial(_join_tile, threshold), schema)


def _choose_tile_side(pairs: DataFrame, values_per_block: int) -> int:
    """Return the largest tile side that fits the memory budget and still gives each core a tile."""
    parallel_limit = math.isqrt(
        pairs.count() // pairs.sparkSession.sparkContext.defaultParallelism
    )
    return max(
        min(parallel_limit, _MAX_TILE_VALUES // (2 * values_per_block), _MAX_TILE_SIDE),
        1,
    )


def _join_tile(threshold: float, seats: pa.RecordBatch) -> np.ndarray:
    blocks = [Sequence.by_length(members.values) for members in seats["members"]]
    blocks_by_id = dict(zip(seats["block"].to_pylist(), blocks))
    matches = [
        np.stack(join_sequences(left[dim], right[dim], threshold))
        for left, partner_ids in zip(blocks, seats["partners"].to_pylist())
        for right in map(blocks_by_id.get, partner_ids)
        for dim in left.keys() & right.keys()
    ]
    return np.hstack([np.empty((3, 0), np.int64), *matches])


def _bounding_box(low: str, high: str, num_axes: int) -> list[Column]:
    return [
        array([F.min(col(low)[axis]) for axis in range(num_axes)]).alias("low"),
        array([F.max(col(high)[axis]) for axis in range(num_axes)]).alias("high"),
    ]


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
