"""K-means on standardised features, with rank-based initialisation that needs no random seed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    floor,
    lit,
    stddev_pop,
    struct,
)

from feedhouse.operators.ordering import number_rows

# A standard deviation below this fraction of a feature's absolute mean is only rounding error.
_ZERO_SPREAD_TOLERANCE = 1e-12

Point = Sequence[float]


def k_means(
    df: DataFrame,
    features: Sequence[str],
    init_order: Sequence[str],
    num_clusters: int,
    tolerance: float = 1e-3,
    max_iterations: int = 30,
) -> DataFrame:
    """Add a zero-based ``cluster_id`` by running k-means on features scaled to unit variance.

    The initial clusters are equal-sized buckets of ``init_order``, and no iteration increases the
    within-cluster variance. Each iteration is one aggregation that collects only the centroids.
    Converges once no centroid moves by a squared distance greater than ``tolerance``.
    """
    ranked_df = number_rows(df, init_order, "_rank")
    stat_exprs = [struct(stddev_pop(name), avg(name)) for name in features]
    row_count, *feature_stats = ranked_df.agg(count("*"), *stat_exprs).first()
    weights = [
        stddev**-2 if row_count and stddev > _ZERO_SPREAD_TOLERANCE * abs(mean) else 0.0
        for stddev, mean in feature_stats
    ]

    def squared_distance(left: Sequence, right: Point) -> Column | float:
        return sum(
            (a - b) * (a - b) * weight for a, b, weight in zip(left, right, weights)
        )

    def find_nearest_cluster(centroids: Mapping[int, Point]) -> Column:
        point = [col(name) for name in features]
        candidates = [
            struct(
                squared_distance(point, centroid).alias("distance"),
                lit(i).alias("cluster"),
            )
            for i, centroid in centroids.items()
        ]
        return array_min(array(*candidates))["cluster"]

    def compute_centroids(assignment: Column) -> dict[int, Point]:
        means = ranked_df.groupBy(assignment).agg(*map(avg, features)).collect()
        return {i: centroid for i, *centroid in means}

    assignment = floor((col("_rank") - 1) * num_clusters / max(row_count, 1)).cast(
        "int"
    )
    centroids = compute_centroids(assignment)
    for _ in range(max_iterations if centroids else 0):
        assignment = find_nearest_cluster(centroids)
        prev_centroids, centroids = centroids, compute_centroids(assignment)
        if all(
            squared_distance(centroids[i], prev_centroids[i]) <= tolerance
            for i in centroids
        ):
            break
    return ranked_df.select(*df.columns, assignment.alias("cluster_id"))
