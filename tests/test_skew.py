"""Data skew tests: a hot key with a third of all rows, all distinct, must span multiple tasks."""

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, rand, when

from feedhouse.catalog import QUERIES
from feedhouse.functions.temporal import timestamp_ntz_lit
from feedhouse.sources.inputs import INPUT_SCHEMAS, read_input
from tests.rows import timestamp_at, day
from tests.support import sample_dir, started_together

# Shuffles below this size are too small to measure skew.
MIN_SHUFFLE_BYTES = 100_000

HOT_KEY_QUERIES = [
    "sector_daily_summary",
    "weather_daily_summary",
    "duplicate_key_audit",
    "smoothed_close",
    "price_anomaly_scores",
]


@pytest.fixture(scope="module")
def hot_dir(spark, tmp_path_factory):
    """Return a sample data directory skewed toward one (ticker, day) and one (city, hour) key."""
    source_dir = sample_dir("sf0.1")
    skewed_dir = tmp_path_factory.mktemp("hot")
    random_value = rand(1) * 50
    hot_key_overrides = {
        "raw_prices": dict(
            trade_date=lit(day(1)), ticker=lit("ZOQAV.SR"), close=random_value
        ),
        "raw_weather": dict(
            observed_at=timestamp_ntz_lit(timestamp_at(1)),
            city=lit("orvessa"),
            temperature_c=when(rand(2) < 0.5, F.round(random_value, 3)).otherwise(
                random_value
            ),
        ),
    }
    for name in INPUT_SCHEMAS:
        path = skewed_dir / f"{name}.parquet"
        if name in hot_key_overrides:
            df = read_input(spark, source_dir, name)
            df.union(
                df.sample(0.5, 3).withColumns(hot_key_overrides[name])
            ).write.parquet(str(path))
        else:
            path.symlink_to(f"{source_dir}/{name}.parquet")
    return str(skewed_dir)


def measure_shuffle_partition_bytes(df: DataFrame) -> list[list[int]]:
    """Execute the DataFrame and return the partition sizes, in bytes, of each shuffle."""

    def walk(node) -> Iterator[list[int]]:
        if node.nodeName() == "ShuffleQueryStage" and node.mapStats().isDefined():
            yield list(node.mapStats().get().bytesByPartitionId())
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from walk(node.plan())
        for index in range(node.children().size()):
            yield from walk(node.children().apply(index))

    df.toArrow()
    return list(walk(df._jdf.queryExecution().executedPlan()))


@pytest.fixture(scope="module")
def shuffles(request, spark, hot_dir):
    with started_together(
        request,
        lambda name: measure_shuffle_partition_bytes(QUERIES[name](spark, hot_dir)),
    ) as wait_for_result:
        yield wait_for_result


@pytest.mark.parametrize("name", HOT_KEY_QUERIES)
def test_shuffle_partitions_stay_below_twice_mean_size(shuffles, name):
    large_shuffles = [
        sizes for sizes in shuffles(name=name) if sum(sizes) >= MIN_SHUFFLE_BYTES
    ]
    assert large_shuffles and all(
        max(sizes) < 2 * sum(sizes) / len(sizes) for sizes in large_shuffles
    ), large_shuffles
