"""Cross-city weather analytics: coverage, heat wave detection and climate clustering."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    count,
    explode,
    floor,
    lit,
    shiftright,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_add,
    unix_date,
    xxhash64,
    zip_with,
)

from feedhouse.functions.numeric import is_finite
from feedhouse.functions.ranking import first_name_by
from feedhouse.models.staging import drop_null_weather
from feedhouse.models.weather import observation_day, weather_summary
from feedhouse.operators.clustering import k_means
from feedhouse.operators.components import connected_components
from feedhouse.quality.suite import HUMIDITY_RANGE, TEMPERATURE_RANGE
from feedhouse.sources.scratch import materialize

# Daily maximum temperatures that count as a hot day, capped at the highest valid reading.
HOT_DAY_RANGE = (45, TEMPERATURE_RANGE[1])
CELLS_PER_DEGREE = 2

CLIMATE_GROUPS = 4
CLIMATE_MIN_HOURS = 24


def approximate_coverage(raw_weather: DataFrame, precision: int = 14) -> DataFrame:
    """Count rows and estimate distinct cities and observations, per day and overall (``all``).

    Only sketches are shuffled. A theta sketch keeps the ``2 ** precision`` smallest hashes, so it
    is exact up to that cardinality, with a relative error of about ``2 ** (-precision / 2)`` above
    it. Row order and duplicates do not affect the estimates.
    """
    distinct_keys = {"cities": ["city"], "observations": ["city", "observed_at"]}
    sketches = [
        theta_sketch_agg(xxhash64(*key_cols), precision).alias(name)
        for name, key_cols in distinct_keys.items()
    ]
    daily_sketches = (
        drop_null_weather(raw_weather)
        .groupBy(observation_day().alias("day"))
        .agg(count("*").alias("rows"), *sketches)
    )
    agg_exprs = [
        coalesce(F.sum("rows"), lit(0)).alias("row_count"),
        *(
            theta_sketch_estimate(theta_union_agg(name, precision)).alias(
                f"approx_{name}"
            )
            for name in distinct_keys
        ),
    ]
    per_day = (
        daily_sketches.groupBy("day")
        .agg(*agg_exprs)
        .withColumn("day", F.col("day").cast("string"))
    )
    overall = daily_sketches.select(lit("all").alias("day"), *agg_exprs)
    return per_day.unionByName(overall).withColumnRenamed("day", "period")


def daily_max_temperatures(raw_weather: DataFrame) -> DataFrame:
    """Compute the mart's ``max_temperature_c`` without staging, whose dedup keeps the maximum."""
    daily_summary = weather_summary(drop_null_weather(raw_weather))
    return daily_summary.select("obs_date", "city", "max_temperature_c")


def detect_heat_waves(mart: DataFrame, cities: DataFrame) -> DataFrame:
    """Return each catalogued city's hot days with the heat wave's date range, first city and size.

    A heat wave is a connected component of hot days in the same or adjacent grid cells, on the same
    or consecutive dates. The graph is built from occupied cells to avoid a pairwise join of cities:
    each cell has at most 26 neighbours, regardless of how many cities it contains.
    """
    cell = array(
        unix_date("obs_date"),
        floor(F.col("lat") * CELLS_PER_DEGREE),
        floor(F.col("lon") * CELLS_PER_DEGREE),
    )
    hot_days = materialize(
        mart.filter(F.col("max_temperature_c").between(*HOT_DAY_RANGE))
        .join(cities.filter(is_finite("lat") & is_finite("lon")), "city")
        .select("city", "obs_date", cell.alias("cell"))
    )
    components = connected_components(
        _adjacent_blocks(hot_days.select("cell").distinct())
    )
    members = (
        hot_days.withColumn("node", _grid_block("cell"))
        .join(components, "node", "left")
        .select("city", "obs_date", coalesce("component", "node").alias("wave"))
    )
    # Materialize the aggregate as a plain join input so Spark can split a skewed wave across tasks.
    waves = materialize(
        members.groupBy("wave").agg(
            F.min("obs_date").alias("wave_start"),
            F.max("obs_date").alias("wave_end"),
            first_name_by("city", F.col("obs_date")).alias("wave_city"),
            count("*").alias("wave_size"),
        )
    )
    return members.join(waves, "wave").drop("wave")


def _grid_block(cell_col: str) -> Column:
    """Map a cell to its 2x2x2 block. All cells in a block are adjacent, so it can be one node."""
    return struct(
        *(
            shiftright(F.col(cell_col)[axis], 1).alias(f"axis{axis}")
            for axis in range(3)
        )
    )


def _adjacent_blocks(cells: DataFrame) -> DataFrame:
    forward_offsets = [
        list(step) for step in product((-1, 0, 1), repeat=3) if step > (0, 0, 0)
    ]
    return (
        cells.withColumn("step", explode(lit(forward_offsets)))
        .select("cell", zip_with("cell", "step", try_add).alias("next_cell"))
        .join(cells.toDF("next_cell"), "next_cell", "left_semi")
        .select(
            _grid_block("cell").alias("node"),
            _grid_block("next_cell").alias("neighbour"),
        )
    )


def cluster_cities_by_climate(
    weather: DataFrame, num_clusters: int = CLIMATE_GROUPS
) -> DataFrame:
    """Cluster cities with enough valid observations by mean temperature, humidity and wind."""
    features = {
        "mean_temperature_c": "temperature_c",
        "mean_humidity_pct": "humidity_pct",
        "mean_wind_kmh": "wind_speed_kmh",
    }
    city_features = (
        weather.filter(F.col("temperature_c").between(*TEMPERATURE_RANGE))
        .filter(
            F.col("humidity_pct").between(*HUMIDITY_RANGE) & is_finite("wind_speed_kmh")
        )
        .groupBy("city")
        .agg(
            count("*").alias("hours"),
            *(avg(col).alias(name) for name, col in features.items()),
        )
        .filter(F.col("hours") >= CLIMATE_MIN_HOURS)
        .drop("hours")
    )
    return k_means(
        city_features, list(features), ["mean_temperature_c", "city"], num_clusters
    )
