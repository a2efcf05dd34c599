"""Warehouse data profiling: null count, distinct count and value range for every column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType, StructField

from feedhouse.operators.combine import union_by_name
from feedhouse.schemas import DATE, DOUBLE, LOCAL_TIME
from feedhouse.sources.tables import SnapshotTable
from feedhouse.sources.warehouse import TABLES, Warehouse

# An HLL sketch with 2^14 buckets has a 0.8% standard error and is exact for a few hundred values.
_SKETCH_BITS = 14


def profile_warehouse(warehouse: Warehouse) -> DataFrame:
    """Profile the five published tables, write the result to ``<warehouse>/profile`` and return it.

    Unpublished tables are treated as empty.
    """
    profile_df = union_by_name(
        profile_table(warehouse.read_or_empty(name), name) for name in TABLES
    )
    output_table = SnapshotTable(
        warehouse.spark, f"{warehouse.root}/profile", profile_df.schema
    )
    output_table.overwrite(profile_df)
    return output_table.read()


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Return one row of stats per column in a single pass. Only ``distinct_values`` is approximate."""
    stats_df = df.agg(array(*map(_profile_column, df.schema)).alias("columns"))
    return stats_df.select(lit(table_name).alias("table_name"), inline("columns"))


def _profile_column(field: StructField) -> Column:
    value = col(field.name)
    numeric_value = value if isinstance(field.dataType, NumericType) else lit(None)
    time_value = value if field.dataType in (DATE, LOCAL_TIME) else lit(None)
    sketch = hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _SKETCH_BITS)
    return struct(
        lit(field.name).alias("column_name"),
        lit(field.dataType.simpleString()).alias("data_type"),
        count("*").alias("row_count"),
        count_if(value.isNull()).alias("null_count"),
        hll_sketch_estimate(sketch).alias("distinct_values"),
        F.min(numeric_value.cast(DOUBLE)).alias("min_number"),
        F.max(numeric_value.cast(DOUBLE)).alias("max_number"),
        F.min(time_value.cast(LOCAL_TIME)).alias("min_time"),
        F.max(time_value.cast(LOCAL_TIME)).alias("max_time"),
    )
