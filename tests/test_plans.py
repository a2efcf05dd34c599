"""Tests for the physical plan properties that the library relies on to scale."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql.functions import to_date

from feedhouse.catalog import QUERIES
from feedhouse.models.staging import stage_weather
from feedhouse.quality.queries_sql import CHECK_VIOLATIONS
from feedhouse.sources.inputs import read_input
from tests.rows import day
from tests.support import get_parquet_mtimes, sample_dir, settings

READ_ONLY_QUERIES = [
    name
    for name, query in QUERIES.items()
    if not re.search("plans|streaming", query.__module__)
]


def explain_dataframe(df) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def explain_query(spark, name: str) -> str:
    return explain_dataframe(QUERIES[name](spark, sample_dir("sf0.001")))


@pytest.mark.parametrize("name", ["sector_daily_summary"])
def test_mart_plan_is_lazy_and_deduplicates_before_first_shuffle(spark, name):
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    spark.sparkContext.setJobGroup(name, "planning only")
    plan = explain_query(spark, name)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not get_job_ids(name) and "raw_prices.parquet" in plan
    assert plan.count("hashpartitioning") == 3
    assert plan.index("partial_max(struct(") < plan.index("hashpartitioning")
    assert "IsNotNull(close)" in plan and "landed_at" not in plan


def test_unpivot_does_not_shuffle(spark):
    assert "hashpartitioning" not in explain_query(spark, "ohlcv_unpivot")


def test_large_daily_partition_is_written_by_multiple_tasks(spark, lake):
    weather = stage_weather(read_input(spark, sample_dir("sf0.01"), "raw_weather"))
    single_day_df = weather.filter(to_date("observed_at") == day(1)).repartition(8)
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"}):
        lake.weather.overwrite(single_day_df)
    assert len(get_parquet_mtimes(lake.weather.folder(day(1)))) > 1
