"""Data skew tests: a hot text, source or host (a third of all rows) must not land in one task."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, concat, format_string, lit, substring, when

from feedhouse.llm import queries
from feedhouse.llm.exact_dedup import exact_duplicates
from feedhouse.llm.mixing import plan_mix
from feedhouse.llm.near_dedup import near_duplicates
from feedhouse.llm.url_filter import flag_blocked_captures
from feedhouse.sources.scratch import materialize
from tests.support import sample_dir
from tests.test_skew import MIN_SHUFFLE_BYTES, measure_shuffle_partition_bytes


def judge_hosts(documents):
    timestamp = lit("2025-01-01").cast("timestamp_ntz")
    url = format_string("https://%s.test/%d", "source", "doc_id")
    patterns = documents.select(
        concat("source", lit(".test")).alias("pattern")
    ).distinct()
    rule_columns = {
        "list_name": lit("spam"),
        "action": lit("block"),
        "effective_at": timestamp,
    }
    captures = documents.select(url.alias("url"), timestamp.alias("fetched_at"))
    return flag_blocked_captures(captures, patterns.withColumns(rule_columns))


JOBS = {
    "exact copies": lambda df: exact_duplicates(df, bucket_bytes=30_000),
    "near copies": near_duplicates,
    "mixing": lambda df: plan_mix(df, queries.rotating_weights(df), fan_in=128),
    "URL filter": judge_hosts,
}


@pytest.fixture(scope="module")
def hot_documents(spark):
    documents = queries.read_table(spark, sample_dir("sf0.1"), "documents")
    is_hot = col("doc_id") % 3 == 0
    text = when(is_hot, documents.first().text).otherwise(col("text"))
    source = when(is_hot, "hot").otherwise(col("source"))
    columns = {"text": substring(text, 1, 400), "source": source}
    return materialize(documents.withColumns(columns).repartition(8))


@pytest.mark.parametrize("job", JOBS)
def test_shuffle_partitions_stay_below_twice_mean_size(hot_documents, monkeypatch, job):
    shuffles = []
    original_parquet = DataFrameWriter.parquet

    def measure_and_write(writer, path):
        shuffles.extend(measure_shuffle_partition_bytes(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", measure_and_write)
    JOBS[job](hot_documents)
    large = [sizes for sizes in shuffles if sum(sizes) >= MIN_SHUFFLE_BYTES]
    assert large and all(
        max(sizes) < 2 * sum(sizes) / len(sizes) for sizes in large
    ), large
