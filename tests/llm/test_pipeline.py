import hashlib
from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from feedhouse.llm.queries import read_table
from feedhouse.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    lowercase_ascii,
    read_sample_rows,
    table,
    add_conflicting_columns,
)
from tests.llm.test_near_dedup import brute_force_dedup
from tests.support import assert_same_rows, sample_dir


def test_each_stage_processes_full_output_of_previous_stage(spark):
    input_dir = sample_dir("sf0.01")
    stage_dfs = [read_table(spark, input_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], input_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, clean, exact_deduped, near_deduped, mixed, encoded = (
        df.collect() for df in stage_dfs
    )

    labels = dict(read_sample_rows("labels", "doc_id", "toxic"))
    rejected = Counter(labels.get(row.doc_id) for row in set(raw) - set(clean))
    assert rejected[1] >= 0.5 * sum(labels.values()) and rejected[0] <= 0.03 * len(
        labels
    )

    assert_same_rows(
        exact_deduped,
        {lowercase_ascii(row.text): row for row in sorted(clean)}.values(),
    )
    dedup_results = brute_force_dedup([row[:2] for row in exact_deduped])
    assert_same_rows(
        near_deduped,
        [row for row, (*_, is_kept) in zip(exact_deduped, dedup_results) if is_kept],
    )
    assert len(raw) > len(clean) > len(exact_deduped) > len(near_deduped)

    assert set(mixed) < set(near_deduped) and 1 < max(Counter(mixed).values()) <= 3
    assert_same_rows(
        [(row.doc_id, row.decoded_sha256) for row in encoded],
        [(row.doc_id, hashlib.sha256(row.text.encode()).hexdigest()) for row in mixed],
    )


@pytest.mark.parametrize(
    "rows, ids",
    [([], []), (EDGE_CASE_DOCUMENTS, [5, 5, None, -7, 2**62, 8, 9])],
    ids=["empty", "odd"],
)
def test_runs_end_to_end_on_edge_case_inputs(spark, tmp_path, rows, ids):
    documents_df = add_conflicting_columns(table(spark, rows)).withColumn(
        "source", lit(None).cast("string")
    )
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, [], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    corpus_pipeline.main([f"--input={tmp_path}", f"--output={tmp_path}/tokens"])
    result_df = spark.read.parquet(f"{tmp_path}/tokens")
    assert Counter(row.doc_id for row in result_df.collect()) == Counter(ids)
