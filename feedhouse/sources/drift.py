"""Read a lake with schema drift, where a column's type differs between files.

A writer that infers types stores volume as an integer on days with no missing values and as a
double otherwise. Spark cannot read both with one schema, merged or declared. Instead, Spark loads
the files using the cluster's Hadoop configuration, and tasks decode each file with its own schema
and cast the result.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def read_parquet_with_schema_drift(
    spark: SparkSession, root: str, schema: StructType
) -> DataFrame:
    """Read each file in every partition directory under ``root`` once and cast it to ``schema``.

    Missing columns are filled with nulls and extra columns are ignored. Timestamps are truncated to
    microseconds. A task holds one whole file in memory at a time, as the file's writer did, and
    Spark rejects files larger than 2 GB.
    """
    target = to_arrow_schema(schema)

    def cast_column(batch: pa.RecordBatch, field: pa.Field) -> pa.Array:
        if field.name not in batch.schema.names:
            return pa.nulls(len(batch), field.type)
        options = pc.CastOptions(
            field.type, allow_time_truncate=True, allow_float_truncate=True
        )
        return batch[field.name].cast(options=options)

    def decode_files(
        file_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for file_batch in file_batches:
            for content in file_batch["content"]:
                parquet_file = pq.ParquetFile(pa.BufferReader(content.as_buffer()))
                for batch in parquet_file.iter_batches(
                    columns=target.names, use_threads=False
                ):
                    yield pa.record_batch(
                        [cast_column(batch, field) for field in target], target
                    )

    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    )
    return files_df.select("content").mapInArrow(decode_files, schema)
