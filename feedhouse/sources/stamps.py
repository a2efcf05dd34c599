"""Detect changed partitions from file metadata, without opening any files."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import bit_xor, substring_index, xxhash64

from feedhouse.sources.files import FileStore


def compute_file_fingerprints(
    spark: SparkSession, root: str, partition: Column
) -> dict[str, int]:
    """Return a hash of file metadata per ``partition``, an expression over each file's ``path``."""
    if not FileStore(spark, root).exists(root):
        return {}
    # The binaryFile source only lists files as long as the content column is not selected.
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    )
    fingerprint = bit_xor(
        xxhash64(substring_index("path", "/", -1), "length", "modificationTime")
    )
    return dict(files_df.groupBy(partition).agg(fingerprint).collect())
