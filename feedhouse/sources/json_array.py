"""Read and write ordered JSON array files, the format that a static dashboard fetches.

Each record is on its own line, prefixed with ``[`` or ``,``. The result is a standard JSON array
that executors can still write as part files and read back in splits.
"""

import posixpath
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    parse_json,
    schema_of_variant,
    struct,
    substr,
    to_json,
    when,
)

from feedhouse.operators.ordering import number_rows_by_block
from feedhouse.sources.files import FileStore
from feedhouse.sources.tally import WriteMetrics

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def write_json_array(rows: DataFrame, order: Sequence[Column | str], path: str) -> int:
    """Write ``rows`` sorted by ``order`` to a single UTF-8 file and return the row count.

    If the file system supports concat, tasks write part files in parallel and it concatenates them.
    Otherwise one task sorts and writes all rows. The result atomically replaces any existing file.
    """
    files = FileStore(rows.sparkSession, path)
    parent = posixpath.dirname(path)
    json_df = rows.withColumn("_json", to_json(struct("*"), _JSON_OPTIONS))
    # Append a null sentinel row that sorts last and becomes the closing bracket.
    lines_df = json_df.unionByName(
        rows.sparkSession.range(1).select(), allowMissingColumns=True
    )
    is_sentinel = isnull("_json")
    if files.can_join_files(parent):
        lines_df = lines_df.orderBy(is_sentinel, *order)
    else:
        lines_df = lines_df.repartition(1).sortWithinPartitions(is_sentinel, *order)
    prefix = (
        when(monotonically_increasing_id() == 0, "[")
        .when(is_sentinel, "")
        .otherwise(",")
    )

    metrics = WriteMetrics(F.count("_json"))
    text_df = metrics.watch(lines_df).select(
        concat(prefix, coalesce("_json", lit("]")))
    )
    with files.temporary_folder(parent, "_export") as temp_dir:
        parts_dir = f"{temp_dir}/parts"
        text_df.write.option("maxRecordsPerFile", 0).text(parts_dir, compression="none")
        part_names = [
            name for name in files.names(parts_dir) if name.startswith("part-")
        ]
        part_paths = [
            f"{parts_dir}/{name}"
            for name in sorted(part_names, key=_part_file_sort_key)
        ]
        (count,), merged_path = metrics.figures(), f"{parts_dir}/joined"
        if count:
            files.join_files(list(filter(files.size, part_paths)), merged_path)
        else:
            files.write_text(merged_path, "[]\n")
        files.replace(merged_path, path)
    return count


def write_json_parts(
    rows: DataFrame, order: Sequence[Column | str], folder: str
) -> int:
    """Write ``rows`` to a new directory of JSON Lines files and return the row count.

    File names follow ``order``. Unlike writing a single array, this has no serial step on any file
    system, regardless of row count.
    """
    metrics = WriteMetrics(F.count("*"))
    metrics.watch(rows.orderBy(*order)).write.options(**_JSON_OPTIONS).json(folder)
    (count,) = metrics.figures()
    return count


def _part_file_sort_key(part_name: str) -> tuple[int, int, str]:
    """Return a key that sorts ``part-<task>-<job>-c<file>`` names numerically at any width."""
    return int(part_name.split("-")[1]), len(part_name), part_name


def read_json_array(spark: SparkSession, path: str) -> DataFrame:
    """Read a file written by ``write_json_array`` as rows of ``record_no`` and JSON text."""
    records_df = (
        spark.read.text(path)
        .select(
            col("_metadata.file_block_start").alias("split"),
            substr("value", lit(2)).alias("record"),
        )
        .filter(col("record").startswith("{"))
    )
    return number_rows_by_block(records_df, "split", "record_no")


def explode_json_fields(records_df: DataFrame) -> DataFrame:
    """Explode each flat JSON ``record`` into one row per field, separating strings and numbers."""
    fields = explode(parse_json("record").cast("map<string, variant>"))
    is_text = schema_of_variant("field") == "STRING"
    return (
        records_df.select("*", fields.alias("field_name", "field"))
        .withColumn("text_value", when(is_text, col("field").cast("string")))
        .withColumn("number_value", when(~is_text, col("field").cast("double")))
        .drop("record", "field")
    )
