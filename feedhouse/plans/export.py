"""Export the dashboard's three JSON files and their manifest."""

import logging
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit
from pyspark.sql.types import MapType

from feedhouse.operators.combine import union_by_name
from feedhouse.schemas import LONG, TEXT, record
from feedhouse.serving.extracts import EXTRACTS, Extract
from feedhouse.session import run_concurrently
from feedhouse.sources.files import FileStore
from feedhouse.sources.json_array import (
    read_json_array,
    explode_json_fields,
    write_json_array,
    write_json_parts,
)
from feedhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MANIFEST_FILE = "meta.json"
SOURCE_LABEL = "feedhouse"

_MANIFEST_SCHEMA = record(updated_at=TEXT, row_counts=MapType(TEXT, LONG), source=TEXT)


def export_dashboard(
    warehouse: Warehouse,
    folder: str,
    source: str = SOURCE_LABEL,
    in_parts: bool = False,
) -> dict[str, int]:
    """Write each extract of the published tables, and return the record count per file.

    An unpublished table is exported as an empty array. The manifest is written last, so it never
    lists files that do not exist yet. Use ``in_parts`` for extracts too large for a single file:
    each is written to a new directory of JSON Lines part files, which is listed in the manifest.
    """
    spark = warehouse.spark
    parts_dir = f"parts/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"

    def write_extract(extract: Extract) -> tuple[str, int]:
        name = f"{parts_dir}/{extract.table}" if in_parts else extract.file_name
        writer = write_json_parts if in_parts else write_json_array
        return name, writer(
            extract.read(warehouse), extract.order(), f"{folder}/{name}"
        )

    counts = dict(run_concurrently(spark, write_extract, EXTRACTS))
    write_manifest(spark, folder, counts, source)
    log.info("exported %s to %s", counts, folder)
    return counts


def write_manifest(
    spark: SparkSession,
    folder: str,
    counts: Mapping[str, int],
    source: str = SOURCE_LABEL,
) -> None:
    """Overwrite the manifest with the current UTC time and the record count per file."""
    now = datetime.now(UTC).isoformat()
    manifest = {"updated_at": now, "row_counts": dict(counts), "source": source}
    FileStore(spark, folder).write_json(
        f"{folder}/{MANIFEST_FILE}", manifest, overwrite=True
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export's manifest as one row per file."""
    manifest_df = spark.read.json(
        f"{folder}/{MANIFEST_FILE}", _MANIFEST_SCHEMA, mode="FAILFAST"
    )
    file_row_counts = explode("row_counts").alias("file_name", "row_count")
    return manifest_df.select(file_row_counts, "updated_at", "source")


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export's three files as one row per field of each record."""

    def read_extract(extract: Extract) -> DataFrame:
        records_df = read_json_array(spark, f"{folder}/{extract.file_name}")
        return records_df.select(lit(extract.file_name).alias("file_name"), "*")

    return explode_json_fields(
        union_by_name(run_concurrently(spark, read_extract, EXTRACTS))
    )
