"""Append-only audit log of job activity, stored as one small JSON file per entry."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType, TimestampType

from feedhouse.schemas import record
from feedhouse.session import create_small_dataframe
from feedhouse.sources.files import FileStore


class AuditLog:
    """A fixed-schema log with a ``recorded_at`` timestamp. Supports concurrent writers."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = record(schema, recorded_at=TimestampType())
        self._files = FileStore(spark, path)

    def add(self, **entry: object) -> None:
        """Atomically append an entry of JSON-serializable values without running a Spark job."""
        now = datetime.now(UTC)
        path = f"{self.path}/{now:%Y%m%dT%H%M%S}-{uuid.uuid4().hex}.json"
        self._files.write_json(path, {**entry, "recorded_at": now.isoformat()})

    def read(self) -> DataFrame:
        """Read all log entries."""
        if not self._files.exists(self.path):
            return create_small_dataframe(self.spark, [], self.schema)
        return self.spark.read.json(self.path, self.schema, mode="FAILFAST")
