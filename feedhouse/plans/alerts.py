"""Alerts for failed ingest runs and jobs. The caller is responsible for sending them."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, isnotnull, lit

from feedhouse.operators.combine import union_by_name
from feedhouse.schemas import INT, TEXT, record
from feedhouse.sources.logbook import AuditLog
from feedhouse.sources.warehouse import Warehouse

_MESSAGE = "Job %s failed in run %s: %s"


@dataclass(frozen=True)
class Failure:
    """A failed job attempt in a scheduled run."""

    job_name: str
    run_id: str
    attempt: int
    error: str

    @property
    def message(self) -> str:
        """One-line alert message for the on-call engineer."""
        return _MESSAGE % (self.job_name, self.run_id, self.error)


def failure_log(warehouse: Warehouse) -> AuditLog:
    """Return the audit log in which scheduled runs record each ``Failure``."""
    schema = record(job_name=TEXT, run_id=TEXT, attempt=INT, error=TEXT)
    return AuditLog(warehouse.spark, f"{warehouse.root}/logs/failures", schema)


def ingest_job_name(feed: str) -> str:
    """Return a feed's ingest job name as used in alerts, such as ``indicator_ingestion``."""
    return f"{feed.removesuffix('s')}_ingestion"


def build_failed_run_alerts(run_summaries: Mapping[str, DataFrame]) -> DataFrame:
    """Build one alert per failed run from each feed's ``summarize_runs`` output."""

    def build_alerts(job_name: str, runs_df: DataFrame) -> DataFrame:
        return runs_df.filter(isnotnull("failure")).select(
            lit(job_name).alias("job_name"),
            "run_id",
            col("last_fetched_at").alias("failed_at"),
            col("failure").alias("reason"),
            "bad_responses",
            format_string(_MESSAGE, lit(job_name), "run_id", "failure").alias(
                "message"
            ),
        )

    return union_by_name(
        build_alerts(ingest_job_name(feed), df) for feed, df in run_summaries.items()
    )
