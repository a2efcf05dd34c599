"""A checkpointed price backfill that can resume after an interruption at any point."""

import logging
from datetime import date
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode
from pyspark.sql.types import ArrayType

from feedhouse.errors import EmptyFeedError
from feedhouse.feeds import prices
from feedhouse.plans.ingest import BackfillResult, summarize_days
from feedhouse.schemas import DATE, INT, record
from feedhouse.sources.lake import Lake
from feedhouse.sources.logbook import AuditLog
from feedhouse.sources.scratch import scratch_tables

log = logging.getLogger(__name__)


class ResumableBackfill:
    """A named backfill into a lake, with a durable checkpoint log of completed days.

    Days are written in batches of a few months and checkpointed only after the write commits,
    so a partially written partition is reprocessed on the next run. To reload completed days,
    start a backfill with a different name.
    """

    def __init__(self, lake: Lake, name: str = "history", months_per_step: int = 3):
        self.lake = lake
        self.months_per_step = months_per_step
        self.ledger = AuditLog(
            lake.spark,
            f"{lake.root}/backfills/{name}",
            record(attempt=INT, days=ArrayType(DATE)),
        )

    def run(
        self,
        downloads: DataFrame,
        catalog: DataFrame,
        start: date | None = None,
        end: date | None = None,
    ) -> BackfillResult:
        """Load missing or incomplete days and return a summary of those written by this attempt."""
        checkpoints = self.ledger.read().collect()
        attempt = 1 + max((entry.attempt for entry in checkpoints), default=0)
        completed_days = {day for entry in checkpoints for day in entry.days} & {
            *self.lake.prices.periods()
        }
        self.ledger.add(attempt=attempt, days=[])

        with scratch_tables(self.lake.spark) as materialize:
            latest_df = prices.get_latest_prices(downloads, catalog, start, end)
            pending_df = materialize(
                latest_df.filter(~col("trade_date").isin(sorted(completed_days)))
            )
            pending_loads = summarize_days(pending_df, self.lake)
            if not pending_loads and not completed_days:
                raise EmptyFeedError("the downloads hold no prices for this backfill")
            for _, batch in groupby(
                (load.day for load in pending_loads), self._step_of
            ):
                days = list(batch)
                self.lake.prices.overwrite(
                    pending_df.filter(pending_df.trade_date.between(days[0], days[-1]))
                )
                self.ledger.add(attempt=attempt, days=[day.isoformat() for day in days])
                log.info(
                    "prices: attempt %d completed %s to %s", attempt, days[0], days[-1]
                )
        return BackfillResult(
            pending_loads, sum(load.rows for load in pending_loads), len(pending_loads)
        )

    def progress(self) -> DataFrame:
        """Return each stored day's row and ticker counts, and the attempt that completed it, if any."""
        completed_df = (
            self.ledger.read()
            .select(explode("days").alias("trade_date"), "attempt")
            .groupBy("trade_date")
            .agg(F.max("attempt").alias("attempt"))
        )
        return prices.day_stats(self.lake.prices.read()).join(
            completed_df, "trade_date", "left"
        )

    def _step_of(self, day: date) -> int:
        return (day.year * 12 + day.month - 1) // self.months_per_step
