"""The four read API endpoints, which query a warehouse and return records for a server to send."""

from collections.abc import Iterator, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import desc, lit

from feedhouse.serving import history
from feedhouse.serving.extracts import MARKET_EXTRACT
from feedhouse.sources.versions import TableState
from feedhouse.sources.warehouse import Warehouse

Record = dict[str, Any]

# Number of latest periods a search reads first, and the factor its batch size grows by each step.
_SEARCH_GROWTH_FACTOR = 4


class ReadApi:
    """Serves each call from the latest release at the time of the call.

    Raises ``InvalidRequestError`` for a negative limit, ``NotFoundError`` for an empty history, and
    ``WarehouseNotBuiltError`` for a table that has not been published yet.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def market_summary(self, limit: int | None = None) -> list[Record]:
        """Return market mart rows, newest date first and then by sector (default 50, max 500)."""
        row_limit = history.SUMMARY_LIMITS.grant(limit)
        mart = self.warehouse.table("market_summary")
        return _read_latest_records(mart, lit(True), MARKET_EXTRACT.order(), row_limit)

    def ticker_history(self, ticker: str, limit: int | None = None) -> list[Record]:
        """Return a ticker's prices, newest first (default 30, max 365)."""
        return self._history("stg_prices", history.PRICES, ticker, limit)

    def city_history(self, city: str, hours: int | None = None) -> list[Record]:
        """Return a city's observations, newest first (default 24, max 168)."""
        return self._history("stg_weather", history.WEATHER, city, hours)

    def latest_indicators(self) -> Iterator[Record]:
        """Return each indicator's latest value, ordered by code. Streamed, as there is no limit."""
        latest_df = history.latest_per_indicator(self.warehouse.read("stg_indicators"))
        return (
            row.asDict()
            for row in latest_df.orderBy("indicator_code").toLocalIterator()
        )

    def _history(
        self, table: str, endpoint: history.Endpoint, lookup_key: str, limit: int | None
    ) -> list[Record]:
        row_limit = endpoint.limits.grant(limit)
        predicate = endpoint.matches(lookup_key)
        order = [desc(endpoint.time)]
        records = _read_latest_records(
            self.warehouse.table(table), predicate, order, row_limit
        )
        if not records:
            raise endpoint.not_found(lookup_key)
        return records


def _read_latest_records(
    table: TableState, predicate: Column, newest_first: Sequence[Column], limit: int
) -> list[Record]:
    """Scan periods from newest to oldest, stopping once ``limit`` matching rows are found."""
    records, remaining, batch_size = [], table.periods(), _SEARCH_GROWTH_FACTOR
    while remaining and len(records) < limit:
        df = (
            table.only(remaining[-batch_size:])
            .read()
            .filter(predicate)
            .orderBy(*newest_first)
        )
        records += [row.asDict() for row in df.take(limit - len(records))]
        remaining = remaining[:-batch_size]
        batch_size = batch_size * _SEARCH_GROWTH_FACTOR
    return records
