"""Keeping a warehouse current between builds, by applying newly landed raw rows to it.

An update writes only the staged rows that its batch changes, as a patch, and computes again only
the mart rows that depend on them. Staging keeps a maximum per key, so rows may come late, twice or
in any order, and an update that stopped halfway is simply run again.

Each function takes ``as_of``, the clock of the new release, which is the present by default. With
``gated`` it raises ``GateClosedError`` and publishes nothing if a written row fails a check.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lag, lit, struct

from feedhouse.errors import GateClosedError
from feedhouse.functions.temporal import local_now
from feedhouse.models import market, staging
from feedhouse.models.market import MARKET_SUMMARY_KEY
from feedhouse.models.weather import (
    WEATHER_SUMMARY_KEY,
    observation_day,
    weather_summary,
)
from feedhouse.operators.combine import change_type, differences, stack
from feedhouse.operators.dedup import new_greatest
from feedhouse.operators.prefilter import narrow_to_keys, with_keys, without_keys
from feedhouse.plans.quarantine import without_quarantined
from feedhouse.quality.suite import row_checks
from feedhouse.sources.lake import RawFeeds
from feedhouse.sources.scratch import scratch_tables
from feedhouse.sources.tally import Tally
from feedhouse.sources.versions import TableState
from feedhouse.sources.warehouse import PRICE_LAYOUT, WEATHER_LAYOUT, Warehouse

_MARTS = {
    "prices": ("market_summary", MARKET_SUMMARY_KEY),
    "weather": ("weather_summary", WEATHER_SUMMARY_KEY),
}


@dataclass(frozen=True)
class MartUpdate:
    """The rows of a mart that an update wrote, as they were and as they are now."""

    key: Sequence[str]
    before: DataFrame
    after: DataFrame

    def changes(self) -> DataFrame:
        """The rows that were ``inserted``, ``updated`` or ``deleted``, with their new values."""
        kind = change_type("inserted", "deleted", "updated").alias("change_type")
        return differences(self.before, self.after, self.key).select(
            *self.key, "new.*", kind
        )


def catch_up(
    feed: str,
    lake: RawFeeds,
    warehouse: Warehouse,
    as_of: datetime | None = None,
    gated: bool = False,
) -> MartUpdate:
    """Apply the partitions of the lake's prices or weather that the last release did not take in.

    They are found by their files and not by any time in their rows, so a row that was fetched
    before a build and loaded after it is not missed, and with nothing new no data file is opened.
    Rows that were removed from the lake take effect with the next full build.
    """
    update = _NextRelease(warehouse, feed, as_of, gated)
    stamps = lake.stamps(feed)
    new = [name for name, stamp in stamps.items() if update.sources.get(name) != stamp]
    if not new:
        return update.no_changes()
    update.sources = stamps
    rows = lake.read_partitions(feed, new)
    if feed == "prices":
        return update.run(_update_prices, without_quarantined(rows, warehouse))
    return update.run(_update_weather, rows)


def apply_weather(
    raw: DataFrame,
    warehouse: Warehouse,
    as_of: datetime | None = None,
    gated: bool = False,
) -> MartUpdate:
    """Upsert raw observations into staging, and the city-days that they change into the mart."""
    return _NextRelease(warehouse, "weather", as_of, gated).run(_update_weather, raw)


def apply_prices(
    raw: DataFrame,
    warehouse: Warehouse,
    as_of: datetime | None = None,
    gated: bool = False,
) -> MartUpdate:
    """Upsert raw prices into staging, and compute the days and sectors that they affect again.

    A price also sets the change of its ticker's next stored day, however far ahead that lies. All
    that one month needs to know of another is each ticker's last close in it. Those closes are kept
    with every release, so the prices of unaffected months are not read.
    """
    return _NextRelease(warehouse, "prices", as_of, gated).run(_update_prices, raw)


_Keep = Callable[[DataFrame], DataFrame]


class _NextRelease:
    """A feed's tables by name, starting out as in its newest release or else without rows."""

    def __init__(
        self, warehouse: Warehouse, feed: str, as_of: datetime | None, gated: bool
    ):
        self._warehouse = warehouse
        self._feed = feed
        self._as_of = as_of or local_now()
        self._gated = gated
        base = warehouse.release(feed)
        self._based_on = base.number if base else 0
        self._tables = dict(base.tables) if base else {}
        self.sources: Mapping[str, int] = base.sources if base else {}
        self._at_start = (dict(self._tables), self.sources)

    def __getitem__(self, name: str) -> TableState:
        return self._tables.get(name, self._warehouse.blank(name))

    def run(
        self,
        apply: Callable[["_NextRelease", DataFrame, _Keep], MartUpdate],
        raw: DataFrame,
    ) -> MartUpdate:
        """Apply rows and publish what that changes, unless another job has published meanwhile."""
        with scratch_tables(raw.sparkSession) as keep:
            result = apply(self, raw, keep)
        if (self._tables, self.sources) != self._at_start:
            release = (self._tables, self._as_of, self._based_on, self.sources)
            self._warehouse.publish(self._feed, *release)
        return result

    def no_changes(self) -> MartUpdate:
        """The update that leaves the feed's mart as it is."""
        name, key = _MARTS[self._feed]
        no_rows = self[name].blank().read()
        return MartUpdate(key, no_rows, no_rows)

    def patch(self, name: str, rows: DataFrame) -> TableState:
        """Lay ``rows`` over those of a table with the same keys, and return just them."""
        changes = self._add_checked(name, self[name].blank(), rows)
        self._tables[name] = self[name].patched(changes)
        return changes

    def rewrite(
        self, name: str, periods: Collection[date], rows: DataFrame
    ) -> TableState:
        """Make ``rows`` all that a table has in the given periods, and return just those."""
        self._tables[name] = self._add_checked(name, self[name].without(periods), rows)
        return self[name].only(periods)

    def _add_checked(self, name: str, table: TableState, rows: DataFrame) -> TableState:
        checks = row_checks(name) if self._gated and name != "month_closes" else []
        tally = Tally(*(check.failures for check in checks)) if checks else None
        table = table.add(rows, tally)
        if tally and any(failures := tally.figures()):
            failing = [
                f"{c.column} {c.name}" for c, count in zip(checks, failures) if count
            ]
            raise GateClosedError(
                f"{name} fails {', '.join(failing)}: see {table.last_write}"
            )
        return table


def _update_weather(update: _NextRelease, raw: DataFrame, keep: _Keep) -> MartUpdate:
    def dated(rows: DataFrame) -> DataFrame:
        return rows.withColumn("obs_date", observation_day())

    batch = keep(staging.measured_weather(raw))
    in_days = update["stg_weather"].only(WEATHER_LAYOUT.periods_in(batch)).read()
    in_city_days = narrow_to_keys(dated(in_days), dated(batch), WEATHER_SUMMARY_KEY)
    stored = keep(in_city_days.drop("obs_date"))
    staged = keep(staging.stage_weather(stored.unionByName(batch)))
    changed = keep(differences(stored, staged, staging.WEATHER_KEY))
    if changed.isEmpty():
        return update.no_changes()

    update.patch("stg_weather", changed.select(*staging.WEATHER_KEY, "new.*"))
    mart = update["weather_summary"]
    affected = with_keys(dated(staged), dated(changed), WEATHER_SUMMARY_KEY).drop(
        "obs_date"
    )
    after = update.patch("weather_summary", weather_summary(affected))
    before = with_keys(
        mart.only(after.periods()).read(), after.read(), WEATHER_SUMMARY_KEY
    )
    return MartUpdate(WEATHER_SUMMARY_KEY, before, after.read())


def _update_prices(update: _NextRelease, raw: DataFrame, keep: _Keep) -> MartUpdate:
    batch = keep(staging.measured_prices(raw))
    stored = update["stg_prices"]
    rivals = staging.as_raw_prices(_stored_rivals(stored, batch))
    changed = keep(
        new_greatest(rivals, batch, staging.PRICE_KEY, staging.PRICE_PRIORITY)
    )
    if changed.isEmpty():
        return update.no_changes()

    without_closes = stored.without(update["month_closes"].periods())
    if without_closes.folders:
        update.patch("month_closes", market.month_closes(without_closes.read()))
    written = update.patch("stg_prices", staging.as_storable_prices(changed))
    latest = keep(market.month_closes(written.read()))
    own_closes = keep(narrow_to_keys(update["month_closes"].read(), latest, ["ticker"]))
    months = sorted({*written.periods(), *_following_months(latest, own_closes)})
    update.patch("month_closes", _new_closes(latest, own_closes))

    own_prices = narrow_to_keys(stored.only(months).read(), latest, ["ticker"])
    groups = keep(_affected_groups(changed, own_prices))
    prices = update["stg_prices"].only(months).read()
    members = (
        narrow_to_keys(prices, groups, MARKET_SUMMARY_KEY).select("ticker").distinct()
    )
    history = _history(prices, update["month_closes"].without(months).read(), months)
    changes = market.daily_changes(narrow_to_keys(history, keep(members), ["ticker"]))
    computed = market.summarize_sectors(with_keys(changes, groups, MARKET_SUMMARY_KEY))

    # A month of this mart is as small for any number of tickers, so it is not worth a patch.
    before = update["market_summary"].only(months).read()
    rows = without_keys(before, groups, MARKET_SUMMARY_KEY).unionByName(computed)
    after = update.rewrite("market_summary", months, rows)
    return MartUpdate(MARKET_SUMMARY_KEY, before, after.read())


def _stored_rivals(stored: TableState, batch: DataFrame) -> DataFrame:
    """At least the staged prices that share a key with a row of ``batch``.

    Days after the last stored one have none. Without them, even a large batch mostly has few
    enough keys to narrow the stored rows by.
    """
    in_months = stored.only(PRICE_LAYOUT.periods_in(batch))
    (last_day,) = in_months.newest(0).read().agg(F.max("trade_date")).first()
    revisits = batch.filter(col("trade_date") <= lit(last_day))
    return narrow_to_keys(in_months.read(bookkeeping=True), revisits, staging.PRICE_KEY)


def _new_closes(latest: DataFrame, closes: DataFrame) -> DataFrame:
    """Those of each month's ``latest`` changed prices that add a close or alter a stored one."""
    key = struct(PRICE_LAYOUT.period.alias("month"), "ticker").alias("key")
    close = struct("trade_date", "close_price")
    stored = closes.select(key, close.alias("old"))
    stands = (col("old.trade_date") > col("trade_date")) | (col("old") == close)
    return (
        latest.select(key, "*")
        .join(stored, "key", "left")
        .filter(isnull("old") | ~stands)
    )


def _history(prices: DataFrame, closes: DataFrame, months: Sequence[date]) -> DataFrame:
    """The staged ``prices`` of some months, and of every other month just the closes."""
    elsewhere = closes.filter(~PRICE_LAYOUT.period.isin(months))
    return prices.unionByName(elsewhere, allowMissingColumns=True)


def _affected_groups(changed: DataFrame, stored: DataFrame) -> DataFrame:
    """The days and sectors that changed prices left or joined, and those of the next prices.

    ``stored`` are the prices from before the change: a next price that is new has changed itself.
    """
    landed = changed.select(*staging.PRICE_KEY, lit(True).alias("landed"))
    earlier = stored.select(*staging.PRICE_KEY, "sector", lit(False).alias("landed"))
    follows = lag("landed").over(
        Window.partitionBy("ticker").orderBy("trade_date", "landed")
    )
    following = (
        earlier.unionByName(landed, allowMissingColumns=True)
        .withColumn("follows", follows)
        .filter("follows AND NOT landed")
    )
    return stack(
        [
            changed.filter(isnotnull("old")).select("trade_date", "old.sector"),
            changed.select(*MARKET_SUMMARY_KEY),
            following.select(*MARKET_SUMMARY_KEY),
        ]
    ).distinct()


def _following_months(changed: DataFrame, closes: DataFrame) -> list[date]:
    """The months in which a ticker next trades after a month with a changed price."""
    month = PRICE_LAYOUT.period.alias("month")
    landed = changed.select("ticker", month, lit(True).alias("landed")).distinct()
    stored = closes.select("ticker", month, lit(False).alias("landed"))
    follows = lag("landed").over(
        Window.partitionBy("ticker").orderBy("month", "landed")
    )
    found = landed.unionByName(stored).withColumn("follows", follows)
    return [
        row.month
        for row in found.filter("follows").select("month").distinct().collect()
    ]
