"""Builders for small test inputs. All names and values are synthetic."""

import json
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from feedhouse.session import create_small_dataframe
from feedhouse.sources.inputs import INPUT_SCHEMAS

NAN = float("nan")
INF = float("inf")

TICKERS = [("A.SR", "Alder", "Fuels"), ("B.SR", "Birch", "Lending")]
INDICATOR_NAMES = [("X.RATE", "Rate", "percent2"), ("X.COUNT", "Count", "millions")]

_ids = count(1)


def day(number: int) -> date:
    """Return the date for a day number, where day 1 is 2026-07-01."""
    return date(2026, 6, 30) + timedelta(days=number)


def timestamp_at(number: int, hours: float = 0) -> datetime:
    return datetime(2026, 6, 30) + timedelta(days=number, hours=hours)


def table(spark: SparkSession, name: str, rows) -> DataFrame:
    return create_small_dataframe(spark, rows, INPUT_SCHEMAS[name])


def write_table(path: Path, name: str, rows) -> None:
    schema = INPUT_SCHEMAS[name]
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def create_input_dir(directory: Path, **tables) -> str:
    """Write every input table to ``directory`` and return its path. Omitted tables are empty."""
    for name in INPUT_SCHEMAS:
        write_table(directory / f"{name}.parquet", name, tables.get(name, []))
    return str(directory)


def price(number, ticker="A.SR", close=10.0, volume=10.0, **other):
    row = (
        dict(company=ticker[0], sector="Fuels", open=close, high=close, low=close)
        | other
    )
    landed_at = row.pop("landed_at", timestamp_at(number, 15.5))
    return (day(number), ticker, *row.values(), close, volume, landed_at)


def make_weather_row(
    observed_at, city="aden", temperature=30.0, humidity=20.0, wind=5.0, landed_at=None
):
    landed_at = landed_at or observed_at + timedelta(minutes=5)
    return (observed_at, city, temperature, humidity, wind, landed_at)


def make_indicator_row(year, value, code="X.RATE", name="Rate"):
    return (code, name, year, value, timestamp_at(1))


def make_download(download_id, fetched_at, closes: dict[int, dict[str, float]]):
    """Build a download with Close and Volume columns per ticker from closes by day and ticker."""
    tickers = sorted(
        {ticker for daily_closes in closes.values() for ticker in daily_closes}
    )
    header = [(field, ticker) for field in ("Close", "Volume") for ticker in tickers]
    rows = [
        (
            day(day_number),
            [daily_closes.get(ticker) for ticker in tickers] + [100.0] * len(tickers),
        )
        for day_number, daily_closes in closes.items()
    ]
    return make_wide_download(header, rows, download_id, fetched_at)


def make_wide_download(header, rows, download_id=1, fetched_at=None):
    return (download_id, fetched_at or timestamp_at(9), day(1), day(1), header, rows)


def make_primary_body(temperatures: dict[datetime, float | None], humidity=20.0) -> str:
    hourly = {
        "time": [f"{time:%Y-%m-%dT%H:%M}" for time in temperatures],
        "temperature_2m": list(temperatures.values()),
        "relative_humidity_2m": [humidity] * len(temperatures),
        "wind_speed_10m": [5.0] * len(temperatures),
    }
    return json.dumps({"hourly": hourly})


def make_fallback_entry(time: datetime | str, **details) -> dict:
    """Build a fallback provider entry from a local datetime or a raw provider timestamp string."""
    if isinstance(time, datetime):
        time = f"{time - timedelta(hours=3):%Y-%m-%dT%H:%M:%SZ}"
    return {"time": time, "data": {"instant": {"details": details}}}


def make_fallback_body(*entries) -> str:
    return json.dumps({"properties": {"timeseries": entries}})


def weather_reply(
    body, run=1, provider="primary", city="aden", fetched_at=None, ok=True
):
    return (next(_ids), run, provider, city, fetched_at or timestamp_at(3), ok, body)


def make_indicator_body(values_by_year: dict) -> str:
    entries = [
        {"date": str(year), "value": value} for year, value in values_by_year.items()
    ]
    return json.dumps([{"page": 1}, entries])


def indicator_reply(body, run=1, code="X.RATE", fetched_at=None, ok=True):
    return (next(_ids), run, code, fetched_at or timestamp_at(run), ok, body)
