import pytest

from feedhouse.sources.lake import Lake
from feedhouse.sources.warehouse import Warehouse
from tests import rows
from tests.rows import timestamp_at
from tests.support import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session()


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def data_dir(tmp_path):
    """Create input tables with one small, valid batch for each feed."""
    return rows.create_input_dir(
        tmp_path / "input",
        ticker_catalog=rows.TICKERS,
        indicator_catalog=rows.INDICATOR_NAMES,
        price_downloads=[
            rows.make_download(
                1, timestamp_at(3), {1: {"A.SR": 10.0}, 2: {"A.SR": 11.0}}
            )
        ],
        weather_responses=[
            rows.weather_reply(
                rows.make_primary_body(
                    {timestamp_at(2, 22): 30.0, timestamp_at(2, 23): 31.0}
                )
            )
        ],
        indicator_responses=[
            rows.indicator_reply(rows.make_indicator_body({1999: 1.0, 2020: 2.0}))
        ],
    )
