import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from footfall.operators.catalogue import build_catalogue
from footfall.plans.inputs import DEFAULT_SITE_URL
from footfall.session import build_session
from tests.awkward_tables import SITE_PAGES, build_edge_case_tables
from tests.building import make_df, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # A time zone with DST and a half-hour offset exposes any code that depends on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("footfall tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the data folder {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def shop_dir():
    """Sample dataset with a few days of traffic for a small shop."""
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_shop_dir():
    """Sample dataset with enough traffic to evaluate models and estimates."""
    return _sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Dataset with a page catalogue and no traffic."""
    return write_tables(tmp_path_factory.mktemp("empty"), site_pages=SITE_PAGES)


@pytest.fixture(scope="module")
def threads():
    """Thread pool for running slow jobs concurrently, since jobs this small spend most of their time waiting."""
    pool = ThreadPoolExecutor(6)
    yield pool
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def catalogue(spark):
    return build_catalogue(make_df(spark, "site_pages", SITE_PAGES), DEFAULT_SITE_URL)
