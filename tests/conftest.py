import pytest

from starmart.operators.skew import SPLIT_SETTING
from starmart.session import build_session
from starmart.warehouse.store import Warehouse
from tests.hostile import write_landing_folder
from tests.support import data_folder, setting


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "starmart-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            # A large UTC offset and daylight saving time expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "1m",
            "spark.sql.ui.retainedExecutions": "10",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_folder():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def hostile_folder(tmp_path_factory):
    return write_landing_folder(tmp_path_factory.mktemp("hostile"), seed=1)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_landing_folder(tmp_path_factory.mktemp("empty"), seed=1, size=0)


@pytest.fixture(params=["sample_folder", "hostile_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["never", "always"])
def either_plan(request, spark):
    """Run a test twice: once with skew splitting disabled and once with it forced on."""
    with setting(spark, SPLIT_SETTING, request.param):
        yield


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
