import pytest

from scorebook.operators.joins import BROADCAST_LIMIT_CONF
from scorebook.session import temporary_settings
from scorebook.warehouse import Warehouse
from tests import awkward_data, support


@pytest.fixture(scope="session")
def spark():
    return support.create_spark_session()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def without_broadcasts(spark):
    """Disable broadcast joins so that every join runs as if both sides were large."""
    with temporary_settings(
        spark,
        {BROADCAST_LIMIT_CONF: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    return support.get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return support.write_data_dir(
        tmp_path_factory.mktemp("awkward"), **awkward_data.tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return support.write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def each_dir(request):
    return request.getfixturevalue(request.param)
