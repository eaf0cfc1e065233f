import pytest

from listenlake.session import build_session
from listenlake.sources.lake import Lake
from tests.awkward import generate_edge_case_tables
from tests.support import (
    LARGE_SCALE_SETTINGS,
    settings,
    shared_data_dir,
    write_parquet_tables,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    session.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(tmp_dir / "derby.log")
    )
    return session


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def typical():
    return shared_data_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    return write_parquet_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return write_parquet_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["typical", "awkward", "empty"])
def data_dir(request):
    """Parametrize over the input datasets. The edge-case dataset is also treated as too large to broadcast."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)
