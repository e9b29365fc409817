import pytest

from tallyline.session import build_session
from tests.awkward import make_edge_case_tables
from tests.scrambled import make_random_tables
from tests.support import get_data_dir, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with DST and a half-hour offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC -Dderby.system.home={temp_dir}",
    }
    session = build_session("tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def scrambled(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("scrambled"), **make_random_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Write a dataset in which all tables are empty except the model and vocabulary tables."""
    populated_tables = ("token_vectors", "model_versions")
    tables = {
        name: rows if name in populated_tables else []
        for name, rows in make_edge_case_tables().items()
    }
    return write_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture(params=["small", "awkward", "empty"])
def any_data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")
