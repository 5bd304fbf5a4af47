import os

import pytest

from pitchside.schemas import TABLE_SCHEMAS
from pitchside.session import create_local_session
from tests import handmade


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.stage.maxConsecutiveAttempts": "1000",
        "spark.hadoop.fs.viewfs.mounttable.store.link./mounted": tmp_path_factory.getbasetemp().as_uri(),
    }
    session = create_local_session(cores=4, memory="4g", settings=spark_conf)
    yield session
    session.stop()


def get_generated_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_data():
    return get_generated_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return get_generated_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return handmade.write_tables(
        tmp_path_factory.mktemp("odd"), **handmade.make_dirty_tables()
    )


@pytest.fixture(scope="session")
def no_data(tmp_path_factory):
    return handmade.write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SCHEMAS, ())
    )


@pytest.fixture(params=["medium_data", "odd_data", "no_data"])
def any_data(request):
    """Return a data directory, parametrized over generated data, handwritten edge cases and empty tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def mounted(tmp_path, tmp_path_factory):
    """Return ``tmp_path`` as a ViewFS URI, which only Spark's Hadoop file systems can open."""
    return (
        f"viewfs://store/mounted/{tmp_path.relative_to(tmp_path_factory.getbasetemp())}"
    )


@pytest.fixture(params=["tmp_path", "mounted"])
def any_store(request):
    """Return ``tmp_path``, parametrized as a local path that tasks can open directly and a URI that they cannot."""
    return str(request.getfixturevalue(request.param))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session config values until the test ends."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
