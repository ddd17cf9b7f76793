import os

import pytest

from rowlore import shop
from rowlore.session import start_session, tune_session
from rowlore.sources.files import Folder
from tests.builders import SCHEMA_REGISTRY, DataFolder, make_message_row
from tests.odd_shop import write_edge_case_shop
from tests.support import LARGE_INPUT_CONF


@pytest.fixture(scope="session")
def spark():
    # Retry a failed task once, to mimic task retries on a cluster.
    session = start_session(
        "local[*, 2]",
        {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"},
    )
    session.sparkContext.setLogLevel("OFF")
    tune_session(session)
    return session


@pytest.fixture(scope="session")
def sample_shop() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_shop(spark, tmp_path_factory) -> str:
    data = DataFolder(tmp_path_factory.mktemp("odd_shop"))
    write_edge_case_shop(data)
    return data.path


@pytest.fixture(scope="session")
def empty_shop(spark, tmp_path_factory) -> str:
    return (
        DataFolder(tmp_path_factory.mktemp("empty_shop")).with_other_tables_empty().path
    )


@pytest.fixture
def data(spark, tmp_path) -> DataFolder:
    """An empty data folder for the test to populate."""
    return DataFolder(tmp_path / "data")


@pytest.fixture
def repetitive_shop(data) -> str:
    """600 messages repeating three large product records: over a megabyte uncompressed, a few kilobytes on disk."""
    messages = [
        make_message_row(
            shop.PRODUCTS, offset, {"id": offset % 3, "name": "Cap " * 500}
        )
        for offset in range(600)
    ]
    return (
        data.add("topic_messages", messages)
        .add("writer_schemas", SCHEMA_REGISTRY.values())
        .with_other_tables_empty()
        .path
    )


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def folder(spark, out) -> Folder:
    return Folder(spark, out)


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(configure) -> None:
    configure(LARGE_INPUT_CONF)


@pytest.fixture(params=["small", "as_if_huge"])
def either_size(request, configure) -> None:
    """Run a test with both the small-input and large-input execution strategies."""
    if request.param == "as_if_huge":
        configure(LARGE_INPUT_CONF)
